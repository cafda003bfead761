"""Split a stored table into batches of consecutive time ranges."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``(start, end]`` in Unix microseconds; None means unbounded.
TimeRange = tuple[int | None, int | None]


def estimate_row_sizes(df: DataFrame, time_col: str) -> DataFrame:
    """Return each row's ``time`` in Unix microseconds and its estimated size in ``bytes``."""
    string_sizes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return df.select(
        F.unix_micros(time_col).alias("time"),
        sum(string_sizes, F.lit(8 * len(df.columns))).alias("bytes"),
    )


def split_time_ranges_by_size(
    row_sizes: DataFrame, batch_bytes: int
) -> list[TimeRange]:
    """Split :func:`estimate_row_sizes` output into time ranges with similar row counts, one per ``batch_bytes``."""
    total_bytes, max_time = row_sizes.agg(F.sum("bytes"), F.max("time")).first()
    if max_time is None:
        return []
    boundaries = _quantile_boundaries(
        row_sizes, F.col("time"), -(-total_bytes // batch_bytes)
    )
    return list(pairwise([None, *sorted({*boundaries, max_time})]))


def split_time_ranges_by_count(
    df: DataFrame, time_col: str, num_ranges: int
) -> list[TimeRange]:
    """Return up to ``num_ranges`` ranges with similar row counts that together cover all time."""
    return list(
        pairwise(
            [
                None,
                *sorted(_quantile_boundaries(df, F.unix_micros(time_col), num_ranges)),
                None,
            ]
        )
    )


def filter_time_range(df: DataFrame, time_col: str, time_range: TimeRange) -> DataFrame:
    """Return the rows whose ``time_col`` is in ``time_range``; the bounds are pushed down to the Parquet scan."""
    start, end = time_range
    if start is not None:
        df = df.filter(F.col(time_col) > F.timestamp_micros(F.lit(start)))
    if end is not None:
        df = df.filter(F.col(time_col) <= F.timestamp_micros(F.lit(end)))
    return df


def _quantile_boundaries(df: DataFrame, micros: Column, num_ranges: int) -> set[int]:
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        df.agg(F.percentile_approx(micros, quantiles, 20 * num_ranges)).first()[0]
        if quantiles
        else None
    )
    return set(boundaries or ())
