"""Skew-aware window operations: top-N rows, running sums and nearest non-null values.

A standard window processes each group in a single task, which does not scale for a gateway store with a
third of all rows. :func:`with_window_measures` splits such a group into slices smaller than a partition,
evaluates the window per slice, and combines the results with one-row summaries of the other slices. Slice
boundaries are sampled from the rows, so bursts and tied timestamps are also split. The boundaries affect
only how work is distributed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetbell.operators.joins import lookup_join, get_shuffle_partitions
from fleetbell.storage import materialize

# Groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.fleetbell.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# Slices are hash-partitioned, so the load is balanced only if each partition gets several.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` over the group's preceding rows (following rows if ``later``); 0 if there are none."""

    value: Column | str
    later: bool = False

    def over(self, values: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(values).over(window), F.lit(0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, local_column: str, carry_column: str) -> Column:
        return F.col(local_column) + F.coalesce(carry_column, F.lit(0))


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` among the group's preceding rows (following rows if ``later``)."""

    value: Column | str
    later: bool = False

    def over(self, values: Column | str, window: WindowSpec) -> Column:
        return F.last(values, ignorenulls=True).over(window)

    def summary(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.later else F.max_by
        return agg_func(self.value, F.when(F.isnotnull(self.value), sort_key))

    def combine(self, local_column: str, carry_column: str) -> Column:
        return F.coalesce(local_column, carry_column)


WindowMeasure = RunningSum | NearestNonNull


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    ``order_by`` must be unique within a group. The window frame excludes the current row. The input is
    scanned more than once, so it is materialized first.
    """
    df = materialize(df)
    sliced = _slice_large_groups(df, keys, order_by)
    if sliced is None:
        return _apply_window_measures(df, keys, order_by, measures)

    slice_key = [*keys, "_slice"]
    summaries = (
        sliced.filter("_was_cut")
        .groupBy(*slice_key)
        .agg(
            *(
                measure.summary(F.struct(*order_by)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    carry_values = summaries.select(
        *slice_key,
        *(
            measure.over(name, _build_window(keys, ["_slice"], measure.later)).alias(
                f"_carried_{name}"
            )
            for name, measure in measures.items()
        ),
    )
    # Safe to broadcast: there are at most two slices per boundary, and the partition count limits the boundaries.
    windowed = lookup_join(
        _apply_window_measures(sliced, slice_key, order_by, measures),
        F.broadcast(carry_values),
        slice_key,
    )
    return windowed.select(
        *df.columns,
        *(
            measure.combine(name, f"_carried_{name}").alias(name)
            for name, measure in measures.items()
        ),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column, name: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in the column ``name``.

    No slicing is needed: Spark also applies the limit before the shuffle, so a hot group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return top_n_per_group(df, keys, 1, *order_by, name="_place").drop("_place")


def match_failures_to_recovery(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    is_failure: Column,
) -> DataFrame:
    """Return failed events with ``recovered_at`` and ``recovered_by`` from the group's next success, if any.

    Within a group, failures that share these two values form one streak of consecutive failures.
    """
    success = F.when(
        ~is_failure,
        F.struct(
            F.col(time_column).alias("recovered_at"),
            F.col(id_column).alias("recovered_by"),
        ),
    )
    with_recovery = with_window_measures(
        events,
        keys,
        [time_column, id_column],
        recovery=NearestNonNull(success, later=True),
    )
    return with_recovery.filter(is_failure).select(*events.columns, "recovery.*")


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    return df.withColumns(
        {
            name: measure.over(
                measure.value, _build_window(keys, order_by, measure.later)
            )
            for name, measure in measures.items()
        }
    )


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], following: bool
) -> WindowSpec:
    # Reverse the sort to cover following rows: Spark recomputes an unbounded-following frame for every row.
    direction = F.desc if following else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Return ``df`` with ``_slice`` and ``_was_cut`` added, or None if every group fits in one slice."""
    spark = df.sparkSession
    slice_count = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    row_count = df.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(min_slice_rows, row_count // slice_count, 1)
    if row_count <= rows_per_slice:
        return None

    sort_key = F.struct(*order_by)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    # The limit caps the sample size, and therefore the number of boundaries, at a multiple of the partition count.
    sample = (
        df.select(*keys, sort_key.alias("_place"))
        .sample(stride / rows_per_slice, 0)
        .limit(2 * stride * slice_count)
    )
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("_place")),
        lambda _, index: (index + 1) % stride == 0,
    )
    boundaries = (
        sample.groupBy(*keys)
        .agg(boundary_keys.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
        .toArrow()
    )
    if not boundaries.num_rows:
        return None

    # Binary search for each row's slice index: the number of its group's boundaries at or before its sort key.
    sliced = lookup_join(
        df, F.broadcast(spark.createDataFrame(boundaries)), keys
    ).withColumn("_slice", F.lit(0))
    for power in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        candidate_slice = F.col("_slice") + 2**power
        sliced = sliced.withColumn(
            "_slice",
            F.when(
                F.get("_cuts", candidate_slice - 1) <= sort_key, candidate_slice
            ).otherwise(F.col("_slice")),
        )
    return sliced.withColumn("_was_cut", F.isnotnull("_cuts")).drop("_cuts")
