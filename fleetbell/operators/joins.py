"""Skew-aware joins, and Bloom prefilters for selective joins on large tables."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.storage import materialize

# The Bloom filter has 2^27 bits in 64-bit words. Only non-zero words are stored, so it has at most 2,097,152 rows.
_FILTER_WORD_BITS = 21
_ROWS_PER_SALT = 200
_MAX_SALTED_KEYS = 32
_SALTS_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` with null-safe equality, so that skewed partitions can be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. That fails in the common cases where ``lookup_df`` was
    just aggregated by the join key or the result is grouped by it. A null-safe join partitions by expressions
    derived from the keys, so its shuffle is not shared and remains eligible for splitting. Spark still
    broadcasts a side that is small enough.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = functools.reduce(
        operator.and_, (F.equal_null(key, alias) for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: str = "message_id",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` with hot keys salted, unless ``lookup_df`` is small enough to broadcast.

    AQE detects skew by compressed size, so it can miss a gateway whose rows are nearly identical. Keys are
    therefore counted first, and the most frequent are salted by ``salt_by`` in proportion to their frequency.
    Only their rows in ``lookup_df`` are replicated. Counts come from ``counted``, a materialized table with a
    key distribution similar to that of ``df``; if omitted, ``df`` is materialized and counted.
    """
    if fits_broadcast_threshold(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    if counted is None:
        df = counted = materialize(df)
    key_hash = F.xxhash64(*keys)
    key_counts = counted.groupBy(key_hash.alias("key")).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salts_per_key = key_counts.select(
        "key",
        F.floor(
            row_fraction * get_shuffle_partitions(key_counts) * _SALTS_PER_PARTITION
        ).alias("salts"),
    )
    salt_count = F.lit(1)
    for hot_key in (
        salts_per_key.filter("salts > 1")
        .orderBy(F.desc("salts"))
        .take(_MAX_SALTED_KEYS)
    ):
        salt_count = F.when(key_hash == hot_key.key, hot_key.salts).otherwise(
            salt_count
        )
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), salt_count))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run a salted many-to-many inner join, whose output may be far larger than either input.

    AQE sizes tasks by their input, so it would run such a join in too few tasks. Each key in ``left_df`` is
    therefore salted by the ``salt_by`` column into small buckets, the matching rows of ``right_df`` are
    replicated to each bucket, and the buckets are distributed across all shuffle partitions.
    """
    salts_per_key = (
        left_df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / _ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt = lookup_join(df, salts_per_key, keys).select(
            *df.columns, salt.alias("_salt")
        )
        return with_salt.repartition(get_shuffle_partitions(left_df), *keys, "_salt")

    salted = salt_and_repartition(left_df, F.pmod(F.xxhash64(salt_by), salt_count))
    replicated = salt_and_repartition(
        right_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``build_df``, without shuffling ``df``. Matching rows are always kept.

    This is a single-hash Bloom filter and should be followed by the exact join. Its size is bounded, so it
    is safe to broadcast for any number of keys: a saturated filter only produces more false positives.
    The key columns must have the same types on both sides.
    """
    return _apply_bloom_filter(df, build_df, keys, "left_semi")


def bloom_prefilter_if_large(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`bloom_prefilter`, unless ``df`` is so small that joining it is cheaper than building the filter."""
    return df if fits_broadcast_threshold(df) else bloom_prefilter(df, build_df, keys)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join` for a wide ``df`` with few matches, shuffling only rows that may match.

    Both sides are scanned more than once, so they should be materialized.
    """
    unmatched = _apply_bloom_filter(df, lookup_df, keys, "left_anti")
    return lookup_join(
        bloom_prefilter(df, lookup_df, keys), lookup_df, keys
    ).unionByName(unmatched, allowMissingColumns=True)


def _apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)
