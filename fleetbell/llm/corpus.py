"""Shared helpers for corpus operators: table schemas, folds, sampling, checkpointing and Arrow UDF wrappers."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetbell.operators.joins import sparse_lookup_join
from fleetbell.session import preferring
from fleetbell.sources.tables import table_path
from fleetbell.storage import batch_scratch, materialize, new_scratch_path

ColumnBatch = Mapping[str, Any]

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a table, failing if any is missing."""
    return spark.read.parquet(table_path(data_dir, name)).select(
        *StructType.fromDDL(SCHEMAS[name]).names
    )


def checkpoint(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up the upstream shuffle files."""
    with preferring(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, path)


def keeping_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to checkpoint its result and then delete its intermediate checkpoints."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(df.sparkSession)
        with batch_scratch(df.sparkSession):
            return checkpoint(step(df, *args, **kwargs), path)

    return wrapper


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a key that identifies a document even if its id is null or reused; only duplicate rows share a key."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(text_or_empty())))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(fold)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for the documents of at most ``max_rows`` labelled ids, sampled by hash.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Nulls are ignored, conflicting labels are resolved by
    majority vote, and tied ids are dropped. The ids are broadcast, so no text is shuffled.
    """
    votes = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
    )
    majority_labels = votes.where("share != 0.5").select(
        "doc_id", (F.col("share") > 0.5).alias("label")
    )
    sampled_labels = checkpoint(
        majority_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def apply_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Join ``annotations`` to ``docs``, apply ``transform(docs, annotation)`` and drop the temporary columns.

    ``annotations`` must be materialized and have at most one row per ``row_key``. ``annotation`` is the matching
    row as a struct, or null. Only documents that may have an annotation are shuffled.
    """
    key_col = _temp_column_name()
    annotation_col = _temp_column_name()
    lookup = annotations.select(
        F.col("row_key").alias(key_col), F.struct("*").alias(annotation_col)
    )
    return transform(
        sparse_lookup_join(docs.withColumn(key_col, row_key()), lookup, [key_col]),
        F.col(annotation_col),
    ).drop(key_col, annotation_col)


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    transform: Callable[[DataFrame, Column], DataFrame] | None = None,
) -> DataFrame:
    """Add the columns that ``metrics_fn`` yields, block by block, for a batch of texts. Only the texts leave the JVM.

    If given, ``transform(docs, metrics)`` receives them as one struct instead, and nothing else is added.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def measure_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(columns, arrow_schema)
            for columns in metrics_fn(pa.record_batch({"text": texts}))
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    metrics_udf = F.arrow_udf(measure_texts, spark_schema).asNondeterministic()
    temp_col = _temp_column_name()
    metrics_df = docs.withColumn(temp_col, metrics_udf(text_or_empty()))
    metrics = F.col(temp_col)
    if transform:
        return transform(metrics_df, metrics).drop(temp_col)
    return metrics_df.withColumns(
        {field: metrics[field] for field in spark_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since text batches are buffered several times off-heap."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
