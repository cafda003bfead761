"""Read the fleet's Parquet tables with their declared schemas."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetbell import storage
from fleetbell.sources.footers import (
    MissingColumns,
    find_missing_columns_in_files,
    find_missing_columns_in_path,
)
from fleetbell.sources.schemas import INBOX_KEYS, SCHEMAS


class SourceError(Exception):
    """Raised when a table or one of its columns is missing."""


class Inbox(NamedTuple):
    """The four tables that make up the inboxes of all stores."""

    messages: DataFrame
    links: DataFrame
    chats: DataFrame
    handles: DataFrame


INBOX_TABLES = tuple(INBOX_KEYS)

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, raising :class:`SourceError` if it is missing or any of its files lacks a column.

    Spark would otherwise fill the missing column with nulls, and jobs would silently return no results.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(
        _get_validated_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing and validating their files concurrently."""
    return storage.run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_inbox(
    spark: SparkSession, data_dir: str, messages: DataFrame | None = None
) -> Inbox:
    """Read the four inbox tables, or only the other three if ``messages`` is provided."""
    if messages is None:
        return Inbox(*read_tables(spark, data_dir, *INBOX_TABLES))
    return Inbox(messages, *read_tables(spark, data_dir, *INBOX_TABLES[1:]))


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the steps of the update runs."""
    return read_table(spark, data_dir, "command_runs")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of already notified messages. Return an empty DataFrame if the ledger does not exist yet."""
    if not storage.exists(spark, table_path(data_dir, "ledger")):
        return storage.create_empty_df(spark, SCHEMAS["ledger"])
    return read_table(spark, data_dir, "ledger")


def read_arrivals(
    spark: SparkSession, arrivals_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's files in micro-batches of about ``batch_bytes``, validating the files present at startup."""
    path = _get_validated_path(spark, arrivals_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes).option(
            "maxFileAge", _MAX_FILE_AGE
        )
    # The file stream source requires a directory or a glob, so pass a single file as a glob matching only that file.
    return reader.parquet(
        path if storage.is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def for_each_validated_batch(
    stream_df: DataFrame, name: str, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Validate each micro-batch from :func:`read_arrivals` and pass it to ``process_batch``.

    If a file lacks a column, the query fails without committing the batch, which is replayed once the file is fixed.
    """

    def validate_and_process(batch: DataFrame, _: int) -> None:
        with storage.batch_scratch(batch.sparkSession):
            _raise_if_missing_columns(
                name,
                find_missing_columns_in_files(
                    batch.select("path").distinct(), _declared_columns(name)
                ),
            )
        process_batch(batch.drop("path"))

    # Spark reports the path as a URI with literal plus signs. Escape them so they are not decoded as spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return stream_df.withColumn("path", path).writeStream.foreachBatch(
        validate_and_process
    )


def _get_validated_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise SourceError(f"table {name} is missing: {path}")
    _raise_if_missing_columns(
        name, find_missing_columns_in_path(spark, path, _declared_columns(name))
    )
    return path


def _declared_columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).names


def _raise_if_missing_columns(name: str, mismatch: MissingColumns | None) -> None:
    if mismatch:
        file, missing = mismatch
        raise SourceError(
            f"table {name} lacks the columns {', '.join(missing)}: {file}"
        )
