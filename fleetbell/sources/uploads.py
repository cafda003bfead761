"""Read raw files uploaded by hosts, with one partition directory per host, e.g. ``store_id=17/inbox.db``.

A file's id is a hash of its store, name and modification time, so a re-upload under the same name
gets a new id and ids are stable across reads of the same directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Filename suffixes for inbox databases and each kind of text file.
SNAPSHOT_SUFFIX = ".db"
TEXT_FILE_SUFFIXES = {
    "ledger": "ledger.txt",
    "poll_log": "poll.log",
    "update_log": "update.log",
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, store_id bigint"


def read_uploaded_snapshots(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """Read the inbox databases as rows of the ``store_snapshots`` table."""
    return _list_uploaded_files(spark, uploads_dir, SNAPSHOT_SUFFIX).selectExpr(
        "id AS snapshot_id",
        "store_id",
        "modificationTime AS taken_at",
        "content AS file_bytes",
    )


def read_uploaded_text_files(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """Read the ledgers and logs as rows of the ``host_files`` table, replacing truncated or invalid UTF-8 sequences."""
    kind = F.coalesce(
        *(
            F.when(F.col("path").endswith(suffix), kind)
            for kind, suffix in TEXT_FILE_SUFFIXES.items()
        )
    )
    return _list_uploaded_files(
        spark, uploads_dir, *TEXT_FILE_SUFFIXES.values()
    ).select(
        F.col("id").alias("file_id"),
        "store_id",
        kind.alias("kind"),
        F.col("modificationTime").alias("collected_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def _list_uploaded_files(
    spark: SparkSession, uploads_dir: str, *suffixes: str
) -> DataFrame:
    reader = spark.read.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(uploads_dir, pathGlobFilter="*{" + ",".join(suffixes) + "}")
    return files.withColumn(
        "id",
        F.xxhash64("store_id", F.substring_index("path", "/", -1), "modificationTime"),
    )
