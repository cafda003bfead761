"""Validate that every file in a Parquet table has the required columns. Spark infers the schema from only one file."""

from collections.abc import Sequence
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import storage

# A file path and the columns missing from that file.
MissingColumns = tuple[str, list[str]]


def find_missing_columns_in_path(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> MissingColumns | None:
    """Return a file at or under ``path`` and its missing ``columns``, or None if every file has them all.

    Partition columns encoded in directory names count as present.
    """
    if not storage.is_directory(spark, path):
        return _check_file_columns(spark, path, columns)
    return find_missing_columns_in_files(
        spark.read.format("binaryFile").load(path).select("path"), columns
    )


def find_missing_columns_in_files(
    files_df: DataFrame, columns: Sequence[str]
) -> MissingColumns | None:
    """Return a file listed in the ``path`` column and its missing ``columns``, or None if every file has them all.

    Footers are read on the executors. Files that Arrow cannot open, such as those on a Hadoop-only file
    system, fall back to sequential reads through Spark.
    """

    def check_footers(paths: pa.Array) -> pa.Array:
        file_columns = (
            (file_path, _read_footer_columns(file_path))
            for file_path in paths.to_pylist()
        )
        return pa.array(
            [
                names and _get_missing_columns(file_path, names, columns)
                for file_path, names in file_columns
            ],
            pa.list_(pa.string()),
        )

    checked_df = files_df.withColumn(
        "lacking",
        F.arrow_udf(check_footers, "array<string>").asNondeterministic()("path"),
    )
    flagged_df = storage.materialize(
        checked_df.filter("lacking IS NULL OR size(lacking) > 0")
    )
    for file_path, missing_columns in flagged_df.coalesce(1).toLocalIterator():
        if mismatch := (
            (file_path, missing_columns)
            if missing_columns
            else _check_file_columns(files_df.sparkSession, file_path, columns)
        ):
            return mismatch
    return None


def _check_file_columns(
    spark: SparkSession, file_path: str, columns: Sequence[str]
) -> MissingColumns | None:
    """Check one file for missing columns. Try Arrow first, since Spark launches a job to read even one footer."""
    actual_columns = (
        _read_footer_columns(storage.qualify_path(spark, file_path))
        or spark.read.parquet(file_path).columns
    )
    missing_columns = _get_missing_columns(file_path, actual_columns, columns)
    return (file_path, missing_columns) if missing_columns else None


def _read_footer_columns(file_path: str) -> list[str] | None:
    # Hadoop does not URL-encode the paths it lists, so only the root can be parsed as a URI.
    scheme, authority = urlsplit(file_path)[:2]
    root = (
        f"{scheme}://{authority}"
        if file_path.startswith(f"{scheme}://")
        else f"{scheme}:"
    )
    try:
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(
            f"{scheme}://{authority}/"
        )
        return pq.read_schema(
            base_path.rstrip("/") + file_path.removeprefix(root), filesystem=file_system
        ).names
    except (OSError, ValueError, ImportError, pa.ArrowException):
        return None


def _get_missing_columns(
    file_path: str, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> list[str]:
    normalized_columns = {name.lower() for name in actual_columns}
    return [
        name
        for name in required_columns
        if name.lower() not in normalized_columns and f"/{name}=" not in file_path
    ]
