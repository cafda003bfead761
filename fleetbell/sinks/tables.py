"""Parquet tables that tolerate repeated or interrupted writes.

Existing files are never overwritten or deleted. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetbell import storage
from fleetbell.operators.joins import lookup_join


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an append-only table, returning an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return storage.create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def append_new(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    by_day: str | None = None,
    scope: Column | str = "true",
    balanced: bool = False,
) -> DataFrame:
    """Append the rows whose ``key`` is not already in the table, and return the full table.

    ``by_day`` names a date column to partition by. Rows are rebalanced on it, so a low-volume day
    produces one file and a high-volume day is spread across many tasks. Set ``balanced`` if the input
    is already distributed that way. ``scope`` is a predicate selecting the existing rows that could
    share a key with the new ones, so the rest can be pruned from the scan.
    """
    spark = rows.sparkSession
    new_df = rows
    if storage.exists(spark, path):
        existing_keys_df = (
            read_appended(spark, path, rows.schema).filter(scope).select(*key)
        )
        # Even a join against an empty DataFrame would shuffle the rows.
        if not (balanced and existing_keys_df.isEmpty()):
            new_df = lookup_join(rows, existing_keys_df, key, "left_anti")
            balanced = False
    if by_day and not balanced:
        new_df = new_df.hint("rebalance", by_day)
    writer = new_df.write.partitionBy(by_day) if by_day else new_df.write
    writer.mode("append").parquet(path)
    return read_appended(spark, path, rows.schema).select(*rows.columns)


class CommitLog:
    """A directory of numbered, atomically written log entries. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def latest(self) -> dict:
        """Return the latest entry with its ``number``, which is 0 if the log is empty."""
        filename = storage.find_last_filename(self._spark, f"{self._path}/*.json")
        return (
            storage.read_metadata(self._spark, f"{self._path}/{filename}")
            if filename
            else {"number": 0}
        )

    def add(self, entry: dict, after: dict | None = None) -> None:
        """Commit the next entry. If ``after`` is given, fail if another entry has been committed since that one."""
        commit_no = (after or self.latest())["number"] + 1
        storage.write_note(
            self._spark,
            f"{self._path}/{commit_no:012d}.json",
            entry | {"number": commit_no},
        )


class VersionedTable:
    """A table with atomic commits.

    Each write creates a Parquet directory and then a commit log entry listing the active directories,
    so an interrupted job leaves the previous version readable. The same commit can also record the
    job's progress.

    ``combine`` reduces the rows for each key to one, which turns :meth:`merge` into an upsert. It must
    be commutative, associative and idempotent, like ``max`` and ``min``. Merge cost then scales with
    the batch rather than the table: batches are stored as separate parts, merged on read, and
    compacted into one when there are ``max_parts`` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_parts: int = 24,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._max_parts = max_parts
        self._versions = CommitLog(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether the current version has any committed parts."""
        return bool(self._current()["parts"])

    def progress(self) -> dict:
        """Return the progress metadata accumulated across commits."""
        return self._current()["progress"]

    def read(self) -> DataFrame:
        """Read the current version, returning an empty DataFrame if there is none."""
        version = self._current()
        if not version["parts"]:
            return storage.create_empty_df(self._spark, self._schema)
        rows = self._spark.read.schema(self._schema).parquet(
            *map(self._part_path, version["parts"])
        )
        return (
            rows if len(version["parts"]) == 1 else self._combine(rows).to(self._schema)
        )

    def replace(self, rows: DataFrame, **progress: int) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(self._current(), rows, [], progress)

    def clear(self, **progress: int) -> None:
        """Truncate the table by committing an empty version."""
        version = self._current()
        self._versions.add(
            {"parts": [], "progress": version["progress"] | progress}, after=version
        )

    def merge(self, rows: DataFrame, **progress: int) -> None:
        """Merge ``rows`` into the table, compacting it if it has reached ``max_parts``."""
        version = self._current()
        if len(version["parts"]) < self._max_parts:
            self._commit(version, rows, version["parts"], progress)
        else:
            self._commit(
                version, self.read().union(rows.to(self._schema)), [], progress
            )

    def _current(self) -> dict:
        return {"parts": [], "progress": {}} | self._versions.latest()

    def _commit(
        self,
        base_version: dict,
        rows: DataFrame,
        retained_parts: list[str],
        progress: dict,
    ) -> None:
        part_id = uuid.uuid4().hex
        self._combine(rows.to(self._schema)).write.parquet(self._part_path(part_id))
        self._versions.add(
            {
                "parts": [*retained_parts, part_id],
                "progress": base_version["progress"] | progress,
            },
            after=base_version,
        )

    def _part_path(self, part_id: str) -> str:
        return f"{self._path}/parts/{part_id}"
