"""Read uploaded inbox snapshots (standalone SQLite files) as fleet-wide tables.

Each file is decoded in Python by the task that scanned it, so the raw bytes are never shuffled.
All further processing runs in Spark on the decoded rows.
"""

import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetbell.operators.joins import lookup_join, bloom_prefilter
from fleetbell.operators.ordered import top_n_per_group
from fleetbell.sources.tables import INBOX_TABLES, Inbox
from fleetbell.storage import materialize

# Maps each fleet-wide table to its SQLite source table and the SQL expression for each column.
SQLITE_TABLE_MAPPING = {
    "messages": (
        "message",
        {
            "message_id": "ROWID",
            "handle_id": "CAST(handle_id AS INTEGER)",
            "service": "CAST(service AS TEXT)",
            "date_ns": "CAST(date AS INTEGER)",
            "is_from_me": "CAST(is_from_me AS INTEGER)",
            "text": "CAST(text AS TEXT)",
        },
    ),
    "chat_message_join": (
        "chat_message_join",
        {
            "chat_id": "CAST(chat_id AS INTEGER)",
            "message_id": "CAST(message_id AS INTEGER)",
        },
    ),
    "chats": (
        "chat",
        {"chat_id": "ROWID", "chat_identifier": "CAST(chat_identifier AS TEXT)"},
    ),
    "handles": (
        "handle",
        {
            "handle_id": "ROWID",
            "uncanonicalized_id": "CAST(uncanonicalized_id AS TEXT)",
        },
    ),
}

# A single pass emits the rows of all tables plus one validation row per file, with ``part`` as the discriminator.
_VALIDATION_PART = "verdict"
_DECODED_SCHEMA = (
    "part string, snapshot_id bigint, store_id bigint, taken_at timestamp, reason string, message_id bigint,"
    " handle_id bigint, service string, date_ns bigint, is_from_me bigint, text string, chat_id bigint,"
    " chat_identifier string, uncanonicalized_id string"
)
_ROWS_PER_BATCH = 20_000

# SQLite file header: the magic bytes and the journal mode field.
_MAGIC = b"SQLite format 3\0"
_JOURNAL_MODE = slice(18, 20)
_WRITE_AHEAD_LOG = b"\2\2"
_ROLLBACK_JOURNAL = b"\1\1"


class Snapshots:
    """Uploaded snapshots, decoded once and materialized in scratch tables.

    Every decoded snapshot is validated for all four tables, but only rows from ``tables`` are kept.
    Messages are also filtered by the ``keep_message`` predicate.
    """

    def __init__(self, decoded: DataFrame) -> None:
        self._rows = decoded

    @classmethod
    def decode(
        cls,
        uploads: DataFrame,
        tables: Sequence[str] = INBOX_TABLES,
        keep_message: Column | None = None,
    ) -> "Snapshots":
        """Decode every snapshot in ``uploads``."""
        return cls(_decoded(uploads, tables, keep_message))

    @classmethod
    def newest_readable(
        cls,
        uploads: DataFrame,
        tables: Sequence[str] = INBOX_TABLES,
        keep_message: Column | None = None,
    ) -> "Snapshots":
        """Decode each store's snapshots, latest first, doubling the number per pass until one is readable."""
        remaining = uploads.select("snapshot_id", "store_id", "taken_at")
        passes = []
        while not passes or not remaining.isEmpty():
            selected = top_n_per_group(
                remaining,
                ["store_id"],
                2 ** len(passes),
                F.desc("taken_at"),
                F.desc("snapshot_id"),
            )
            selected = materialize(selected.select("snapshot_id"))
            decoded = _decoded(
                bloom_prefilter(uploads, selected, ["snapshot_id"]),
                tables,
                keep_message,
            )
            passes.append(lookup_join(decoded, selected, ["snapshot_id"], "left_semi"))
            resolved_stores = (
                cls(passes[-1]).verdicts().where("reason IS NULL").select("store_id")
            )
            older = remaining.join(selected, "snapshot_id", "left_anti")
            remaining = materialize(
                lookup_join(older, resolved_stores, ["store_id"], "left_anti")
            )
        return cls(reduce(DataFrame.union, passes))

    def verdicts(self) -> DataFrame:
        """Return one validation result per snapshot, with the failure ``reason`` or null if it is readable."""
        return self._part(_VALIDATION_PART).select(
            "snapshot_id", "store_id", "taken_at", "reason"
        )

    def table(self, name: str) -> DataFrame:
        """Return an inbox table across all readable snapshots, with ``snapshot_id`` and ``store_id``."""
        return self._part(name).select(
            "snapshot_id", "store_id", *SQLITE_TABLE_MAPPING[name][1]
        )

    def newest(self) -> DataFrame:
        """Return ``taken_at`` and ``snapshot_id`` of each store's latest readable snapshot, or nulls if it has none."""
        readable = F.when(F.isnull("reason"), F.struct("taken_at", "snapshot_id"))
        return (
            self.verdicts()
            .groupBy("store_id")
            .agg(F.max(readable).alias("newest"))
            .select("store_id", "newest.*")
        )

    def newest_table(self, name: str) -> DataFrame:
        """Return :meth:`table` filtered to each store's latest readable snapshot."""
        return lookup_join(
            self.table(name),
            self.newest().select("snapshot_id"),
            ["snapshot_id"],
            "left_semi",
        )

    def newest_inbox(self) -> Inbox:
        """Return the inbox tables from each store's latest readable snapshot."""
        return Inbox(*map(self.newest_table, INBOX_TABLES))

    def _part(self, name: str) -> DataFrame:
        return self._rows.where(F.col("part") == name)


def _decoded(
    uploads: DataFrame, tables: Sequence[str], keep_message: Column | None
) -> DataFrame:
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    decoded = uploads.select(
        "snapshot_id", "store_id", "taken_at", "file_bytes"
    ).mapInArrow(
        partial(_decode_partition, tables=tables, schema=to_arrow_schema(schema)),
        schema,
    )
    if keep_message is not None:
        decoded = decoded.where((F.col("part") != "messages") | keep_message)
    return materialize(
        decoded.withColumn("is_from_me", F.col("is_from_me").try_cast("int"))
    )


def _decode_partition(
    batches: Iterable[pa.RecordBatch], tables: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode a partition's snapshots, buffering rows across files to avoid small Arrow batches."""
    buffers = {part: [] for part in (_VALIDATION_PART, *tables)}

    def flush(part: str) -> pa.RecordBatch:
        rows, buffers[part] = buffers[part], []
        names = [
            "snapshot_id",
            "store_id",
            *(
                ["taken_at", "reason"]
                if part == _VALIDATION_PART
                else SQLITE_TABLE_MAPPING[part][1]
            ),
        ]
        column_data = dict(zip(names, zip(*rows)), part=[part] * len(rows))
        columns = [
            (
                pa.array(column_data[field.name], field.type)
                if field.name in column_data
                else pa.nulls(len(rows), field.type)
            )
            for field in schema
        ]
        return pa.record_batch(columns, schema=schema)

    for batch in batches:
        for upload in zip(*batch.columns):
            for part, rows in _decode_snapshot(
                *(value.as_py() for value in upload), tables
            ):
                buffers[part] += rows
                if len(buffers[part]) >= _ROWS_PER_BATCH:
                    yield flush(part)
    yield from (flush(part) for part in buffers if buffers[part])


def _decode_snapshot(
    snapshot_id: int,
    store_id: int,
    taken_at: object,
    data: bytes | None,
    tables: Sequence[str],
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield a snapshot's validation result and, if it is readable, its rows in chunks."""
    with closing(sqlite3.connect(":memory:")) as database:
        database.text_factory = partial(str, encoding="utf-8", errors="replace")
        reason = _load_and_validate(database, data)
        yield _VALIDATION_PART, [(snapshot_id, store_id, taken_at, reason)]
        for name in () if reason else tables:
            cursor = database.execute(
                _build_select_query(name), (snapshot_id, store_id)
            )
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield name, rows


def _load_and_validate(database: sqlite3.Connection, data: bytes | None) -> str | None:
    """Load and fully validate a file, so a corrupt one emits no rows. Return the failure reason, or None if valid."""
    if not data:
        return "empty"
    if not data.startswith(_MAGIC):
        return "not_a_database"
    if data[_JOURNAL_MODE] == _WRITE_AHEAD_LOG:
        # A copy of a live inbox still has WAL mode in its header, which in-memory databases do not support.
        data = bytearray(data)
        data[_JOURNAL_MODE] = _ROLLBACK_JOURNAL
    try:
        database.deserialize(data)
        # SQLite zero-fills a truncated last page, and its integrity check does not always detect this.
        (size,) = database.execute(
            "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
        ).fetchone()
        if len(data) < size or database.execute(
            "PRAGMA integrity_check(1)"
        ).fetchall() != [("ok",)]:
            return "damaged"
        existing_tables = {
            name
            for (name,) in database.execute(
                "SELECT lower(name) FROM sqlite_master WHERE type = 'table'"
            )
        }
    except (sqlite3.Error, UnicodeDecodeError):
        return "damaged"
    for name, (table, _) in SQLITE_TABLE_MAPPING.items():
        if table not in existing_tables:
            return "missing_table"
        try:
            database.execute(f"{_build_select_query(name)} WHERE 0", (None, None))
        except sqlite3.Error:
            return "missing_column"
    return None


def _build_select_query(name: str) -> str:
    table, columns = SQLITE_TABLE_MAPPING[name]
    return f"SELECT ?, ?, {', '.join(columns.values())} FROM {table}"
