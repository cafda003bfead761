"""Helpers for building test tables and collecting results. All messages, numbers and addresses are synthetic."""

import json
import sqlite3
import uuid
from contextlib import closing, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetbell.defaults import AS_OF
from fleetbell.sources.schemas import SCHEMAS

WEBHOOK_URL = "https://hooks.example/test"
HOUR, DAY = 3_600, 86_400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds):
    """Return the timestamp ``seconds`` after the default poll time, ``AS_OF``."""
    return AS_OF + timedelta(seconds=seconds)


def date_ns(seconds):
    return (
        (at(seconds) - datetime(2001, 1, 1, tzinfo=UTC))
        // timedelta(microseconds=1)
        * 1_000
    )


def message(
    message_id,
    sent,
    text="power interrupted",
    *,
    received=None,
    store=1,
    handle=1,
    **overrides,
):
    """Build an inbound message row; ``sent`` and ``received`` are offsets in seconds from ``AS_OF``."""
    return {
        "store_id": store,
        "message_id": message_id,
        "handle_id": handle,
        "service": "SMS",
        "date_ns": None if sent is None else date_ns(sent),
        "is_from_me": 0,
        "text": text,
        "received_at": at(sent if received is None else received),
        **overrides,
    }


def step(run_id, output, *, name="upgrade", store=1, started=0, exit_code=0):
    return (
        run_id,
        name,
        store,
        at(started),
        None if exit_code is None else at(started + 60),
        exit_code,
        output,
    )


def make_upgrade_output(*package_lines):
    return "\n".join(
        [f"==> Upgrading {len(package_lines)} outdated packages:", *package_lines]
    )


def store(store_id, **overrides):
    rule = {
        "keywords": ["interrupted"],
        "lookback_value": 1,
        "lookback_unit": "hours",
        "webhook_url": WEBHOOK_URL,
    }
    return {"store_id": store_id, **rule, **overrides}


def poll_log(file_id, polls, store=1):
    """Build a poll log file row; ``polls`` maps each poll's offset in seconds from ``AS_OF`` to its log messages."""
    entries = (
        (seconds, text)
        for seconds, texts in polls.items()
        for text in ["Script started execution", *texts]
    )
    lines = (
        f"[{at(seconds + 5.5 * HOUR):%Y-%m-%d %H:%M:%S} IST] {text}"
        for seconds, text in entries
    )
    return file_id, store, "poll_log", at(0), "\n".join(lines)


def make_edge_case_inbox():
    """Build inbox tables in which each message exercises a rule of the alert job."""
    handles = ["+15551230001", "5551230001", None, "POWERBOARD", "+94771230002", ""]
    return {
        "messages": [
            # The latest match (2) is already notified, with no fallback to 1; the newer 3 has no keyword.
            message(1, -1_800, "Electricity supply off at 9"),
            message(2, -600, "WATER SUPPLY restored"),
            message(3, -60, "thanks"),
            # The same number in another format is ranked separately; with a null handle, each chat is a sender.
            message(4, -500, "service interrupted", handle=2),
            message(5, -400, "uninterrupted power", handle=3),
            message(5, -400, "uninterrupted power", handle=3),
            # Exactly at the cutoff, one second too old, outbound, null text and empty text.
            message(6, -HOUR, handle=4),
            message(7, -HOUR - 1, handle=5),
            message(8, -300, handle=5, is_from_me=1),
            message(9, -200, None, handle=5),
            message(10, -100, "", handle=5),
            # Unknown senders form one group, ordered by sub-second timestamp before ID.
            message(11, -899.5, handle=0),
            message(12, -900, handle=0),
            # Future-dated, with an empty handle that does not fall back to the chat identifier.
            message(13, 120, 'interrupted "x"\ny', handle=6),
        ],
        "chat_message_join": [
            *((1, 1, n) for n in (1, 2, 3, 4, 4, 5, 13)),
            (1, 2, 4),
            (1, 2, 5),
        ],
        "chats": [(1, 1, "chat-a"), (1, 2, "chat-b")],
        "handles": [
            (1, handle_id, address)
            for handle_id, address in enumerate(handles, start=1)
        ],
        "ledger": [(1, 2), (1, 2)],
    }


def make_inbox_db_bytes(messages=(), links=(), chats=(), handles=(), alter=""):
    """Build a SQLite inbox from :func:`message` rows, run the SQL in ``alter`` and return the serialized database."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript("""
            CREATE TABLE message (ROWID INTEGER PRIMARY KEY, handle_id, service, date, is_from_me, text);
            CREATE TABLE chat_message_join (chat_id, message_id);
            CREATE TABLE chat (chat_identifier);
            CREATE TABLE handle (ROWID INTEGER PRIMARY KEY, uncanonicalized_id);
            """)
        conn.executemany(
            "REPLACE INTO message VALUES (:message_id, :handle_id, :service, :date_ns, :is_from_me, :text)",
            messages,
        )
        conn.executemany("INSERT INTO chat_message_join VALUES (?, ?)", links)
        conn.executemany(
            "INSERT INTO chat (ROWID, chat_identifier) VALUES (?, ?)", chats
        )
        conn.executemany("INSERT INTO handle VALUES (?, ?)", handles)
        conn.executescript(alter)
        return conn.serialize()


def make_arrow_table(name, rows):
    """Build an Arrow table with the schema declared for ``name``. Rows are dicts, or tuples in column order."""
    columns = map(str.split, SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables):
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_stream_input(data_dir, **tables):
    """Add one Parquet file to each table's streaming source directory."""
    for name, rows in tables.items():
        source_dir = Path(data_dir, f"{name}.parquet")
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), source_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir, statement):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(statement).to_arrow_table()


def collect_sorted_rows(table, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    values = (table[column].to_pylist() for column in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_values(table, column):
    return [value for (value,) in collect_sorted_rows(table, column)]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    assert actual.column_names == expected.column_names
    assert collect_sorted_rows(actual) == [
        tuple(map(approx_if_float, row)) for row in collect_sorted_rows(expected)
    ]


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class PostRecorder:
    """Factory for fake transports that record each POST to a file instead of sending it."""

    def __init__(self, log_dir):
        self._path = Path(log_dir, "posts.jsonl")
        self._path.touch()

    def transport(self, respond=lambda post: 200):
        path = self._path

        def record(post):
            with path.open("a") as log_file:
                log_file.write(json.dumps(vars(post)) + "\n")
            return respond(post)

        return record

    def posts(self):
        return [json.loads(line) for line in self._path.read_text().splitlines()]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, owner, method):
    """Temporarily patch ``method`` on ``owner`` to raise :class:`Stopped`."""

    def crash(*args, **kwargs):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, crash)
        yield
