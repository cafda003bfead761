"""Tests comparing the snapshot jobs on a sample fleet with reading each SQLite file directly."""

import sqlite3
from collections import Counter
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from fleetbell.plans.alerts import keyword_alerts_from_snapshots
from fleetbell.plans.ingest import snapshot_ingest, snapshot_merge
from fleetbell.plans.sql import build_sql_query
from fleetbell.plans.stages import ingest_sqlite_stores
from tests.support import query_duckdb, collect_sorted_rows

SQL_BY_TABLE = {
    "messages": "SELECT ROWID, handle_id, service, date, is_from_me, text FROM message",
    "chat_message_join": "SELECT chat_id, message_id FROM chat_message_join",
    "chats": "SELECT ROWID, chat_identifier FROM chat",
    "handles": "SELECT ROWID, uncanonicalized_id FROM handle",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def readable(data_dir, tmp_path_factory):
    """Return the snapshots that SQLite can read from disk, oldest first, each with the rows of its four tables."""
    db_dir = tmp_path_factory.mktemp("databases")
    snapshots = []
    for snapshot in pq.read_table(f"{data_dir}/store_snapshots.parquet").to_pylist():
        path = db_dir / f"{snapshot['snapshot_id']}.db"
        path.write_bytes(snapshot["file_bytes"] or b"")
        with closing(sqlite3.connect(path)) as conn:
            try:
                snapshots.append(
                    snapshot
                    | {
                        name: conn.execute(sql).fetchall()
                        for name, sql in SQL_BY_TABLE.items()
                    }
                )
            except sqlite3.Error:
                continue
    return sorted(
        snapshots, key=lambda snapshot: (snapshot["taken_at"], snapshot["snapshot_id"])
    )


@pytest.fixture(scope="module")
def newest(readable):
    return {snapshot["store_id"]: snapshot for snapshot in readable}


def test_all_readable_snapshots_are_ingested(spark, data_dir, readable):
    assert Counter(collect_sorted_rows(snapshot_ingest(spark, data_dir))) == Counter(
        (
            snapshot["snapshot_id"],
            message_id,
            snapshot["store_id"],
            *rest,
            sum(
                linked_id == message_id
                for _, linked_id in snapshot["chat_message_join"]
            ),
        )
        for snapshot in readable
        for message_id, *rest in snapshot["messages"]
    )
    assert Counter(
        collect_sorted_rows(ingest_sqlite_stores(spark, data_dir))
    ) == Counter(
        (snapshot["snapshot_id"], snapshot["store_id"], *handle)
        for snapshot in readable
        for handle in snapshot["handles"]
    )


def test_alerts_from_snapshots_match_alerts_from_exported_tables(
    spark, data_dir, newest, fleet
):
    tables = {
        name: [
            (store_id, *row)
            for store_id, snapshot in newest.items()
            for row in snapshot[name]
        ]
        for name in SQL_BY_TABLE
    }
    export_dir = fleet(
        **tables, ledger=pq.read_table(f"{data_dir}/ledger.parquet").to_pylist()
    )
    expected = collect_sorted_rows(
        query_duckdb(export_dir, build_sql_query("keyword_alerts")),
        "store_id",
        "message_id",
        "sender",
    )
    assert (
        collect_sorted_rows(
            keyword_alerts_from_snapshots(spark, data_dir),
            "store_id",
            "message_id",
            "sender",
        )
        == expected
        != []
    )


def test_snapshot_merge_matches_row_by_row_comparison(spark, data_dir, newest):
    snapshot_rows = {
        (store_id, row[0]): row[1:]
        for store_id, snapshot in newest.items()
        for row in snapshot["messages"]
    }
    expected_actions = dict.fromkeys(snapshot_rows, "inserted")
    for store_id, message_id, *content, received_at in collect_sorted_rows(
        pq.read_table(f"{data_dir}/messages.parquet")
    ):
        if (store_id, message_id) in snapshot_rows:
            expected_actions[store_id, message_id] = (
                "unchanged"
                if snapshot_rows[store_id, message_id] == tuple(content)
                else "updated"
            )
        else:
            received_by_snapshot_time = (
                store_id in newest and received_at <= newest[store_id]["taken_at"]
            )
            expected_actions[store_id, message_id] = (
                "deleted" if received_by_snapshot_time else "unchanged"
            )
    assert set(expected_actions.values()) == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    merged_rows = collect_sorted_rows(
        snapshot_merge(spark, data_dir), "store_id", "message_id", "action"
    )
    assert merged_rows == sorted(
        (*key, action) for key, action in expected_actions.items()
    )
