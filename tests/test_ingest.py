"""Test reading tables, database snapshots and logs, and loading them idempotently."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetbell import storage
from fleetbell.plans import ingest
from fleetbell.plans.alerts import keyword_alerts, keyword_alerts_from_snapshots
from fleetbell.plans.delivery import ledger_import
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sources import snapshots as snapshot_source
from fleetbell.sources.snapshots import Snapshots
from fleetbell.sources.tables import (
    SourceError,
    read_arrivals,
    read_inbox,
    read_ledger,
    read_table,
)
from tests.support import (
    DAY,
    Stopped,
    make_arrow_table,
    at,
    date_ns,
    make_edge_case_inbox,
    make_inbox_db_bytes,
    message,
    collect_sorted_rows,
    stopping_at,
    collect_sorted_values,
)


def test_missing_table_or_column_raises_but_ledger_is_optional(spark, tmp_path):
    with pytest.raises(SourceError, match="messages is missing"):
        read_inbox(spark, str(tmp_path))
    pq.write_table(
        make_arrow_table("messages", [message(1, 0)]).drop_columns("text"),
        tmp_path / "messages.parquet",
    )
    with pytest.raises(SourceError, match="lacks the columns text"):
        read_inbox(spark, str(tmp_path))
    assert read_ledger(spark, str(tmp_path)).collect() == []


def test_loaded_tables_are_validated_deduplicated_and_pollable(spark, fleet, out_dir):
    tables = make_edge_case_inbox()
    invalid_rows = [
        message(20, None, received=0),
        message(21, DAY + 1, "", received=0),
        message(22, 0, is_from_me=2),
    ]
    data_dir = fleet(
        **{**tables, "messages": tables["messages"] + invalid_rows + invalid_rows}
    )
    report = collect_sorted_rows(ingest.message_tables_load(spark, data_dir, out_dir))
    assert (
        collect_sorted_rows(ingest.message_tables_load(spark, data_dir, out_dir))
        == report
    )

    inbox = read_inbox(spark, out_dir)
    valid_rows = collect_sorted_rows(make_arrow_table("messages", tables["messages"]))
    assert collect_sorted_rows(inbox.messages.drop("message_day")) == sorted(
        set(valid_rows)
    )
    assert collect_sorted_rows(inbox.links) == sorted(set(tables["chat_message_join"]))
    assert (collect_sorted_rows(inbox.chats), collect_sorted_rows(inbox.handles)) == (
        tables["chats"],
        tables["handles"],
    )
    partitions = sorted(
        path.name for path in Path(out_dir, "messages.parquet").glob("message_day=*")
    )
    assert partitions == ["message_day=2024-01-30", "message_day=2024-01-31"]
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_messages")
    assert collect_sorted_rows(rejected_df, "message_id", "status") == [
        (20, "no_date"),
        (21, "future_date"),
        (22, "bad_flag"),
    ]
    assert collect_sorted_values(keyword_alerts(spark, out_dir), "message_id") == [
        2,
        4,
        5,
        6,
        11,
        13,
    ]


def test_snapshots_round_trip_and_remain_isolated(spark, fleet, out_dir):
    messages = [
        message(1, 0, "é😀\0\n", date_ns=2**63 - 1),
        message(2, None, None, received=0, handle=None),
        message(3, 0, ""),
    ]
    links = [(7, 1), (7, 1), (8, 1), (7, 9)]
    first_db = make_inbox_db_bytes(
        messages, links, [(7, "chat7")], [(1, None)], "ALTER TABLE message ADD extra"
    )
    second_db = make_inbox_db_bytes([message(1, 5)])
    data_dir = fleet(
        store_snapshots=[
            (1, 4, at(0), first_db),
            (2, 4, at(0), second_db),
            (3, 4, at(0), b""),
        ]
    )
    ingest.snapshot_ingest(spark, data_dir, out_dir)

    assert collect_sorted_rows(ingest.snapshot_ingest(spark, data_dir, out_dir)) == [
        (1, 1, 4, 1, "SMS", 2**63 - 1, 0, "é😀\0\n", 3),
        (1, 2, 4, None, "SMS", None, 0, None, 0),
        (1, 3, 4, 1, "SMS", date_ns(0), 0, "", 0),
        (2, 1, 4, 1, "SMS", date_ns(5), 0, "power interrupted", 0),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/snapshot_chats")) == [
        (1, 4, 7, "chat7")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/snapshot_handles")) == [
        (1, 4, 1, None)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/unreadable_snapshots")
    ) == [(3, 4, at(0), "empty")]


def test_corrupt_snapshots_report_reason_and_yield_no_rows(spark, fleet):
    # The files are intentionally corrupted.
    valid_db = make_inbox_db_bytes([message(n, 0) for n in range(25_000)])
    cases = [
        (valid_db, None),
        (valid_db[:18] + b"\2\2" + valid_db[20:], None),
        (
            make_inbox_db_bytes(
                [message(1, 0)], alter="UPDATE message SET text = CAST(x'ff41' AS TEXT)"
            ),
            None,
        ),
        (None, "empty"),
        (b"<html>", "not_a_database"),
        (valid_db[:20], "damaged"),
        (valid_db[:-1], "damaged"),
        (valid_db[:-4096], "damaged"),
        (valid_db[:-4096] + b"\xff" * 4096, "damaged"),
        (
            make_inbox_db_bytes([message(1, 0)], alter="DROP TABLE handle"),
            "missing_table",
        ),
        (
            make_inbox_db_bytes(
                [message(1, 0)], alter="ALTER TABLE chat RENAME chat_identifier TO name"
            ),
            "missing_column",
        ),
    ]
    data_dir = fleet(
        store_snapshots=[
            (snapshot_id, 1, at(0), data) for snapshot_id, (data, _) in enumerate(cases)
        ]
    )
    snapshots = Snapshots.decode(read_table(spark, data_dir, "store_snapshots"))
    assert collect_sorted_rows(snapshots.verdicts(), "snapshot_id", "reason") == list(
        enumerate(reason for _, reason in cases)
    )
    assert collect_sorted_rows(
        snapshots.table("messages").groupBy("snapshot_id").count()
    ) == [(0, 25_000), (1, 25_000), (2, 1)]


def test_snapshot_merge_flags_inserts_updates_and_deletes_atomically(
    spark, fleet, out_dir, monkeypatch
):
    existing_rows = [
        message(1, -9, None),
        message(2, -9, "old"),
        message(3, 0),
        message(4, 1),
        message(1, -9, store=2),
    ]
    snapshot_db = make_inbox_db_bytes(
        [existing_rows[0], message(2, -9, None), message(5, -9, "new")]
    )
    snapshots = [(1, 1, at(0), snapshot_db), (2, 1, at(9), b"x"), (3, 2, at(9), None)]
    data_dir = fleet(messages=existing_rows + existing_rows, store_snapshots=snapshots)
    expected = [
        (1, 1, "unchanged", date_ns(-9), None),
        (1, 2, "updated", date_ns(-9), None),
        (1, 3, "deleted", date_ns(0), "power interrupted"),
        (1, 4, "unchanged", date_ns(1), "power interrupted"),
        (1, 5, "inserted", date_ns(-9), "new"),
        (2, 1, "unchanged", date_ns(-9), "power interrupted"),
    ]
    assert (
        collect_sorted_rows(ingest.snapshot_merge(spark, data_dir, out_dir)) == expected
    )
    assert (
        collect_sorted_rows(ingest.snapshot_merge(spark, data_dir, out_dir)) == expected
    )

    with stopping_at(monkeypatch, storage, "write_note"), pytest.raises(Stopped):
        ingest.snapshot_merge(spark, fleet(), out_dir)
    stored_df = VersionedTable(
        spark, f"{out_dir}/merged_messages", ingest.MERGED_SCHEMA
    ).read()
    assert (
        collect_sorted_rows(
            stored_df, "store_id", "message_id", "action", "date_ns", "text"
        )
        == expected
    )


def test_log_ingest_is_idempotent_and_reports_files_without_text(spark, fleet, out_dir):
    poll_log = "\n".join(
        [
            "[2024-01-31 05:29:59 IST] Script started execution",
            "[2024-01-31 05:30:00 IST] Sent notification for message:",
            "ERROR: a quoted text",
            "[2024-01-31 05:30:00 IST] Found 2 message(s) matching keywords",
            "[2024-01-31 05:30:00 IST] Script execution completed.",
            "[2024-01-31 06:00:00 IST] Script started execution",
        ]
    )
    update_log = "\n".join(
        [
            "2024-01-30 09:00:00 - Starting upgrade",
            "Error: no room\n",
            "2024-01-30 09:01:00 - Error: upgrade failed with exit code 2",
            "2024-01-30 09:01:00 - Starting cleanup\n",
        ]
    )
    logs = [
        ("poll_log", poll_log),
        ("poll_log", None),
        ("update_log", update_log),
        ("update_log", ""),
    ]
    data_dir = fleet(
        host_files=[
            (file_id, 7, kind, at(0), text) for file_id, (kind, text) in enumerate(logs)
        ]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            ingest.poll_log_ingest(spark, data_dir, out_dir)
        ) == [
            (0, 1, 7, at(-1), "completed", None, 2, 1),
            (0, 6, 7, at(1_800), "cut_off", None, None, 0),
        ]
        assert collect_sorted_rows(
            ingest.update_log_ingest(spark, data_dir, out_dir)
        ) == [
            (
                2,
                1,
                7,
                "upgrade",
                "2024-01-30 09:00:00",
                "2024-01-30 09:01:00",
                2,
                "Error: no room\n",
            ),
            (2, 5, 7, "cleanup", "2024-01-30 09:01:00", None, None, ""),
        ]
    assert spark.read.parquet(f"{out_dir}/poll_log/poll_day=2024-01-30").count() == 1
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/poll_log_without_text"), "file_id"
    ) == [1]
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/update_log_without_text"), "file_id"
    ) == [3]


def test_host_can_be_polled_from_raw_uploads(spark, tmp_path, out_dir):
    host_dir = tmp_path / "uploads" / "store_id=17"
    host_dir.mkdir(parents=True)
    (host_dir / "inbox.db").write_bytes(
        make_inbox_db_bytes(
            [message(1, -9), message(2, -9, handle=2)], handles=[(1, "grid")]
        )
    )
    (host_dir / "ledger.txt").write_bytes(b"0001\n\xc3")
    (host_dir / "notes.txt").write_text("2")
    data_dir = str(tmp_path / "tables")
    for _ in range(2):
        upload_counts_df = ingest.run_upload_job(
            spark, data_dir, uploads_dir=str(host_dir.parent)
        )
        assert collect_sorted_rows(upload_counts_df) == [
            (17, "ledger", 1),
            (17, "snapshot", 1),
        ]
    ledger_import(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        keyword_alerts_from_snapshots(spark, data_dir, out_dir),
        "store_id",
        "message_id",
    ) == [(17, 2)]


@pytest.mark.parametrize("scheme", ["", "viewfs://{name}/tables"])
@pytest.mark.parametrize("read", [read_table, read_arrivals])
def test_missing_column_in_any_file_raises(spark, tmp_path, read, scheme):
    table_dir = tmp_path / "odd name%20" / "messages.parquet"
    table_dir.mkdir(parents=True)
    mount_table = read.__name__.replace("_", "")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./tables", tmp_path.as_uri()
    )
    data_dir = f"{scheme.format(name=mount_table) or tmp_path}/odd name%20"
    messages = make_arrow_table("messages", [message(1, 0)])
    for file_stem in ("a", "c"):
        pq.write_table(messages, table_dir / f"{file_stem}.parquet")
    read(spark, data_dir, "messages")
    pq.write_table(messages.drop_columns("text"), table_dir / "b.parquet")
    with pytest.raises(SourceError, match="lacks the columns text: .*b.parquet"):
        read(spark, data_dir, "messages")


@pytest.fixture
def decoded_ids(monkeypatch):
    """Record the IDs of the snapshots decoded during a test."""
    ids = []
    original_decode = snapshot_source._decoded

    def decode_spy(uploads_df, *args):
        ids.extend(collect_sorted_values(uploads_df, "snapshot_id"))
        return original_decode(uploads_df, *args)

    monkeypatch.setattr(snapshot_source, "_decoded", decode_spy)
    return ids


def test_incremental_ingest_decodes_only_new_snapshots(
    spark, fleet, out_dir, decoded_ids
):
    files = [
        (i, 1, at(i), make_inbox_db_bytes([message(i, 0)]) if i else b"junk")
        for i in range(3)
    ]
    for upload_count in (2, 2, 3):
        stored_df = ingest.snapshot_ingest(
            spark, fleet(store_snapshots=files[:upload_count]), out_dir
        )
    assert decoded_ids == [0, 1, 2]
    assert collect_sorted_values(stored_df, "message_id") == [1, 2]


def test_falls_back_to_older_snapshots_only_when_latest_is_unreadable(
    spark, fleet, decoded_ids
):
    valid_db = make_inbox_db_bytes([message(1, 0)])
    files = [
        (1, 1, at(1), valid_db),
        (2, 1, at(2), valid_db),
        (3, 2, at(1), valid_db),
        (4, 2, at(2), b""),
        (5, 3, at(1), None),
    ]
    snapshots = Snapshots.newest_readable(
        read_table(spark, fleet(store_snapshots=files), "store_snapshots")
    )
    assert collect_sorted_rows(snapshots.newest(), "store_id", "snapshot_id") == [
        (1, 2),
        (2, 3),
        (3, None),
    ]
    assert decoded_ids == [2, 4, 5, 3]
