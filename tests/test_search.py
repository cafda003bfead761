"""Tests for message searches, their text reports and their persisted results."""

from pathlib import Path

import pytest

from fleetbell.plans.search import (
    message_search,
    search_request_batch,
    search_request_reports,
)
from fleetbell.sinks import reports as report_sink
from tests.support import (
    DAY,
    at,
    make_edge_case_inbox,
    message,
    collect_sorted_rows,
    settings,
    store,
)

SEPARATOR_LINE = "-" * 40


def read_report_text(out_dir, section):
    return "".join(
        path.read_text()
        for path in sorted(Path(out_dir).glob(f"search-*/{section}/part-*"))
    )


def test_search_lists_matches_newest_first_once_per_chat(spark, fleet, out_dir):
    data_dir = fleet(**make_edge_case_inbox())
    results_df = message_search(
        spark, data_dir, out_dir, keywords="interrupted, SUPPLY ", interval="1 hour"
    )
    assert collect_sorted_rows(results_df, "result_no", "message_id") == list(
        enumerate([13, 5, 5, 4, 4, 2, 11, 12, 1, 6], start=1)
    )
    assert read_report_text(out_dir, "heading") == (
        f"Found 10 message(s) matching the criteria:\nKeywords: interrupted, SUPPLY\nTime Interval: 1 hour\n{SEPARATOR_LINE}\n"
    )
    assert read_report_text(out_dir, "results").startswith(
        f'Date: 2024-01-31 05:32:00\nFrom: \nMessage: interrupted "x"\ny\n{SEPARATOR_LINE}\n'
        f"Date: 2024-01-31 05:23:20\nFrom: chat-a\nMessage: uninterrupted power\n{SEPARATOR_LINE}\n"
        f"Date: 2024-01-31 05:23:20\nFrom: chat-b\nMessage: uninterrupted power\n{SEPARATOR_LINE}\n"
    )


def test_report_preserves_order_across_part_files(spark, fleet, out_dir):
    data_dir = fleet(
        messages=[
            message(n, -n, f"interrupted {n}", store=n // 100) for n in range(300)
        ]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        message_search(spark, data_dir, out_dir)
    assert len(list(Path(out_dir).glob("search-*/results/part-*"))) > 1
    assert read_report_text(out_dir, "results").splitlines()[2::4] == [
        f"Message: interrupted {n}" for n in range(300)
    ]


def test_search_without_results_still_writes_report(spark, fleet, out_dir):
    assert message_search(
        spark, fleet(**make_edge_case_inbox()), out_dir, keywords="zeppelin"
    ).isEmpty()
    assert read_report_text(out_dir, "heading").startswith(
        "Found 0 message(s) matching the criteria:\nKeywords: zeppelin\n"
    )


def test_search_rejects_interval_in_weeks(spark, fleet):
    with pytest.raises(ValueError, match="1 week"):
        message_search(spark, fleet(), interval="1 week")


def test_requests_search_only_their_store_as_of_request_time(spark, fleet, out_dir):
    data_dir = fleet(
        messages=[
            message(1, -DAY, "gas and water"),
            message(2, -DAY - 1, "water"),
            message(3, -60, "water", received=1),
            message(4, -60, "water", store=2),
        ],
        chat_message_join=[(1, 1, 1), (1, 2, 1)],
        handles=[(1, 1, "utility")],
        search_requests=[
            (1, 1, at(0.9), "GAS, water", "1 day"),
            (2, 1, at(1), "w_ter", "1 hour"),
            (3, 9, at(0), "water", "1 day"),
            (4, 1, at(0), "water", "1 week"),
            (5, 1, at(0), None, "1 day"),
        ],
    )
    search_request_batch(spark, data_dir, out_dir)
    assert collect_sorted_rows(search_request_batch(spark, data_dir, out_dir)) == [
        (1, "ok", 1, 2, 1),
        (2, "ok", 1, 1, 3),
        (3, "ok", 0, 0, None),
        (4, "rejected", None, None, None),
        (5, "rejected", None, None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/search_results"),
        "request_id",
        "sender",
        "message_date",
        "text",
    ) == [
        *[(1, "utility", "2024-01-30 05:30:00", "gas and water")] * 2,
        (2, "utility", "2024-01-31 05:29:00", "water"),
    ]
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_requests")
    assert collect_sorted_rows(rejected_df, "request_id", "reason") == [
        (4, "bad_interval"),
        (5, "no_keywords"),
    ]


def test_each_valid_request_gets_one_text_report(spark, fleet, out_dir):
    data_dir = fleet(
        messages=[message(1, -9, "gas\nleak"), message(2, -5, "no water")],
        stores=[store(1, time_zone="UTC")],
        search_requests=[
            (1, 1, at(0), " gas,water", "1 Day "),
            (2, 7, at(0), "gas", "1 day"),
            (3, 1, at(0), "a", "?"),
        ],
    )
    for _ in range(2):
        search_request_reports(spark, data_dir, out_dir)
    index = collect_sorted_rows(spark.read.parquet(f"{out_dir}/search_reports/index"))
    reports = [
        (
            request_id,
            "".join(map(Path.read_text, sorted(Path(report_dir).glob("part-*")))),
        )
        for request_id, report_dir in index
    ]
    assert reports == [
        (
            1,
            f"Found 2 message(s) matching the criteria:\nKeywords: gas, water\nTime Interval: 1 Day\n{SEPARATOR_LINE}\n"
            f"Date: 2024-01-30 23:59:55\nFrom: \nMessage: no water\n{SEPARATOR_LINE}\n"
            f"Date: 2024-01-30 23:59:51\nFrom: \nMessage: gas\nleak\n{SEPARATOR_LINE}\n",
        ),
        (
            2,
            f"Found 0 message(s) matching the criteria:\nKeywords: gas\nTime Interval: 1 day\n{SEPARATOR_LINE}\n",
        ),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/rejected_requests"), "request_id", "reason"
    ) == [(3, "bad_interval")]


def write_and_verify_reports(spark, out_dir):
    """Write five synthetic blocks for each of three requests, verify the contents, and return each report's files."""
    blocks_df = spark.range(15).selectExpr(
        "id % 3 - 1 AS request_id", "id div 3 AS block_no", "concat('é ', id) AS block"
    )
    report_sink.write_request_reports(blocks_df, out_dir)
    index = collect_sorted_rows(spark.read.parquet(f"{out_dir}/index"))
    files = {
        request_id: sorted(Path(report_dir).glob("part-*"))
        for request_id, report_dir in index
    }
    texts = {
        request_id: b"".join(map(Path.read_bytes, paths)).decode()
        for request_id, paths in files.items()
    }
    assert texts == {
        request_id: "".join(f"é {number}\n" for number in range(request_id + 1, 15, 3))
        for request_id in (-1, 0, 1)
    }
    return list(files.values())


def test_reports_are_written_directly_by_tasks_to_sharded_directories(spark, tmp_path):
    files = write_and_verify_reports(spark, f"{tmp_path}/a b%20c")
    assert len({paths[0].parent.parent for paths in files}) > 1
    assert [path.parent.name for path in tmp_path.rglob("_SUCCESS")] == ["index"]


def test_long_report_is_split_into_ordered_part_files(spark, out_dir, monkeypatch):
    monkeypatch.setattr(report_sink, "BLOCKS_PER_FILE", 2)
    assert list(map(len, write_and_verify_reports(spark, out_dir))) == [3, 3, 3]


def test_reports_are_identical_on_filesystems_unsupported_by_arrow(
    spark, out_dir, monkeypatch
):
    assert not report_sink._arrow_reaches(spark, "viewfs://made-up/reports")
    monkeypatch.setattr(report_sink, "_arrow_reaches", lambda *_: False)
    write_and_verify_reports(spark, out_dir)
