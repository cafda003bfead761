"""Test recovery of alerts and complete runs from synthetic host logs."""

from datetime import UTC, datetime

from fleetbell.plans.delivery import logged_alert_recovery
from fleetbell.plans.ingest import update_log_merge
from fleetbell.sinks.ledger import Ledger
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sources.schemas import SCHEMAS
from tests.support import (
    DAY,
    HOUR,
    at,
    message,
    poll_log,
    collect_sorted_rows,
    step,
    store,
    collect_sorted_values,
)

SENT_LOG_MESSAGE = "Sent notification to the team"


def update_log(file_id, *lines, store=1):
    return file_id, store, "update_log", at(0), "\n".join(lines)


def utc(text):
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def test_logged_alerts_are_matched_to_messages_and_restored_once(spark, fleet, out_dir):
    log_entries = {
        0: [
            "Text: cut",
            "",
            SENT_LOG_MESSAGE,
            "Text: two\nlines",
            SENT_LOG_MESSAGE,
            "Text: cut",
            "Already notified",
        ],
        HOUR: ["Text: cut", SENT_LOG_MESSAGE],
        HOUR + 1: ["Text: cut", SENT_LOG_MESSAGE, "Text: Cut", SENT_LOG_MESSAGE],
    }
    messages = [
        *(
            message(message_id, sent_offset, "cut")
            for message_id, sent_offset in enumerate([-HOUR - 1, -HOUR, 0.9])
        ),
        message(3, 0, "cut", is_from_me=1),
        message(4, DAY, "two\nlines", received=0),
    ]
    data_dir = fleet(
        host_files=[poll_log(1, log_entries), poll_log(2, log_entries)],
        messages=messages * 2,
        ledger=[(1, 4)],
    )
    assert collect_sorted_rows(logged_alert_recovery(spark, data_dir, out_dir)) == [
        (1, at(0), "cut", 2, 2, "restored"),
        (1, at(0), "two\nlines", 1, 4, "known"),
        (1, at(HOUR), "cut", 1, 2, "restored"),
        (1, at(HOUR + 1), "Cut", 0, None, "untraced"),
        (1, at(HOUR + 1), "cut", 0, None, "untraced"),
    ]
    assert "restored" not in collect_sorted_values(
        logged_alert_recovery(spark, data_dir, out_dir), "action"
    )
    assert collect_sorted_rows(Ledger(spark, out_dir).read()) == [(1, 2), (1, 4)]


def test_logged_steps_are_grouped_into_runs_and_merged(spark, fleet, out_dir):
    lines = [
        *(
            "2024-01-30 09:00:00 - Starting update",
            "fetched",
            "2024-01-30 09:00:10 - update successful",
        ),
        *(
            "2024-01-30 09:01:10 - Starting upgrade",
            "2024-01-30 09:02:00 - Error: upgrade failed with exit code 1",
        ),
        *(
            "2024-01-30 09:03:01 - Starting cleanup",
            "2024-02-30 09:00:00 - Starting update",
        ),
        # The first timestamp falls in a DST gap; the second is ambiguous because of a DST overlap.
        *(
            "2024-03-31 02:30:00 - Starting update",
            "2024-10-27 02:30:00 - Starting upgrade",
        ),
    ]
    files = [
        update_log(1, lines[0], "a torn copy"),
        update_log(2, *lines),
        update_log(3, *lines, store=2),
    ]
    tables = {"host_files": files, "stores": [store(1, time_zone="Europe/Paris")]}
    data_dir = fleet(**tables, command_runs=[step(5, "", store=2)] * 2)
    recovered_steps = update_log_merge(spark, data_dir, out_dir).toArrow()
    assert collect_sorted_rows(
        recovered_steps,
        "started_at",
        "step",
        "ended_at",
        "exit_code",
        "output",
        "run_started_at",
    ) == [
        (
            utc("01-30 08:00:00"),
            "update",
            utc("01-30 08:00:10"),
            0,
            "fetched",
            utc("01-30 08:00:00"),
        ),
        (
            utc("01-30 08:01:10"),
            "upgrade",
            utc("01-30 08:02:00"),
            1,
            "",
            utc("01-30 08:00:00"),
        ),
        (utc("01-30 08:03:01"), "cleanup", None, None, "", utc("01-30 08:03:01")),
        (utc("03-31 01:30:00"), "update", None, None, "", utc("03-31 01:30:00")),
        (utc("10-27 00:30:00"), "upgrade", None, None, "", utc("10-27 00:30:00")),
    ]
    run_ids = set(collect_sorted_values(recovered_steps, "run_id"))
    assert (
        len(run_ids)
        == len(set(collect_sorted_rows(recovered_steps, "run_id", "run_started_at")))
        == 4
    )

    assert collect_sorted_rows(
        update_log_merge(spark, data_dir, out_dir)
    ) == collect_sorted_rows(recovered_steps)
    merged_df = VersionedTable(
        spark, f"{out_dir}/merged_command_runs", SCHEMAS["command_runs"]
    ).read()
    assert collect_sorted_values(merged_df, "run_id") == sorted(
        [5, *collect_sorted_values(recovered_steps, "run_id")]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/steps_with_impossible_start"),
        "file_id",
        "line_no",
    ) == [(2, 7)]

    collision_data_dir = fleet(**tables, command_runs=[step(min(run_ids), "", store=2)])
    resolved_run_ids = set(
        collect_sorted_values(update_log_merge(spark, collision_data_dir), "run_id")
    )
    assert len(resolved_run_ids) == 4 and run_ids - resolved_run_ids == {min(run_ids)}
