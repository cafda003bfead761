"""Tests for the digest jobs: webhook delivery and audit records for skipped runs."""

import json
from datetime import date
from functools import partialmethod

import pytest

from fleetbell.plans.digests import (
    digest_audit_log,
    fleet_daily_digest,
    run_digest_job,
    run_own_webhook_digest_job,
    upgrade_digest_from_logs,
)
from fleetbell.sinks.outbox import Outbox
from fleetbell.sinks.transports import accept_all, unreliable_stand_in
from tests.support import (
    WEBHOOK_URL,
    PostRecorder,
    at,
    collect_sorted_rows,
    step,
    store,
    make_upgrade_output,
    collect_sorted_values,
)

PHP = make_upgrade_output("php 1 -> 2")
LIB = make_upgrade_output('lib "1"\t\\ -> 2\r')


@pytest.fixture
def data_dir(fleet):
    runs = [
        step(1, f"{PHP}\n==> Upgrading php\n  1 -> 2\n"),
        step(2, LIB, exit_code=1),
        step(3, f"Warning: old index\n{PHP}"),
        step(4, "Nothing to do"),
        step(5, "\n\n"),
        step(6, PHP, name="update"),
    ]
    return fleet(command_runs=runs + runs)


def test_each_digest_is_posted_once_and_every_run_is_audited(
    spark, data_dir, out_dir, tmp_path
):
    recorder = PostRecorder(tmp_path)
    options = {
        "webhook_url": WEBHOOK_URL,
        "title": "100% new:",
        "note": "Check it.",
        "transport": recorder.transport(),
    }
    assert collect_sorted_rows(
        run_digest_job(spark, data_dir, out_dir, **options), "run_id", "watched"
    ) == [(1, True), (2, False)]
    assert run_digest_job(spark, data_dir, out_dir, **options).isEmpty()

    assert sorted(
        (post["item"], json.loads(post["payload"])) for post in recorder.posts()
    ) == [
        ("1", {"text": f"100% new:\n```\n{PHP}\n```\nCheck it."}),
        ("2", {"text": f"100% new:\n```\n{LIB}\n```"}),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/digest_audit/run_day=2024-01-31"),
        "run_id",
        "outcome",
        "reason",
    ) == [
        (1, "sent", None),
        (2, "sent", None),
        (3, "skipped", "header_not_first"),
        (4, "skipped", "no_header"),
        (5, "skipped", "no_output"),
        (6, "skipped", "no_upgrade_step"),
    ]


def test_lenient_mode_parses_package_list_after_warning(spark, data_dir, out_dir):
    digests_df = run_digest_job(
        spark, data_dir, out_dir, webhook_url=WEBHOOK_URL, strict=False, transport=None
    )
    assert collect_sorted_rows(digests_df, "run_id", "section") == [
        (1, PHP),
        (2, LIB),
        (3, PHP),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/digest_audit").filter("outcome = 'sent'"),
        "run_id",
    ) == [1, 2, 3]


def test_late_arriving_upgrade_step_appends_audit_correction(spark, fleet, out_dir):
    initial_steps = [step(1, "", name="update", started=-60)]
    assert collect_sorted_values(
        digest_audit_log(spark, fleet(command_runs=initial_steps), out_dir), "reason"
    ) == ["no_upgrade_step"]
    corrected_df = digest_audit_log(
        spark, fleet(command_runs=[*initial_steps, step(1, PHP)]), out_dir
    )
    assert collect_sorted_rows(corrected_df) == [
        (1, 1, date(2024, 1, 30), "sent", None)
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/digest_audit"), "outcome"
    ) == ["sent", "skipped"]


def test_overlapping_and_truncated_logs_yield_one_complete_digest_per_upgrade(
    spark, fleet, out_dir
):
    upgrade_output = make_upgrade_output("lib 1 -> 2", "php 1 -> 2")
    log = "\n".join(
        [
            *("2024-01-29 09:00:00 - Starting update", PHP),
            *(
                "2024-01-29 09:00:05 - Starting package upgrade",
                upgrade_output,
                "  1 -> 2",
            ),
            *("2024-01-30 09:00:05 - Starting upgrade", "Nothing to do"),
        ]
    )
    truncated = [
        log[: log.index(marker)] for marker in ("lib 1", "\n  1 -> 2", "  1 -> 2")
    ]
    store_logs = [
        (1, truncated[0]),
        (1, log),
        (1, log),
        (2, truncated[0]),
        (3, None),
        (4, truncated[1]),
        (5, truncated[2]),
    ]

    def collect_digests(logs):
        files = [
            (file_id, store_id, "update_log", at(0), text)
            for file_id, (store_id, text) in enumerate(logs)
        ]
        return collect_sorted_rows(
            upgrade_digest_from_logs(spark, fleet(host_files=files), out_dir).drop(
                "body"
            )
        )

    assert collect_digests(store_logs) == [
        (store_id, "2024-01-29 09:00:05", upgrade_output, True) for store_id in (1, 5)
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/log_digests/torn_sections"), "store_id"
    ) == [2, 4]
    assert collect_digests([*store_logs, (2, log)]) == [
        (2, "2024-01-29 09:00:05", upgrade_output, True)
    ]


def test_digests_are_routed_to_per_store_webhooks(spark, fleet, out_dir, tmp_path):
    runs = [step(n, PHP, store=n) for n in (1, 2, 3)]
    recorder = PostRecorder(tmp_path)

    def deliver(*stores):
        data_dir = fleet(command_runs=runs * 2, stores=stores)
        transport = recorder.transport(unreliable_stand_in)
        states_df = run_own_webhook_digest_job(
            spark, data_dir, out_dir, transport=transport
        )
        return collect_sorted_rows(states_df, "run_id", "tries", "state")

    valid_store = store(1, host_name="attic")
    revoked_store = store(2, webhook_url=f"{WEBHOOK_URL}/revoked/")
    assert deliver(valid_store, revoked_store) == [
        (1, 2, "delivered"),
        (2, 3, "failed"),
        (3, 0, "no_webhook"),
    ]
    assert deliver(valid_store, store(2)) == [
        (1, 2, "delivered"),
        (2, 4, "delivered"),
        (3, 0, "no_webhook"),
    ]
    (body,) = {
        json.loads(post["payload"])["text"]
        for post in recorder.posts()
        if post["item"] == "1"
    }
    assert (
        body.startswith("*Machine:* 1 attic\nThe following packages")
        and len(recorder.posts()) == 6
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/stores_without_webhook")
    ) == [(3, None)]


def test_digest_job_requires_webhook_url(spark, data_dir, out_dir):
    with pytest.raises(ValueError, match="webhook"):
        run_digest_job(spark, data_dir, out_dir, webhook_url="")


def test_fleet_digest_is_posted_once_per_day(spark, fleet, out_dir, tmp_path):
    runs = [
        step(1, make_upgrade_output("a 1 -> 2", "z 1 -> 3")),
        step(2, make_upgrade_output("z 2 -> 3"), store=2),
    ]
    data_dir = fleet(command_runs=runs)
    recorder = PostRecorder(tmp_path)
    for _ in range(2):
        fleet_daily_digest(
            spark,
            data_dir,
            out_dir,
            title="Today",
            webhook_url=WEBHOOK_URL,
            transport=recorder.transport(),
        )
    assert [
        (post["item"], json.loads(post["payload"])) for post in recorder.posts()
    ] == [("2024-01-31", {"text": "Today\n```\nz -> 3 (2)\na -> 2 (1)\n```"})]


def test_digest_job_queries_undelivered_digests_once_across_rounds(
    spark, fleet, out_dir, monkeypatch
):
    calls = []
    original_undelivered = Outbox._undelivered
    monkeypatch.setattr(
        Outbox,
        "_undelivered",
        lambda outbox: calls.append(outbox) or original_undelivered(outbox),
    )
    monkeypatch.setattr(
        Outbox, "deliver", partialmethod(Outbox.deliver, connections=2, round_items=2)
    )
    data_dir = fleet(command_runs=[step(run_id, PHP) for run_id in range(9)])
    run_digest_job(
        spark, data_dir, out_dir, webhook_url=WEBHOOK_URL, transport=accept_all
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/digests/receipts"), "run_id"
    ) == list(range(9))
    assert len(calls) == 1
