"""Tests for the batch alert jobs: message selection, delivery, idempotency and crash recovery."""

import json

import pytest

from fleetbell import defaults
from fleetbell.operators import alerts
from fleetbell.plans.alerts import (
    alert_audit_log,
    alert_catch_up,
    keyword_alerts_from_snapshots,
    keyword_alerts_own_rules,
    run_alert_job,
)
from fleetbell.sinks.ledger import Ledger
from fleetbell.sinks.outbox import AlertOutbox
from fleetbell.sources.tables import read_inbox
from tests.support import (
    DAY,
    HOUR,
    WEBHOOK_URL,
    PostRecorder,
    Stopped,
    at,
    make_edge_case_inbox,
    make_inbox_db_bytes,
    message,
    collect_sorted_rows,
    stopping_at,
    store,
    collect_sorted_values,
)


@pytest.fixture
def data_dir(fleet):
    return fleet(**make_edge_case_inbox())


@pytest.fixture
def poll(spark, data_dir, out_dir):
    def run(transport, webhook_url=WEBHOOK_URL):
        return run_alert_job(
            spark,
            data_dir,
            out_dir,
            webhook_url=webhook_url,
            poll_at=at(0),
            transport=transport,
        )

    return run


def test_selects_and_counts_latest_match_per_sender(spark, data_dir):
    candidates_df = alerts.get_poll_candidates(
        read_inbox(spark, data_dir), defaults.OUTAGE_KEYWORDS, defaults.LOOKBACK, at(0)
    )
    latest_df = alerts.latest_per_sender(candidates_df)
    assert collect_sorted_values(latest_df, "message_id") == [2, 4, 5, 5, 6, 11, 13]
    assert collect_sorted_rows(
        alerts.summarize_poll_matches(latest_df, defaults.LOOKBACK)
    ) == [(7, True, "Found 7 message(s) matching keywords in the last 1 hour")]


def test_alerts_are_posted_once_newest_first_and_recorded_in_ledger(
    spark, poll, out_dir, tmp_path
):
    recorder = PostRecorder(tmp_path)
    assert collect_sorted_values(poll(recorder.transport()), "message_id") == [
        4,
        5,
        6,
        11,
        13,
    ]
    assert poll(recorder.transport()).isEmpty()

    posts = recorder.posts()
    assert [(post["item"], post["url"]) for post in posts] == [
        (f"1/{n}", WEBHOOK_URL) for n in (13, 5, 4, 11, 6)
    ]
    assert json.loads(posts[0]["payload"]) == {
        "text": '*Date:* `2024-01-31 05:32:00`\n\n*From:* ``\n\n```interrupted "x"\ny```'
    }
    assert collect_sorted_values(Ledger(spark, out_dir).read(), "message_id") == [
        2,
        4,
        5,
        6,
        11,
        13,
    ]


def test_failed_alerts_are_delivered_after_webhook_url_is_fixed(
    spark, poll, out_dir, tmp_path
):
    transport = PostRecorder(tmp_path).transport(
        lambda post: 204 if post.url == WEBHOOK_URL else None
    )
    poll(transport, webhook_url="https://hooks.example/mistyped")
    outbox = AlertOutbox(spark, out_dir, WEBHOOK_URL)
    assert collect_sorted_rows(outbox.states(), "state", "tries") == [("failed", 3)] * 5
    poll(transport)
    assert (
        collect_sorted_rows(outbox.states(), "state", "tries") == [("delivered", 4)] * 5
    )


def test_missing_webhook_raises_before_writing_ledger(spark, poll, out_dir):
    with pytest.raises(ValueError, match="webhook"):
        poll(None, webhook_url="")
    assert not Ledger(spark, out_dir).exists()


def test_source_ledger_entries_added_between_runs_suppress_alerts(
    spark, fleet, out_dir
):
    options = {"webhook_url": WEBHOOK_URL, "transport": None}
    run_alert_job(spark, fleet(), out_dir, poll_at=at(-HOUR), **options)
    updated_dir = fleet(
        messages=[message(1, -60), message(1, -60, store=2)], ledger=[(1, 1)]
    )
    assert collect_sorted_values(
        run_alert_job(spark, updated_dir, out_dir, poll_at=at(0), **options), "store_id"
    ) == [2]


def test_ids_do_not_collide_across_stores(spark, fleet, out_dir):
    data_dir = fleet(
        messages=[message(1, -60, store=1), message(1, -60, store=2)],
        handles=[(1, 1, "first"), (2, 1, "second")],
        ledger=[(1, 1)],
    )
    alerts_df = run_alert_job(
        spark, data_dir, out_dir, webhook_url=WEBHOOK_URL, poll_at=at(0), transport=None
    )
    assert collect_sorted_rows(alerts_df, "store_id", "sender") == [(2, "second")]


def test_per_store_rules_route_to_store_webhooks_and_invalid_rules_are_quarantined(
    spark, fleet, out_dir, tmp_path
):
    stores = [
        store(
            1,
            keywords=["power%cut"],
            lookback_value=2,
            lookback_unit="Days",
            time_zone="America/Denver",
        ),
        store(
            2,
            keywords=[""],
            lookback_value=2**31 - 1,
            lookback_unit="years",
            webhook_url=f"{WEBHOOK_URL}/2",
        ),
        store(3, lookback_unit="weeks"),
        store(4, keywords=[None]),
        store(5, keywords=["power"]),
    ]
    data_dir = fleet(
        stores=stores,
        messages=[message(1, -DAY, "POWER was cut", store=n) for n in range(1, 7)],
    )
    recorder = PostRecorder(tmp_path)
    alerts_df = keyword_alerts_own_rules(
        spark, data_dir, out_dir, transport=recorder.transport()
    )

    assert collect_sorted_rows(alerts_df, "store_id", "message_date") == [
        (1, "2024-01-29 17:00:00"),
        (2, "2024-01-30 05:30:00"),
    ]
    destinations = sorted((post["item"], post["url"]) for post in recorder.posts())
    assert destinations == [("1/1", WEBHOOK_URL), ("2/1", f"{WEBHOOK_URL}/2")]
    skipped_df = spark.read.parquet(f"{out_dir}/skipped_stores")
    assert collect_sorted_rows(skipped_df, "store_id", "problem") == [
        (3, "bad_unit"),
        (4, "no_keywords"),
    ]
    assert keyword_alerts_own_rules(spark, data_dir, out_dir).isEmpty()


def test_pending_per_store_alerts_are_not_sent_to_shared_webhook(
    spark, fleet, out_dir, tmp_path
):
    data_dir = fleet(stores=[store(1)], messages=[message(1, -60)])
    recorder = PostRecorder(tmp_path)
    keyword_alerts_own_rules(spark, data_dir, out_dir)
    run_alert_job(
        spark,
        data_dir,
        out_dir,
        webhook_url=f"{WEBHOOK_URL}/all",
        poll_at=at(0),
        transport=recorder.transport(),
    )
    keyword_alerts_own_rules(spark, data_dir, out_dir, transport=recorder.transport())
    assert [post["url"] for post in recorder.posts()] == [WEBHOOK_URL]


def test_polls_only_latest_readable_snapshot(spark, fleet, out_dir):
    tables = make_edge_case_inbox()
    latest_db = make_inbox_db_bytes(
        tables["messages"],
        *(
            [row[1:] for row in tables[name]]
            for name in ("chat_message_join", "chats", "handles")
        ),
    )
    older_db = make_inbox_db_bytes(
        [message(99, -1)], handles=[(1, "old spelling"), (3, "old handle")]
    )
    snapshots = [
        (9, 1, at(-DAY), older_db),
        (1, 1, at(-9), older_db),
        (2, 1, at(-9), latest_db),
        (3, 1, at(0), latest_db[:-9]),
    ]
    data_dir = fleet(
        store_snapshots=[*snapshots, (4, 2, at(0), None)], ledger=tables["ledger"]
    )

    alerts_df = keyword_alerts_from_snapshots(spark, data_dir, out_dir)
    assert collect_sorted_rows(alerts_df, "message_id", "snapshot_id", "sender") == [
        (4, 2, "5551230001"),
        (5, 2, "chat-a"),
        (6, 2, "POWERBOARD"),
        (11, 2, None),
        (13, 2, ""),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/unreadable_stores"), "store_id"
    ) == [2]
    assert collect_sorted_values(Ledger(spark, out_dir).read(), "message_id") == [
        2,
        4,
        5,
        6,
        11,
        13,
    ]


def test_catch_up_recovers_from_crash_between_outbox_and_ledger_writes(
    spark, fleet, out_dir, monkeypatch
):
    messages = [
        message(1, -DAY - HOUR),
        message(2, -5 * HOUR),
        message(3, -2 * HOUR),
        message(4, -2 * HOUR + 1),
    ]
    data_dir = fleet(
        messages=[*messages, message(5, -1), message(6, 60)], ledger=[(1, 4)]
    )
    with stopping_at(monkeypatch, Ledger, "append"), pytest.raises(Stopped):
        alert_catch_up(spark, data_dir, out_dir)
    alert_catch_up(spark, data_dir, out_dir)

    ledger = Ledger(spark, out_dir)
    outbox = AlertOutbox(spark, out_dir, None)
    assert collect_sorted_rows(outbox.items("poll_at timestamp")) == [
        (1, 2, at(-4.5 * HOUR)),
        (1, 5, at(0)),
    ]
    assert collect_sorted_values(ledger.read(), "message_id") == [2, 4, 5]
    assert ledger.progress()["last_poll"] == at(0).timestamp()
    assert alert_catch_up(spark, data_dir, out_dir).isEmpty()
    resumed_df = alert_catch_up(spark, data_dir, out_dir, until=at(3 * DAY))
    assert collect_sorted_rows(resumed_df, "message_id", "poll_at") == [(6, at(1_800))]


def test_catch_up_starts_after_last_scheduled_poll(spark, fleet, out_dir):
    run_alert_job(
        spark,
        fleet(),
        out_dir,
        webhook_url=WEBHOOK_URL,
        poll_at=at(-3 * DAY + 7),
        transport=None,
    )
    backfilled_df = alert_catch_up(
        spark,
        fleet(messages=[message(1, -4 * DAY), message(2, -3 * DAY + 60)]),
        out_dir,
    )
    assert collect_sorted_rows(backfilled_df, "message_id", "poll_at") == [
        (2, at(-3 * DAY + 1_800))
    ]


def test_audit_log_is_idempotent_and_partitioned_by_poll_day(spark, data_dir, out_dir):
    run_alert_job(
        spark,
        data_dir,
        out_dir,
        webhook_url=WEBHOOK_URL,
        poll_at=at(0),
        audit=True,
        transport=None,
    )
    alert_audit_log(spark, data_dir, out_dir)
    audit_df = spark.read.parquet(f"{out_dir}/alert_audit/poll_day=2024-01-31")
    assert collect_sorted_rows(audit_df, "message_id", "senders_won", "outcome") == [
        (1, 0, "skipped"),
        (2, 1, "already_notified"),
        (4, 1, "sent"),
        (5, 2, "sent"),
        (6, 1, "sent"),
        (11, 1, "sent"),
        (12, 0, "skipped"),
        (13, 1, "sent"),
    ]
