"""Tests for redelivery, the HTTP transport and ledger maintenance."""

import io
import json
import os
import time
import urllib.error
import urllib.request
import urllib.response
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from fleetbell import storage
from fleetbell.plans.alerts import run_alert_job
from fleetbell.plans.delivery import (
    ledger_compaction,
    ledger_import,
    run_redelivery_job,
)
from fleetbell.sinks.ledger import Ledger
from fleetbell.sinks.outbox import AlertOutbox
from fleetbell.sinks.transports import (
    HttpTransport,
    DeliveryAttempt,
    accept_all,
    unreliable_stand_in,
)
from tests.support import (
    DAY,
    WEBHOOK_URL,
    PostRecorder,
    Stopped,
    at,
    message,
    collect_sorted_rows,
    stopping_at,
    store,
    collect_sorted_values,
)


def test_redelivery_posts_only_alerts_without_success_receipt(
    spark, fleet, out_dir, tmp_path
):
    data_dir = fleet(
        messages=[
            message(1, 0, None),
            message(2, 0),
            message(1, 0, store=2),
            message(1, 0, store=3),
        ],
        stores=[store(1), store(2, webhook_url="https://hooks.example/revoked/2")],
        ledger=[(1, 1), (1, 1), (1, 2), (1, 77), (2, 1), (3, 1)],
        delivery_attempts=[
            (1, 1, 1, at(0), None),
            (1, 1, 1, at(0), None),
            (2, 1, 2, at(0), 204),
        ],
    )
    recorder = PostRecorder(tmp_path)

    def redeliver():
        states_df = run_redelivery_job(
            spark, data_dir, out_dir, transport=recorder.transport(unreliable_stand_in)
        )
        return collect_sorted_rows(
            states_df, "store_id", "earlier_attempts", "tries", "state"
        )

    assert redeliver() == [
        (1, 1, 2, "delivered"),
        (2, 0, 3, "failed"),
        (3, 0, 0, "no_webhook"),
    ]
    assert redeliver() == [
        (1, 1, 2, "delivered"),
        (2, 0, 6, "failed"),
        (3, 0, 0, "no_webhook"),
    ]
    receipts = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/redelivery/receipts"),
        "store_id",
        "try_no",
        "http_status",
    )
    assert receipts == [
        (1, 1, 503),
        (1, 2, 200),
        *((2, try_no, 404) for try_no in range(1, 7)),
    ]
    assert len(recorder.posts()) == len(receipts)
    assert [
        json.loads(post["payload"])
        for post in recorder.posts()
        if post["item"] == "1/1"
    ] == [{"text": ""}] * 2


def test_task_retry_reposts_with_same_idempotency_key(spark, fleet, out_dir, tmp_path):
    data_dir = fleet(messages=[message(1, 0)], stores=[store(1)], ledger=[(1, 1)])
    recorder = PostRecorder(tmp_path)
    crash_marker = tmp_path / "lost"

    def crash_on_first_attempt(post):
        if crash_marker.exists():
            return 200
        crash_marker.touch()
        os._exit(1)

    states_df = run_redelivery_job(
        spark, data_dir, out_dir, transport=recorder.transport(crash_on_first_attempt)
    )
    assert collect_sorted_values(states_df, "state") == ["delivered"]
    assert [post["item"] for post in recorder.posts()] == ["1/1", "1/1"]


def make_outbox(spark, out_dir, *keys):
    """Create an outbox with per-store webhooks and enqueue an alert for each ``(store_id, message_id)`` key."""
    webhooks_df = spark.range(9).selectExpr(
        "id AS store_id", f"concat('{WEBHOOK_URL}/', id) AS webhook_url"
    )
    alerts_df = spark.createDataFrame(list(keys), "store_id bigint, message_id bigint")
    outbox = AlertOutbox(spark, out_dir, webhooks_df)
    outbox.store(
        alerts_df.selectExpr("*", "-message_id AS date_ns", "'outage' AS body")
    )
    return outbox


def test_crash_preserves_receipts_from_earlier_rounds(spark, out_dir, tmp_path):
    outbox = make_outbox(spark, out_dir, *((1, message_id) for message_id in range(12)))
    recorder = PostRecorder(tmp_path)
    with pytest.raises(Py4JJavaError):
        outbox.deliver(
            lambda post: os._exit(1) if post.item == "1/9" else 200,
            connections=1,
            round_items=4,
        )
    assert collect_sorted_values(outbox.receipts(), "message_id") == list(range(8))
    outbox.deliver(recorder.transport())
    assert [post["item"] for post in recorder.posts()] == ["1/8", "1/9", "1/10", "1/11"]


def test_transport_exception_counts_as_failed_attempt(spark, out_dir):
    outbox = make_outbox(spark, out_dir, (1, 0), (1, 1))
    outbox.deliver(lambda post: 200 // int(post.item[-1]))
    assert collect_sorted_rows(outbox.states(), "message_id", "tries", "state") == [
        (0, 3, "failed"),
        (1, 1, "delivered"),
    ]


def test_unresponsive_webhook_does_not_block_other_stores_and_is_only_probed_on_rerun(
    spark, out_dir, tmp_path
):
    outbox = make_outbox(spark, out_dir, *((s, n) for s in (1, 2) for n in range(4)))
    recorder = PostRecorder(tmp_path)
    transport = recorder.transport(
        lambda post: time.sleep(0.1) if post.url.endswith("/1") else 200
    )
    outbox.deliver(transport, connections=1)
    assert Counter(post["item"][0] for post in recorder.posts()[:7])["2"] == 4
    outbox.deliver(transport, connections=1)
    assert collect_sorted_values(outbox.states().filter("store_id = 1"), "tries") == [
        3,
        3,
        3,
        6,
    ]
    outbox.deliver(accept_all)
    assert collect_sorted_values(outbox.states(), "state") == ["delivered"] * 8


def test_later_run_does_not_reread_delivered_items(spark, out_dir, tmp_path):
    make_outbox(spark, out_dir, (1, 1), (2, 1)).deliver(
        lambda post: 200 if post.item == "1/1" else 503
    )
    for path in Path(out_dir).glob("*/*/epoch=0/*.parquet"):
        path.write_text("deliberately corrupted, so that reading it would fail")
    recorder = PostRecorder(tmp_path)
    make_outbox(spark, out_dir, (1, 2)).deliver(recorder.transport())
    assert sorted((post["item"], post["try_no"]) for post in recorder.posts()) == [
        ("1/2", 1),
        ("2/1", 4),
    ]


@pytest.mark.parametrize("status", [204, 302, 429])
def test_http_transport_posts_json_once_and_returns_status(monkeypatch, status):
    requests = []

    def fake_https_open(handler, request):
        requests.append(request)
        response = urllib.response.addinfourl(
            io.BytesIO(), {"location": f"{WEBHOOK_URL}/moved"}, WEBHOOK_URL, status
        )
        response.msg = "made up"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    assert (
        HttpTransport()(DeliveryAttempt("1/2", WEBHOOK_URL, '{"text":"é"}', 1))
        == status
    )
    (request,) = requests
    assert (request.method, request.full_url, request.data) == (
        "POST",
        WEBHOOK_URL,
        '{"text":"é"}'.encode(),
    )
    assert request.headers == {
        "Content-type": "application/json",
        "Idempotency-key": "1/2",
    }


@pytest.mark.parametrize("failure", [urllib.error.URLError("no route"), TimeoutError()])
def test_http_transport_returns_none_on_network_error(monkeypatch, failure):
    def fail(handler, request):
        raise failure

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fail)
    assert (
        HttpTransport(retry_pause_seconds=0)(
            DeliveryAttempt("1/2", WEBHOOK_URL, "{}", 2)
        )
        is None
    )


def test_http_transport_rejects_non_http_url_schemes(spark, fleet, out_dir):
    data_dir = fleet(
        messages=[message(1, 0)],
        stores=[store(1, webhook_url=f"file://{__file__}")],
        ledger=[(1, 1)],
    )
    run_redelivery_job(spark, data_dir, out_dir, max_tries=1)
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/redelivery/receipts"), "http_status"
    ) == [None]


def test_ledger_import_is_idempotent(spark, fleet, out_dir):
    file_text = f"007\r\n\n 8\t\n7\n+9\n{2**63}\n"
    files = [(5, 1, "ledger", at(0), file_text), (6, 1, "poll_log", at(0), "3")]
    data_dir = fleet(ledger=[(1, 8), (2, 7)], host_files=files)
    assert collect_sorted_rows(ledger_import(spark, data_dir, out_dir)) == [
        (1, 7, False, 2),
        (1, 8, True, 1),
        (2, 7, True, 0),
    ]
    ledger_import(spark, data_dir, out_dir)
    assert collect_sorted_rows(Ledger(spark, out_dir).read()) == [
        (1, 7),
        (1, 8),
        (2, 7),
    ]
    malformed_df = spark.read.parquet(f"{out_dir}/malformed_ledger_lines")
    assert collect_sorted_rows(malformed_df, "file_id", "line_no", "line") == [
        (5, 5, "+9"),
        (5, 6, str(2**63)),
    ]


def test_compaction_is_lossless_and_not_reverted_by_later_polls(
    spark, fleet, out_dir, monkeypatch
):
    messages = [
        message(1, -9 * DAY),
        message(2, -7 * DAY),
        message(3, None, received=0),
        message(4, -60),
    ]
    data_dir = fleet(messages=messages, ledger=[(1, 2), (1, 3), (1, 4), (1, 5)])
    ledger = Ledger(spark, out_dir)
    options = {"webhook_url": WEBHOOK_URL, "transport": None}
    run_alert_job(
        spark, fleet(messages=messages[:1]), out_dir, poll_at=at(-9 * DAY), **options
    )
    ledger.append(spark.read.parquet(f"{data_dir}/ledger.parquet"))

    with stopping_at(monkeypatch, storage, "write_note"), pytest.raises(Stopped):
        ledger_compaction(spark, data_dir, out_dir)
    assert collect_sorted_values(ledger.read(), "message_id") == [1, 2, 3, 4, 5]

    ledger_compaction(spark, data_dir, out_dir)
    assert run_alert_job(spark, data_dir, out_dir, poll_at=at(0), **options).isEmpty()
    assert collect_sorted_values(ledger.read(), "message_id") == [2, 4, 5]
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/ledger_archive"), "message_id"
    ) == [1, 3]


def test_later_rounds_do_not_reread_outbox_or_receipts(spark, out_dir, tmp_path):
    outbox = make_outbox(spark, out_dir, *((s, n) for s in (1, 2) for n in range(3)))
    recorder = PostRecorder(tmp_path)

    def corrupt_tables(post):
        for path in Path(out_dir).glob("*/*/epoch=0/*.parquet"):
            path.write_text(
                "deliberately corrupted for the test, so that reading it would fail"
            )
        return 200

    outbox.deliver(recorder.transport(corrupt_tables), connections=1, round_items=2)
    posted_keys = sorted(
        (post["item"] for post in recorder.posts()), key=lambda item: item[0]
    )
    assert posted_keys == ["1/0", "1/1", "1/2", "2/0", "2/1", "2/2"]


def test_round_timeout_preserves_order_and_drops_no_items(spark, out_dir, tmp_path):
    outbox = make_outbox(spark, out_dir, (99, 0), *((1, n) for n in range(5)))
    recorder = PostRecorder(tmp_path)
    outbox.deliver(recorder.transport(), connections=1, round_items=3, round_seconds=0)
    assert [post["item"] for post in recorder.posts()] == [
        f"1/{message_id}" for message_id in range(5)
    ]
    assert collect_sorted_values(outbox.states(), "state") == ["delivered"] * 5 + [
        "no_webhook"
    ]


def test_failing_webhook_is_probed_once_when_backlog_spans_multiple_rounds(
    spark, out_dir, tmp_path
):
    outbox = make_outbox(spark, out_dir, *((s, n) for s in (1, 2, 3) for n in range(2)))
    outbox.deliver(lambda post: 503, max_tries=1)
    recorder = PostRecorder(tmp_path)
    transport = recorder.transport(lambda post: 200 if post.url.endswith("/3") else 503)
    make_outbox(spark, out_dir, (1, 2)).deliver(
        transport, max_tries=1, connections=1, round_items=1
    )
    assert sorted(post["item"] for post in recorder.posts()) == [
        "1/0",
        "1/2",
        "2/0",
        "3/0",
        "3/1",
    ]
