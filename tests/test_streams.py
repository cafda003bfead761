"""Tests for streaming jobs under restarts, replayed batches, late data and different batch sizes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetbell.interval import Interval
from fleetbell.plans.sql import build_sql_query
from fleetbell.plans.streams import alert_stream, alert_stream_own_rules, digest_stream
from fleetbell.sinks.ledger import Ledger
from fleetbell.sinks.tables import CommitLog, VersionedTable
from fleetbell.storage import run_concurrently
from fleetbell.streaming.alerts import AlertStream
from fleetbell.streaming.base import ARRIVAL_TIME_COLUMNS
from fleetbell.streaming.matches import (
    DeliveryStream,
    EpisodeStream,
    LatestMatchStream,
    MatchStream,
    WindowCountStream,
)
from fleetbell.streaming.runs import DigestStream, RunStatusStream
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import (
    DAY,
    HOUR,
    WEBHOOK_URL,
    PostRecorder,
    Stopped,
    write_stream_input,
    make_arrow_table,
    assert_same_rows,
    at,
    message,
    query_duckdb,
    collect_sorted_rows,
    step,
    stopping_at,
    store,
    make_upgrade_output,
    collect_sorted_values,
)


@pytest.fixture
def feed(tmp_path):
    """Return a function that writes input rows and runs a job on them, resuming from its checkpoint."""
    return lambda job, **tables: job.drain(
        write_stream_input(tmp_path / "arrivals", **tables)
    )


@pytest.fixture
def remembered(spark, out_dir):
    """Return a function that counts the checkpointed state rows of a query's last stateful operator."""

    def count_state_rows(query_name, **options):
        return (
            spark.read.format("statestore")
            .options(**options)
            .load(str(Path(out_dir, "checkpoints", query_name)))
            .count()
        )

    return count_state_rows


def test_results_are_independent_of_batch_boundaries(spark, fleet, tmp_path):
    """Batch by row count, so boundaries split polls, ties and duplicates, and the input streams fall out of sync."""
    tables = generate_edge_case_tables(seed=2)
    num_batches = 4
    data_dir = fleet(**tables)
    job_factories = {
        "alert_stream": partial(AlertStream, spark, data_dir),
        "latest_match_stream": partial(LatestMatchStream, spark, data_dir),
        "digest_stream": partial(DigestStream, spark),
        "run_status_stream": partial(RunStatusStream, spark),
        "notify_once_stream": partial(MatchStream, spark),
        "match_window_counts_stream": partial(WindowCountStream, spark),
        "outage_episodes_stream": partial(EpisodeStream, spark),
        "match_delivery_stream": partial(DeliveryStream, spark),
    }

    def get_batch(table, batch_index):
        rows = (
            make_arrow_table(table, tables[table])
            .sort_by(ARRIVAL_TIME_COLUMNS[table])
            .to_pylist()
        )
        return rows[
            len(rows)
            * batch_index
            // num_batches : len(rows)
            * (batch_index + 1)
            // num_batches
        ]

    def run_and_verify_job(name):
        job = job_factories[name](str(tmp_path / name))
        for batch_index in range(num_batches):
            job.drain(
                write_stream_input(
                    tmp_path / name / "arrivals",
                    **{table: get_batch(table, batch_index) for table in job.tables},
                )
            )
        job.finish()
        assert_same_rows(
            job.result().toArrow(), query_duckdb(data_dir, build_sql_query(name))
        )

    run_concurrently(
        spark, *(partial(run_and_verify_job, name) for name in job_factories)
    )


def test_live_alerts_resume_after_backfill(spark, fleet, out_dir):
    data_dir = fleet(messages=[message(1, -60)])
    assert collect_sorted_values(
        alert_stream(spark, data_dir, out_dir, complete_through=at(0)), "message_id"
    ) == [1]
    live_messages = [
        message(2, -90, received=5),
        message(3, 1_800),
        message(4, HOUR, "no keyword"),
    ]
    alerts_df = alert_stream(
        spark,
        data_dir,
        out_dir,
        arrivals_dir=write_stream_input(f"{out_dir}/arrivals", messages=live_messages),
    )
    assert collect_sorted_rows(alerts_df, "message_id", "poll_at") == [
        (1, at(0)),
        (3, at(HOUR)),
    ]


def test_alerts_are_independent_of_backfill_cutover_point(spark, fleet, tmp_path):
    messages = [
        message(1, -1_000),
        message(2, -500),
        message(3, -3_000, received=-400, store=2),
    ]
    history_dirs = [fleet(messages=messages[:split]) for split in range(4)]

    def collect_alerts(split):
        out_dir = str(tmp_path / str(split))
        arrivals_dir = write_stream_input(
            tmp_path / f"live{split}", messages=messages[split:]
        )
        assert alert_stream(spark, history_dirs[split], out_dir).isEmpty()
        return collect_sorted_rows(
            alert_stream(
                spark,
                history_dirs[split],
                out_dir,
                arrivals_dir=arrivals_dir,
                complete_through=at(0),
            )
        )

    expected = [(1, 2, None, at(0)), (2, 3, None, at(0))]
    assert (
        run_concurrently(spark, *(partial(collect_alerts, split) for split in range(4)))
        == [expected] * 4
    )


def test_single_match_alerts_when_poll_time_is_reached(spark, fleet, out_dir, tmp_path):
    arrivals_dir = write_stream_input(tmp_path / "in", messages=[message(1, -9)])
    run_stream = partial(
        alert_stream, spark, fleet(), out_dir, arrivals_dir=arrivals_dir
    )
    assert run_stream(complete_through=at(-1)).isEmpty()
    assert collect_sorted_rows(
        run_stream(complete_through=at(0)), "message_id", "poll_at"
    ) == [(1, at(0))]


def test_store_rules_poll_on_schedule_and_recover_from_crash(
    spark, fleet, out_dir, tmp_path, monkeypatch
):
    custom_store = store(
        2,
        keywords=["gas"],
        lookback_value=2,
        webhook_url=f"{WEBHOOK_URL}/2",
        time_zone="UTC",
    )
    data_dir = fleet(stores=[store(1), custom_store, store(3, lookback_unit="weeks")])
    recorder = PostRecorder(tmp_path)

    def run_stream(hours, *messages):
        time_bounds = {"first_poll": at(0), "complete_through": at(hours * HOUR)}
        options = {
            "arrivals_dir": write_stream_input(tmp_path / "in", messages=messages),
            "transport": recorder.transport(),
        }
        return alert_stream_own_rules(
            spark, data_dir, out_dir, **time_bounds, **options
        )

    early_messages = [
        message(1, -20),
        message(2, -10),
        message(1, -5, store=3),
        message(7, 9, "Gas leak", store=2),
    ]
    assert run_stream(0.25, *early_messages, message(3, 9 * HOUR)).count() == 2
    with stopping_at(monkeypatch, Ledger, "append"), pytest.raises(Stopped):
        run_stream(0.5)
    polls_df = run_stream(1)

    assert collect_sorted_rows(polls_df.drop("summary")) == [
        *[(1, at(0), 1, [2], []), (1, at(1_800), 1, [], [2]), (1, at(HOUR), 0, [], [])],
        *[(2, at(0), 0, [], []), (2, at(1_800), 1, [7], []), (2, at(HOUR), 1, [], [7])],
    ]
    assert (
        "Found 1 message(s) matching keywords in the last 2 hours"
        in collect_sorted_values(polls_df, "summary")
    )
    assert [(post["item"], post["url"]) for post in recorder.posts()] == [
        ("1/2", WEBHOOK_URL),
        ("2/7", f"{WEBHOOK_URL}/2"),
    ]
    assert "2024-01-31 00:00:09" in recorder.posts()[1]["payload"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/skipped_stores"), "store_id", "problem"
    ) == [(3, "bad_unit")]


def list_output_files(out_dir):
    return {path for path in Path(out_dir).rglob("*") if path.is_file()}


def test_backfill_processes_matches_in_bounded_batches_and_resumes(
    spark, fleet, out_dir, monkeypatch, remembered
):
    matches = [message(n, n * HOUR) for n in range(12)]
    non_matches = [message(-n, n, "talk") for n in range(1, 99)]
    data_dir = fleet(messages=matches + non_matches + matches[:1] * 3)
    job = MatchStream(spark, out_dir)
    original_add = CommitLog.add

    def crash_after_first_batch(commit_log, entry):
        if commit_log.latest()["number"] == 2:
            raise Stopped
        original_add(commit_log, entry)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CommitLog, "add", crash_after_first_batch)
        job.backfill(data_dir, batch_bytes=450)
    assert 0 < job.result().count() <= 5
    job.backfill(data_dir, batch_bytes=450)
    assert collect_sorted_values(job.result(), "message_id") == list(range(12))
    assert remembered("matches") <= 2

    files_before = list_output_files(out_dir)
    job.backfill(data_dir)
    assert list_output_files(out_dir) == files_before
    ingested_ids = collect_sorted_values(
        spark.read.parquet(f"{out_dir}/intake/messages", recursiveFileLookup=True),
        "message_id",
    )
    assert min(ingested_ids) == 0 and ingested_ids.count(0) == 1


def test_order_independent_job_reads_history_once_without_staging(
    spark, fleet, out_dir
):
    data_dir = fleet(command_runs=[step(1, make_upgrade_output("php 1 -> 2"))])
    assert digest_stream(spark, data_dir, out_dir).count() == 1
    files_before = list_output_files(out_dir)
    assert digest_stream(spark, data_dir, out_dir).count() == 1
    assert list_output_files(out_dir) == files_before
    assert {path.name for path in Path(out_dir).iterdir()} == {"checkpoints", "digests"}


def test_poll_waits_for_complete_input_and_tracks_latest_match_across_batches(
    spark, fleet, feed, out_dir, monkeypatch, tmp_path
):
    recorder = PostRecorder(tmp_path)
    job = AlertStream(
        spark, fleet(), out_dir, webhook_url=WEBHOOK_URL, transport=recorder.transport()
    )
    feed(job, messages=[message(1, 10)])
    assert job.result().isEmpty()

    with stopping_at(monkeypatch, Ledger, "append"), pytest.raises(
        StreamingQueryException
    ):
        feed(job, messages=[message(2, 20), message(3, 1_800, "no keyword")])
    feed(job, messages=[message(4, 15, received=1_900), message(5, 5 * HOUR)])
    feed(job, messages=[message(5, 5 * HOUR), message(6, 6 * HOUR, "no keyword")])

    assert collect_sorted_rows(job.result(), "message_id", "poll_at") == [
        (2, at(1_800)),
        (5, at(5.5 * HOUR)),
    ]
    assert sorted(post["item"] for post in recorder.posts()) == ["1/2", "1/5"]
    assert collect_sorted_values(job.ledger.read(), "message_id") == [2, 5]
    assert set(collect_sorted_values(job.candidates.read(), "message_id")) == {5}


def test_restart_creates_digests_for_new_runs_only(spark, fleet, out_dir, tmp_path):
    data_dir = fleet()
    recorder = PostRecorder(tmp_path)
    output = make_upgrade_output("php 1 -> 2")
    for runs in [step(2, output), step(3, "nothing")], [
        step(1, output, started=-400 * DAY),
        step(2, output),
    ]:
        arrivals_dir = write_stream_input(tmp_path / "arrivals", command_runs=runs)
        digests_df = digest_stream(
            spark,
            data_dir,
            out_dir,
            arrivals_dir=arrivals_dir,
            webhook_url=WEBHOOK_URL,
            transport=recorder.transport(),
        )
    assert collect_sorted_rows(digests_df, "run_id", "section", "watched") == [
        (1, output, True),
        (2, output, True),
    ]
    assert [post["item"] for post in recorder.posts()] == ["2", "1"]


def test_matches_are_deduplicated_and_expired_state_is_evicted(
    spark, feed, out_dir, remembered
):
    job = MatchStream(spark, out_dir)
    future_dated = message(1, 900 * DAY, received=0)
    feed(job, messages=[future_dated, future_dated])
    feed(
        job,
        messages=[
            future_dated,
            message(1, 0, store=2),
            message(2, None, received=2),
            message(3, HOUR + 1),
        ],
    )
    assert collect_sorted_rows(job.result(), "store_id", "message_id") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]
    assert remembered("matches") == 2


def test_out_of_order_match_does_not_overwrite_newer_match(spark, fleet, feed, out_dir):
    job = LatestMatchStream(spark, fleet(handles=[(1, 1, "grid")]), out_dir)
    feed(job, messages=[message(1, 50), message(2, 10, handle=0)])
    feed(
        job,
        messages=[
            message(3, 40),
            message(4, 10, handle=0),
            message(5, None, received=99),
        ],
    )
    assert collect_sorted_rows(job.result(), "sender", "message_id") == [
        (None, 4),
        ("grid", 1),
    ]


def test_windows_count_rows_up_to_one_hour_late_then_evict_state(
    spark, feed, out_dir, remembered
):
    job = WindowCountStream(spark, out_dir)
    too_late = message(3, -1, received=HOUR)
    feed(job, messages=[message(1, HOUR), too_late])
    feed(
        job,
        messages=[
            message(1, HOUR),
            message(2, 0, received=HOUR),
            too_late,
            message(4, DAY, received=HOUR),
        ],
    )
    feed(job, messages=[message(5, HOUR + 1), message(6, 9 * HOUR)])
    expected_counts = {-0.5: 1, 0: 1, 0.5: 2, 1: 2, 8.5: 1, 9: 1}
    assert collect_sorted_rows(job.result(), "window_start", "messages") == [
        (at(hours * HOUR), n) for hours, n in expected_counts.items()
    ]
    assert collect_sorted_values(job.set_aside(), "message_id") == [3, 4]
    assert remembered("window_counts") == 2


def test_late_notice_merges_episodes_and_replay_is_idempotent(
    spark, feed, out_dir, monkeypatch
):
    job = EpisodeStream(spark, out_dir)
    original_replace = VersionedTable.replace
    feed(job, messages=[message(1, 0), message(2, 3 * HOUR)])
    assert collect_sorted_rows(job.result(), "first_at", "notices") == [
        (at(0), 1),
        (at(3 * HOUR), 1),
    ]

    def replace_then_crash(*args, **progress):
        original_replace(*args, **progress)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", replace_then_crash)
        feed(
            job,
            messages=[message(2, 3 * HOUR), message(3, 2 * HOUR, received=3 * HOUR)],
        )
    feed(job, messages=[message(4, 6 * HOUR + 1)])

    assert collect_sorted_rows(
        job.result(), "first_at", "last_at", "notices", "last_message_id"
    ) == [
        (at(0), at(3 * HOUR), 3, 2),
        (at(6 * HOUR + 1), at(6 * HOUR + 1), 1, 4),
    ]
    assert collect_sorted_values(job.open_episodes.read(), "notices") == [1]


@pytest.mark.parametrize(
    "order", [("messages", "delivery_attempts"), ("delivery_attempts", "messages")]
)
def test_delivery_join_is_independent_of_stream_arrival_order(
    spark, feed, out_dir, remembered, order
):
    job = DeliveryStream(spark, out_dir)
    attempts = [
        (1, -1, 200),
        (1, 5, 503),
        (1, 9.9, 204),
        (1, 20, 200),
        (2, HOUR, 200),
        (3, HOUR + 1, 200),
        (9, DAY, 200),
    ]
    rows_by_table = {
        "messages": [
            message(1, 0),
            message(1, 0),
            message(2, 0),
            message(3, 0),
            message(4, DAY),
        ],
        "delivery_attempts": [
            (n, 1, message_id, at(sent_offset), status)
            for n, (message_id, sent_offset, status) in enumerate(attempts)
        ],
    }
    for name in order:
        feed(
            job, **{"messages": [], "delivery_attempts": [], name: rows_by_table[name]}
        )
    assert collect_sorted_rows(job.result(), "message_id", "wait_seconds") == [
        (1, 9),
        (2, HOUR),
        (3, None),
        (4, None),
    ]

    feed(
        job,
        messages=[message(5, 2 * DAY)],
        delivery_attempts=[(9, 1, 5, at(2 * DAY), 200)],
    )
    assert [remembered("deliveries", joinSide=side) for side in ("left", "right")] == [
        1,
        1,
    ]


def test_running_query_updates_run_status_as_steps_arrive(spark, out_dir, tmp_path):
    job = RunStatusStream(spark, out_dir)
    arrivals_dir = write_stream_input(
        tmp_path / "arrivals",
        command_runs=[step(1, "", name="cleanup"), step(2, "", name="other")],
    )
    (query,) = job.start(arrivals_dir, every=Interval(1, "second"))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "run_id", "steps_seen", "status") == [
            (1, 1, "incomplete")
        ]
        late_steps = [
            step(1, "", name="update", started=-90 * DAY),
            step(1, ""),
            step(1, "", name="cleanup"),
        ]
        write_stream_input(arrivals_dir, command_runs=late_steps)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [(1, 3, 0, "ok", at(-90 * DAY), at(60))]
