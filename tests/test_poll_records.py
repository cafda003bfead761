"""Test per-store, per-poll records, which far outnumber their input rows."""

import re

from pyspark.sql import DataFrameWriter

from fleetbell.operators.schedules import poll_records
from fleetbell.sources.tables import read_table
from fleetbell.streaming.alerts import PerStoreAlertStream
from tests.support import DAY, HOUR, at, collect_sorted_rows, settings, store


def test_poll_records_match_selections_across_days_gaps_and_senders(spark, fleet):
    polls = range(
        int(at(-DAY - HOUR).timestamp()), int(at(DAY).timestamp()) + 1, HOUR // 2
    )
    # Message 2 is selected for two senders. Message 3 exits and re-enters the lookback window, as can happen at month end.
    selections = [
        (1, 1, 30, polls[1], list(polls[1:70])),
        (1, 2, 20, polls[49], list(polls[49:52])),
        (1, 2, 20, None, list(polls[49:])),
        (1, 3, 20, None, [*polls[:3], *polls[48:51], polls[-1]]),
    ]
    schema = "store_id bigint, message_id bigint, date_ns bigint, sent_at bigint, won array<bigint>"
    stores_df = read_table(
        spark, fleet(stores=[store(1), store(2), store(3, keywords=[])]), "stores"
    )
    records_df = poll_records(
        spark.createDataFrame(selections, schema), stores_df, polls
    )

    def build_expected_record(store_id, poll):
        selected_rows = [
            row for row in selections if row[0] == store_id and poll in row[4]
        ]
        sent_ids = [row[1] for row in selected_rows if row[3] == poll]
        skipped_ids = [
            key
            for key in (1, 3, 2)
            if key not in sent_ids and any(row[1] == key for row in selected_rows)
        ]
        return store_id, poll, len(selected_rows), sent_ids, skipped_ids

    actual = [
        (key, poll_at.timestamp(), *outcomes)
        for key, poll_at, *outcomes, _ in collect_sorted_rows(records_df)
    ]
    assert actual == [
        build_expected_record(store_id, poll) for store_id in (1, 2) for poll in polls
    ]


def test_poll_records_are_written_without_shuffle(
    spark, fleet, out_dir, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if path.endswith("/poll_records"):
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job = PerStoreAlertStream(
        spark, fleet(stores=[store(1)]), out_dir, first_poll=at(-HOUR)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.advance(at(0))
        job.advance(at(HOUR))
    shuffles = re.findall("Exchange .*", capsys.readouterr().out)
    assert shuffles and not any("poll" in shuffle for shuffle in shuffles)
    assert job.result().count() == 5
