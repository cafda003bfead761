"""Test that long-running jobs clean up temporary files and validate the schema of files that arrive after startup."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetbell import storage
from fleetbell.interval import Interval
from fleetbell.sinks.outbox import DigestOutbox
from fleetbell.sinks.transports import accept_all
from fleetbell.sources.tables import read_tables
from fleetbell.streaming.alerts import AlertStream
from fleetbell.streaming.matches import LatestMatchStream
from tests.support import (
    write_stream_input,
    make_arrow_table,
    message,
    collect_sorted_rows,
    settings,
)

EVERY_SECOND = Interval.parse("1 second")


@pytest.fixture
def watched(tmp_path):
    """Create an empty message stream input directory whose path contains characters that need URI encoding."""
    input_dir = tmp_path / "in a+b" / "messages.parquet"
    input_dir.mkdir(parents=True)
    return input_dir


def upload(input_dir, file_name, message_id, without=()):
    pq.write_table(
        make_arrow_table("messages", [message(message_id, 0)]).drop_columns(
            list(without)
        ),
        input_dir / "_draft",
    )
    (input_dir / "_draft").replace(input_dir / file_name)


@pytest.fixture
def shared(monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


def test_parallel_table_reads_leave_no_temp_files_after_batch(spark, shared, tmp_path):
    data_dir = write_stream_input(tmp_path / "tables", chats=[], handles=[])
    with storage.batch_scratch(spark):
        read_tables(spark, data_dir, "chats", "handles")
    assert list(shared.iterdir()) == []


def test_per_store_webhook_delivery_leaves_no_temp_files(spark, shared, out_dir):
    # The webhook URL is a placeholder.
    stores_df = spark.range(1).selectExpr(
        "id AS store_id", "'https://hooks.example/a' AS webhook_url"
    )
    outbox = DigestOutbox(spark, out_dir, stores_df)
    outbox.store(
        spark.range(2).selectExpr("id AS run_id", "0L AS store_id", "'text' AS body")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outbox.deliver(accept_all, connections=1)
    assert collect_sorted_rows(outbox.receipts().select("run_id", "try_no")) == [
        (0, 1),
        (1, 1),
    ]
    assert list(shared.iterdir()) == []


def test_stream_fails_before_ingesting_file_with_missing_column(
    spark, fleet, out_dir, watched
):
    ingest_query, poll_query = AlertStream(spark, fleet(), out_dir).start(
        str(watched.parent), EVERY_SECOND
    )
    poll_query.stop()
    try:
        upload(watched, "whole.parquet", 1)
        ingest_query.processAllAvailable()
        upload(watched, "torn.parquet", 2, without=["text"])
        with pytest.raises(
            StreamingQueryException, match="lacks the columns text: .*torn.parquet"
        ):
            ingest_query.awaitTermination(120)
    finally:
        ingest_query.stop()
    assert len(list(Path(out_dir, "intake", "messages").iterdir())) == 1


def test_failed_stream_reads_corrected_file_on_restart(spark, fleet, out_dir, watched):
    job = LatestMatchStream(spark, fleet(), out_dir)
    (query,) = job.start(str(watched.parent), EVERY_SECOND)
    try:
        upload(watched, "torn.parquet", 7, without=["text"])
        with pytest.raises(StreamingQueryException, match="lacks the columns text"):
            query.awaitTermination(120)
    finally:
        query.stop()
    upload(watched, "torn.parquet", 7)
    job.drain(str(watched.parent))
    assert collect_sorted_rows(job.result().select("message_id")) == [(7,)]
