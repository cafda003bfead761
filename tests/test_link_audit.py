"""Test that the link audit bounds the number of rows buffered per task."""

from fleetbell.operators import quality
from fleetbell.sources.tables import Inbox
from tests.support import collect_sorted_rows, settings


def test_repartitions_by_row_count_before_aggregating_or_sorting(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(quality, "AUDIT_ROWS_PER_TASK", 4, raising=False)
    duplicate_keys_df = spark.range(200).selectExpr(
        "1L AS store_id", "id div 2 AS message_id"
    )
    inbox = Inbox(
        duplicate_keys_df.selectExpr("*", "message_id % 4 AS handle_id"),
        duplicate_keys_df.selectExpr(
            "store_id", "message_id + 20 AS message_id", "message_id % 2 AS chat_id"
        ),
        spark.range(1).selectExpr(
            "1L AS store_id", "id AS chat_id", "'chat' AS chat_identifier"
        ),
        spark.range(1, 2).selectExpr(
            "1L AS store_id", "id AS handle_id", "'handle' AS uncanonicalized_id"
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        audit_df = quality.audit_links(inbox)
        audit_df.explain()
        assert collect_sorted_rows(audit_df) == [(1, 100, 20, 0, 50, 35, 20, 50)]
    num_partitions = max(100, spark.sparkContext.defaultParallelism)
    _, repartition_marker, upstream_plan = capsys.readouterr().out.partition(
        f", {num_partitions}), REPARTITION_BY_NUM"
    )
    assert (
        repartition_marker
        and "Aggregate" not in upstream_plan
        and "Sort" not in upstream_plan
    )
