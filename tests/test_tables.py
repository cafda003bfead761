"""Tests for table sinks and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from fleetbell import storage
from fleetbell.plans.packages import package_inventory_upsert
from fleetbell.sinks.tables import VersionedTable, append_new
from tests.support import (
    DAY,
    Stopped,
    at,
    collect_sorted_rows,
    step,
    stopping_at,
    make_upgrade_output,
)


def test_append_new_skips_existing_keys_including_null(spark, out_dir):
    append_new(
        spark.createDataFrame([(1, "first"), (None, "first")], "k int, v string"),
        out_dir,
        ["k"],
    )
    second_batch_df = spark.createDataFrame(
        [(1, "second"), (None, "second"), (2, "second")], "k int, v string"
    )
    assert collect_sorted_rows(append_new(second_batch_df, out_dir, ["k"])) == [
        (None, "first"),
        (1, "first"),
        (2, "second"),
    ]


def test_merge_combines_batches_and_compacts_periodically(spark, out_dir):
    def get_max_per_key(df):
        return df.groupBy("k").max("v").toDF("k", "v")

    table = VersionedTable(spark, out_dir, "k int, v int", get_max_per_key, max_parts=2)
    assert not table.exists() and table.read().isEmpty()
    for batch_id, batch in enumerate(
        [[(1, 5), (1, 6)], [(1, 4), (2, 1)], [(2, 9)], [(3, 0)]]
    ):
        table.merge(spark.createDataFrame(batch, "k int, v int"), batch=batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 6), (2, 9), (3, 0)]
    assert table.progress() == {"batch": 3}
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 2


def test_inventory_upsert_keeps_latest_version_despite_late_duplicate_and_uncommitted_batches(
    spark, fleet, out_dir, monkeypatch
):
    def write_batch(run_id, days, version):
        return fleet(
            command_runs=[
                step(
                    run_id,
                    make_upgrade_output(f"lib 0 -> {version}"),
                    started=days * DAY,
                )
            ]
        )

    package_inventory_upsert(spark, write_batch(1, 0, "new"), out_dir)
    with stopping_at(monkeypatch, storage, "write_note"), pytest.raises(Stopped):
        package_inventory_upsert(spark, write_batch(2, 1, "unfinished"), out_dir)
    package_inventory_upsert(spark, write_batch(3, -1, "old"), out_dir)
    inventory_df = package_inventory_upsert(
        spark, write_batch(3, -1, "old"), out_dir, batches=1
    )
    assert collect_sorted_rows(inventory_df) == [(1, "lib", "new", at(0), 1, at(-DAY))]


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        storage.shared_folder(spark).removeprefix("file:") in uri
        for uri in materialized_df.inputFiles()
    )


def test_failed_atomic_write_can_be_retried(spark, out_dir):
    with pytest.raises(PySparkException):
        storage.write_parquet_atomically(
            spark.range(1).selectExpr("int(raise_error('stopped')) AS id"),
            f"{out_dir}/table",
        )
    assert not storage.exists(spark, f"{out_dir}/table")
    storage.write_parquet_atomically(spark.range(2), f"{out_dir}/table")
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/table")) == [(0,), (1,)]


def test_shared_directory_must_be_configured_on_cluster():
    def make_cluster_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        storage.shared_folder(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_cluster_session())


def test_batch_scratch_removes_only_its_own_intermediate_tables(spark):
    def list_input_files(df):
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    existing_files = list_input_files(storage.materialize(spark.range(1)))
    with storage.batch_scratch(spark):
        batch_files = list_input_files(storage.materialize(spark.range(1)))
    assert {path.exists() for path in existing_files} == {True}
    assert {path.exists() for path in batch_files} == {False}
