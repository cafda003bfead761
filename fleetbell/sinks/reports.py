"""Writers for plain-text search reports."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import storage
from fleetbell.functions.rendering import format_report_entry, format_report_heading
from fleetbell.operators.joins import lookup_join, get_shuffle_partitions
from fleetbell.sinks.tables import read_appended

BLOCKS_PER_FILE = 20_000
# Reports are bucketed because file systems limit the entries per directory and create them serially.
_NUM_REPORT_BUCKETS = 256


def write_text_report(results_df: DataFrame, folder: str) -> None:
    """Write one Date / From / Message block per result.

    The sort range-partitions the results, so reading the files in name order preserves result order.
    """
    sorted_df = results_df.orderBy("store_id", "result_no")
    sorted_df.select(format_report_entry("message_date", "sender", "text")).write.text(
        folder
    )


def write_report_heading(
    results_df: DataFrame, folder: str, keywords: Sequence[str], interval: str
) -> None:
    """Write the search criteria and result count, even when there are no results."""
    results_df.agg(
        format_report_heading(F.count("*"), F.lit(", ".join(keywords)), F.lit(interval))
    ).write.text(folder)


def write_request_reports(blocks: DataFrame, folder: str) -> None:
    """Write a report directory for each new request, then register it in the ``folder/index`` table.

    Large reports are split across several files, ordered by file name.
    """
    spark = blocks.sparkSession
    index_path = f"{folder}/index"
    batch_dir = f"{folder}/{uuid.uuid4().hex}"
    index_df = read_appended(spark, index_path, "request_id bigint")
    new_blocks_df = lookup_join(blocks, index_df, ["request_id"], "left_anti")
    bucketed_df = new_blocks_df.withColumn(
        "shelf", F.pmod(F.xxhash64("request_id"), F.lit(_NUM_REPORT_BUCKETS))
    )
    output_df = bucketed_df.withColumn(
        "place", F.concat(F.lit("shelf="), "shelf", F.lit("/request_id="), "request_id")
    )
    storage.ensure_directory(spark, batch_dir)
    root = storage.qualify_path(spark, batch_dir)
    (_write_direct if _arrow_reaches(spark, root) else _write_partitioned)(
        output_df, root
    )
    report_path = F.concat(F.lit(f"{batch_dir}/"), "place").alias("folder")
    output_df.filter("block_no = 0").select("request_id", report_path).write.mode(
        "append"
    ).parquet(index_path)


def _write_direct(blocks: DataFrame, root: str) -> None:
    """Write files from the tasks to their final paths. No commit is needed, as reports are visible only once indexed.

    Spark's built-in writer would move every report directory from a single process during job commit.
    """
    parts_df = blocks.withColumn("part", F.floor(F.col("block_no") / BLOCKS_PER_FILE))
    repartitioned_df = parts_df.repartition(
        get_shuffle_partitions(parts_df), "request_id", "part"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("request_id", "block_no").select(
        "place", "part", "block"
    )
    sorted_df.mapInArrow(partial(_write_files, root), "files bigint").write.format(
        "noop"
    ).mode("append").save()


def _write_partitioned(blocks: DataFrame, root: str) -> None:
    """Write the same directory layout with Spark's writer, for file systems accessible only through Hadoop."""
    sort_columns = ("shelf", "request_id", "block_no")
    sorted_df = blocks.repartitionByRange(
        get_shuffle_partitions(blocks), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    sorted_df.select("shelf", "request_id", "block").write.mode("append").partitionBy(
        "shelf", "request_id"
    ).text(root)


def _write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path, then move it to a deterministic name so task retries are idempotent."""
    (file_system, base_path), temp_name, file_count = (
        _resolve_arrow_path(root),
        f"_draft-{uuid.uuid4().hex}",
        0,
    )
    rows = chain.from_iterable(
        zip(
            batch["place"].to_pylist(),
            batch["part"].to_pylist(),
            batch["block"].cast(pa.large_binary()).to_pylist(),
        )
        for batch in batches
    )
    for (partition_path, part_no), blocks in groupby(rows, itemgetter(0, 1)):
        folder = f"{base_path}/{partition_path}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{temp_name}", compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines(block + b"\n" for *_, block in blocks)
        file_system.move(f"{folder}/{temp_name}", f"{folder}/part-{part_no:09d}.txt")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _arrow_reaches(spark: SparkSession, folder: str) -> bool:
    """Return whether an executor can access an existing directory through Arrow."""

    def check_directory(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, path = _resolve_arrow_path(folder)
            found = (
                file_system.get_file_info(path).type == pyarrow.fs.FileType.Directory
            )
        except (OSError, ValueError, ImportError, pa.ArrowException):
            found = False
        yield pa.record_batch({"found": [found]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_directory, "found boolean")
        .first()
        .found
    )


def _resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop does not URL-encode qualified paths, so only the root can be parsed as a URI.
    scheme, authority = urlsplit(qualified_path)[:2]
    file_system, base_path = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return file_system, base_path.rstrip("/") + qualified_path.removeprefix(
        f"{scheme}:"
    ).removeprefix(f"//{authority}")
