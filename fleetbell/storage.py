"""Shared storage utilities: scratch directories, intermediate tables and small metadata files.

All access uses the Hadoop FileSystem API, so paths may point to HDFS or an object store.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_batch_scratch_dir: ContextVar[str | None] = ContextVar("batch_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no remote executors."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetbell-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{shared_folder(spark).rstrip('/')}/fleetbell-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def batch_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data materialized within the block on exit, so long-running streams do not accumulate it."""
    scratch_dir = create_scratch_dir(spark)
    token = _batch_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _batch_scratch_dir.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, scoped to the enclosing :func:`batch_scratch` if any."""
    return f"{_batch_scratch_dir.get() or create_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, in scratch storage by default, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream plans column pruning
    and accurate size statistics for choosing a join strategy.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTable:
    """An intermediate table that is materialized on each loop iteration, retaining only the latest version."""

    def __init__(self) -> None:
        self._path = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may be derived from the previous version, and then delete that version."""
        previous_path, self._path = self._path, new_scratch_path(df.sparkSession)
        materialized = materialize(df, self._path)
        if previous_path:
            fs, hadoop_path = _get_fs_and_path(df.sparkSession, previous_path)
            fs.delete(hadoop_path, True)
        return materialized


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent reads or writes concurrently to use otherwise idle cores.

    The actions share the caller's :func:`batch_scratch`.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system that Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory at ``path`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_parquet_atomically(df: DataFrame, path: str) -> None:
    """Write a new Parquet directory atomically, so readers of its parent never see partial output, even on retries."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, staging_path)
    if not fs.rename(hadoop_path, _get_fs_and_path(df.sparkSession, path)[1]):
        raise OSError(f"{staging_path} could not be published as {path}")


def find_last_filename(spark: SparkSession, pattern: str) -> str | None:
    """Return the last filename, in sort order, that matches a glob pattern, or None if there is no match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically create a small JSON metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_note`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
