"""SparkSession setup with the recommended configuration for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Let AQE split skewed join partitions caused by a hot store, sender or package.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark records only the average shuffle block size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Parquet keeps min/max statistics only for this timestamp type.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each poll or batch reruns the same stages, and their generated code exceeds the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active :func:`preferring` contexts per session and setting, since jobs may run concurrently.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str = "fleetbell", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master, sizes and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are explicitly configured on the session."""
    with _setting_ref_counts_lock:
        managed_keys = [
            name
            for name in settings
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in managed_keys:
            _setting_ref_counts[spark, name] += 1
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for name in managed_keys:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)
