"""Spark session builders and helpers that depend on the session configuration."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults. Settings passed to `spark-submit` take precedence.
DEFAULT_SPARK_CONF = {
    # Adaptive execution splits skewed join partitions and sizes output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Days with no activity compress 50x in Parquet, so file sizes are less reliable estimates than
    # shuffle sizes and get a lower broadcast threshold.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming state on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, tables are small and directory listing is cheap.
LOCAL_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # For batch jobs, GC throughput matters more than short pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m",
    # Share one class loader across sessions and streams so they reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Daily rows take about 20x their Parquet size in memory. A task can sort an input split of this
# size in a few hundred MB.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}
_SCAN_LOCK = Lock()
_small_split_scopes: WeakKeyDictionary[SparkSession, list[ExitStack]] = (
    WeakKeyDictionary()
)

ROWS_PER_TASK_CONF_KEY = "spark.emberwind.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, leaving master and sizing to `spark-submit`."""
    spark = (
        SparkSession.builder.appName("emberwind")
        # Recording the Python call site of every column makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session that uses all cores by default."""
    cores = cores or os.cpu_count()
    sizing_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SPARK_CONF, **sizing_conf, **(settings or {})})


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and catalog, but without the temporary views."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits small enough for a task to sort without spilling.

    The override applies to the whole session until the last concurrent context exits.
    """
    with _SCAN_LOCK:
        scopes = _small_split_scopes.setdefault(spark, [])
        scopes.append(ExitStack())
        scopes[-1].enter_context(overriding(spark, SMALL_SPLIT_CONF))
    try:
        yield
    finally:
        # Unwind in LIFO order whichever context exits, so the last restores the original settings.
        with _SCAN_LOCK:
            scopes.pop().close()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to stay within the target rows per task.

    Adaptive execution sizes partitions by compressed bytes, a poor estimate of what a task sorts.
    Small inputs still get one task per core, unless the session has fewer shuffle partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(math.ceil(row_count / get_rows_per_task(spark)), min_tasks)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
    return [future.result() for future in futures]
