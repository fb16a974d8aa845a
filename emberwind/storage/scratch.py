"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for planning downstream joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from emberwind.storage.files import TempFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; in local mode, a temporary one if it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberwind-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Return a new shared directory, deleted when the enclosing `scratch_scope` (if any) exits."""
    folder = TempFolder(spark, get_scratch_root(spark))
    register_cleanup(folder.remove)
    return folder


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing `scratch_scope` (if any) exits."""
    if scope := _scope.get():
        scope.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    DataFrames may read those directories lazily, so write or collect them inside the block. Jobs
    that write their output use this as a decorator. Scopes are local to each thread.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame that reads them back.

    Pass `spark` to read them in a different session, such as a streaming query's parent session.
    """
    spark = spark or rows.sparkSession
    return _write_and_scan(rows, create_scratch_folder(spark), spark)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data when the block exits."""
    spark = spark or rows.sparkSession
    folder = TempFolder(spark, get_scratch_root(spark))
    try:
        yield _write_and_scan(rows, folder, spark)
    finally:
        folder.remove()


def _write_and_scan(
    rows: DataFrame, folder: TempFolder, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
