"""Limit the memory use of Python workers, which must fit in the executor's memory overhead."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def set_default_arrow_batch_size() -> None:
    """Cap the active session's Arrow batch size, unless it is already configured."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def release_free_memory() -> None:
    """Release memory that earlier tasks in a reused worker freed but the allocators still hold."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
