"""Sum fixed-size arrays across any number of partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwind.llm.memory import set_default_arrow_batch_size, release_free_memory

_NUM_SEGMENTS = 1024
_SCHEMA = "part bigint, values binary"


def sum_arrays_across_partitions(
    df: DataFrame,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate each partition into a zeroed array with `update_fn`, then sum those arrays.

    The arrays are reduced segment by segment on the executors, so only the total is collected.
    Sums are computed in double precision and serialized as `dtype`.
    """

    def to_batch(segments: dict[int, np.ndarray]) -> pa.RecordBatch:
        serialized = [values.astype(dtype).tobytes() for values in segments.values()]
        columns = [
            pa.array(list(segments), pa.int64()),
            pa.array(serialized, pa.binary()),
        ]
        return pa.record_batch(columns, names=["part", "values"])

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_free_memory()
        total = np.zeros(shape)
        for batch in batches:
            update_fn(total, batch)
        segments = enumerate(np.array_split(total.ravel(), _NUM_SEGMENTS))
        yield from (
            to_batch({segment_id: values})
            for segment_id, values in segments
            if values.any()
        )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment_id, serialized in zip(
                batch["part"].to_pylist(), batch["values"]
            ):
                values = np.frombuffer(serialized.as_buffer(), dtype).astype(np.float64)
                sums[segment_id] = sums.get(segment_id, 0) + values
        yield to_batch(sums)

    set_default_arrow_batch_size()
    summed_df = (
        df.mapInArrow(accumulate, _SCHEMA)
        .repartition("part")
        .mapInArrow(combine, _SCHEMA)
    )
    total = np.zeros(shape, dtype)
    segments = np.array_split(total.ravel(), _NUM_SEGMENTS)
    for segment_id, serialized in summed_df.collect():
        segments[segment_id][:] = np.frombuffer(serialized, dtype)
    return total
