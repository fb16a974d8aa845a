"""Stream feeds from a landing directory, either live or replayed from archived tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberwind.functions.dates import epoch_seconds
from emberwind.functions.logic import flag
from emberwind.schemas import INPUT_SCHEMAS
from emberwind.session import clone_session
from emberwind.storage.files import Folder

MAX_BATCH_BYTES = 256 << 30
REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession, folder: str, feed: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files arriving under `<folder>/<feed>` using the feed's schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[feed])
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
        .parquet(f"{folder}/{feed}")
    )


def replay_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    landing: str,
    job: Callable[..., DataStreamWriter],
    waves: int = REPLAY_BATCHES,
) -> None:
    """Replay archived feeds in full through a streaming job that takes one stream per feed.

    Rows land in `waves` batches of roughly equal size, oldest first. After each batch, the job
    resumes from its checkpoint, processes the available data and stops, like a scheduled run.
    """
    landing_dir = Folder(spark, landing)
    run_id = uuid4().hex
    session = _create_stream_session(spark)
    for feed, rows in feeds.items():
        _write_waves(rows, f"{landing}/_waiting/{run_id}/{feed}", waves)
    for batch_index in range(waves):
        for feed in feeds:
            staging_dir = f"_waiting/{run_id}/{feed}"
            if f"wave={batch_index}" in landing_dir.names(staging_dir):
                landing_dir.move(
                    f"{staging_dir}/wave={batch_index}",
                    f"{feed}/{run_id}-{batch_index}",
                )
        streams = (read_landing_stream(session, landing, feed) for feed in feeds)
        job(*streams).trigger(availableNow=True).start().awaitTermination()


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session with one state partition per core, as each writes files in every batch."""
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session


def _write_waves(rows: DataFrame, folder: str, waves: int) -> None:
    sort_key = (
        epoch_seconds(F.col("fetched_at"))
        if "fetched_at" in rows.columns
        else F.col("line_id")
    )
    percentiles = [(batch_index + 1) / waves for batch_index in range(waves)]
    upper_bounds = rows.agg(F.percentile_approx(sort_key, percentiles, 100)).first()[0]
    if upper_bounds is None:
        # Write one file even for an empty feed, so that a batch runs and creates the job's table.
        rows.write.parquet(f"{folder}/wave=0")
    else:
        batch_index = sum(
            (flag(sort_key > bound) for bound in upper_bounds[:-1]), F.lit(0)
        )
        # Feeds are mostly raw text, which Zstandard compresses about twice as well as Snappy.
        rows.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
            folder, compression="zstd"
        )
