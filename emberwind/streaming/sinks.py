"""Streaming sinks that write each micro-batch to a warehouse table exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberwind.storage.scratch import staged
from emberwind.storage.table import Table

BatchHandler = Callable[[Table, DataFrame], None]

_BATCH_ID_PROPERTY = "stream batch"


def create_idempotent_writer(
    stream_df: DataFrame, table: Table, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that calls `handler(table, batch_df)` for each micro-batch.

    The handler must end with a single write to the table. That write records the batch ID, so a
    batch that Spark replays after a crash is skipped. The checkpoint is stored in the table's
    directory because neither is valid without the other. Each batch is staged, so the handler can
    read it multiple times. The caller sets the trigger and starts the query.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_properties = {_BATCH_ID_PROPERTY: batch_id}
        # Stage even a skipped batch: stateful operators must process it fully to commit their state.
        with staged(batch_df, table.spark) as staged_df:
            if not table.has_noted(commit_properties):
                handler(table.noting(commit_properties), staged_df)

    checkpoint_path = f"{table.path}/checkpoint"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)


def create_upsert_writer(updates_df: DataFrame, table: Table) -> DataStreamWriter:
    """Return a writer that upserts only the updated rows of an aggregation on the table's key."""
    return create_idempotent_writer(updates_df, table, Table.revise).outputMode(
        "update"
    )


def append_to_auxiliary_table(
    auxiliary_table: Table, table: Table, df: DataFrame
) -> None:
    """Append to an auxiliary table once per batch. Call from a handler before it writes `table`."""
    if not auxiliary_table.has_noted(table.notes):
        auxiliary_table.noting(table.notes).append(df)
