"""Table partitioning and sort order."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.dates import year_month_key

# The partition value, or period, is yyyyMMdd for daily partitions, yyyyMM00 for monthly partitions,
# and 0 for null dates and unpartitioned tables.
PARTITION_COLUMN = "stored_period"
UNDATED, MONTH = 0, 100
SHORT_SPAN_MONTHS = 3
# A write can skip the shuffle if it averages at most FEW_FILES files per partition or at least
# FULL_FILE_ROWS rows per file, and no task exceeds MAX_TASK_ROWS rows.
FEW_FILES = 3
FULL_FILE_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000


def is_month_partition(period: int) -> bool:
    """Return whether a partition covers a whole month."""
    return period != UNDATED and period % MONTH == 0


def overlaps_date_range(period: int, since: date, until: date) -> bool:
    """Return whether a partition overlaps the inclusive date range."""
    start_key, end_key = (
        (day.year * 100 + day.month) * MONTH + day.day for day in (since, until)
    )
    return period <= end_key and start_key < period + (
        MONTH if is_month_partition(period) else 1
    )


def is_short_span(periods: Collection[int]) -> bool:
    """Return whether the partitions cover at most `SHORT_SPAN_MONTHS` distinct months."""
    return len({period // MONTH for period in periods}) <= SHORT_SPAN_MONTHS


@dataclass(frozen=True)
class TableLayout:
    """Partitioning on `split_by`: monthly before `days_from` and daily from that date on.

    Each file is sorted by `sort_by`. If `ordered` is set, each write is also sorted across files.
    `dealt` marks the input as already distributed across tasks, so the write skips the shuffle.
    `key` is the upsert key and must include `split_by`. An update with a null in the `required`
    column is a tombstone that deletes the matching row.
    """

    split_by: str | None = None
    days_from: date | None = None
    sort_by: Sequence[str] = ()
    ordered: bool = False
    dealt: bool = False
    key: Sequence[str] = ()
    required: str | None = None

    def possible_periods(self) -> list[Column]:
        """Return expressions for a row's candidate partitions: daily, then monthly."""
        if self.split_by is None:
            return [F.lit(UNDATED)] * 2
        month_key = year_month_key(self.split_by) * MONTH
        return [
            F.zeroifnull(month_key + F.dayofmonth(self.split_by)),
            F.zeroifnull(month_key),
        ]

    def period(self) -> Column:
        """Return an expression for the partition a row is written to."""
        day_key, month_key = self.possible_periods()
        if not (self.split_by and self.days_from):
            return month_key
        is_recent = F.col(self.split_by).cast("date") >= F.lit(
            str(self.days_from)
        ).cast("date")
        return F.when(is_recent, day_key).otherwise(month_key)

    def suits(self, rows: DataFrame) -> bool:
        """Return whether an unshuffled write would avoid task skew and too many small files."""
        assignments = rows.select(
            F.spark_partition_id().alias("task"), self.period().alias(PARTITION_COLUMN)
        )
        task_aggs = F.collect_list(PARTITION_COLUMN).alias("periods"), F.sum(
            "count"
        ).alias("size")
        num_files, num_periods, total_rows, largest_task_rows = (
            assignments.groupBy("task", PARTITION_COLUMN)
            .count()
            .groupBy("task")
            .agg(*task_aggs)
            .agg(
                F.sum(F.size("periods")),
                F.size(F.array_distinct(F.flatten(F.collect_set("periods")))),
                F.sum("size"),
                F.max("size"),
            )
            .first()
        )
        if not num_files or largest_task_rows > min(MAX_TASK_ROWS, total_rows / 2):
            return False
        return num_files <= max(FEW_FILES * num_periods, total_rows / FULL_FILE_ROWS)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, then repartition and sort as the layout requires."""
        rows = rows.select("*", self.period().alias(PARTITION_COLUMN))
        if self.ordered and not self.dealt:
            rows = rows.repartitionByRange(PARTITION_COLUMN, *self.sort_by)
        elif self.split_by and not self.dealt:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            rows = rows.hint("rebalance", PARTITION_COLUMN)
        return (
            rows.sortWithinPartitions(PARTITION_COLUMN, *self.sort_by)
            if self.sort_by
            else rows
        )
