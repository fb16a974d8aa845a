"""Access to a directory of input tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberwind.periods import DateRange
from emberwind.schemas import INPUT_SCHEMAS
from emberwind.sources.monitors import (
    filter_lines_by_date_ranges,
    read_monitor_days,
    read_monitor_files,
)
from emberwind.storage.files import Folder


@dataclass(frozen=True)
class Inputs:
    """Reader for the `INPUT_SCHEMAS` tables, each stored as a `<name>.parquet` file or directory.

    For AQI backfills, the raw monitor files under `daily/` are a fallback for `monitor_lines`.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, allowing predicate pushdown and column pruning."""
        if name == "monitor_lines" and self._has_only_monitor_files():
            return read_monitor_files(self.spark, f"{self.folder}/daily")
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def monitor_lines(self, days: Collection[DateRange]) -> DataFrame:
        """Read the monitor lines for the given date ranges, skipping files for other dates."""
        if self._has_only_monitor_files():
            return read_monitor_days(self.spark, f"{self.folder}/daily", days)
        return filter_lines_by_date_ranges(self.read("monitor_lines"), days)

    def relation(self, name: str) -> str:
        """Return the table reference to use in a SQL FROM clause."""
        return "parquet.`{}`".format(self.path(name).replace("`", "``"))

    def _has_only_monitor_files(self) -> bool:
        root_dir = Folder(self.spark, self.folder)
        return root_dir.has("daily") and not root_dir.has("monitor_lines.parquet")
