"""Warehouse tables maintained by the jobs, under one root directory and one catalog database."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.periods import DateRange
from emberwind.schemas import CITY_DAY_KEY, FIRE_KEY, WEATHER_KEY
from emberwind.storage.catalog import FILES_SUFFIX
from emberwind.storage.files import Folder
from emberwind.storage.layout import TableLayout
from emberwind.storage.scratch import create_scratch_folder, register_cleanup
from emberwind.storage.table import Table, StagedWrite, commit_atomically

_UNPARTITIONED_LAYOUT = TableLayout()
_MONTHLY_LAYOUT = TableLayout("date", sort_by=CITY_DAY_KEY)


def _daily_layout(column: str = "date", key: Sequence[str] = ()) -> TableLayout:
    return TableLayout(column, days_from=date.min, key=key)


# Overwrite-only tables are unpartitioned, which avoids a shuffle. Historical tables are partitioned
# by month, with daily partitions for recent data so that updates rewrite less.
LAYOUTS = {
    "locations": _UNPARTITIONED_LAYOUT,
    "weather_daily": replace(_MONTHLY_LAYOUT, key=WEATHER_KEY),
    "aqi_daily": _MONTHLY_LAYOUT,
    "fire_daily": replace(_MONTHLY_LAYOUT, key=CITY_DAY_KEY),
    "weather_revisions": _UNPARTITIONED_LAYOUT,
    # Earliest date per city changed by the last refresh or repair of a daily table
    "changed_weather_daily": _UNPARTITIONED_LAYOUT,
    "changed_aqi_daily": _UNPARTITIONED_LAYOUT,
    "changed_fire_daily": _UNPARTITIONED_LAYOUT,
    # Forecasts
    "fire_outlook": _UNPARTITIONED_LAYOUT,
    "aqi_outlook": _UNPARTITIONED_LAYOUT,
    "aqi_outlook_simple": _UNPARTITIONED_LAYOUT,
    "learned_outlook": _UNPARTITIONED_LAYOUT,
    # Marts
    "historical_analytics": replace(_MONTHLY_LAYOUT, ordered=True),
    "realtime_analytics": _UNPARTITIONED_LAYOUT,
    "forecast_analytics": _UNPARTITIONED_LAYOUT,
    "dashboard_extracts": _UNPARTITIONED_LAYOUT,
    "historical_dashboard": _UNPARTITIONED_LAYOUT,
    "key_checks": _UNPARTITIONED_LAYOUT,
    # Snapshots, each with a table of the duplicate keys quarantined by its last run
    "snapshot_historical": _MONTHLY_LAYOUT,
    "snapshot_historical_set_aside": _UNPARTITIONED_LAYOUT,
    "snapshot_realtime": _daily_layout(),
    "snapshot_realtime_set_aside": _UNPARTITIONED_LAYOUT,
    "snapshot_forecast": _MONTHLY_LAYOUT,
    "snapshot_forecast_set_aside": _UNPARTITIONED_LAYOUT,
    "snapshot_revisions": _MONTHLY_LAYOUT,
    "snapshot_revisions_set_aside": _UNPARTITIONED_LAYOUT,
    # Quarantine
    "good_deliveries": _UNPARTITIONED_LAYOUT,
    "rejected_deliveries": _UNPARTITIONED_LAYOUT,
    "rejected_monitor_lines": _UNPARTITIONED_LAYOUT,
    "rejected_aqi_rows": _UNPARTITIONED_LAYOUT,
    "rejected_weather_rows": _UNPARTITIONED_LAYOUT,
    # Streams
    "live_aqi_polls": _daily_layout(),
    "live_aqi_daily_max": _daily_layout(key=CITY_DAY_KEY),
    "live_aqi_windows": _daily_layout("window_start", key=["city", "window_start"]),
    "live_monitor_aqi": replace(_MONTHLY_LAYOUT, key=CITY_DAY_KEY),
    "live_conditions": TableLayout(key=["city"]),
    "live_aqi_alerts": replace(
        _daily_layout("last_seen_at", ["city", "last_seen_at"]), required="polls"
    ),
    "live_fire_requests": _daily_layout(),
    "live_fires": _daily_layout(key=FIRE_KEY),
    "live_new_fires": _daily_layout(),
}


class TableProvider(Protocol):
    """A source of named tables, such as an input directory or a warehouse."""

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""

    def relation(self, name: str) -> str:
        """Return the table reference to use in a SQL FROM clause."""


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per table or trained model.

    Every session that shares the catalog can read a table as `<database>.<table>`.
    """

    spark: SparkSession
    root: str
    database: str
    notes: Mapping[str, Any] = field(default_factory=dict)
    held: list[StagedWrite] | None = field(default=None, repr=False, compare=False)

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is no name for a database")

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, database: str | None = None
    ) -> Warehouse:
        """Open the warehouse at `root`, or create one in shared scratch space if `root` is None.

        The default database name is derived from the root path.
        """
        if root is None:
            root = create_scratch_folder(spark).path
            if database is None:
                database = root.rpartition("/")[2].replace("-", "_")
                for name in (database + FILES_SUFFIX, database):
                    register_cleanup(
                        partial(spark.sql, f"DROP DATABASE IF EXISTS {name} CASCADE")
                    )
        root = Folder(spark, root).qualified()
        return cls(
            spark, root, database or f"emberwind_{zlib.crc32(root.encode()):08x}"
        )

    def noting(self, notes: Mapping[str, Any]) -> Warehouse:
        """Return a handle whose tables record the given progress metadata with each write."""
        return replace(self, notes={**self.notes, **notes})

    @contextmanager
    def release(self) -> Iterator[Warehouse]:
        """Yield a handle whose writes (one per table) commit atomically when the block exits.

        Readers see the previous versions until then. If the block raises, the writes are discarded.
        """
        pending_writes: list[StagedWrite] = []
        yield replace(self, held=pending_writes)
        commit_atomically(pending_writes)

    def table(self, name: str) -> Table:
        """Return a handle to a table defined in `LAYOUTS`."""
        qualified_name = f"{self.database}.{name}"
        path = f"{self.root}/{name}"
        return Table(
            self.spark, qualified_name, path, LAYOUTS[name], self.notes, self.held
        )

    def read(self, name: str, days: DateRange | None = None) -> DataFrame:
        """Read a table as a DataFrame. Filtering on `date` prunes partitions.

        Passing a `days` range also avoids listing files in other partitions. For tables partitioned
        on a timestamp, the range applies to the timestamp's date.
        """
        table = self.table(name)
        if days is None:
            return table.read()
        if table.layout.split_by is None:
            return table.read().filter(days.covers())
        partition_date = F.col(table.layout.split_by).cast("date")
        return table.read(table.periods(days.first, days.last)).filter(
            days.covers(partition_date)
        )

    def relation(self, name: str) -> str:
        """Return the table reference to use in a SQL FROM clause."""
        return self.table(name).register()

    def store(
        self, name: str, rows: DataFrame, keep_if_empty: bool = False
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).overwrite(rows, keep_if_empty)
        return self.read(name)
