"""Publish stored tables to the Spark catalog so any session can query them by name.

Each published table is a view over an external Parquet table in the database `<database>_files`.
Each write stages a new external table, and a single `ALTER VIEW` then switches all readers to it.
No statement in this module deletes files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StructType

from emberwind.storage.layout import PARTITION_COLUMN, UNDATED, TableLayout

FILES_SUFFIX = "_files"
APPENDED_FILE_PREFIX = "write-"
# A query planned against one version can still run until this many newer versions are written.
MAX_RETAINED_VERSIONS = 8

# Expands periods into their dates. Joining to it lets a date filter prune period partitions.
_CALENDAR_SQL = """
    SELECT period, explode(sequence(start, if(period % 100 = 0, last_day(start), start))) AS day
    FROM (
        SELECT period,
            make_date(period DIV 10000, period DIV 100 % 100, greatest(period % 100, 1)) AS start
        FROM explode(array({periods})) AS periods (period)
    )
"""


@dataclass(frozen=True)
class Commit:
    """Table metadata after `number` writes: schema, each period's directory and writer progress.

    `revised` maps each period in which later rows supersede earlier ones to its prior size in bytes.
    """

    number: int = 0
    id: str = ""
    schema: dict | None = None
    folders: dict[int, str] = field(default_factory=dict)
    revised: dict[int, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, record: dict) -> Commit:
        """Deserialize a commit from a JSON record, converting string period keys to integers."""
        period_fields = {
            name: {int(period): value for period, value in record.get(name, {}).items()}
            for name in ("folders", "revised")
        }
        return cls(**record | period_fields)


@dataclass(frozen=True)
class TableVersion:
    """One commit of the table at `path`, exposed in the catalog as `name`."""

    spark: SparkSession
    name: str
    path: str
    layout: TableLayout
    commit: Commit

    @property
    def files(self) -> str:
        """The name of the external table that holds this version's partitions."""
        return f"{self._stem}_{self.commit.number:010d}_{self.commit.id}"

    def is_published(self) -> bool:
        """Return whether the view points to this version. Raise if `name` is an unrelated table."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        ((definition,),) = self.spark.sql(f"SHOW CREATE TABLE {self.name}").collect()
        if self._stem not in definition:
            raise ValueError(f"the catalog has another table called {self.name}")
        return self.files in definition

    def prepare(self) -> None:
        """Register the external table and its partitions without exposing them to readers yet."""
        create_database(
            self.spark, self.files.partition(".")[0], self.path.rpartition("/")[0]
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.files} ({self._schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN} INT) LOCATION {_quote_sql_string(self.path)}"
        )
        partition_specs = " ".join(
            f"PARTITION ({PARTITION_COLUMN} = {period}) LOCATION "
            + _quote_sql_string(f"{self.path}/{get_partition_path(folder, period)}")
            for period, folder in self.commit.folders.items()
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.files} ADD IF NOT EXISTS {partition_specs}"
            )

    def publish(self) -> None:
        """Point the view to this prepared version, then drop expired versions from the catalog."""
        query = self.query(self.commit.folders, prunable=True)
        create_or_alter_view(self.spark, self.name, self.path.rpartition("/")[0], query)
        if self.commit.number <= MAX_RETAINED_VERSIONS:
            return
        tables = self.spark.sql(
            f"SHOW TABLES IN {self.files.partition('.')[0]}"
        ).collect()
        table_names = sorted(f"{row.namespace}.{row.tableName}" for row in tables)
        version_pattern = re.compile(
            rf"{re.escape(self._stem)}_\d{{10}}_\w+", re.IGNORECASE
        )
        for expired_table in list(filter(version_pattern.fullmatch, table_names))[
            :-MAX_RETAINED_VERSIONS
        ]:
            if expired_table != self.files.lower():
                self.spark.sql(f"DROP TABLE IF EXISTS {expired_table}")

    def query(self, periods: Collection[int], prunable: bool = False) -> str:
        """Build the SQL that selects the rows in the given periods.

        If `prunable` is set, any filter on the table's date column scans only the partitions with
        matching dates, using dynamic partition pruning.
        """
        date_columns = {
            column.name for column in self._schema if column.dataType == DateType()
        }
        pruning_column = (
            self.layout.split_by
            if prunable and self.layout.split_by in date_columns
            else None
        )
        period_groups = defaultdict(list)
        for period in sorted(self.commit.folders.keys() & set(periods)):
            period_groups[period in self.commit.revised, period == UNDATED].append(
                period
            )
        empty_query = (
            f"SELECT * EXCEPT ({PARTITION_COLUMN}) FROM {self.files} WHERE false"
        )
        return (
            " UNION ALL ".join(
                self._select(group, pruning_column) for group in period_groups.values()
            )
            or empty_query
        )

    def _select(self, periods: list[int], pruning_column: str | None) -> str:
        columns = {name: f"`{name}`" for name in self._schema.names}
        periods_sql = ", ".join(map(str, periods))
        next_commit_prefix = get_appended_file_prefix(self.commit.number + 1)
        query = (
            f"SELECT *, _metadata.file_name AS stored_file FROM {self.files} "
            f"WHERE {PARTITION_COLUMN} IN ({periods_sql}) AND _metadata.file_name < '{next_commit_prefix}'"
        )
        if pruning_column and periods == [UNDATED]:
            columns[pruning_column] = f"CAST(NULL AS DATE) AS `{pruning_column}`"
        elif pruning_column:
            query = (
                f"SELECT /*+ BROADCAST(calendar) */ * FROM ({query}) AS stored "
                f"LEFT SEMI JOIN ({_CALENDAR_SQL.format(periods=periods_sql)}) AS calendar "
                f"ON stored.{PARTITION_COLUMN} = calendar.period AND stored.`{pruning_column}` = calendar.day"
            )
        if periods[0] in self.commit.revised:
            window_spec = (
                f"PARTITION BY {', '.join(self.layout.key)} ORDER BY stored_file DESC"
            )
            ranked_query = f"SELECT *, row_number() OVER ({window_spec}) AS stored_rank FROM ({query})"
            query = f"SELECT * FROM ({ranked_query}) WHERE stored_rank = 1"
        if self.layout.required:
            query = (
                f"SELECT * FROM ({query}) WHERE `{self.layout.required}` IS NOT NULL"
            )
        return f"SELECT {', '.join(columns.values())} FROM ({query})"

    @property
    def _stem(self) -> str:
        return self.name.replace(".", f"{FILES_SUFFIX}.")

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self.commit.schema)


def get_partition_path(folder: str, period: int) -> str:
    """Return the path of a period's partition under `folder`."""
    return f"{folder}/{PARTITION_COLUMN}={period}"


def get_appended_file_prefix(commit_number: int) -> str:
    """Return the name prefix for files a commit appends to a period. Names sort in commit order."""
    return f"{APPENDED_FILE_PREFIX}{commit_number:010d}-"


def create_database(spark: SparkSession, name: str, root: str) -> None:
    """Create a database if it is missing. Its location holds no table data, so it is safe to drop."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(f'{root}/_{name}')}"
        )


def create_or_alter_view(spark: SparkSession, name: str, root: str, query: str) -> None:
    """Create or alter a view atomically. `CREATE OR REPLACE` would drop it first."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        create_database(spark, name.partition(".")[0], root)
        spark.sql(f"CREATE VIEW {name} AS {query}")


def _quote_sql_string(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
