"""Partitioned Parquet tables with atomic writes, registered in the Spark catalog.

Spark cannot merge into plain Parquet, and a failed overwrite loses the existing data. Each write
therefore stages its rows in a new directory, replaces a single commit record, and then points the
catalog at the new version. The record also holds progress metadata (`notes`), so a restarted job
knows what it has committed. Tables support one writer at a time, and data files are never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from threading import RLock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwind.operators.rows import upsert
from emberwind.storage.catalog import (
    APPENDED_FILE_PREFIX,
    Commit,
    TableVersion,
    get_appended_file_prefix,
    get_partition_path,
)
from emberwind.storage.files import Folder
from emberwind.storage.layout import (
    PARTITION_COLUMN,
    TableLayout,
    is_short_span,
    is_month_partition,
    overlaps_date_range,
)

# Compact a partition once its delta files exceed its base size by this many bytes.
REVISION_SLACK = 64 << 10
# Compact a partition once it has MANY_FILES appended files and holds less than SMALL_FILE_BYTES per
# appended file. This caps write amplification at SMALL_FILE_BYTES for each appended file.
MANY_FILES, SMALL_FILE_BYTES = 32, 4 << 20

_COMMIT_FILE = "_commit.json"
# Records multi-table commits. Stored in the tables' parent directory.
_RELEASE_FILE = "_release.json"
# Jobs run in concurrent threads, so hold this while a commit record and the catalog are out of sync.
_LOCK = RLock()


class StagedWrite(NamedTuple):
    """A pending commit whose data is staged, along with the commit it is based on."""

    table: Table
    base: Commit
    commit: Commit


@dataclass(frozen=True)
class Table:
    """A table stored at `path` and registered as `name`. Any write creates it if needed.

    If `held` is set, writes are staged and added to that list for a later `commit_atomically`.
    """

    spark: SparkSession
    name: str
    path: str
    layout: TableLayout = TableLayout()
    notes: Mapping[str, Any] = field(default_factory=dict)
    held: list[StagedWrite] | None = field(default=None, repr=False, compare=False)

    def noting(self, notes: Mapping[str, Any]) -> Table:
        """Return a handle that also records the given progress metadata with each write."""
        return replace(self, notes={**self.notes, **notes})

    def by_day(self, since: date | None = date.min) -> Table:
        """Return a handle that writes daily partitions for dates on or after `since`."""
        return replace(self, layout=replace(self.layout, days_from=since))

    def as_dealt(self) -> Table:
        """Return a handle that skips the shuffle, for input that already matches the layout."""
        return replace(self, layout=replace(self.layout, dealt=True))

    def fitted_to(self, rows: DataFrame) -> Table:
        """Return a handle that skips the shuffle if `rows` is already suitably distributed.

        The check scans the date column, so `rows` should be cheap to compute.
        """
        return (
            self.as_dealt()
            if self.layout.split_by and self.layout.suits(rows)
            else self
        )

    def progress(self) -> dict[str, Any]:
        """Return the latest committed value of each progress metadata key."""
        return self._current().progress

    def has_noted(self, notes: Mapping[str, Any]) -> bool:
        """Return whether the current progress metadata matches every entry in `notes`."""
        progress = self.progress()
        return all(
            key in progress and progress[key] == value for key, value in notes.items()
        )

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def periods(self, since: date = date.min, until: date = date.max) -> set[int]:
        """Return the existing partitions that overlap the inclusive date range."""
        return {
            period
            for period in self._current().folders
            if overlaps_date_range(period, since, until)
        }

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Collect the candidate partitions for `rows`. The date range bounds the result size."""
        periods_df = rows.select(
            F.explode(F.array(*self.layout.possible_periods()))
        ).distinct()
        return {row[0] for row in periods_df.collect()}

    def register(self) -> str:
        """Ensure the catalog reflects the latest commit and return the table name."""
        return self._published().name

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or the whole table. Date filters also prune."""
        version = self._published()
        if periods is None:
            return self.spark.table(self.name)
        return self.spark.sql(version.query(periods))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist, without recording progress metadata."""
        if not self.exists():
            autocommit_table = replace(self, notes={}, held=None)
            autocommit_table._commit(
                Commit(), uuid4().hex, schema=_schema_to_json(schema)
            )

    def overwrite(self, rows: DataFrame, keep_if_empty: bool = False) -> None:
        """Replace the schema and data. With `keep_if_empty`, empty input leaves both unchanged."""
        base = self._current()
        staging_dir = self._stage(rows)
        written_dirs = dict.fromkeys(self._periods_in(staging_dir), staging_dir)
        if keep_if_empty and not written_dirs and base.number:
            self._commit(base, staging_dir)
        else:
            self._commit(
                base,
                staging_dir,
                schema=_schema_to_json(rows.schema),
                folders=written_dirs,
                revised={},
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files in their partitions.

        The same commit compacts partitions that the previous write left with many small files.
        """
        base = self._current()
        to_compact = (
            self._fragmented(base, self._periods_in(base.id)) if base.number else ()
        )
        self.replace_periods(
            to_compact, self.read(to_compact).unionByName(rows) if to_compact else rows
        )

    def load(self, rows: DataFrame) -> None:
        """Append rows that are cheap to scan. Like `merge`, partition short date spans by day."""
        target, _ = self._about_to_take(rows)
        target.fitted_to(rows).replace_periods((), rows)

    def replace_periods(
        self, periods: Collection[int], rows: DataFrame, revising: bool = False
    ) -> None:
        """Drop the given partitions and append `rows` in a single commit.

        With `revising`, rows written to other partitions supersede existing rows with the same key.
        """
        base = self._current()
        schema = StructType.fromJson(base.schema) if base.number else rows.schema
        if set(rows.columns) != set(schema.names):
            raise ValueError(
                f"{self.name} has the columns {schema.names}, not {rows.columns}"
            )
        staging_dir = self._stage(rows.to(schema))
        written_dirs = dict.fromkeys(self._periods_in(staging_dir), staging_dir)
        retained_dirs = {
            period: folder
            for period, folder in base.folders.items()
            if period not in periods
        }
        base_sizes = {
            period: size
            for period, size in base.revised.items()
            if period in retained_dirs
        }
        if revising:
            base_sizes = {
                p: self._bytes(base, p) for p in written_dirs if p in retained_dirs
            } | base_sizes
        self._commit(
            base,
            staging_dir,
            schema=_schema_to_json(schema),
            folders=written_dirs | retained_dirs,
            revised=base_sizes,
        )

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite affected partitions and any with delta files as `merge_fn(existing, updates)`.

        Short date spans are partitioned by day, so the next merge rewrites only the days it
        affects. `updates` is evaluated several times, so stage it if it is expensive to compute.
        """
        target, affected_periods = self._about_to_take(updates)
        periods = affected_periods | self._current().revised.keys()
        target.replace_periods(periods, merge_fn(self.read(periods), updates))

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], unique: bool = False
    ) -> None:
        """Replace existing rows that match `updates` on `keys` and insert the remaining updates.

        Duplicate keys raise `ValueError`. Set `unique` to skip that check for deduplicated input.
        """
        if not (unique or updates.groupBy(*keys).count().filter("count > 1").isEmpty()):
            raise ValueError(
                f"the updates for {self.name} repeat a key of {list(keys)}"
            )
        self.merge(updates, lambda existing, incoming: upsert(existing, incoming, keys))

    def revise(self, updates: DataFrame) -> None:
        """Upsert with merge-on-read. `updates` must be staged and unique on the layout's key.

        Updates are appended to daily partitions as delta files, and readers take the latest row per
        key (null-safe). A daily partition is compacted only after doubling in size or accumulating
        many small files, which keeps the amortized cost proportional to the number of updates.
        """
        if not self.layout.key:
            raise ValueError(f"{self.name} has no key")
        target, affected_periods = self._about_to_take(updates)
        base = self._current()
        is_daily = target.layout.days_from == date.min
        size_limits = {
            p: 2 * size + REVISION_SLACK
            for p, size in base.revised.items()
            if p in affected_periods
        }
        to_rewrite = {
            period
            for period in affected_periods
            if is_month_partition(period) or not is_daily
        }
        to_rewrite |= {
            period
            for period, limit in size_limits.items()
            if self._bytes(base, period) > limit
        }
        to_rewrite |= self._fragmented(base, affected_periods)
        if to_rewrite & base.folders.keys():
            existing = self.read(to_rewrite)
            join_condition = [
                existing[name].eqNullSafe(updates[name]) for name in self.layout.key
            ]
            updates = existing.join(updates, join_condition, "left_anti").unionByName(
                updates
            )
        target.replace_periods(to_rewrite, updates, revising=True)

    @cached_property
    def _home(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def _folder_name(self) -> str:
        return self.path.rpartition("/")[2]

    def _about_to_take(self, updates: DataFrame) -> tuple[Table, set[int]]:
        self.create(updates.schema)
        periods = self.periods_of(updates)
        return self.by_day() if is_short_span(periods) else self, periods

    def _stage(self, rows: DataFrame) -> str:
        folder = uuid4().hex
        self.layout.arrange(rows).write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.path}/{folder}"
        )
        return folder

    def _periods_in(self, folder: str) -> list[int]:
        name_parts = (name.partition("=") for name in self._home.names(folder))
        return [
            int(period)
            for column, _, period in name_parts
            if column == PARTITION_COLUMN
        ]

    def _bytes(self, commit: Commit, period: int) -> int:
        return self._home.size(get_partition_path(commit.folders[period], period))

    def _fragmented(self, commit: Commit, periods: Collection[int]) -> set[int]:
        def needs_compaction(period: int) -> bool:
            file_names = self._home.names(
                get_partition_path(commit.folders[period], period)
            )
            num_appended = sum(
                name.startswith(APPENDED_FILE_PREFIX) for name in file_names
            )
            return (
                num_appended >= MANY_FILES
                and self._bytes(commit, period) < num_appended * SMALL_FILE_BYTES
            )

        existing_periods = (
            p for p in periods if commit.folders.get(p, commit.id) != commit.id
        )
        return set(filter(needs_compaction, existing_periods))

    def _current(self) -> Commit:
        with _LOCK:
            table_commit = Commit.of(_read_metadata(self._home, _COMMIT_FILE))
            release_commit = Commit.of(
                _read_metadata(self._parent, _RELEASE_FILE).get(self._folder_name, {})
            )
        return (
            release_commit
            if release_commit.number > table_commit.number
            and self._home.has(release_commit.id)
            else table_commit
        )

    def _version(self, commit: Commit) -> TableVersion:
        return TableVersion(self.spark, self.name, self.path, self.layout, commit)

    def _published(self) -> TableVersion:
        with _LOCK:
            version = self._version(self._current())
            if not version.commit.number:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            if not version.is_published():
                self._move_additions(version.commit)
                version.prepare()
                version.publish()
        return version

    def _commit(self, base: Commit, staging_dir: str, **changes: Any) -> None:
        progress = {**base.progress, **self.notes}
        commit = replace(
            base, number=base.number + 1, id=staging_dir, progress=progress, **changes
        )
        if not self._version(base).is_published() and base.number:
            self._published()
        self._version(commit).prepare()
        if self.held is None:
            commit_atomically([StagedWrite(self, base, commit)])
        else:
            self.held.append(StagedWrite(self, base, commit))

    def _move_additions(self, commit: Commit) -> None:
        """Move staged files into their existing partition directories. Idempotent.

        Earlier versions exclude these files by name, so readers never see a partial append.
        """
        existing_dirs = set(commit.folders.values()) - {commit.id}
        for period in self._periods_in(commit.id) if existing_dirs else ():
            if (folder := commit.folders[period]) != commit.id:
                source_dir = get_partition_path(commit.id, period)
                target_dir = get_partition_path(folder, period)
                for name in self._home.names(source_dir):
                    target_path = (
                        f"{target_dir}/{get_appended_file_prefix(commit.number)}{name}"
                    )
                    self._home.move(f"{source_dir}/{name}", target_path)


def commit_atomically(writes: Sequence[StagedWrite]) -> None:
    """Atomically commit staged writes to tables that share a parent directory.

    A single record is the commit point for all tables. Catalog entries are updated immediately
    afterwards or, if that fails, the next time each table is accessed.
    """
    commit_records = {table._folder_name: asdict(commit) for table, _, commit in writes}
    if len(commit_records) < len(writes):
        raise ValueError("a release takes one write per table")
    with _LOCK:
        for table, base, _ in writes:
            if table._current().id != base.id:
                raise RuntimeError(f"{table.name} was changed by another writer")
        if len(writes) > 1:
            parent = writes[0].table._parent
            parent.write_text(
                _RELEASE_FILE,
                json.dumps(_read_metadata(parent, _RELEASE_FILE) | commit_records),
            )
        for table, _, commit in writes:
            table._home.write_text(_COMMIT_FILE, json.dumps(asdict(commit)))
            table._move_additions(commit)
        for table, _, commit in writes:
            table._version(commit).publish()


def _read_metadata(folder: Folder, name: str) -> dict:
    return json.loads(folder.read_text(name)) if folder.has(name) else {}


def _schema_to_json(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()
