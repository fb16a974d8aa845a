"""Slowly changing dimension (SCD) Type 2 history: every version of a row with its validity period.

| Open version | Source row                 | Result                                            |
| ------------ | -------------------------- | ------------------------------------------------- |
| none (new)   | present                    | opens at its `updated_at`                         |
| all closed   | present                    | opens at the run time                             |
| present      | newer `updated_at`         | old version closes and new one opens at that time |
| present      | same or older `updated_at` | no change, even if values differ                  |
| present      | missing or duplicated      | closes at the run time                            |

Change detection uses only keys and timestamps, so wide rows of unchanged keys are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emberwind.functions.dates import timestamp_ntz_literal
from emberwind.functions.logic import all_of
from emberwind.operators.joins import apply_join_hint, prefilter_by_keys
from emberwind.schemas import TEXT, TIME, struct_of
from emberwind.storage.scratch import materialize

SCD_COLUMNS = struct_of(
    updated_at_ts=TIME, scd_id=TEXT, updated_at=TIME, valid_from=TIME, valid_to=TIME
)


@dataclass(frozen=True)
class TimestampVersioning:
    """SCD Type 2 strategy that identifies rows by `keys` and detects changes by `updated_at`.

    `null_as` maps key columns to the placeholder that replaces null; rows with a null in any other
    key column are not versioned. If `updated_at` is a load timestamp, every load opens new versions.
    """

    keys: Sequence[str]
    updated_at: str
    null_as: Mapping[str, str] = field(default_factory=dict)

    def schema(self, source: DataFrame) -> StructType:
        """Return the history table schema: the source columns followed by the SCD columns."""
        return StructType([*source.schema, *SCD_COLUMNS])

    def decide(
        self, history: DataFrame, source: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Return the changed or duplicated keys with `opens_at`, `closes_at` and `source_rows`."""
        return self._decisions(self._states(history, source), run_time)

    def _states(
        self, history: DataFrame, source: DataFrame, **compare_cols: Column
    ) -> DataFrame:
        """Return each key's source and open-version timestamps, and which `compare_cols` match."""
        key_cols = [self._key(name).alias(name) for name in self.keys]
        common_cols = [
            *key_cols,
            *(column.alias(name) for name, column in compare_cols.items()),
        ]
        open_updated_at = F.when(F.isnull("valid_to"), F.col("updated_at"))
        existing = history.select(
            *common_cols, open_updated_at.alias("_at"), F.lit(False).alias("_in_source")
        )
        incoming = source.select(
            *common_cols, self._age().alias("_at"), F.lit(True).alias("_in_source")
        )
        in_source = F.col("_in_source")
        updated_at = F.col("_at")

        def values_match(name: str) -> Column:
            side_filters = in_source, ~in_source & updated_at.isNotNull()
            new, old = (
                F.max(F.when(condition, F.col(name))) for condition in side_filters
            )
            return (new == old).alias(name)

        return (
            existing.union(incoming)
            .dropna(subset=list(self.keys))
            .groupBy(*self.keys)
            .agg(
                F.count_if(in_source).alias("source_rows"),
                F.bool_or(~in_source).alias("_known"),
                F.max(F.when(in_source, updated_at)).alias("_offered_at"),
                F.max(F.when(~in_source, updated_at)).alias("_open_at"),
                *map(values_match, compare_cols),
            )
        )

    def _decisions(self, states: DataFrame, run_time: datetime) -> DataFrame:
        run_ts = timestamp_ntz_literal(run_time)
        source_ts = F.col("_offered_at")
        open_ts = F.col("_open_at")
        has_one_row = F.col("source_rows") == 1
        superseded_at = F.when(has_one_row & (source_ts > open_ts), source_ts)
        inserted_at = F.when(F.col("_known"), run_ts).otherwise(source_ts)
        is_insert = has_one_row & source_ts.isNotNull() & open_ts.isNull()
        return states.select(
            *self.keys,
            "source_rows",
            F.when(is_insert, inserted_at).otherwise(superseded_at).alias("opens_at"),
            F.when(~has_one_row & open_ts.isNotNull(), run_ts)
            .otherwise(superseded_at)
            .alias("closes_at"),
        ).filter("opens_at IS NOT NULL OR closes_at IS NOT NULL OR source_rows > 1")

    def apply(
        self, history: DataFrame, source: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Return the history with versions closed and opened according to the output of `decide`."""
        changes = changes.withColumnsRenamed({name: f"_{name}" for name in self.keys})
        join_condition = self._same_key()
        keys_to_close = changes.dropna(subset="closes_at")
        existing_versions = history.join(
            keys_to_close, join_condition, "left"
        ).withColumn("valid_to", F.coalesce("valid_to", "closes_at"))
        new_versions = self._opened(
            source.join(changes.dropna(subset="opens_at"), join_condition)
        )
        return existing_versions.select(*history.columns).union(
            new_versions.select(*history.columns)
        )

    def repeated(self, source: DataFrame) -> DataFrame:
        """Return the duplicate keys in the source, with their row counts in `source_rows`."""
        keys_df = source.select(
            *(self._key(name).alias(name) for name in self.keys)
        ).dropna()
        counts = keys_df.groupBy(*self.keys).agg(F.count("*").alias("source_rows"))
        return counts.filter("source_rows > 1")

    def first_versions(self, source: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
        """Build the initial history, opening a version for every key not in `duplicate_keys`."""
        excluded_keys = duplicate_keys.select(
            *(F.col(name).alias(f"_{name}") for name in self.keys)
        )
        is_valid = all_of(
            column.isNotNull() for column in (*map(self._key, self.keys), self._age())
        )
        valid_df = source.filter(is_valid).join(
            apply_join_hint(excluded_keys), self._same_key(), "left_anti"
        )
        return self._opened(valid_df.withColumn("opens_at", self._age())).drop(
            "opens_at"
        )

    def _opened(self, df: DataFrame) -> DataFrame:
        id_cols = [*map(self._key, self.keys), F.col("opens_at"), self._age()]
        return df.withColumns(
            {
                "updated_at_ts": self._age(),
                "scd_id": F.md5(
                    F.concat_ws("\x1f", *(column.cast("string") for column in id_cols))
                ),
                "updated_at": self._age(),
                "valid_from": F.col("opens_at"),
                "valid_to": F.lit(None).cast(TIME),
            }
        )

    def _same_key(self) -> Column:
        return all_of(self._key(name) == F.col(f"_{name}") for name in self.keys)

    def _key(self, name: str) -> Column:
        return (
            F.coalesce(name, F.lit(self.null_as[name]))
            if name in self.null_as
            else F.col(name)
        )

    def _age(self) -> Column:
        return F.col(self.updated_at).cast(TIME)


@dataclass(frozen=True)
class ValueChangeVersioning(TimestampVersioning):
    """Like `TimestampVersioning`, but a newer row opens a version only if a value has changed.

    Comparisons are null-safe, and doubles are equal within `tolerance`. A key whose values have the
    same 64-bit hash on both sides is unchanged; only the remaining rows are shuffled and compared.
    """

    tolerance: float = 1e-6

    def decide(
        self, history: DataFrame, source: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Return the changed or duplicated keys with `opens_at`, `closes_at` and `source_rows`."""
        key_cols = [self._key(name).alias(name) for name in self.keys]
        value_fields = [
            f for f in source.schema if f.name not in (*self.keys, self.updated_at)
        ]
        value_names = [value_field.name for value_field in value_fields]
        # xxhash64 skips nulls, so include a null flag for each column.
        row_hash = F.xxhash64(F.lit(0), *value_names, *map(F.isnull, value_names))
        states = self._states(history, source, _agrees=row_hash)
        candidates = states.filter("source_rows <> 1 OR _agrees IS NOT TRUE")
        changes = materialize(self._decisions(candidates, run_time))

        updated_keys = changes.dropna(subset=["opens_at", "closes_at"]).select(
            *self.keys
        )
        values = F.struct(*value_names)
        existing, incoming = prefilter_by_keys(
            updated_keys,
            history.filter("valid_to IS NULL").select(*key_cols, values.alias("_old")),
            source.select(*key_cols, values.alias("_new")),
        )
        unchanged = existing.join(incoming, list(self.keys)).filter(
            all_of(map(self._same, value_fields))
        )
        unchanged_keys = unchanged.selectExpr(*self.keys, "1L AS source_rows")
        return changes.join(unchanged_keys, unchanged_keys.columns, "left_anti")

    def _same(self, value_field: StructField) -> Column:
        old = F.col("_old")[value_field.name]
        new = F.col("_new")[value_field.name]
        if isinstance(value_field.dataType, DoubleType):
            return old.eqNullSafe(new) | (F.abs(old - new) <= self.tolerance)
        return old.eqNullSafe(new)
