"""Mean imputation and min-max scaling using table-wide column statistics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnStats:
    """Mean, minimum and maximum of a column's non-null values; all None if there are none."""

    mean: float | None
    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        """Whether the column has at least two distinct values."""
        return self.low != self.high

    def fill(self, value: Column) -> Column:
        """Replace nulls with the column mean."""
        return F.coalesce(value, F.lit(self.mean).cast("double"))

    def scale(self, value: Column) -> Column:
        """Min-max scale the value to 0..1, or return 0 if the column is constant."""
        return (
            (value - self.low) / (self.high - self.low) if self.varies else F.lit(0.0)
        )


def spread_totals(column: str) -> Column:
    """Build the partial aggregate for `merge_column_stats`, aliased to the column name."""
    return F.struct(
        F.count(column).alias("known"),
        F.sum(column).alias("total"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    ).alias(column)


def merge_column_stats(
    totals_df: DataFrame, columns: Iterable[str]
) -> dict[str, ColumnStats]:
    """Merge the `spread_totals` of all groups. Only one row is collected to the driver."""
    stats_df = totals_df.agg(
        *(
            F.struct(
                F.try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.known")),
                F.min(f"{name}.low"),
                F.max(f"{name}.high"),
            ).alias(name)
            for name in columns
        )
    )
    return {
        name: ColumnStats(*values) for name, values in stats_df.first().asDict().items()
    }


def compute_column_stats(
    df: DataFrame, columns: Iterable[str]
) -> dict[str, ColumnStats]:
    """Compute the mean, minimum and maximum of each column over all rows."""
    columns = list(columns)
    return merge_column_stats(df.agg(*map(spread_totals, columns)), columns)
