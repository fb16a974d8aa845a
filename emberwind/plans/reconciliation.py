"""Reconcile the stored daily tables against fresh backfills to preview what would change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.operators.rows import union_with_tag
from emberwind.plans.daily_tables import DailyTables
from emberwind.schemas import CITY_DAY_KEY

# Measures that the AQI forecast depends on, and the absolute tolerance for comparing them.
COMPARED_MEASURES = {
    "weather_daily": ("temp_mean", "precipitation_sum", "wind_speed_10m_max"),
    "aqi_daily": ("aqi",),
    "fire_daily": ("incident_count", "total_acres"),
}
TOLERANCE = 1e-6


def reconcile(stored: DailyTables, backfilled: DailyTables) -> DataFrame:
    """Count lost, added, unchanged and changed days per table, measure, city and year.

    If either side has duplicate rows for a city-day, its maximum value is used.
    """
    stored_tables = stored.by_name()
    backfilled_tables = backfilled.by_name()
    reports = {
        name: _compare_measures(stored_tables[name], backfilled_tables[name], measures)
        for name, measures in COMPARED_MEASURES.items()
    }
    return union_with_tag(reports, "table_name")


def _compare_measures(
    stored_df: DataFrame, backfilled_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare two tables by union and aggregation, which avoids join skew on large city-days."""
    is_old = F.col("side") == "old"

    def build_comparison_struct(measure: str) -> Column:
        value = F.col(measure).cast("double")
        old_value = F.max(F.when(is_old, value))
        new_value = F.max(F.when(~is_old, value))
        return F.struct(
            F.lit(measure).alias("measure"),
            old_value.alias("old"),
            new_value.alias("new"),
        )

    comparison_df = (
        union_with_tag({"old": stored_df, "new": backfilled_df}, "side")
        .filter("city IS NOT NULL AND date IS NOT NULL")
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.bool_and(is_old).alias("lost"),
            F.bool_and(~is_old).alias("added"),
            F.array(*map(build_comparison_struct, measures)).alias("values"),
        )
        .select(
            "city", F.year("date").alias("year"), "lost", "added", F.inline("values")
        )
    )
    abs_diff = F.expr("abs(new - old)")
    in_both = F.expr("NOT (lost OR added)")
    is_unchanged = F.coalesce(abs_diff <= TOLERANCE, F.expr("new <=> old"))
    return comparison_df.groupBy("measure", "city", "year").agg(
        F.count_if("lost").alias("lost_days"),
        F.count_if("added").alias("added_days"),
        F.count_if(in_both & is_unchanged).alias("same_days"),
        F.count_if(in_both & ~is_unchanged).alias("changed_days"),
        F.max(F.when(~is_unchanged, abs_diff)).alias("max_change"),
    )
