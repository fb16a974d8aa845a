"""A seasonal forecaster for any number of daily time series and measures.

Each daily forecast averages two estimates: the day-of-year mean, and the monthly level times the
day's typical ratio to that level. The monthly level is weighted towards last year. The result is
then scaled by the year-over-year ratio of the last 90 days.

All measures share the same aggregations, which reduce a series to 12 monthly rows and at most
366 daily rows. Means cover existing rows only, treating null as 0; missing days are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwind.functions.numbers import clamp, stable_round
from emberwind.operators.picking import mode_per_group
from emberwind.operators.rows import repartition_for_explode
from emberwind.periods import (
    HORIZON_DAYS,
    DateRange,
    forecast_window,
    training_window,
    years_before,
)

# Model parameters: last year's weight in the monthly level, the day-to-month ratio bounds, the
# year-over-year window, the bounds of the year-over-year scale, and the scale for new activity.
LAST_YEAR_WEIGHT = 0.55
SHARE_BOUNDS = (0.25, 4.0)
YOY_WINDOW_DAYS = 90
SCALE_BOUNDS = (0.5, 1.5)
NEW_ACTIVITY_SCALE = 1.15

# Means at or below these thresholds are treated as zero when used as a denominator.
MONTH_MEAN_EPSILON = 1e-9
PREVIOUS_MEAN_EPSILON = 1e-6

DECIMALS = 3
_ALL_MONTHS = 0


def blended_level(measure: str, weight: Column | float = LAST_YEAR_WEIGHT) -> Column:
    """Blend the last-year and overall monthly means of a `SeasonalModel.month_profile` row."""
    baseline = F.coalesce(f"{measure}_month_mean", f"{measure}_level")
    return (
        weight * F.coalesce(f"{measure}_prev_year_mean", baseline)
        + (1 - weight) * baseline
    )


def yoy_scale(current_mean: Column, previous_mean: Column) -> Column:
    """Return the clamped ratio of the recent mean to the mean of the same days a year earlier."""
    return (
        F.when(
            previous_mean > PREVIOUS_MEAN_EPSILON,
            clamp(current_mean / previous_mean, *SCALE_BOUNDS),
        )
        .when(current_mean > 0, NEW_ACTIVITY_SCALE)
        .otherwise(1.0)
    )


def prediction(measure: str, weight: Column | float = LAST_YEAR_WEIGHT) -> Column:
    """Return the unrounded forecast for a `SeasonalModel.terms` row, or 0 without history."""
    level = blended_level(measure, weight)
    day_mean = F.coalesce(f"{measure}_mean", level)
    day_ratio = F.coalesce(
        clamp(F.col(f"{measure}_relative"), *SHARE_BOUNDS), F.lit(1.0)
    )
    return F.greatest(
        F.col(f"{measure}_scale") * (day_mean + day_ratio * level) / 2, F.lit(0.0)
    )


def compute_month_labels(
    history_df: DataFrame, keys: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Return twelve rows per series with the most frequent labels of each calendar month.

    A month with no rows falls back to the series-wide mode; a month with only nulls stays null.
    """
    month_groups = F.explode(F.array(F.month("date"), F.lit(_ALL_MONTHS)))
    monthly_df = mode_per_group(
        history_df.withColumn("month", month_groups), [*keys, "month"], label_cols
    )
    series_labels = F.try_element_at("_months", F.lit(_ALL_MONTHS))
    return (
        _fill_missing_months(monthly_df, keys, label_cols)
        .withColumn("_month", F.coalesce("_month", series_labels))
        .select(*keys, "month", "_month.*")
    )


def forecast_days(months_df: DataFrame, run_date: date) -> DataFrame:
    """Explode each monthly row into the forecast days that fall in that calendar month."""
    window = forecast_window(run_date)
    today = F.lit(run_date)
    month_start = F.make_date("_year", "month", F.lit(1))
    first = F.greatest(F.datediff(month_start, today), F.lit(1))
    last = F.least(F.datediff(F.last_day(month_start), today), F.lit(HORIZON_DAYS))
    years = F.sequence(F.lit(window.first.year), F.lit(window.last.year))
    forecast_date = F.date_add(today, F.col("horizon_day"))
    return (
        months_df.withColumn("_year", F.explode(years))
        .withColumn(
            "horizon_day", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .withColumns({"date": forecast_date, "day_of_year": F.dayofyear(forecast_date)})
        .drop("_year")
    )


def _fill_missing_months(
    monthly_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *series_aggs: Column,
) -> DataFrame:
    """Return twelve rows per series, with `columns` in a `_month` struct (null if missing)."""
    month_map = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct(*columns)))
    )
    return (
        repartition_for_explode(monthly_df, keys)
        .groupBy(*keys)
        .agg(month_map.alias("_months"), *series_aggs)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("_month", F.try_element_at("_months", "month"))
    )


@dataclass(frozen=True)
class SeasonalModel:
    """Profiles and forecasts as of `run_date`, from at most one history row per series and date.

    Each measure's statistics are in columns named `<measure>_<statistic>`.
    """

    history: DataFrame
    keys: Sequence[str]
    measures: Sequence[str]
    run_date: date

    def levels(self) -> DataFrame:
        """Return each measure's `level`, `current_mean`, `previous_mean` and `scale` per series."""
        return self._month_totals().groupBy(*self.keys).agg(*self._levels())

    def month_profile(self) -> DataFrame:
        """Return `levels` for all twelve months, with `days`, `month_mean` and `prev_year_mean`."""
        mean_cols = [
            f"{name}_{period}_mean"
            for name in self.measures
            for period in ("month", "prev_year")
        ]
        return (
            _fill_missing_months(
                self._month_totals(), self.keys, ["days", *mean_cols], *self._levels()
            )
            .select("*", "_month.*")
            .drop("_months", "_month")
            .fillna({"days": 0})
        )

    def day_profile(self) -> DataFrame:
        """Return each measure's `mean` and month ratio (`relative`) per series and day of year."""
        # Each window partition is one calendar month of one series, so at most 5 * 31 rows.
        month_window = Window.partitionBy(*self.keys, "month")
        month_means = {
            f"{name}_month": F.avg(name).over(month_window) for name in self.measures
        }
        aggs = []
        for name in self.measures:
            month_mean = F.col(f"{name}_month")
            ratio = F.when(
                month_mean > MONTH_MEAN_EPSILON, F.col(name) / month_mean
            ).otherwise(1.0)
            aggs += [
                F.avg(name).alias(f"{name}_mean"),
                F.avg(ratio).alias(f"{name}_relative"),
            ]
        return (
            self._training_rows()
            .withColumns(month_means)
            .groupBy(*self.keys, F.dayofyear("date").alias("day_of_year"))
            .agg(F.count("*").alias("days"), *aggs)
        )

    def terms(self, months_df: DataFrame | None = None) -> DataFrame:
        """Return one row per series and forecast day, with all input columns for `prediction`.

        If given, `months_df` (one row per series and month) determines which series are forecast,
        and its other columns are passed through.
        """
        # The calendar bounds a series' size, so both profiles share one scan and shuffle by series.
        model = replace(
            self, history=repartition_for_explode(self._training_rows(), self.keys)
        )
        profile_df = model.month_profile()
        if months_df is not None:
            profile_df = repartition_for_explode(
                months_df.join(profile_df, [*self.keys, "month"], "left"), self.keys
            )
        days_df = forecast_days(profile_df, self.run_date)
        return days_df.join(model.day_profile(), [*self.keys, "day_of_year"], "left")

    def forecast(self, months_df: DataFrame | None = None) -> DataFrame:
        """Return the keys, other `months_df` columns, `date`, `horizon_day` and the predictions."""
        passthrough_cols = (
            self.keys if months_df is None else months_df.drop("month").columns
        )
        predictions = (prediction(name).alias(name) for name in self.measures)
        return (
            self.terms(months_df)
            .select(*passthrough_cols, "date", "horizon_day", *predictions)
            .withColumns(
                {name: stable_round(F.col(name), DECIMALS) for name in self.measures}
            )
        )

    def _training_rows(self) -> DataFrame:
        values = (
            F.zeroifnull(name).cast("double").alias(name) for name in self.measures
        )
        return self.history.filter(training_window(self.run_date).covers()).select(
            *self.keys, "date", F.month("date").alias("month"), *values
        )

    def _month_totals(self) -> DataFrame:
        is_current = DateRange.ending(self.run_date, YOY_WINDOW_DAYS).covers()
        is_previous = DateRange.ending(
            years_before(self.run_date, 1), YOY_WINDOW_DAYS
        ).covers()
        is_last_year = F.year("date") == self.run_date.year - 1

        aggs = []
        for name in self.measures:
            value = F.col(name)
            aggs += [
                F.avg(value).alias(f"{name}_month_mean"),
                F.avg(F.when(is_last_year, value)).alias(f"{name}_prev_year_mean"),
                F.sum(value).alias(f"{name}_total"),
                F.sum(F.when(is_current, value)).alias(f"{name}_current_total"),
                F.sum(F.when(is_previous, value)).alias(f"{name}_previous_total"),
            ]
        return (
            self._training_rows()
            .groupBy(*self.keys, "month")
            .agg(
                F.count("*").alias("days"),
                F.count_if(is_current).alias("current_days"),
                F.count_if(is_previous).alias("previous_days"),
                *aggs,
            )
        )

    def _levels(self) -> list[Column]:
        """Build the aggregates that roll monthly totals up to series-level statistics."""
        aggs = []
        for name in self.measures:
            level, current_mean, previous_mean = (
                F.zeroifnull(
                    F.try_divide(F.sum(f"{name}_{prefix}total"), F.sum(f"{prefix}days"))
                )
                for prefix in ("", "current_", "previous_")
            )
            aggs += [
                level.alias(f"{name}_level"),
                current_mean.alias(f"{name}_current_mean"),
                previous_mean.alias(f"{name}_previous_mean"),
                yoy_scale(current_mean, previous_mean).alias(f"{name}_scale"),
            ]
        return aggs
