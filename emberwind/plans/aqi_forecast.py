"""AQI forecasts: a city's baseline AQI plus the weather-weighted impact of forecast fires."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.logic import any_of
from emberwind.functions.numbers import clamp, stable_round
from emberwind.functions.text import strip_whitespace
from emberwind.operators.scaling import (
    ColumnStats,
    merge_column_stats,
    spread_totals,
    compute_column_stats,
)
from emberwind.operators.seasonal import SeasonalModel
from emberwind.periods import years_before
from emberwind.plans.aqi_daily import compute_pollutant_peaks
from emberwind.plans.outlooks import get_latest_fire_forecast
from emberwind.schemas import AQI_OUTLOOK, CITY_DAY_KEY
from emberwind.storage.scratch import materialize

# Model parameters: years of history, the weights of scaled wind, temperature and dryness, the AQI
# added per fire and per acre, the default AQI for cities without history, and the AQI bounds.
HISTORY_YEARS = 5
WIND_WEIGHT = 0.5
TEMP_WEIGHT = 0.3
DRYNESS_WEIGHT = 0.2
AQI_PER_FIRE, AQI_PER_ACRE = 2, 0.02
DEFAULT_BASE_AQI = 50
AQI_BOUNDS = (0.0, 500.0)
DECIMALS = 2

FEATURES = {
    "wind": "wind_speed_10m_max",
    "temp": "temp_mean",
    "precip": "precipitation_sum",
}


def join_aqi_with_weather(
    aqi_daily: DataFrame, weather_daily: DataFrame, run_date: date
) -> DataFrame:
    """Left join the last five years of AQI rows, including duplicates, to the daily weather."""
    is_recent = F.col("date") >= years_before(run_date, HISTORY_YEARS)
    readings_df = aqi_daily.filter(is_recent & F.isnotnull("aqi")).select(
        *CITY_DAY_KEY, "parameter", "aqi"
    )
    feature_exprs = (f"{column} AS {name}" for name, column in FEATURES.items())
    return readings_df.join(
        weather_daily.selectExpr(*CITY_DAY_KEY, *feature_exprs), CITY_DAY_KEY, "left"
    )


def build_scaled_history(
    aqi_daily: DataFrame, weather_daily: DataFrame, run_date: date
) -> DataFrame:
    """Return `join_aqi_with_weather` with each feature mean-imputed and min-max scaled to 0..1."""
    history_df = join_aqi_with_weather(aqi_daily, weather_daily, run_date)
    global_stats = compute_column_stats(history_df, FEATURES)
    imputed = {name: stats.fill(F.col(name)) for name, stats in global_stats.items()}
    scaled = {
        f"{name}_norm": global_stats[name].scale(value)
        for name, value in imputed.items()
    }
    return history_df.withColumns(
        {**imputed, **scaled, "is_imputed": any_of(map(F.isnull, FEATURES))}
    )


@dataclass(frozen=True)
class AqiModel:
    """Per-city baselines and global weather statistics for forecasting AQI as of a run date."""

    baselines: DataFrame
    weather: dict[str, ColumnStats]
    has_history: bool
    run_date: date

    @classmethod
    def fit(
        cls, aqi_daily: DataFrame, weather_daily: DataFrame, run_date: date
    ) -> AqiModel:
        """Fit the model in a single pass over the history.

        Imputation and scaling are linear, so they are applied to per-city totals rather than to
        individual rows. The global statistics are derived from the same totals.
        """
        columns = ["aqi", *FEATURES]
        totals_df = materialize(
            join_aqi_with_weather(aqi_daily, weather_daily, run_date)
            .groupBy("city", "parameter")
            .agg(*map(spread_totals, columns))
        )
        global_stats = merge_column_stats(totals_df, columns)
        has_history = global_stats.pop("aqi").mean is not None
        return cls(
            _compute_city_baselines(totals_df, global_stats),
            global_stats,
            has_history,
            run_date,
        )

    def forecast(self, fire_outlook: DataFrame) -> DataFrame:
        """Forecast a clamped AQI and the dominant pollutant per day; null inputs get defaults."""
        zero_defaults = dict.fromkeys(
            ["weather_factor", "incident_count", "total_acres"], 0
        )
        days = self._days(fire_outlook).fillna(
            {"base_aqi": DEFAULT_BASE_AQI, **zero_defaults}
        )
        return self._issue(
            days, clamp(projected_aqi(F.col("weather_factor")), *AQI_BOUNDS)
        )

    def simple_forecast(self, fire_outlook: DataFrame) -> DataFrame:
        """Forecast an unclamped AQI, propagating nulls. Ignore weather if any feature is constant."""
        all_features_vary = all(stats.varies for stats in self.weather.values())
        factor = F.col("weather_factor") if all_features_vary else F.lit(0.0)
        return self._issue(self._days(fire_outlook), projected_aqi(factor)).drop(
            "parameter"
        )

    def _days(self, fire_outlook: DataFrame) -> DataFrame:
        fires_df = fire_outlook.filter(
            F.col("is_forecast") & F.lit(self.has_history)
        ).select(
            *CITY_DAY_KEY, "incident_count", "total_acres", "forecast_generated_at"
        )
        return get_latest_fire_forecast(fires_df).join(self.baselines, "city", "left")

    def _issue(self, days: DataFrame, aqi: Column) -> DataFrame:
        columns = {
            "aqi": stable_round(F.col("unrounded"), DECIMALS),
            "parameter": F.col("dominant_pollutant"),
            "is_forecast": F.lit(True),
            "forecast_generated_at": F.lit(self.run_date),
        }
        return (
            days.withColumn("unrounded", aqi)
            .withColumns(columns)
            .select(*AQI_OUTLOOK.names)
        )


def weather_factor(wind: Column, temp: Column, precip: Column) -> Column:
    """Compute how much wind, temperature and dryness amplify smoke, from features scaled to 0..1."""
    return WIND_WEIGHT * wind + TEMP_WEIGHT * temp + DRYNESS_WEIGHT * (1 - precip)


def projected_aqi(factor: Column) -> Column:
    """Return `base_aqi` plus the smoke impact of forecast fires, amplified by a weather factor."""
    smoke_impact = AQI_PER_FIRE * F.col("incident_count") + AQI_PER_ACRE * F.col(
        "total_acres"
    )
    return F.col("base_aqi") + smoke_impact * (1 + factor)


def _compute_city_baselines(
    totals_df: DataFrame, weather_stats: dict[str, ColumnStats]
) -> DataFrame:
    """Compute each city's mean AQI, weather factor, and pollutant with the highest mean AQI."""

    def sum_imputed(name: str) -> Column:
        null_count = F.col("aqi.known") - F.col(f"{name}.known")
        return F.sum(
            F.zeroifnull(f"{name}.total")
            + null_count * (weather_stats[name].mean or 0.0)
        ).alias(name)

    pollutants_df = (
        totals_df.filter("city IS NOT NULL")
        .groupBy("city", strip_whitespace("parameter").alias("pollutant"))
        .agg(
            F.sum("aqi.known").alias("rows"),
            F.sum("aqi.total").alias("aqi_total"),
            *map(sum_imputed, weather_stats),
        )
        .withColumn("mean_aqi", F.col("aqi_total") / F.col("rows"))
    )
    row_count = F.sum("rows")
    factor = weather_factor(
        *(weather_stats[name].scale(F.sum(name) / row_count) for name in FEATURES)
    )
    rank = F.struct(-F.col("mean_aqi"), "pollutant", "mean_aqi")
    top_pollutant = F.min(F.when(F.isnotnull("pollutant"), rank))
    return pollutants_df.groupBy("city").agg(
        row_count.alias("history_rows"),
        (F.sum("aqi_total") / row_count).alias("base_aqi"),
        factor.alias("weather_factor"),
        top_pollutant["pollutant"].alias("dominant_pollutant"),
        top_pollutant["mean_aqi"].alias("pollutant_aqi"),
    )


def seasonal_pollutant_forecast(aqi_daily: DataFrame, run_date: date) -> DataFrame:
    """Forecast a year of daily AQI per city and pollutant from each series' own seasonality."""
    peaks_df = compute_pollutant_peaks(aqi_daily)
    return SeasonalModel(peaks_df, ["city", "parameter"], ["aqi"], run_date).forecast()
