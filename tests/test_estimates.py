"""Test sketch error bounds and that trained models beat simple baselines on held-out days."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwind.models import fire_day, next_day_aqi
from emberwind.models.city_clusters import PROFILE_FEATURES, cluster_cities
from emberwind.models.store import load_model
from emberwind.models.two_stage import TwoStageModel
from emberwind.plans.daily_tables import DailyTables
from emberwind.queries import models, trends
from emberwind.queries.catalog import load_sql
from emberwind.sources.inputs import Inputs
from tests.comparison import assert_rows_equal, run_sql, to_tuples

FIRST_SCORED = date(2025, 7, 1)
RUN_DATE = date(2025, 9, 15)


@pytest.fixture
def daily(spark, sample_dir):
    return DailyTables.read(Inputs(spark, sample_dir))


@pytest.fixture
def sql(sample_dir):
    return lambda query: run_sql(query, sample_dir).to_pandas()


def mean_squared_error(predicted, actual):
    return float(((predicted - actual) ** 2).mean(skipna=False))


def test_approx_percentiles_are_within_rank_error(spark, sample_dir, sql):
    readings = sql(load_sql("valid_readings")).groupby(["agency", "parameter_name"]).aqi
    estimates = to_tuples(trends.approx_aqi_percentiles(spark, sample_dir))
    assert len(estimates) == readings.ngroups
    for agency, parameter, count, *percentiles, max_aqi in estimates:
        values = readings.get_group((agency, parameter))
        assert (count, max_aqi) == (len(values), values.max())
        for probability, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_fires_are_within_tolerance(spark, sample_dir, sql):
    exact = sql(f"""
        SELECT city, fire_year, count(*) AS listed, count(DISTINCT irwin_id) AS fires
        FROM ({load_sql("fire_history_parse")})
        WHERE irwin_id IS NOT NULL AND fire_year IS NOT NULL
        GROUP BY CUBE (city, fire_year)
    """)
    merged = (
        trends.approx_distinct_fires(spark, sample_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (merged.features == merged.listed).all()
    assert (
        (merged.distinct_fires - merged.fires).abs()
        <= np.maximum(2, 0.05 * merged.fires)
    ).all()
    assert (merged.level.str.contains("city") == merged.city.notna()).all()
    assert (merged.level.str.contains("year") == merged.fire_year.notna()).all()


def test_saved_fire_classifier_beats_base_rate(
    spark, sample_dir, warehouse, daily, sql
):
    result_df = models.fire_day_classifier(spark, sample_dir, target=warehouse.root)
    examples = sql("""
        SELECT city, date, incident_count > 0 AS had_fire
        FROM fire_daily SEMI JOIN weather_daily USING (city, date) WHERE incident_count IS NOT NULL
    """)
    held_out = examples[examples.date.between(FIRST_SCORED, RUN_DATE)]
    assert_rows_equal(result_df.drop("probability"), held_out.itertuples(index=False))
    scores = result_df.toPandas()
    base_rate = examples[examples.date < FIRST_SCORED].had_fire.mean()
    assert scores.probability.between(0, 1).all()
    actual = scores.had_fire
    assert mean_squared_error(scores.probability, actual) < mean_squared_error(
        base_rate, actual
    )

    test_df = fire_day.build_examples(daily.fire, daily.weather).join(
        result_df, ["city", "date"], "semi"
    )
    assert_rows_equal(
        fire_day.score(load_model(warehouse, "fire_day"), test_df), result_df
    )


def test_next_day_model_beats_city_mean_baseline(spark, sample_dir, warehouse, sql):
    result_df = models.next_day_aqi_model(spark, sample_dir, target=warehouse.root)
    examples = sql(f"""
        WITH peaks AS ({load_sql("daily_aqi_peaks")})
        SELECT * FROM peaks a SEMI JOIN peaks eve ON eve.city = a.city AND eve.date = a.date - 1
    """)
    held_out = examples[examples.date.between(FIRST_SCORED, RUN_DATE)]
    assert_rows_equal(result_df.drop("predicted_aqi"), held_out.itertuples(index=False))
    scores = result_df.toPandas()
    training = examples[examples.date < FIRST_SCORED]
    baseline = scores.city.map(training.groupby("city").aqi.mean()).fillna(
        training.aqi.mean()
    )
    assert scores.predicted_aqi.between(0, 500).all()
    actual = scores.actual_aqi
    assert mean_squared_error(scores.predicted_aqi, actual) < mean_squared_error(
        baseline, actual
    )
    assert load_model(warehouse, "next_day_aqi")


def test_features_have_no_target_leakage(daily):
    def perturb_columns(df, *columns):
        is_held_out = F.col("date") >= FIRST_SCORED
        return df.withColumns(
            {
                name: F.when(is_held_out, F.abs(name) * 3 + 7).otherwise(F.col(name))
                for name in columns
            }
        )

    def select_first_scored_day(examples_df, features):
        return examples_df.where(F.col("date") == FIRST_SCORED).select(
            "city", *features
        )

    fire_df = perturb_columns(daily.fire, "incident_count", "total_acres")
    assert_rows_equal(
        select_first_scored_day(
            fire_day.build_examples(fire_df, daily.weather), fire_day.FEATURES
        ),
        select_first_scored_day(
            fire_day.build_examples(daily.fire, daily.weather), fire_day.FEATURES
        ),
    )
    aqi_df = perturb_columns(daily.aqi.where("aqi >= 0"), "aqi")
    perturbed = DailyTables(perturb_columns(daily.weather, "temp_max"), aqi_df, fire_df)
    assert_rows_equal(
        select_first_scored_day(
            next_day_aqi.examples(perturbed), next_day_aqi.FEATURES
        ),
        select_first_scored_day(next_day_aqi.examples(daily), next_day_aqi.FEATURES),
    )


def test_each_city_is_assigned_to_nearest_centroid(spark, sample_dir, sql):
    result_df = models.city_risk_clusters(spark, sample_dir)
    profiles = sql("""
        SELECT *
        FROM (SELECT city, avg(temp_mean), avg(precipitation_sum) FROM weather_daily GROUP BY 1)
        JOIN (SELECT city, avg(aqi) FROM aqi_daily GROUP BY 1) USING (city)
        JOIN (SELECT city, avg(incident_count) FROM fire_daily GROUP BY 1) USING (city)
    """)
    assert_rows_equal(
        result_df.drop("cluster"), profiles.dropna().itertuples(index=False)
    )
    cities = result_df.toPandas()
    means = cities[list(PROFILE_FEATURES)]
    scaled = (means - means.min()) / (means.max() - means.min())
    centroids = scaled.groupby(cities.cluster).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids.mean_incidents.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == cities.cluster).all()


@pytest.mark.parametrize(
    ("incidents", "clusters"),
    [([], []), ([4, 4], [1, 1]), ([9, 2, 9], [2, 1, 2]), ([1e-7, 0, 5], [2, 1, 3])],
)
def test_few_distinct_profiles_get_one_cluster_each(frame, incidents, clusters):
    schema = "city int, " + ", ".join(f"{name} double" for name in PROFILE_FEATURES)
    profiles_df = frame(
        schema, [(city, 20, 1, 50, count) for city, count in enumerate(incidents)]
    )
    assert_rows_equal(
        cluster_cities(profiles_df).select("city", "cluster"), enumerate(clusters)
    )


def test_two_stage_forecast_beats_mean_baseline_in_backtest(
    spark, sample_dir, warehouse, sql
):
    cutoff_date = date(2024, 9, 15)
    result_df = models.learned_two_stage_forecast(
        spark, sample_dir, cutoff_date, warehouse.root
    )
    forecast = result_df.toPandas()
    assert (
        forecast.groupby(["city", "parameter"], dropna=False).date.nunique() == 365
    ).all()
    actuals_queries = {
        "incident_count": (
            ["city"],
            "SELECT city, date, incident_count AS actual FROM fire_daily",
        ),
        "aqi": (
            ["city", "parameter"],
            "SELECT city, parameter, date, max(aqi) AS actual "
            "FROM aqi_daily WHERE aqi >= 0 GROUP BY ALL",
        ),
    }
    for measure, (series_keys, query) in actuals_queries.items():
        actuals = sql(query).dropna()
        baseline = (
            actuals[actuals.date <= cutoff_date]
            .groupby(series_keys)
            .actual.mean()
            .rename("flat")
        )
        merged = (
            forecast.drop_duplicates([*series_keys, "date"])
            .merge(actuals)
            .merge(baseline.reset_index())
        )
        assert mean_squared_error(merged[measure], merged.actual) < mean_squared_error(
            merged.flat, merged.actual
        )


def test_training_without_history_raises(inputs_of):
    with pytest.raises(ValueError, match="no examples"):
        TwoStageModel.fit(DailyTables.read(inputs_of()), RUN_DATE)
