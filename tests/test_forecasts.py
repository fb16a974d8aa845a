"""Test fire and AQI forecasts against hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from emberwind.jobs import forecasts, ingest
from emberwind.operators.seasonal import SeasonalModel, compute_month_labels
from emberwind.plans import fire_forecast
from emberwind.plans.aqi_forecast import AqiModel
from emberwind.schemas import AQI_DAILY, FIRE_DAILY, FIRE_OUTLOOK, WEATHER_DAILY
from tests.builders import TODAY, aqi_day, day, fire_day, weather_day, write_inputs
from tests.comparison import assert_rows_equal, to_tuples


def test_seasonal_forecast_falls_back_from_day_to_month_to_level(frame):
    history = [(2024, 1, 1, 1), (2024, 1, 3, 11), (2025, 1, 1, 4), (2025, 1, 2, None)]
    rows = [("a", date(*ymd), value) for *ymd, value in [*history, (2025, 1, 3, 999)]]
    model = SeasonalModel(
        frame("k string, date date, v int", rows), ["k"], ["v"], date(2025, 1, 2)
    )
    forecast = dict(to_tuples(model.forecast().select("date", "v")))
    # The January level is 0.55 * 6 + 0.45 * 4 = 5.1, and the scale factor 2 / 1 is capped at 1.5.
    assert forecast[date(2025, 1, 3)] == round((11 + 2.75 * 5.1) / 2 * 1.5, 3) == 18.769
    assert forecast[date(2025, 1, 4)] == 7.65
    assert forecast[date(2025, 2, 1)] == 6.0


@pytest.mark.parametrize("run_date", [date(2023, 12, 31), date(2024, 2, 29)])
def test_city_with_only_future_rows_gets_full_year_zero_forecast(frame, run_date):
    history_df = frame(
        FIRE_DAILY, [fire_day("Alder", TODAY, 7, most_common_agency="Parks")]
    )
    forecast_df = fire_forecast.forecast(history_df, run_date).selectExpr(
        "horizon_day",
        "datediff(date, forecast_generated_at)",
        "incident_count",
        "most_common_agency",
    )
    assert_rows_equal(
        forecast_df, [(horizon, horizon, 0, "Parks") for horizon in range(1, 366)]
    )


def test_only_months_without_rows_fall_back_to_overall_label(frame):
    rows = [("a", date(2025, 1, 1), "x"), ("a", date(2025, 2, 1), None)]
    labels_df = compute_month_labels(
        frame("k string, date date, label string", rows), ["k"], ["label"]
    )
    assert_rows_equal(
        labels_df, [("a", month, None if month == 2 else "x") for month in range(1, 13)]
    )


@pytest.mark.parametrize(
    ("rain_in_b", "simple", "guarded"),
    [
        (10, [59.6, 108.4, None], [59.6, 108.4, 56]),
        (0, [56, 106, None], [59.6, 109.6, 56]),
    ],
)
def test_aqi_forecasts_with_varying_and_constant_precipitation(
    frame, rain_in_b, simple, guarded
):
    history = [
        ("A", day(-2), 40, "OZONE", 10, 10, 0),
        ("A", day(-1), 60, "PM2.5\t", 30, 30, 0),
        ("B", day(-1), 100, "PM10", None, 20, rain_in_b),
    ]
    aqi_rows = [
        aqi_day(city, obs_date, value, parameter=name)
        for city, obs_date, value, name, *_ in history
    ]
    weather_rows = [
        weather_day(
            city,
            obs_date,
            wind_speed_10m_max=wind,
            temp_mean=temp,
            precipitation_sum=rain,
        )
        for city, obs_date, *_, wind, temp, rain in history
    ]
    outlook = [fire_day(city, day(1), 2, 100, is_forecast=True) for city in "ABC"]
    outlook_df = frame(FIRE_OUTLOOK, outlook)
    model = AqiModel.fit(
        frame(AQI_DAILY, aqi_rows), frame(WEATHER_DAILY, weather_rows), TODAY
    )
    assert_rows_equal(
        model.simple_forecast(outlook_df).select("city", "aqi"), zip("ABC", simple)
    )
    assert_rows_equal(
        model.forecast(outlook_df).select("city", "aqi", "parameter"),
        zip("ABC", guarded, ["PM2.5", "PM10", None]),
    )


def test_empty_history_clears_only_simple_forecast(inputs_of, warehouse, frame):
    outlook = [fire_day("Alder", day(1), 2, is_forecast=True)]
    jobs = {
        "fire_outlook": forecasts.forecast_fires,
        "aqi_outlook": forecasts.forecast_aqi,
        "aqi_outlook_simple": forecasts.forecast_aqi_simple,
    }
    for table, job in jobs.items():
        warehouse.store(table, frame(FIRE_OUTLOOK, outlook))
        job(inputs_of(fire_outlook=outlook), warehouse, TODAY)
    assert [warehouse.read(table).count() for table in jobs] == [1, 1, 0]


def test_view_reflects_warehouse_updates_across_sessions(
    spark, inputs_of, warehouse, frame
):
    reader_session = spark.newSession()
    view = f"{warehouse.database}.{forecasts.FIRE_VIEW}"
    ingest.import_legacy_tables(
        inputs_of(fire_daily=[fire_day("Alder", day(-1), 1)]), warehouse, "fire_daily"
    )
    forecasts.forecast_fires(warehouse, warehouse, TODAY)
    assert reader_session.table(view).count() == 1 + 365
    warehouse.table("fire_daily").append(
        frame(FIRE_DAILY, [fire_day("Alder", TODAY, 1)])
    )
    warehouse.table("fire_outlook").overwrite(frame(FIRE_OUTLOOK, []))
    assert reader_session.table(view).count() == 2


def test_view_reflects_input_file_updates(spark, inputs_of, warehouse):
    inputs = inputs_of()
    view = f"{warehouse.database}.{forecasts.FIRE_VIEW}"
    assert forecasts.publish_fire_view(warehouse, inputs, inputs).isEmpty()
    write_inputs(Path(inputs.folder), {"fire_daily": [fire_day("Alder", TODAY, 1)]})
    assert_rows_equal(
        spark.table(view).select("is_forecast", "horizon_day"), [(False, 0)]
    )
