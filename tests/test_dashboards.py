"""Test that dashboard metrics count each city-day once, even if it has multiple mart rows."""

from emberwind.queries.marts import dashboard_extracts
from tests.builders import TODAY, aqi_day, day, fire_day, weather_day
from tests.comparison import to_tuples


def test_latest_day_and_forecast_dashboard_metrics(spark, inputs_of):
    def make_pollutant_rows(date):
        aqi_by_pollutant = {"OZONE": 40, "PM10": 160}
        return [
            aqi_day("Alder", date, aqi, parameter=name)
            for name, aqi in aqi_by_pollutant.items()
        ]

    inputs = inputs_of(
        weather_daily=[
            weather_day("Alder", TODAY),
            weather_day("Birch", TODAY, temp_mean=30),
        ],
        aqi_daily=make_pollutant_rows(TODAY),
        fire_daily=[fire_day("Alder", TODAY, 3)],
        fire_outlook=[
            fire_day("Alder", day(1), 6, 10),
            fire_day("Alder", day(20), 1, 5),
        ],
        aqi_outlook=make_pollutant_rows(day(1)),
    )
    rows = to_tuples(dashboard_extracts(spark, inputs.folder))
    metrics = {tuple(key): value for *key, value in rows}
    assert len(metrics) == len(rows)
    expected = {
        ("latest_day", "overview", None, TODAY, None, "incidents"): 3,
        ("latest_day", "overview", None, TODAY, None, "mean_temp"): 25,
        ("latest_day", "cities", "Alder", TODAY, None, "max_aqi"): 160,
        ("latest_day", "air_categories", None, TODAY, "Unhealthy", "city_days"): 1,
        ("latest_day", "air_categories", None, TODAY, "No reading", "city_days"): 1,
        ("forecast", "overview", None, None, None, "acres"): 15,
        (
            "forecast",
            "city_months",
            "Alder",
            TODAY.replace(day=1),
            None,
            "incidents",
        ): 6,
        ("forecast", "impact_tiers", None, None, "High", "bad_air_days"): 1,
        ("forecast", "air_ranges", None, None, "No forecast", "city_days"): 1,
        ("forecast", "pollutants", None, None, "PM10", "mean_aqi"): 160,
    }
    assert {key: metrics.get(key) for key in expected} == expected
