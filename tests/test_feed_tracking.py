"""Test fire growth rates and feed schema drift against hand-computed results."""

from emberwind.queries.health import feed_schema_drift
from emberwind.queries.trends import fire_growth
from tests import builders as make
from tests.builders import TODAY, at, day
from tests.comparison import assert_rows_equal


def test_growth_rates_skip_null_acreage_and_span_polling_gaps(ask):
    sizes = [
        (2, None),
        (3, 10),
        (3, 4),
        (3.25, 11),
        (3.5, None),
        (15.25, 71),
        (39.25, 70),
    ]
    sizes += [(39.75, 69.5), (50, None)]
    pages = [
        make.fire_page(
            n, "Alder", at(hour), [make.current_fire("Ridge", acres, at(0.5))]
        )
        for n, (hour, acres) in enumerate(sizes)
    ]
    edge_case_fires = [
        make.current_fire(None, 7, at(2)),
        make.current_fire("Undated", 1, at(0)),
    ]
    edge_case_fires[1]["attr_FireDiscoveryDateTime"] = 0
    pages += [make.fire_page(99, "Alder", at(1), edge_case_fires)] * 2
    assert_rows_equal(
        ask(fire_growth, fire_current_pages=pages).drop("city", "discovered_ms"),
        [
            ("Ridge", 8, at(2), at(50), 1.5, 10, 69.5, -24, 120),
            (None, 1, at(1), at(1), -1, 7, 7, None, None),
        ],
    )


def test_schema_drift_counts_fields_by_type_and_flags_new_ones(ask):
    # Synthetic payloads: a quoted number, a duplicate key, an empty object and non-object elements.
    baseline = '{"DateObserved": "x", "ParameterName": null, "AQI": 1.5}'
    drifted = '{"DateObserved": "x", "AQI": "15", "aqi": [1], "a.b": {}, "a.b": true}'
    bodies = [
        (-24, f"[{baseline}]"),
        (1, f'[{baseline}, {drifted}, {{}}, 7, null, "{{}}", [], {baseline}]'),
    ]
    bodies += [(-48, "[]"), (2, f"[{drifted}")]
    polls = [
        make.aqi_poll(hour, "Alder", at(hour)) | {"body": body} for hour, body in bodies
    ]
    null_field_poll = make.weather_poll(1, "Alder", at(0), [TODAY], temp_max=None)
    report_df = ask(
        feed_schema_drift, aqi_responses=polls * 2, weather_responses=[null_field_poll]
    )
    assert_rows_equal(
        report_df.filter("source = 'aqi_responses'").drop("source"),
        [
            (day(-1), "DateObserved", "string", 1, 1.0, True, False),
            (day(-1), "ParameterName", "null", 1, 1.0, True, False),
            (day(-1), "AQI", "number", 1, 1.0, True, False),
            (TODAY, "DateObserved", "string", 3, 0.75, True, False),
            (TODAY, "DateObserved", "missing", 1, 0.25, True, True),
            (TODAY, "ParameterName", "null", 2, 0.5, True, False),
            (TODAY, "ParameterName", "missing", 2, 0.5, True, True),
            (TODAY, "AQI", "number", 2, 0.5, True, False),
            (TODAY, "AQI", "string", 1, 0.25, True, True),
            (TODAY, "AQI", "missing", 1, 0.25, True, True),
            (TODAY, "aqi", "array", 1, 0.25, False, True),
            (TODAY, "a.b", "boolean", 1, 0.25, False, True),
        ],
    )
    weather_df = report_df.filter("source = 'weather_responses' AND is_expected")
    assert_rows_equal(weather_df.groupBy("kind").count(), [("array", 17), ("null", 1)])
