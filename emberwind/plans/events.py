"""Events spanning multiple days and locations: hazard streaks, fire complexes and smoke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions import air, fire, weather
from emberwind.operators.components import connected_components
from emberwind.operators.joins import salted_join
from emberwind.operators.overlaps import build_overlap_edges
from emberwind.operators.proximity import build_proximity_graph
from emberwind.operators.rows import union_all, union_with_tag
from emberwind.operators.series import streaks
from emberwind.operators.spatial import radius_subtotals
from emberwind.plans.daily_tables import DailyTables
from emberwind.plans.matching import MONITOR_RADIUS_KM
from emberwind.schemas import CITY_DAY_KEY
from emberwind.sources.monitors import valid_readings
from emberwind.sources.perimeters import get_valid_perimeters, with_fire_date
from emberwind.storage.scratch import materialize

# Intersecting perimeters belong to the same complex if discovered at most this many days apart.
COMPLEX_DAYS = 14
# Smoke impact compares this many days before and from discovery, for fires of at least this size.
SMOKE_DAYS = 3
SMOKE_MIN_ACRES = 100


def find_hazard_streaks(daily_tables: DailyTables) -> DataFrame:
    """Find each city's runs of consecutive days with high heat, wind, AQI or fire counts."""
    value = F.col("value")
    hazards = {
        "heat": (daily_tables.weather, "temp_max", value >= weather.HEAT_WAVE),
        "wind": (
            daily_tables.weather,
            "wind_speed_10m_max",
            value >= weather.HIGH_WIND,
        ),
        "air": (daily_tables.aqi, "aqi", value > air.HIGH_AQI),
        "fire": (daily_tables.fire, "incident_count", value >= fire.HIGH_INCIDENTS),
    }
    days_by_hazard = {
        hazard: df.select(*CITY_DAY_KEY, F.col(measure).alias("value")).filter(
            condition
        )
        for hazard, (df, measure, condition) in hazards.items()
    }
    hazard_days_df = union_with_tag(days_by_hazard, "hazard").dropna(
        subset=CITY_DAY_KEY
    )
    return streaks(hazard_days_df, ["city", "hazard"], "value")


def assign_fire_complexes(perimeters_df: DataFrame) -> DataFrame:
    """Assign each perimeter to a complex: a component connected by fire ID or space-time overlap."""
    perimeter_id = F.col("perimeter_id")
    nodes_df = materialize(_with_fire_node(perimeters_df))

    # Two dates are within COMPLEX_DAYS if and only if the intervals starting on them overlap.
    epoch_day = F.unix_date("fire_date")
    boxes_df = (
        get_valid_perimeters(nodes_df)
        .filter("fire_date IS NOT NULL")
        .withColumns({"first_day": epoch_day, "last_day": epoch_day + COMPLEX_DAYS})
    )
    axes = [("min_lon", "max_lon"), ("min_lat", "max_lat"), ("first_day", "last_day")]
    members_df = _with_component(
        with_fire_date(nodes_df), build_overlap_edges(boxes_df, "node", axes)
    )
    members_df = materialize(
        members_df.select(
            perimeter_id, "component", "fire_date", "acres", "stands_for_fire"
        )
    )
    complexes_df = members_df.groupBy("component").agg(
        F.min(perimeter_id).alias("complex_id"),
        F.count("*").alias("perimeters"),
        F.count_if("stands_for_fire").alias("fires"),
        F.min("fire_date").alias("first_date"),
        F.max("acres").alias("max_acres"),
    )
    return salted_join(
        members_df.select(perimeter_id, "component"),
        materialize(complexes_df),
        ["component"],
        "perimeters",
    ).drop("component")


def _with_fire_node(perimeters_df: DataFrame) -> DataFrame:
    """Add `node`, the fire's lowest perimeter ID, so perimeters of the same fire need no edges."""
    perimeter_id = F.col("perimeter_id")
    pruned_df = perimeters_df.drop("incident", "agency", "incident_type")
    identified_df = pruned_df.filter("irwin_id IS NOT NULL")
    fires_df = identified_df.groupBy("irwin_id").agg(
        F.min(perimeter_id).alias("node"), F.count("*").alias("maps")
    )
    node_dfs = [
        salted_join(identified_df, materialize(fires_df), ["irwin_id"], "maps"),
        pruned_df.filter("irwin_id IS NULL").withColumn("node", perimeter_id),
    ]
    is_representative = F.isnotnull("irwin_id") & (perimeter_id == F.col("node"))
    return (
        union_all(node_dfs)
        .withColumn("stands_for_fire", is_representative)
        .drop("irwin_id", "maps")
    )


def find_smoke_episodes(aqi_daily: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return one row per episode: high-AQI city-days connected by neighbouring cities and days."""
    high_aqi_df = (
        aqi_daily.filter((F.col("aqi") > air.HIGH_AQI) & F.isnotnull("date"))
        .groupBy(*CITY_DAY_KEY)
        .agg(F.max("aqi").alias("aqi"))
        .join(cities_df, "city")
    )
    start = F.min(F.struct("date", "city"))
    return (
        _with_component(*build_proximity_graph(high_aqi_df, MONITOR_RADIUS_KM))
        .groupBy("component")
        .agg(
            start["date"].alias("start_date"),
            start["city"].alias("first_city"),
            F.max("date").alias("end_date"),
            F.count("*").alias("city_days"),
            F.count_distinct("city").alias("cities"),
            F.max("aqi").alias("peak_aqi"),
        )
        .drop("component")
    )


def _with_component(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node`; an isolated node is its own component."""
    labelled_df = df.join(connected_components(edges_df), "node", "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def compute_smoke_impact(perimeters_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Aggregate monitor readings near each large perimeter's centre before and after discovery."""
    is_large = F.col("acres") >= SMOKE_MIN_ACRES
    fires_df = get_valid_perimeters(perimeters_df).filter(
        is_large & F.isnotnull("fire_date")
    )
    day_offsets = F.explode(F.sequence(F.lit(-SMOKE_DAYS), F.lit(SMOKE_DAYS - 1)))
    fire_days_df = fires_df.withColumn("shift", day_offsets).selectExpr(
        "perimeter_id",
        "shift >= 0 AS is_after",
        "date_add(fire_date, shift) AS date",
        "(min_lat + max_lat) / 2 AS latitude",
        "(min_lon + max_lon) / 2 AS longitude",
    )
    readings_df = valid_readings(lines_df).selectExpr(
        "date",
        "latitude",
        "longitude",
        "1L AS readings",
        "aqi AS aqi_total",
        "aqi AS aqi_max",
    )
    agg_fns = {"readings": F.sum, "aqi_total": F.sum, "aqi_max": F.max}

    def build_period_aggs(name: str, condition: Column) -> list[Column]:
        count, total = (
            F.sum(F.when(condition, F.col(c))) for c in ("readings", "aqi_total")
        )
        return [
            count.alias(f"readings_{name}"),
            (total / count).alias(f"mean_aqi_{name}"),
        ]

    is_after = F.col("is_after")
    smoke_df = (
        radius_subtotals(
            fire_days_df, readings_df, MONITOR_RADIUS_KM, ["date"], agg_fns
        )
        .groupBy("perimeter_id")
        .agg(
            *build_period_aggs("before", ~is_after),
            *build_period_aggs("after", is_after),
            F.max(F.when(is_after, F.col("aqi_max"))).alias("max_aqi_after"),
        )
    )
    return (
        fires_df.select("perimeter_id", "fire_date", "acres")
        .join(smoke_df, "perimeter_id", "left")
        .fillna(0, ["readings_before", "readings_after"])
    )
