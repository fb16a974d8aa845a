"""Build graph edges between events close in space and time, without comparing all nearby pairs."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.geo import EARTH_RADIUS_KM, chord_km
from emberwind.operators import spatial
from emberwind.operators.rows import union_all
from emberwind.storage.scratch import materialize

_CALENDAR_DAYS = date.max.toordinal() + 2


def build_proximity_graph(
    events: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Build a graph whose components are chains of events at most `radius_km` and one day apart.

    `events` has `latitude`, `longitude` and `date` columns. Returns the events with their `node`,
    and the edges (`source`, `target`). Space is divided into grid cells small enough that any two
    points in a cell are within the radius. A node is a (cell, date) pair, so a dense cluster of any
    size collapses to one node, and an event needs only one match in each of its few neighbor cells.
    """
    cell_id = _grid_cell_id(chord_km(radius_km) / math.sqrt(3))
    indexed_events = materialize(
        spatial.with_xyz(events)
        .withColumn("_patch", cell_id)
        .withColumn("node", _node(F.col("_patch")))
    )
    node_bounds = materialize(
        indexed_events.groupBy(F.col("node").alias("target")).agg(
            *spatial.bounding_box()
        )
    )
    next_day_edges = (
        indexed_events.selectExpr("node AS source", "node + 1 AS target")
        .distinct()
        .join(node_bounds, "target", "left_semi")
    )

    same_day_node = _node(F.col("_other_patch"))
    candidates = (
        indexed_events.select(
            "latitude", "longitude", "date", F.col("node").alias("source")
        )
        .join(
            _find_neighbor_cells(indexed_events, radius_km), ["latitude", "longitude"]
        )
        .withColumn(
            "target", F.explode(F.sequence(same_day_node - 1, same_day_node + 1))
        )
    )
    candidates = materialize(
        candidates.join(node_bounds, "target").filter(
            spatial.box_partly_in_reach(radius_km)
        )
    )
    # Node bounding boxes resolve most candidates. The rest use a semi join that stops at the first match.
    bbox_edges = materialize(
        candidates.filter(spatial.box_wholly_in_reach(radius_km))
        .select("source", "target")
        .distinct()
    )
    point_edges = (
        candidates.join(bbox_edges, ["source", "target"], "left_anti")
        .join(
            indexed_events.select("node", *spatial.POINT),
            (F.col("target") == F.col("node")) & spatial.point_in_reach(radius_km),
            "left_semi",
        )
        .select("source", "target")
    )
    return indexed_events.select(*events.columns, "node"), union_all(
        [next_day_edges, bbox_edges, point_edges]
    )


def _grid_cell_id(cell_size_km: float) -> Column:
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / cell_size_km) + 1
    if cells_per_axis**3 * _CALENDAR_DAYS >= 2**63:
        raise ValueError("the distance is too small to number every patch and day")
    x, y, z = (F.floor(F.col(axis) / cell_size_km) for axis in spatial.POINT)
    return (x * cells_per_axis + y) * cells_per_axis + z


def _node(cell_id: Column) -> Column:
    """Return the node ID for a grid cell on the row's date. Consecutive days get consecutive IDs."""
    return cell_id * _CALENDAR_DAYS + F.unix_date("date")


def _find_neighbor_cells(indexed_events: DataFrame, radius_km: float) -> DataFrame:
    """Pair each location with every higher-numbered cell that may have a point within the radius."""
    locations = indexed_events.select("latitude", "longitude", "_patch").distinct()
    # If any point in a cell is within the radius, all of its points are within twice the radius.
    cell_bounds = indexed_events.groupBy(F.col("_patch").alias("_other_patch")).agg(
        F.min(spatial.cube_of(2 * radius_km)).alias("_cube"), *spatial.bounding_box()
    )
    search_cubes = spatial.cubes_in_reach(locations, 2 * radius_km)
    return (
        search_cubes.join(cell_bounds.hint("merge"), "_cube")
        .filter(
            (F.col("_other_patch") > F.col("_patch"))
            & spatial.box_partly_in_reach(radius_km)
        )
        .select(*search_cubes.drop("_cube", "_patch").columns, "_other_patch")
        .withColumnsRenamed({"_centre_lat": "latitude", "_centre_lon": "longitude"})
    )
