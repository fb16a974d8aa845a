"""Compare grid joins and connected components with brute-force pairwise implementations."""

import math
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from emberwind.operators.components import connected_components
from emberwind.operators.joins import ROWS_PER_SALT_CONF_KEY
from emberwind.operators.overlaps import build_overlap_edges
from emberwind.operators.proximity import build_proximity_graph
from tests.builders import day
from tests.comparison import to_tuples

POSITION_SCHEMA = "latitude double, longitude double"
# Covers the equator at the prime meridian and antimeridian, a mid-latitude, and both poles.
CLUSTER_CENTERS = [(0, 0), (0, 180), (67, 180), (35, -112), (90, 0), (-89.7, 40)]


def generate_positions(rng, count, centers=CLUSTER_CENTERS, spread=0.9):
    for position_id in range(count):
        lat, lon = rng.choice(centers)
        lon += rng.uniform(-spread, spread) * (200 if abs(lat) > 89 else 1)
        lat += rng.uniform(-spread, spread)
        yield position_id, max(-90, min(90, lat)), (lon + 180) % 360 - 180


def haversine_km(row_a, row_b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, row[1:3]) for row in (row_a, row_b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def find_connected_components(nodes, edges):
    """Compute connected components in memory by merging node sets."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in component_by_node[source]:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_handles_long_chain_and_star_across_partitions(
    frame, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    chain = [(n, n + 1) for n in range(300) if n != 120]
    edges = [*chain, *((-1, -n) for n in range(2, 400)), (2**62, 2**62)]
    labels_df = connected_components(
        frame("source bigint, target bigint", edges), edges_in_memory=100
    )
    nodes = {node for edge in edges for node in edge}
    actual = to_tuples(labels_df.groupBy("component").agg(F.collect_list("node")))
    expected = find_connected_components(nodes, edges)
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, expected)
    )


def test_overlap_components_match_brute_force(frame):
    rng, sizes = Random(6), [0, 0, 1, 1, 2, 3]
    corners = [(n, rng.randrange(45), rng.randrange(45)) for n in range(400)]
    boxes = [
        (n, x, x + rng.choice(sizes), y, y + rng.choice(sizes)) for n, x, y in corners
    ]
    boxes.append((400, 10, 10, -1000, 1000))
    boxes_df = frame("id bigint, x0 double, x1 double, y0 double, y1 double", boxes)
    edges = to_tuples(
        build_overlap_edges(boxes_df, "id", [("x0", "x1"), ("y0", "y1")], capacity=6)
    )
    pairs = [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4]
    ]
    assert find_connected_components(range(401), edges) == find_connected_components(
        range(401), pairs
    )


def test_edge_count_is_linear_for_densely_overlapping_boxes(frame, configure):
    configure(ROWS_PER_SALT_CONF_KEY, "100")
    rng = Random(7)
    starts = [(n, 50 * (n % 2) + rng.random()) for n in range(4000)]
    intervals_df = frame(
        "id bigint, low double, high double", [(n, x, x + 1) for n, x in starts]
    )
    edges = to_tuples(build_overlap_edges(intervals_df, "id", [("low", "high")]))
    assert len(edges) < 3 * len(starts)
    assert len(find_connected_components(range(4000), edges)) == 2


@pytest.mark.parametrize("size", [100, 400, 1600])
def test_edge_count_is_linear_for_grid_of_intersecting_thin_boxes(frame, size):
    boxes = [(n, 0, size, n, n + 0.1) for n in range(size)]
    boxes += [(size + n, n, n + 0.1, 0, size) for n in range(size)] + [
        (-1, 0.5, 0.6, 0.5, 0.6)
    ]
    boxes_df = frame("id bigint, x0 double, x1 double, y0 double, y1 double", boxes)
    edges = to_tuples(build_overlap_edges(boxes_df, "id", [("x0", "x1"), ("y0", "y1")]))
    assert len(edges) < 5 * len(boxes)
    assert sorted(map(len, find_connected_components(range(-1, 2 * size), edges))) == [
        1,
        2 * size,
    ]


def test_proximity_components_match_brute_force(frame):
    rng = Random(8)
    positions = list(generate_positions(rng, 250, CLUSTER_CENTERS[2:5], spread=1.2))
    dates = [day(offset) for offset in (0, 1, 3, 6, 7, 8, 10)]
    events = [(n, *rng.choice(positions)[1:], rng.choice(dates)) for n in range(450)]
    event_nodes_df, edges_df = build_proximity_graph(
        frame(f"event int, {POSITION_SCHEMA}, date date", events), 60.0
    )
    node_by_event = dict(to_tuples(event_nodes_df.select("event", "node")))
    actual = {
        frozenset(event for event, node in node_by_event.items() if node in component)
        for component in find_connected_components(
            node_by_event.values(), to_tuples(edges_df)
        )
    }
    pairs = [
        (a[0], b[0])
        for a, b in combinations(events, 2)
        if abs((a[3] - b[3]).days) <= 1 and haversine_km(a, b) <= 60
    ]
    assert actual == find_connected_components(range(450), pairs)
