"""Build graph edges between overlapping boxes, avoiding all-pairs comparisons in dense regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.logic import all_of
from emberwind.operators.components import spanning_forest
from emberwind.operators.joins import salted_join
from emberwind.operators.rows import union_all
from emberwind.storage.scratch import materialize

Axes = Sequence[tuple[str, str]]

# Maximum number of boxes in a cell for pairwise comparison.
CELL_CAPACITY = 128
# Target ratio of cell width to average box width, so that few boxes cross a cell boundary.
CELL_TO_BOX_RATIO = 8
MAX_SPLITS_PER_AXIS = 1 << 14


def build_overlap_edges(
    boxes: DataFrame, node_col: str, axes: Axes, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return edges (`source`, `target`) connecting exactly the nodes whose boxes transitively overlap.

    `axes` names the lower and upper bound columns of each dimension; touching boxes count as
    overlapping. The result is a sparse graph with the same connected components as the set of all
    overlapping pairs. Space is recursively split into cells, each handled in one of three ways:

    - with at most `capacity` boxes, they are compared pairwise and a spanning forest is kept;
    - with hubs, every node is linked to a single node. Hubs are one box that overlaps all others,
      or two that overlap each other and together overlap all others, as in a lattice of thin boxes;
    - otherwise the cell is split again.
    """
    bound_cols = (
        F.col(bound).cast("double").alias(bound) for axis in axes for bound in axis
    )
    boxes = boxes.select(
        F.col(node_col).alias("_node"), *bound_cols, F.lit(0).alias("_cell")
    )
    boxes = materialize(boxes.distinct())
    # All boxes start in one cell, so the broadcast stats are a single row.
    pending = boxes.join(F.broadcast(_compute_cell_stats(boxes, axes)), "_cell")
    edge_dfs = []
    while True:
        boxes = materialize(_split_cells(pending, axes))
        dense_cells = materialize(
            _compute_cell_stats(boxes, axes).filter(F.col("_boxes") > capacity)
        )
        if dense_cells.isEmpty():
            return union_all([*edge_dfs, _build_pairwise_edges(boxes, axes)])
        hub_flags = (
            salted_join(boxes, dense_cells, ["_cell"], "_boxes")
            .groupBy("_cell")
            .agg(_has_hubs(axes).alias("_has_hub"))
        )
        dense_cells = materialize(dense_cells.join(hub_flags, "_cell"))
        boxes_with_stats = salted_join(boxes, dense_cells, ["_cell"], "_boxes", "left")
        spokes = boxes_with_stats.filter("_has_hub AND _first_node != _node")
        edge_dfs += [
            _build_pairwise_edges(boxes_with_stats.filter("_has_hub IS NULL"), axes),
            spokes.selectExpr("_first_node AS source", "_node AS target"),
        ]
        pending = boxes_with_stats.filter("NOT _has_hub")


def _compute_cell_stats(boxes: DataFrame, axes: Axes) -> DataFrame:
    """Compute each cell's box count, smallest node, and split range and slab count per axis.

    The split range runs from the smallest upper bound to the largest lower bound. If it is empty,
    all boxes overlap on that axis.
    """
    target_slabs = []
    for low, high in axes:
        # The power mean weights very large boxes heavily, which bounds the mean replication factor.
        mean_width = F.pow(
            F.avg(F.pow(F.col(high) - F.col(low), len(axes))), 1 / len(axes)
        )
        range_width = F.max(low) - F.min(high)
        num_slabs = F.try_divide(range_width, CELL_TO_BOX_RATIO * mean_width)
        target_slabs.append(
            F.when(range_width > 0, F.least(num_slabs, F.lit(MAX_SPLITS_PER_AXIS)))
        )

    axis_stats = []
    for index, (low, high) in enumerate(axes):
        # Even a tightly packed cell must be split, so the axes with the most room get at least two slabs.
        min_slabs = F.when(
            2 * target_slabs[index] >= F.array_max(F.array(*target_slabs)), 2
        ).otherwise(1)
        axis_stats += [
            F.min(high).alias(f"_start{index}"),
            F.max(low).alias(f"_end{index}"),
            F.greatest(F.floor(target_slabs[index]), min_slabs).alias(f"_slabs{index}"),
        ]
    return boxes.groupBy("_cell").agg(
        F.count("*").alias("_boxes"), F.min("_node").alias("_first_node"), *axis_stats
    )


def _has_hubs(axes: Axes) -> Column:
    """Return an aggregate expression that checks whether a cell contains hub boxes.

    Each box is reduced to a bitmask of the axes it spans, meaning those on which it overlaps all
    other boxes. Two boxes that together span every axis are guaranteed to overlap.
    """
    axis_bits = (
        F.expr(f"IF({low} <= _start{index} AND {high} >= _end{index}, {1 << index}, 0)")
        for index, (low, high) in enumerate(axes)
    )
    masks = F.collect_set(sum(axis_bits))

    def span_all_axes(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b) == (1 << len(axes)) - 1

    def are_hubs(a: Column, b: Column) -> Column:
        return span_all_axes(a, b) & F.forall(
            masks, lambda mask: span_all_axes(mask, a) | span_all_axes(mask, b)
        )

    return F.exists(masks, lambda a: F.exists(masks, lambda b: are_hubs(a, b)))


def _split_cells(boxes: DataFrame, axes: Axes) -> DataFrame:
    """Replicate each box to every subcell it intersects.

    A split separates the box that ends first from the one that starts last, so every subcell has
    fewer boxes than its parent. Hash collisions merge subcells, which does not affect correctness.
    """
    for index, bounds in enumerate(axes):
        start, end, num_slabs = (
            F.col(f"_{name}{index}") for name in ("start", "end", "slabs")
        )
        first_slab, last_slab = (
            F.when(bound <= start, 0)
            .when(bound >= end, num_slabs - 1)
            .otherwise(
                F.least(
                    F.floor(F.try_divide(bound - start, end - start) * num_slabs),
                    num_slabs - 1,
                )
            )
            for bound in map(F.col, bounds)
        )
        boxes = boxes.withColumn(
            f"_slab{index}", F.explode(F.sequence(first_slab, last_slab))
        )
    subcell_id = F.xxhash64("_cell", *(f"_slab{index}" for index in range(len(axes))))
    return boxes.select(
        "_node", *(bound for axis in axes for bound in axis), subcell_id.alias("_cell")
    )


def _build_pairwise_edges(boxes: DataFrame, axes: Axes) -> DataFrame:
    overlaps = all_of(
        F.expr(f"a.{low} <= b.{high} AND b.{low} <= a.{high}") for low, high in axes
    )
    is_candidate_pair = F.expr("a._cell = b._cell AND a._node < b._node")
    return spanning_forest(
        boxes.alias("a")
        .join(boxes.alias("b"), is_candidate_pair & overlaps)
        .selectExpr("a._node AS source", "b._node AS target")
    )
