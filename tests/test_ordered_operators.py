"""Compare skew-resistant grouping and ordering operators with pure Python implementations."""

from collections import Counter
from itertools import groupby
from random import Random

from pyspark.sql import functions as F

from emberwind.operators.picking import mode_per_group
from tests.builders import at, day
from tests.comparison import assert_rows_equal


def random_skewed_key(rng):
    return rng.choice(["hot"] * 5 + ["a", "b", "c"])


def test_mode_breaks_ties_by_smallest_value_and_counts_each_row_once(frame):
    rng = Random(1)
    labels = [None, "", "a", "B", "é"]
    rows = [
        (rng.randrange(40), rng.choice(labels), rng.choice(labels), 2)
        for _ in range(120)
    ]

    def compute_mode(values):
        counts = Counter(value for value in values if value is not None)
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    groups = {key: [row for row in rows if row[0] == key] for key, *_ in rows}
    assert_rows_equal(
        mode_per_group(
            frame("k int, x string, y string, n int", rows), ["k"], ["x", "y"], n=F.sum
        ),
        [
            (
                key,
                2 * len(group),
                compute_mode(r[1] for r in group),
                compute_mode(r[2] for r in group),
            )
            for key, group in groups.items()
        ],
    )
