"""Test sharded lookup sums against sums computed in Python."""

import random
from collections import Counter

from emberwind.llm.sharded_sums import sum_values


def test_sums_are_exact_across_shards_and_batches_with_key_skew(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    keys = [rng.randrange(-(2**60), 2**60) for _ in range(40)]
    # Simulate skew: one hot key accounts for about a third of all lookups.
    rows = [(n, rng.choices(keys + keys[:1] * 20, k=n % 50)) for n in range(60)]
    key_counts = Counter(key for _, row_keys in rows for key in row_keys)
    lookup_rows = [(key, float(key % 100), count) for key, count in key_counts.items()]
    result_df = sum_values(
        spark.createDataFrame([*rows, (60, None)], "row bigint, keys array<bigint>"),
        spark.createDataFrame(lookup_rows, "key bigint, value double, times bigint"),
        shard_size=6,
    )
    expected = [
        (n, sum(key % 100 for key in row_keys)) for n, row_keys in rows if row_keys
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
