"""Tests for streaming queries with late, duplicate and split input, and for crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from emberwind.jobs.ingest import import_legacy_tables
from emberwind.queries.catalog import get_group_queries
from emberwind.storage.table import Table
from emberwind.streaming import landing
from tests import builders as make
from tests.awkward import generate_edge_case_tables
from tests.builders import TODAY, at, day
from tests.comparison import assert_matches_sql


def high_aqi_poll(response_id, hour):
    return make.aqi_poll(
        response_id, "Alder", at(hour), (TODAY, "OZONE", 100 + response_id)
    )


@contextmanager
def crash_at_write_to(name, stored_before_crash=False):
    original_write = Table.replace_periods

    def inject_failure(table, *args, **kwargs):
        if stored_before_crash or not table.path.endswith(name):
            original_write(table, *args, **kwargs)
        if table.path.endswith(name):
            raise RuntimeError("cluster lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "replace_periods", inject_failure)
        with pytest.raises(StreamingQueryException, match="cluster lost"):
            yield


def test_stream_results_are_independent_of_arrival_order(spark, inputs_of, monkeypatch):
    def write_random_batches(df, output_dir, num_batches):
        batched_df = df.withColumn("wave", F.floor(F.rand(0) * num_batches))
        batched_df.write.partitionBy("wave").parquet(output_dir)

    monkeypatch.setattr(landing, "_write_waves", write_random_batches)
    input_dir = inputs_of(**generate_edge_case_tables(seed=2)).folder
    queries = get_group_queries("streams")

    def compare_with_sql(name):
        assert_matches_sql(queries[name](spark, input_dir), name, input_dir)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(compare_with_sql, queries))
