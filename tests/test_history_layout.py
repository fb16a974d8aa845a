"""The history mart's window functions and output sort order share a single shuffle."""

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from emberwind.jobs import marts
from emberwind.sources.inputs import Inputs


def test_output_is_globally_sorted_across_files(
    spark, sample_dir, warehouse, configure
):
    configure("spark.sql.shuffle.partitions", "13")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    marts.build_history_mart(Inputs(spark, sample_dir), warehouse)
    mart_df = warehouse.read("historical_analytics")

    keys_per_file = []
    for (file_uri,) in mart_df.select(F.input_file_name()).distinct().collect():
        rows = (
            pq.ParquetFile(urlparse(file_uri).path).read(["city", "date"]).to_pylist()
        )
        keys_per_file.append(
            [(row["date"].replace(day=1), row["city"], row["date"]) for row in rows]
        )
    keys = [key for file_keys in sorted(keys_per_file) for key in file_keys]
    assert len(keys_per_file) >= 13 and keys == sorted(keys)
