"""Cluster cities by climate, air quality and fire activity using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.operators.rows import union_all
from emberwind.operators.scaling import compute_column_stats
from emberwind.plans.daily_tables import DailyTables
from emberwind.storage.scratch import materialize

# Maps each city profile feature to the daily table column it averages.
PROFILE_FEATURES = {
    "mean_temp": "temp_mean",
    "mean_precip": "precipitation_sum",
    "mean_aqi": "aqi",
    "mean_incidents": "incident_count",
}
NUM_CLUSTERS = 3
MAX_ITERATIONS = 200
MAX_FIT_ATTEMPTS = 10


def build_city_profiles(daily_tables: DailyTables) -> DataFrame:
    """Compute the four `PROFILE_FEATURES` means per city, dropping cities that lack any of them."""
    means = (F.avg(column).alias(name) for name, column in PROFILE_FEATURES.items())
    return (
        union_all(daily_tables.by_name().values()).groupBy("city").agg(*means).dropna()
    )


def cluster_cities(profiles: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add `cluster`, numbered from 1 by ascending fire activity. Features are scaled to [0, 1]."""
    profiles = materialize(profiles)
    scaled_features = (
        stats.scale(F.col(name))
        for name, stats in compute_column_stats(profiles, PROFILE_FEATURES).items()
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    n_clusters = min(n_clusters, features_df.select("features").distinct().count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(1))

    model = _fit_kmeans(features_df, n_clusters)
    fire_activity = [
        dict(zip(PROFILE_FEATURES, centroid))["mean_incidents"]
        for centroid in model.clusterCenters()
    ]
    clusters_by_activity = sorted(range(n_clusters), key=fire_activity.__getitem__)
    cluster_id = F.array_position(
        F.lit(clusters_by_activity), F.col("prediction")
    ).cast("int")
    return model.transform(features_df).select(
        *profiles.columns, cluster_id.alias("cluster")
    )


def _fit_kmeans(features_df: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=n_clusters, seed=seed, initSteps=3, maxIter=MAX_ITERATIONS, tol=1e-9
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {n_clusters} non-empty clusters in {MAX_FIT_ATTEMPTS} starts"
    )
