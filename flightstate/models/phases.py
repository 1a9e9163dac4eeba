"""Cluster reports into flight phases, such as climb, cruise and approach, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

FEATURES = ("baro_altitude", "velocity", "vertical_rate")

# Retry with a new seed if a run leaves a cluster empty, or places centroids on outliers and explains little variance.
GOOD_FIT_THRESHOLD = 2 / 3
NUM_INITIALIZATIONS = 4


def cluster_flight_phases(reports: DataFrame, num_phases: int = 5) -> DataFrame:
    """Assign a `phase` to each airborne report with no missing values by clustering on standardized features."""
    airborne = reports.filter(~col("on_ground")).select("state_id", *FEATURES).dropna()
    row_count, *feature_stats = airborne.agg(
        count("*"), *(struct(avg(x), stddev_pop(x)) for x in FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return airborne.select("state_id", lit(0).alias("phase"))
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    feature_vectors = airborne.select(
        "state_id", array_to_vector(array(*scaled_features)).alias("features")
    )

    candidates = []
    for seed in range(NUM_INITIALIZATIONS):
        model = KMeans(
            k=num_phases, predictionCol="phase", maxIter=50, tol=0.02, seed=seed
        ).fit(feature_vectors)
        explained_variance_ratio = 1 - model.summary.trainingCost / (
            len(scaled_features) * row_count
        )
        num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append(((num_nonempty_clusters, explained_variance_ratio), model))
        if (
            num_nonempty_clusters == num_phases
            and explained_variance_ratio >= GOOD_FIT_THRESHOLD
        ):
            break
    _, best_model = max(candidates, key=lambda candidate: candidate[0])
    return best_model.transform(feature_vectors).select("state_id", "phase")
