"""K-means clustering of districts by the shape of their infection curves."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    array_position,
    col,
    count,
    greatest,
    lit,
    posexplode,
    sqrt,
    transform,
    trunc,
    zip_with,
)

from epimart.models.curves import build_district_curves, collect_sorted_arrays
from epimart.operators.panel import Panel
from epimart.runtime import run_concurrently, materialize, materialize_with_metrics

_PROFILES_PER_TASK = 50_000
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class ClusteringResult:
    """``members`` has one row per district; ``centres`` has one row per cluster and month."""

    members: DataFrame
    centres: DataFrame


def cluster_curves(panel: Panel, k: int = 6, restarts: int = 8) -> ClusteringResult:
    """Cluster districts by their normalized monthly case counts, excluding those with no cases.

    K-means can converge to a poor local optimum, so several restarts run concurrently, each on all
    districts and to convergence, and the best fit is kept. Each cluster is labeled with its
    minimum district ID.
    """
    first_month = trunc(panel.first(), "month")
    curves = build_district_curves(
        panel.periods("month"), cases=greatest("num_cases", lit(0))
    )
    curves = curves.withColumn(
        "overall", aggregate("cases", lit(0.0), lambda acc, x: acc + x)
    )
    peak_index = array_position("cases", array_max("cases")).cast("int") - 1
    profiles = curves.filter(col("overall") > 0).select(
        "district_id",
        add_months(first_month, peak_index).alias("peak_month"),
        transform("cases", lambda cases: cases / col("overall")).alias("profile"),
    )
    profiles, metrics = materialize_with_metrics(profiles, districts=count("*"))

    assignments = profiles.withColumn("cluster", lit(0))
    if metrics["districts"] and k > 1:
        assignments = _fit_k_means(profiles, metrics["districts"], k, restarts)
    # Decimal sums are exact, so the centroids do not depend on partitioning.
    mean_share = F.sum(col("col").cast("decimal(28,24)")).cast("double") / count("*")
    shares = materialize(
        assignments.select("cluster", "district_id", posexplode("profile"))
        .groupBy("cluster", "pos")
        .agg(mean_share.alias("share"), F.min("district_id").alias("cluster_id"))
    )
    array_aggs = collect_sorted_arrays("pos", centre=col("share"))
    centroids = shares.groupBy("cluster", "cluster_id").agg(*array_aggs)
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    members = assignments.join(centroids, "cluster").select(
        "district_id", "peak_month", "cluster_id", distance.alias("distance")
    )
    month = add_months(first_month, col("pos")).alias("month")
    return ClusteringResult(members, shares.select("cluster_id", month, "share"))


def _fit_k_means(
    profiles: DataFrame, n_profiles: int, k: int, restarts: int
) -> DataFrame:
    """Assign each profile a ``cluster`` using the best of several k-means restarts."""
    # Initialization samples by partition and row position, so both must be deterministic.
    points = materialize(
        profiles.repartition(math.ceil(n_profiles / _PROFILES_PER_TASK), "district_id")
        .sortWithinPartitions("district_id")
        .withColumn("features", array_to_vector(col("profile")))
    )

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        options = {"initSteps": 3, "tol": 1e-12, "maxIter": _MAX_ITERATIONS}
        model = KMeans(k=k, seed=seed, predictionCol="cluster", **options).fit(points)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return -n_nonempty, round(model.summary.trainingCost, 12), seed, model

    fit_jobs = [partial(fit_with_seed, seed) for seed in range(restarts)]
    *_, best_model = min(run_concurrently(profiles.sparkSession, fit_jobs))
    return best_model.transform(points)
