"""Cluster parts by their monthly consumption profile."""

from __future__ import annotations

import warnings
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from partcast.functions.literals import array_literal
from partcast.functions.numeric import VARIANCE_TOLERANCE, ZERO_TOLERANCE, array_sum
from partcast.operators.consumption import Demand
from partcast.operators.series import monthly_totals
from partcast.session import materialize, create_literal_df
from partcast.settings import SEED

_MAX_STEPS = 100


class Clustering(NamedTuple):
    """Per-part ``cluster_id`` and ``distance``; per-cluster ``n_parts`` and ``mean_shape``."""

    parts: DataFrame
    groups: DataFrame


def cluster_demand_profiles(
    history: Demand, n_clusters: int = 8, seed: int = SEED
) -> Clustering:
    """Run k-means on part profiles, defined as each complete month's share of consumption.

    Months with net returns are clipped to 0, and parts with no consumption are excluded. No cluster
    is left empty if there are at least ``n_clusters`` distinct profiles.
    """
    n_months = len(history.window.whole_months().month_starts())
    clipped = transform("monthly", lambda total: greatest(total, lit(0.0)))
    profiles = materialize(
        monthly_totals(history)
        .withColumn("monthly", clipped)
        .withColumn("total", array_sum("monthly"))
        .filter(col("total") > ZERO_TOLERANCE)
        .select(
            "part_id", transform("monthly", lambda x: x / col("total")).alias("shape")
        )
        .withColumn("features", array_to_vector("shape"))
        .sortWithinPartitions("part_id")
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        # The default block solver fails if it is initialised with fewer than k centroids.
        kmeans = KMeans(k=n_clusters, solver="row", maxIter=_MAX_STEPS, seed=seed)
        model = kmeans.setPredictionCol("cluster_id").fit(profiles)
        if model.summary.numIter == _MAX_STEPS:
            warnings.warn(
                f"the groups had not settled in {_MAX_STEPS} steps", stacklevel=2
            )
        assignments = model.transform(profiles)
    clusters = _summarise_clusters(assignments, n_months)
    # K-means can leave a cluster empty; reseed it with the profile farthest from its centroid.
    for empty_id in sorted(
        set(range(n_clusters)) - {cluster.cluster_id for cluster in clusters}
    ):
        distances = assignments.select(_centroid_distance(clusters), "shape")
        farthest = distances.orderBy(desc("distance"), "shape").first()
        if farthest is None or farthest.distance <= VARIANCE_TOLERANCE:
            break
        new_id = when(col("shape") == array_literal(farthest.shape), empty_id)
        assignments = assignments.withColumn(
            "cluster_id", new_id.otherwise(col("cluster_id"))
        )
        clusters = _summarise_clusters(assignments, n_months)
    schema = "cluster_id int, n_parts bigint, mean_shape array<double>"
    return Clustering(
        assignments.select("part_id", "cluster_id", _centroid_distance(clusters)),
        create_literal_df(profiles.sparkSession, clusters, schema),
    )


def _summarise_clusters(assignments: DataFrame, n_months: int) -> list[Row]:
    centroid = array(*[avg(get("shape", month)) for month in range(n_months)])
    return (
        assignments.groupBy("cluster_id")
        .agg(count("*"), centroid.alias("mean_shape"))
        .collect()
    )


def _centroid_distance(clusters: list[Row]) -> Column:
    means = [
        when(col("cluster_id") == id_, array_literal(mean)) for id_, _, mean in clusters
    ]
    centroid = coalesce(*means, col("shape"))
    squared_diffs = zip_with("shape", centroid, lambda x, mean: (x - mean) ** 2)
    return sqrt(array_sum(squared_diffs)).alias("distance")
