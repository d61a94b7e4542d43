"""Approximate nearest-neighbour search over the parts' monthly consumption profiles.

Profiles are mean-centred and L2-normalised, so their dot product equals their correlation.
Cross-polytope LSH (Andoni et al., 2015) maps similar profiles to the same bucket with reasonable
probability, so parts are indexed in several hash tables and compared only within buckets. Each
bucket emits just the top k candidates per part, and the cost is roughly ``n log n`` for n parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
)

from partcast.functions.numeric import TOLERANCE, array_sum
from partcast.operators.consumption import Demand
from partcast.operators.matrices import to_column, to_matrix
from partcast.operators.series import monthly_totals
from partcast.session import materialize, task_count
from partcast.settings import SEED

PARTS_PER_CELL = 384

# Buckets above this multiple of the target size (e.g. from identical profiles) are split by salting.
_CELL_OVERFLOW_FACTOR = 3


def find_similar_parts(history: Demand, k: int = 5, seed: int = SEED) -> DataFrame:
    """Return each part's ``k`` nearest neighbours by correlation of complete-month totals.

    Correlations are exact, but neighbour selection is approximate. Parts with constant monthly
    totals are excluded because their correlation is undefined.
    """
    n_months = len(history.window.whole_months().month_starts())
    profiles = (
        monthly_totals(history)
        .filter(array_max("monthly") - array_min("monthly") > TOLERANCE)
        .withColumn("mean", array_sum("monthly") / n_months)
        .withColumn("centred", transform("monthly", lambda total: total - col("mean")))
        .withColumn("length", sqrt(array_sum(transform("centred", lambda x: x * x))))
        .select(
            "part_id",
            transform("centred", lambda x: x / col("length")).alias("profile"),
        )
    )
    return find_nearest_profiles(profiles, n_months, k, seed)


def find_nearest_profiles(
    profiles: DataFrame,
    n_dims: int,
    k: int,
    seed: int = SEED,
    parts_per_cell: int = PARTS_PER_CELL,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each unit-norm ``profile`` by dot product."""
    profiles = materialize(profiles)
    means = [zeroifnull(avg(get("profile", month))) for month in range(n_dims)]
    n_parts, *centre = profiles.agg(count("*"), *means).first()
    n_cells = max(1, n_parts // parts_per_cell)
    assign_buckets = partial(
        _assign_cells, centre=np.array(centre), n_cells=n_cells, seed=seed
    )
    hashed = materialize(
        profiles.mapInArrow(
            assign_buckets, "part_id string, profile array<double>, cells array<long>"
        )
    )
    bucketed = hashed.select(
        "part_id", "profile", posexplode("cells").alias("hashing", "cell")
    )
    n_salts = ceil(count("*") / (_CELL_OVERFLOW_FACTOR * parts_per_cell)).alias(
        "n_rooms"
    )
    skewed_buckets = materialize(
        bucketed.groupBy("hashing", "cell").agg(n_salts).filter("n_rooms > 1")
    )
    salt = pmod(xxhash64("part_id", "hashing", lit(seed)), coalesce("n_rooms", lit(1)))
    rank_window = Window.partitionBy("part_id").orderBy(
        desc("correlation"), "neighbour_id"
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _top_neighbours_in_bucket(bucket, n_dims, k)

    return (
        bucketed.join(skewed_buckets, ["hashing", "cell"], "left")
        .withColumn("room", salt)
        .repartition(task_count(profiles.sparkSession), "hashing", "cell", "room")
        .groupBy("hashing", "cell", "room")
        .applyInArrow(
            search_bucket, "part_id string, neighbour_id string, correlation double"
        )
        .repartition("part_id")
        .groupBy("part_id", "neighbour_id")
        .agg(F.max("correlation").alias("correlation"))
        .withColumn("standing", row_number().over(rank_window))
        .filter(col("standing") <= k)
        .select("part_id", "standing", "neighbour_id", "correlation")
    )


def _assign_cells(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray, n_cells: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Append ``cells``, each profile's bucket id per hash table; more buckets need more tables.

    The first table has a single bucket, which salting later splits at random. This fallback ensures
    that a part that is alone in all its other buckets still gets enough candidates.
    """
    n_dims = len(centre)
    rng = np.random.default_rng(seed)
    n_tables = math.ceil(2 + 0.8 * math.log2(n_cells)) if n_cells > 1 else 0
    # Each digit of a bucket id indexes the nearest of ``2 * n_axes`` random orthogonal directions.
    n_digits = max(1, math.ceil(math.log(n_cells, 2 * n_dims)))
    n_axes = min(n_dims, math.ceil(n_cells ** (1 / n_digits) / 2))
    axes = np.linalg.qr(rng.normal(size=(n_tables, n_digits, n_dims, n_axes)))[0]
    for batch in batches:
        centred = to_matrix(batch["profile"], n_dims) - centre
        bucket_ids = np.zeros((batch.num_rows, 1 + n_tables), dtype=np.int64)
        for table_idx, digit in np.ndindex(n_tables, n_digits):
            projections = centred @ axes[table_idx, digit]
            nearest = np.hstack([projections, -projections]).argmax(axis=1)
            bucket_ids[:, 1 + table_idx] += nearest * (2 * n_axes) ** digit
        yield batch.append_column("cells", to_column(bucket_ids))


def _top_neighbours_in_bucket(bucket: pa.Table, n_dims: int, k: int) -> pa.Table:
    bucket = bucket.sort_by("part_id")
    profiles = to_matrix(bucket["profile"], n_dims)
    correlations = profiles @ profiles.T
    np.fill_diagonal(correlations, -np.inf)
    k = min(k, len(profiles) - 1)
    row_idx = np.arange(len(profiles))
    neighbours = np.zeros((k, len(row_idx)), dtype=int)
    scores = np.zeros((k, len(row_idx)))
    for rank in range(k):
        neighbours[rank] = correlations.argmax(axis=1)
        scores[rank] = correlations[row_idx, neighbours[rank]]
        correlations[row_idx, neighbours[rank]] = -np.inf
    return pa.table(
        {
            "part_id": bucket["part_id"].take(np.tile(row_idx, k)),
            "neighbour_id": bucket["part_id"].take(neighbours.ravel()),
            "correlation": np.clip(scores.ravel(), -1, 1),
        }
    )
