"""Tests for k-means on dictionary-encoded subvectors, against a naive full-vector reference."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from partcast.llm import queries
from partcast.llm.centroid_clustering import SubvectorKMeans
from tests.building import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clusters(
    rows, n_clusters=16, n_iterations=3
) -> tuple[list[tuple], list[list[int]]]:
    """Run naive k-means and return each row's (ID, cluster, distance) and the final centroids."""
    points = [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows]
    hash_ordered = sorted(points, key=lambda row: (sha256_hex(f"1:{row[0]}"), row[1]))
    centroids = [point for _, point in hash_ordered[:n_clusters]]

    def find_nearest_centroid(point):
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_iterations):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest_centroid(point)) for vec_id, point in points),
        centroids,
    )


def make_coarse_grid_rows(n_rows: int) -> list[tuple]:
    """Generate vectors on a grid coarse enough to produce distance ties and duplicate subvectors."""
    rng = random.Random(1)
    return [(n, [rng.randint(-3, 2) / 64 for _ in range(5)]) for n in range(n_rows)]


def test_embedding_clusters_query_matches_reference(spark, medium_dir):
    embeddings = queries.read_table(spark, medium_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    members, centroids = reference_clusters(embeddings.collect())
    inertias = [
        sum(distance for _, label, distance in members if label == cluster_id)
        for cluster_id in range(16)
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert sorted(queries.embedding_clusters(spark, medium_dir).collect()) == expected


@pytest.mark.parametrize(
    ("block_width", "chunk_vectors"), [(1, 1000), (2, 7), (9, 100)]
)
def test_fit_is_independent_of_block_width_chunk_size_and_partitioning(
    spark, block_width, chunk_vectors
):
    rows = make_coarse_grid_rows(200) + [(7, [1 / 64] * 5)] * 100
    kmeans = SubvectorKMeans(5, 6, block_width=block_width, chunk_vectors=chunk_vectors)
    members, clusters = kmeans.fit(table(spark, rows, EMBEDDINGS_SCHEMA).repartition(3))
    actual = sorted(members.collect()), [row.centroid for row in clusters.collect()]
    assert actual == reference_clusters(rows, 6)


def test_dictionary_encoding_deduplicates_subvectors_losslessly(spark):
    kmeans = SubvectorKMeans(5)
    points = kmeans.quantize(
        table(spark, make_coarse_grid_rows(12_000), EMBEDDINGS_SCHEMA)
    ).coalesce(1)
    (chunk,) = kmeans.encode(points).collect()
    packed = zip(chunk.subvectors, [2, 2, 1])
    dictionaries = [
        np.frombuffer(buffer, np.int64).reshape(-1, width) for buffer, width in packed
    ]
    assert [len(dictionary) for dictionary in dictionaries] == [36, 36, 6]
    blocks = [
        dictionary[np.frombuffer(codes, np.uint16)]
        for dictionary, codes in zip(dictionaries, chunk.codes)
    ]
    assert list(zip(chunk.vec_ids, np.hstack(blocks).tolist())) == points.collect()


def test_ties_pick_lowest_cluster_id_and_empty_clusters_are_retained(spark):
    duplicates_df = table(
        spark, [(n, [-0.51, 1.0]) for n in range(5)], EMBEDDINGS_SCHEMA
    )
    members, clusters = SubvectorKMeans(2, 2).fit(duplicates_df)
    assert sorted(members.collect()) == [(n, 0, 0) for n in range(5)]
    assert clusters.collect() == [(0, [-33, 64], 5, 0), (1, [-33, 64], 0, 0)]


def test_large_components_are_exact_and_long_overflow_returns_null(spark):
    rows = [(n, [2.0**56 + 32 * n, -(2.0**56)]) for n in range(9)]
    members, _ = SubvectorKMeans(2, 2).fit(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert sorted(members.collect()) == reference_clusters(rows, 2)[0]
    overflow_df = table(spark, [(1, [1e300]), (2, [-1e300])], EMBEDDINGS_SCHEMA)
    members, clusters = SubvectorKMeans(1, 1).fit(overflow_df)
    assert sorted(members.collect()) == [(1, 0, None), (2, 0, None)]
    assert clusters.collect() == [(0, [-1], 2, None)]


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [0.0, 0.0]),
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
    ]
    extra_columns = [
        f"'extra' AS {name}" for name in ("point", "cluster", "distance", "codes")
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA).selectExpr("*", *extra_columns)
    members, clusters = SubvectorKMeans(2).fit(embeddings)
    assert members.orderBy("vec_id").collect() == [(None, 2, 0), (9, 0, 0), (9, 0, 0)]
    assert [row.size for row in clusters.collect()] == [2, 0, 1]
    embeddings.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_assigns_new_batch_to_saved_clusters_without_shuffle(spark, tmp_path):
    kmeans = SubvectorKMeans(5, 6)
    rows = make_coarse_grid_rows(300)
    kmeans.fit(table(spark, rows[:100], EMBEDDINGS_SCHEMA)).clusters.write.parquet(
        f"{tmp_path}/clusters"
    )
    clusters = spark.read.parquet(f"{tmp_path}/clusters")
    _, centroids = reference_clusters(rows[:100], 6)
    expected = []
    for vec_id, vector in rows[100:] * 2:
        distances = [
            sum((64 * x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        expected.append((vec_id, distances.index(min(distances)), min(distances)))

    batch = table(
        spark, [*rows[100:] * 2, (1, None), (2, [math.nan] * 5)], EMBEDDINGS_SCHEMA
    )
    members = kmeans.assign(batch, clusters)
    assert sorted(members.collect()) == sorted(expected)
    assert "Exchange" not in members._jdf.queryExecution().executedPlan().toString()
    assert kmeans.assign(batch, clusters.limit(0)).collect() == []
    for invalid_clusters in (clusters.filter("cluster > 0"), clusters.union(clusters)):
        with pytest.raises(ValueError, match="these settings"):
            kmeans.assign(batch, invalid_clusters)


def test_rejects_chunk_size_exceeding_uint16_code_range():
    with pytest.raises(ValueError, match="cannot hold"):
        SubvectorKMeans(chunk_vectors=65_537)
