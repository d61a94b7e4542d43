"""Exact k-means over dictionary-encoded embeddings.

The dimensions are split into narrow blocks. After quantization a block has few distinct values, so
a vector can be encoded losslessly as one code per block. Each iteration computes the distances from
each distinct subvector to the centroids once, then sums them per vector by looking up its codes.

Each chunk of vectors has its own dictionaries. This bounds task memory and avoids shuffling
vectors, regardless of the number of duplicates. Only per-cluster partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, floor, forall, lit, sha2, size, transform

from partcast.functions.numeric import is_finite
from partcast.session import materialize, create_literal_df

_MAX_LONG = 2**63 - 1
_CODE_TYPE = np.uint16
# Layout of a cluster's totals: size, inertia, then the sum of each component.
_SIZE, _INERTIA, _SUMS = 0, 1, slice(2, None)


class Clustering(NamedTuple):
    """The result of ``SubvectorKMeans.fit``.

    Attributes:
        members: ``vec_id``, ``cluster`` and the squared ``distance`` of each valid vector.
        clusters: ``cluster``, ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class SubvectorKMeans:
    """Lloyd's algorithm in integer arithmetic, with each component x quantized to floor(scale * x).

    ``block_width`` is the number of dimensions per code, and ``chunk_vectors`` is the number of
    vectors that share dictionaries. Both affect performance only, never the result.
    """

    dimensions: int = 64
    n_clusters: int = 16
    n_rounds: int = 3
    scale: float = 64
    seed: int = 1
    block_width: int = 2
    chunk_vectors: int = 16_384

    def __post_init__(self) -> None:
        if (
            min(self.dimensions, self.n_clusters, self.block_width) < 1
            or self.n_rounds < 0
        ):
            raise ValueError(
                "sizes must be positive, and the number of rounds at least 0"
            )
        if not 1 <= self.chunk_vectors <= np.iinfo(_CODE_TYPE).max + 1:
            raise ValueError(f"a chunk cannot hold {self.chunk_vectors} vectors")

    def fit(self, embeddings: DataFrame) -> Clustering:
        """Cluster rows of ``vec_id`` and ``embedding``; other columns are ignored.

        The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Each
        iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id,
        and updates each centroid to the mean of its vectors, rounded down. An empty cluster keeps
        its centroid. A final assignment pass follows the last iteration.

        Vectors that are null, have the wrong length, or contain a null, infinite or NaN component
        are dropped. Duplicate rows are counted separately. During initialization, null ids sort
        last and duplicate ids are ordered by vector. Fewer vectors than ``n_clusters`` yield fewer
        clusters, and empty input yields none. Quantized values are clamped to the int64 range, and
        a distance or inertia that overflows it is null.
        """
        points = self.quantize(embeddings)
        centroids = self._first_centroids(points)
        chunks = materialize(self.encode(points))
        for _ in range(self.n_rounds):
            totals = _cluster_totals(chunks, centroids)
            sizes = totals[:, [_SIZE]]
            centroids = np.where(
                sizes > 0, totals[:, _SUMS] // np.maximum(sizes, 1), centroids
            )

        cluster_rows = [
            (
                cluster,
                list(centroids[cluster]),
                total[_SIZE],
                _long_or_none(total[_INERTIA]),
            )
            for cluster, total in enumerate(_cluster_totals(chunks, centroids))
        ]
        schema = "cluster int, centroid array<bigint>, size bigint, inertia bigint"
        return Clustering(
            _cluster_assignments(chunks, centroids),
            create_literal_df(points.sparkSession, cluster_rows, schema),
        )

    def assign(self, embeddings: DataFrame, clusters: DataFrame) -> DataFrame:
        """Assign embeddings to previously fitted ``clusters`` and return the ``members`` rows.

        Centroids are not updated, so a new batch takes one pass and no shuffle. Invalid vectors,
        ties and duplicates are handled as in ``fit``. The result is empty if ``clusters`` is empty.
        """
        fitted = (
            clusters.select("cluster", "centroid")
            .orderBy("cluster")
            .take(self.n_clusters + 1)
        )
        shapes = [(row.cluster, len(row.centroid or ())) for row in fitted]
        if shapes != [
            (i, self.dimensions) for i in range(min(len(fitted), self.n_clusters))
        ]:
            raise ValueError("the clusters are not those of a fit with these settings")
        centroids = np.array([row.centroid for row in fitted], object).reshape(
            -1, self.dimensions
        )
        points = self.quantize(embeddings if fitted else embeddings.limit(0))
        return _cluster_assignments(self.encode(points), centroids)

    def quantize(self, embeddings: DataFrame) -> DataFrame:
        """Return the ``vec_id`` and quantized ``point`` of each valid vector."""
        vector = col("embedding").cast("array<double>")
        valid = embeddings.filter(
            (size(vector) == self.dimensions) & forall(vector, is_finite)
        )
        point = transform(vector, lambda component: floor(component * self.scale))
        return valid.select("vec_id", point.alias("point"))

    def encode(self, points: DataFrame) -> DataFrame:
        """Encode each chunk as a row of ``vec_ids`` and per-block ``subvectors`` and ``codes``."""

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _rechunk(batches, self.chunk_vectors):
                ids, vectors = (column.combine_chunks() for column in chunk.columns)
                matrix = vectors.flatten().to_numpy().reshape(len(ids), self.dimensions)
                blocks = [
                    _Block.of(matrix[:, start : start + self.block_width])
                    for start in range(0, self.dimensions, self.block_width)
                ]
                yield pa.record_batch(
                    {
                        "vec_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                        "subvectors": [
                            [block.subvectors.tobytes() for block in blocks]
                        ],
                        "codes": [[block.codes.tobytes() for block in blocks]],
                    }
                )

        ids_field = f"vec_ids array<{points.schema['vec_id'].dataType.simpleString()}>"
        schema = f"{ids_field}, subvectors array<binary>, codes array<binary>"
        return points.mapInArrow(encode_chunks, schema)

    def _first_centroids(self, points: DataFrame) -> np.ndarray:
        id_hash = sha2(concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256)
        sample = points.orderBy(id_hash.asc_nulls_last(), "point").take(self.n_clusters)
        return np.array([row.point for row in sample], object).reshape(
            -1, self.dimensions
        )


class _Block(NamedTuple):
    """A dictionary-encoded slice of a chunk's dimensions; ``subvectors[codes]`` decodes it."""

    subvectors: np.ndarray
    codes: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> _Block:
        order = np.lexsort(values.T)
        sorted_values = values[order]
        is_first = np.concatenate(
            [[True], (sorted_values[1:] != sorted_values[:-1]).any(axis=1)]
        )
        codes = np.empty(len(values), _CODE_TYPE)
        codes[order] = np.cumsum(is_first) - 1
        return _Block(sorted_values[is_first], codes)

    @staticmethod
    def from_bytes(subvectors: bytes, codes: bytes) -> _Block:
        code_array = np.frombuffer(codes, _CODE_TYPE)
        n_entries = int(code_array.max()) + 1
        return _Block(
            np.frombuffer(subvectors, np.int64).reshape(n_entries, -1), code_array
        )


class _Assignment:
    """Nearest-centroid assignments for the vectors in one chunk."""

    def __init__(
        self, subvectors: list[bytes], codes: list[bytes], centroids: np.ndarray
    ):
        blocks = list(map(_Block.from_bytes, subvectors, codes))
        self._n_clusters = len(centroids)
        self._type = _overflow_safe_dtype(blocks, centroids)
        self._blocks = [
            _Block(entries.astype(self._type), codes) for entries, codes in blocks
        ]

        block_ends = np.cumsum([block.subvectors.shape[1] for block in blocks])
        centroid_blocks = np.hsplit(centroids.astype(self._type), block_ends[:-1])
        distances = 0
        for block, centroid_block in zip(self._blocks, centroid_blocks):
            distances_by_code = ((block.subvectors[:, None] - centroid_block) ** 2).sum(
                axis=2
            )
            distances += distances_by_code[block.codes]
        self.clusters = distances.argmin(axis=1)
        self.distances = distances.min(axis=1)

    def totals(self) -> np.ndarray:
        """Return per-cluster totals, computing the component sums from code frequencies."""
        inertia = np.zeros(self._n_clusters, self._type)
        np.add.at(inertia, self.clusters, self.distances)
        columns = [np.bincount(self.clusters, minlength=self._n_clusters), inertia]
        for subvectors, codes in self._blocks:
            flat_indices = self.clusters * len(subvectors) + codes
            counts = np.bincount(
                flat_indices, minlength=self._n_clusters * len(subvectors)
            )
            columns.append(
                counts.reshape(self._n_clusters, -1).astype(self._type) @ subvectors
            )
        return np.column_stack(columns).astype(object)


def _overflow_safe_dtype(blocks: list[_Block], centroids: np.ndarray) -> type:
    """Return int64 if a chunk's summed distances cannot overflow it, else object (Python ints)."""
    arrays = [centroids, *(block.subvectors for block in blocks)]
    max_abs = max(max(int(array.max()), -int(array.min())) for array in arrays)
    n_terms = len(blocks[0].codes) * centroids.shape[1]
    return np.int64 if n_terms * (2 * max_abs) ** 2 <= _MAX_LONG else object


def _assign_chunks(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.Array, _Assignment]]:
    for batch in batches:
        for ids, subvectors, codes in zip(*batch.columns):
            yield ids.values, _Assignment(subvectors.as_py(), codes.as_py(), centroids)


def _cluster_totals(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Aggregate per-cluster totals across all chunks, as Python integers."""
    shape = len(centroids), _SUMS.start + centroids.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for _, assignment in _assign_chunks(batches, centroids):
            totals += assignment.totals()
        # An inertia that overflows int64 is reported as null, so cap it just above the limit.
        totals[:, _INERTIA] = [
            min(inertia, _MAX_LONG + 1) for inertia in totals[:, _INERTIA]
        ]
        amounts = pa.array(totals.ravel().tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": np.arange(totals.size), "amount": amounts})

    partial_totals = chunks.mapInArrow(
        aggregate_partition, "cell bigint, amount decimal(38, 0)"
    )
    totals = np.zeros(shape, object)
    for flat_index, amount in partial_totals.groupBy("cell").sum("amount").collect():
        totals.flat[flat_index] = int(amount)
    return totals


def _cluster_assignments(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, assignment in _assign_chunks(batches, centroids):
            clusters = assignment.clusters.astype(np.int32)
            distances = pa.array(
                map(_long_or_none, assignment.distances.tolist()), pa.int64()
            )
            yield pa.record_batch(
                {"vec_id": ids, "cluster": clusters, "distance": distances}
            )

    id_type = chunks.schema["vec_ids"].dataType.elementType.simpleString()
    return chunks.mapInArrow(
        assign_partition, f"vec_id {id_type}, cluster int, distance bigint"
    )


def _rechunk(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``chunk_size`` rows; the last table may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)


def _long_or_none(value: int) -> int | None:
    return value if value <= _MAX_LONG else None
