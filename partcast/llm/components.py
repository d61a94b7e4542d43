"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from partcast.session import materialize, scratch_folder
from partcast.sources.folders import Folder


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative node, ``component``.

    Each iteration rehashes the nodes and merges every node into the one with the lowest hash among
    itself and its neighbours. This shrinks any graph by a constant factor, so even a chain takes
    O(log n) iterations. Neighbours are aggregated map-side, and joins read materialized tables, so
    adaptive execution can handle skew from high-degree nodes. Nodes with only self-loops are omitted.

    The final iterations would be dominated by overhead, so a single task runs union-find once
    contraction has left at most ``max_local_edges`` edges.
    """
    a, b = col("a"), col("b")

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.filter(a != b).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        return ordered.distinct()

    with _scratch_tables(edges.sparkSession) as store:
        edges, mappings = store(normalize_edges(edges)), []
        while not mappings or edges.count() > max_local_edges:
            ranks = (
                struct(xxhash64(lit(len(mappings)), n), n.alias("node")) for n in (a, b)
            )
            mapping = store(
                edges.select(
                    explode(array(a, b)).alias("node"), least(*ranks).alias("draw")
                )
                .groupBy("node")
                .agg(F.min("draw")["node"].alias("component"))
            )
            mappings.append(mapping)
            edges = store(
                normalize_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
            )

        labels = store(edges.coalesce(1).mapInArrow(_union_find, mappings[-1].schema))
        for mapping in reversed(mappings):
            labels = relabel(mapping, "component", labels)
        return materialize(labels)


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    lookup = components.select(col("node").alias("old"), col("component").alias("new"))
    joined = df.join(lookup, col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each node in ``node_col`` and materialize the result."""
    singletons = df.withColumn("component", col(node_col))
    return materialize(relabel(singletons, "component", connected_components(edges)))


def with_component_ids(members: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's ``component``."""
    min_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(min_ids, "component")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node of a small graph with the minimum node in its connected component."""
    parents = {}

    def find(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            parents[max_root] = min_root
    if nodes := list(parents):
        columns = [
            pa.array(values, batch["a"].type) for values in (nodes, [*map(find, nodes)])
        ]
        yield pa.record_batch(columns, names=["node", "component"])


@contextmanager
def _scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stores DataFrames in a new shared directory, deleted on exit.

    Unlike checkpoints, Parquet tables have accurate size statistics, so estimation errors do not
    compound across iterations.
    """
    parent, _, name = scratch_folder(spark, "components").rpartition("/")
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{parent}/{name}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        Folder(spark, parent).remove(name)
