"""Pair each document with the next one without a single-partition sort of the corpus."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    inline,
    lead,
    lit,
    struct,
    when,
)

from partcast.llm.expressions import or_empty
from partcast.session import task_count

_BUCKETS_PER_TASK = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` by descending id, wrapping around at the end.

    Ids are split into quantile buckets, and each bucket's first document is replicated to the
    preceding bucket. Texts are therefore shuffled once, and each task handles only a few buckets.

    Null texts are treated as empty, and null ids sort last. Rows with the same id, including
    duplicates, are ordered by text within one bucket. A single row is paired with itself. All
    other columns are dropped.
    """
    position = coalesce(col("doc_id").cast("double"), lit(-1e19)).alias("position")
    docs = docs.select("doc_id", or_empty("text").alias("text"), position)
    n_buckets = _BUCKETS_PER_TASK * task_count(docs.sparkSession)
    quantiles = docs.approxQuantile(
        "position", [i / n_buckets for i in range(n_buckets)], 0.25 / n_buckets
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="position", outputCol="band"
    ).transform(docs)

    across_buckets = Window.orderBy("band")
    target_bucket = coalesce(
        lead("band").over(across_buckets), first("band").over(across_buckets)
    )
    boundaries = (
        bucketed_df.groupBy("band")
        .agg(F.max("doc_id").alias("first_id"))
        .withColumn("host", target_bucket)
    )
    original = struct("band", lit(False).alias("is_visitor"))
    replica = struct(col("host").alias("band"), lit(True).alias("is_visitor"))
    is_first = col("doc_id").eqNullSafe(col("first_id"))
    assignments = when(is_first, array(original, replica)).otherwise(array(original))
    within_bucket = Window.partitionBy("band").orderBy(
        "is_visitor", desc("doc_id"), "text"
    )
    return (
        bucketed_df.join(broadcast(boundaries), "band")
        .select("doc_id", "text", inline(assignments))
        .withColumn("next_text", lead("text").over(within_bucket))
        .filter(~col("is_visitor"))
        .select("doc_id", "text", "next_text")
    )
