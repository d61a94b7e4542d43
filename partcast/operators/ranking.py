"""Running totals and ranks over groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit, zeroifnull

from partcast.functions.draws import TICKET_DIGITS
from partcast.session import materialize, task_count

_BUCKETS_PER_TASK = 8


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value: Column,
) -> DataFrame:
    """Add ``preceding``, the sum of ``value`` over a group's earlier rows, and ``group_total``.

    ``bucket`` splits each group into a bounded number of ranges and must be non-decreasing along
    ``order_by``, which must have no ties. Each bucket is sorted independently and then offset by
    the totals of the preceding buckets, so only one value per bucket is shuffled to a single task.
    """
    df = materialize(df.withColumns({"band": bucket, "addend": value}))
    frame = (Window.unboundedPreceding, -1)
    by_group = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "band")
        .agg(F.sum("addend").alias("addend"))
        .select(
            *keys,
            "band",
            F.sum("addend")
            .over(by_group.orderBy("band").rowsBetween(*frame))
            .alias("band_offset"),
            F.sum("addend").over(by_group).alias("group_total"),
        )
    )
    by_bucket = Window.partitionBy(*keys, "band").orderBy(*order_by).rowsBetween(*frame)
    preceding = zeroifnull("band_offset") + zeroifnull(F.sum("addend").over(by_bucket))
    return (
        df.join(offsets, [*keys, "band"])
        .withColumn("preceding", preceding)
        .drop("band", "addend", "band_offset")
    )


def rank_by_sampling_key(
    parts: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add each part's 1-based ``rank`` within its group, and ``group_size``.

    ``sort_key`` is a ``lottery_ticket`` value, optionally with a fixed-length priority prefix.
    """
    bucket_digits = math.ceil(
        math.log(_BUCKETS_PER_TASK * task_count(parts.sparkSession), 16)
    )
    bucket = left(sort_key, length(sort_key) - TICKET_DIGITS + bucket_digits)
    with_counts = running_total(parts, keys, bucket, [sort_key, col("part_id")], lit(1))
    return (
        with_counts.withColumn("rank", col("preceding") + 1)
        .withColumnRenamed("group_total", "group_size")
        .drop("preceding")
    )
