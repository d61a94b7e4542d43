"""Joins between a table that may be skewed on ``part_id`` and a table with one row per part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_parts(df: DataFrame, parts: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``part_id`` in a way that lets adaptive query execution split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle, but ``parts`` is
    usually an aggregate already partitioned by ``part_id``. Casting the join key to binary forces
    a small shuffle of ``parts``. Spark still broadcasts it if runtime statistics show it is small.
    """
    join_key = col("part_id").cast("binary")
    keyed_parts = parts.withColumn("part_key", join_key).drop("part_id")
    return (
        df.withColumn("part_key", join_key)
        .join(keyed_parts, "part_key", how)
        .drop("part_key")
    )


def filter_to_parts(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Keep the rows whose ``part_id`` is in ``parts``; duplicates in ``parts`` have no effect."""
    return join_parts(df, parts.select("part_id"), "left_semi")
