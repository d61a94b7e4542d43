"""Helpers to write movement data of a given size and read shuffle partition counts from a plan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def write_movements(spark: SparkSession, output_dir: Path, n_rows: int) -> DataFrame:
    """Write one movement per part per day for 20 days to Parquet and read it back."""
    spark.range(n_rows, numPartitions=2).selectExpr(
        "string(id div 20) AS part_id",
        "10 AS part_type",
        "date_add(DATE '2022-01-01', int(id % 20)) AS process_date",
        "md5(string(id)) AS movement_id",
        "1D AS usage_qty",
    ).write.parquet(str(output_dir))
    return spark.read.parquet(str(output_dir))


def explicit_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle that sets one explicitly.

    Also assert that no aggregation runs on whole file splits before the first shuffle.
    """
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    plan = stdout.getvalue()
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]
