"""A copy of the movement export, partitioned by month so late rows rewrite only their partitions."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit, trunc

from partcast.operators.arrivals import loaded_before
from partcast.sources import schemas
from partcast.sources.result_table import ResultTable, partition_by_month

_INITIAL_LOAD_LABEL = "first load"


class MovementStore:
    """Movements partitioned by ``process_date`` month; null dates get their own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ResultTable(spark, path, partitioning=partition_by_month())

    def load(self, export: DataFrame, before: date) -> None:
        """Populate a new store with the rows loaded before the given date; a no-op if populated."""
        movements = schemas.conform_to_schema(export, schemas.MOVEMENT_EXPORT)
        self.table.replace(movements.filter(loaded_before(before)), _INITIAL_LOAD_LABEL)

    def reload(self, export: DataFrame, since: date) -> None:
        """Overwrite, from the full export, each partition with a row loaded on or after ``since``."""
        movements = schemas.conform_to_schema(export, schemas.MOVEMENT_EXPORT)
        month = partition_by_month().value
        # Small enough to collect: at most one row per calendar month.
        stale_months = (
            movements.filter(~loaded_before(since)).select(month).distinct().collect()
        )
        replacement_rows = movements.filter(
            month.isin([name for (name,) in stale_months])
        )
        self.table.replace_partitions(replacement_rows, f"reload {uuid.uuid4().hex}")

    def report(self) -> DataFrame:
        """Return each stored month's initial and current row counts, and whether it was reloaded."""
        reload_labels = [
            label for label in self.table.labels() if label != _INITIAL_LOAD_LABEL
        ]
        reloaded_months = {
            month
            for label in reload_labels
            for month in self.table.partitions_written(label)
        }
        current_rows = self.table.read().select(
            "process_date", "usage_qty", lit(True).alias("current")
        )
        initial_rows = self.table.read_change(_INITIAL_LOAD_LABEL).select(
            "process_date"
        )
        return (
            current_rows.unionByName(initial_rows, allowMissingColumns=True)
            .groupBy(trunc("process_date", "month").alias("month_start"))
            .agg(
                count_if(isnull("current")).alias("n_first_load"),
                count_if("current").alias("n_rows"),
                F.sum("usage_qty").alias("usage_sum"),
            )
            .withColumn(
                "reloaded",
                partition_by_month("month_start").value.isin(sorted(reloaded_months)),
            )
            .select("month_start", "n_first_load", "reloaded", "n_rows", "usage_sum")
        )
