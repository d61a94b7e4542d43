"""Merge-on-read tables whose write cost scales with the update size, not the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from partcast.session import repartition_by_keys
from partcast.sources.result_table import Partitioning, ResultTable

# Reduces rows to one per key. Must be associative: its output is combined again with later rows.
CombineFn = Callable[[DataFrame], DataFrame]

_CHANGE_NUMBER_COLUMN = "change_number"


def keep_latest_by(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that keeps the latest record for each key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        agg_exprs = [
            max_by(name, _CHANGE_NUMBER_COLUMN).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return (
            repartition_by_keys(df, *keys)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .select(df.columns)
        )

    return get_latest_records


class ChangeLog:
    """A log of appended updates that are merged on read and during periodic compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFn,
        partitioning: Partitioning | None = None,
    ):
        self.changes = ResultTable(spark, path, partitioning=partitioning, tidy=True)
        self._combine = combine

    def update(self, df: DataFrame, label: str) -> None:
        """Append ``df`` idempotently, skipping it if ``label`` has already been committed."""
        versioned_df = df.withColumn(
            _CHANGE_NUMBER_COLUMN, lit(self.changes.n_changes())
        )
        self.changes.append(versioned_df, label).compact(combine=self._compacted)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row per key. ``key_filter`` may drop keys before changes are merged."""
        return self._combine(key_filter(self.changes.read())).drop(
            _CHANGE_NUMBER_COLUMN
        )

    def _compacted(self, recent_changes: DataFrame) -> DataFrame:
        return self._combine(recent_changes).withColumn(
            _CHANGE_NUMBER_COLUMN, lit(self.changes.n_changes())
        )
