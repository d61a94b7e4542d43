"""Readers for the input tables, stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from partcast.sources import schemas


@dataclass(frozen=True)
class SourceTables:
    """Reads the input tables in a folder and validates each against its schema."""

    spark: SparkSession
    folder: str

    def movements(self, schema: StructType = schemas.MOVEMENTS) -> DataFrame:
        """Read the flat export of stock movements; one movement can span several rows."""
        return self._open("movements", schema)

    def stored_forecasts(self) -> DataFrame:
        """Read the existing system's cumulative forecasts, used as the baseline."""
        return self._open("stored_forecasts", schemas.STORED_FORECASTS)

    def challenger_forecasts(self) -> DataFrame:
        """Read the horizon totals submitted for comparison with the baseline."""
        return self._open("challenger_forecasts", schemas.CHALLENGER_FORECASTS)

    def forecast_paths(self) -> DataFrame:
        """Read the unvalidated daily forecasts submitted by external models."""
        return self._open("forecast_paths", schemas.FORECAST_PATHS)

    def pin_list(self) -> DataFrame:
        """Read the parts that a user has pinned to appear first."""
        return self._open("pin_list", schemas.PIN_LIST)

    def run_settings(self) -> DataFrame:
        """Read the backtest settings, one row per run."""
        return self._open("run_settings", schemas.RUN_SETTINGS)

    def _open(self, name: str, schema: StructType) -> DataFrame:
        return schemas.conform_to_schema(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet"), schema
        )
