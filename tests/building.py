"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from partcast.operators.consumption import Demand
from partcast.queries import with_shared_views
from partcast.session import create_literal_df
from partcast.settings import DayRange
from tests.awkward import day
from tests.comparing import run_sql

ACTUALS_SCHEMA = "part_id string, actual_30d double"
MODEL_FORECASTS_SCHEMA = "model_name string, part_id string, forecast_30d double"


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return create_literal_df(
        spark, rows, schema if isinstance(schema, str) else schema.simpleString()
    )


def make_demand(spark: SparkSession, series: Mapping[str, Sequence[float]]) -> Demand:
    """Build a Demand from dense daily series, omitting zero-demand rows after the first day."""
    rows = [
        (day(day_number), part_id, float(amount))
        for part_id, amounts in series.items()
        for day_number, amount in enumerate(amounts, 1)
        if amount or day_number == 1
    ]
    daily_df = table(
        spark, rows, "process_date date, part_id string, consumption double"
    )
    return Demand.from_daily(
        daily_df, DayRange(day(1), day(max(map(len, series.values()))))
    )


def collect_by_part(df: DataFrame) -> dict[str, Row]:
    """Collect rows keyed by part_id, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.part_id for row in rows}) == len(rows)
    return {row.part_id: row for row in rows}


def totals(df: DataFrame, measure: str = "forecast") -> dict[str, tuple]:
    """Return each part's values for a measure, one per horizon."""
    columns = [name for name in df.columns if name.startswith(f"{measure}_")]
    return {
        part_id: tuple(row[name] for name in columns)
        for part_id, row in collect_by_part(df).items()
    }


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows as tuples."""
    rows = run_sql(with_shared_views(query), data_dir).to_pylist()
    return [tuple(row.values()) for row in rows]


def sql_daily_series(data_dir: str) -> dict[str, np.ndarray]:
    """Compute each eligible part's dense daily series in DuckDB, independently of Spark."""
    rows = sql_rows("SELECT part_id, amounts FROM series", data_dir)
    return {part_id: np.array(amounts) for part_id, amounts in rows}


def sql_monthly_totals(data_dir: str) -> dict[str, np.ndarray]:
    """Compute each eligible part's monthly totals for July 2021 through February 2023 without Spark."""
    month_starts = [
        day_number - 1 for day_number in range(1, 642) if day(day_number).day == 1
    ]
    return {
        part_id: np.add.reduceat(daily, month_starts)[:-1]
        for part_id, daily in sql_daily_series(data_dir).items()
    }
