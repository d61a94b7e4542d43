"""Load times and ingestion delays of movement rows in the export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from partcast.functions.literals import date_literal
from partcast.settings import WEEK


def loaded_before(cutoff_date: date) -> Column:
    """Check whether a row was loaded before the start of ``cutoff_date``."""
    return col("loaded_at") < date_literal(cutoff_date).cast("timestamp_ntz")


def with_delay(movements: DataFrame) -> DataFrame:
    """Add ``load_date`` and ``delay_days``, the days from ``process_date`` to ``load_date``."""
    load_date = col("loaded_at").cast("date")
    return movements.withColumns(
        {"load_date": load_date, "delay_days": datediff(load_date, "process_date")}
    )


def arrivals_per_day(movements: DataFrame, late_after_days: int = WEEK) -> DataFrame:
    """Compute row counts and delay metrics per ``load_date``, for batch or streaming input."""
    delay = col("delay_days")
    return (
        with_delay(movements)
        .groupBy("load_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(delay.isNull()).alias("n_undated"),
            count_if(delay > late_after_days).alias("n_late"),
            count_if(delay < 0).alias("n_early"),
            F.max(delay).alias("max_delay_days"),
        )
    )
