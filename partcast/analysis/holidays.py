"""Detect plant-wide shutdown days, as opposed to demand gaps for individual parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, median, weekday

from partcast.functions.numeric import is_demand
from partcast.operators.series import calendar_days
from partcast.session import single_row_df
from partcast.settings import DayRange


def detect_plant_holidays(
    daily: DataFrame, window: DayRange, threshold: float = 0.6
) -> DataFrame:
    """Return the days on which fewer than ``threshold * usual_parts`` parts had demand.

    ``usual_parts`` is the median for that day of the week, so ordinary weekends are not flagged.
    Days missing from the export are also reported as holidays.
    """
    counts = (
        daily.filter(window.contains() & is_demand())
        .groupBy("process_date")
        .agg(count("*").alias("n_parts"))
    )
    weekday_window = Window.partitionBy(weekday("process_date"))
    return (
        single_row_df(daily.sparkSession)
        .select(calendar_days(window))
        .join(counts, "process_date", "left")
        .fillna(0)
        .withColumn("usual_parts", median("n_parts").over(weekday_window))
        .filter(col("n_parts") < threshold * col("usual_parts"))
    )
