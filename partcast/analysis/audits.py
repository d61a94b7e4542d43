"""Data quality checks for the inputs, and audits of parts and rows a backtest silently drops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, trunc, when

from partcast.functions.numeric import ZERO_TOLERANCE, zero_if_null
from partcast.operators.arrivals import loaded_before
from partcast.operators.baseline import PREDICTIONS
from partcast.operators.cohort import is_qualifying_movement
from partcast.operators.consumption import DAY_KEY, MOVEMENT_KEY, mask_outside_window
from partcast.settings import (
    ELIGIBILITY,
    ONE_DAY,
    PART_TYPE,
    TIMELINE,
    DayRange,
    Eligibility,
    Timeline,
)
from partcast.sources.schemas import MOVEMENTS


def audit_movements(movements: DataFrame, part_type: int = PART_TYPE) -> DataFrame:
    """Count null, negative, duplicate and qualifying rows per month; null dates form one group."""
    return (
        movements.groupBy(*MOVEMENTS.names)
        .agg(count("*").alias("copies"))
        .groupBy(trunc("process_date", "month").alias("month_start"))
        .agg(
            F.sum("copies").alias("n_rows"),
            _count_rows_where(col("part_id").isNull()).alias("n_no_part"),
            _count_rows_where(col("part_type").isNull()).alias("n_no_type"),
            _count_rows_where(col("movement_id").isNull()).alias("n_no_movement_id"),
            _count_rows_where(col("usage_qty").isNull()).alias("n_no_usage"),
            _count_rows_where(col("usage_qty") < 0).alias("n_negative"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            _count_rows_where(is_qualifying_movement(part_type)).alias("n_qualifying"),
        )
    )


def audit_stored_forecasts(forecasts: DataFrame, movements: DataFrame) -> DataFrame:
    """Count versions and incomplete, negative and decreasing predictions per stored key."""
    first, second, third = map(col, PREDICTIONS)
    key_stats = (
        forecasts.groupBy("group_by_value", *PREDICTIONS)
        .agg(count("*").alias("copies"))
        .groupBy("group_by_value")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            _count_rows_where(first.isNull() | second.isNull() | third.isNull()).alias(
                "n_incomplete"
            ),
            _count_rows_where(least(first, second, third) < 0).alias("n_negative"),
            _count_rows_where((second < first) | (third < second)).alias("n_falling"),
        )
    )
    known_parts = movements.select(col("part_id").alias("group_by_value")).distinct()
    flagged = key_stats.join(
        known_parts.withColumn("known_part", lit(True)), "group_by_value", "left"
    )
    return flagged.fillna({"known_part": False})


def comparison_coverage(
    movements: DataFrame,
    baseline: DataFrame,
    forecast: DataFrame,
    pinned_parts: DataFrame,
    timeline: Timeline = TIMELINE,
    eligibility: Eligibility = ELIGIBILITY,
) -> DataFrame:
    """Label each part found in any input as ``compared`` or with its first exclusion reason."""
    sources = {
        "pinned": pinned_parts,
        "has_baseline": baseline,
        "has_challenger": forecast,
    }
    flag_dfs = [
        df.select("part_id", lit(True).alias(flag)) for flag, df in sources.items()
    ]
    movement_flags = movements.select(
        "part_id",
        lit(True).alias("has_movements"),
        is_qualifying_movement(eligibility.part_type).alias("qualifies"),
        timeline.history.contains().alias("has_history"),
        timeline.holdout.contains().alias("has_holdout"),
    )
    flags = [*sources, "has_movements", "has_history", "has_holdout"]
    outcome = (
        when(~col("has_movements"), "no_movements")
        .when(col("n_movements") < eligibility.min_movements, "not_eligible")
        .when(~col("has_holdout"), "no_holdout")
        .when(~col("has_baseline"), "no_baseline")
        .when(~col("has_challenger"), "no_challenger")
        .otherwise("compared")
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            flag_dfs,
            movement_flags,
        )
        .filter(col("part_id").isNotNull())
        .groupBy("part_id")
        .agg(
            count_if("qualifies").alias("n_movements"),
            *[(count_if(flag) > 0).alias(flag) for flag in flags],
        )
        .select(
            "part_id", "n_movements", "pinned", "has_history", outcome.alias("outcome")
        )
    )


def late_arrival_impact(
    movements: DataFrame,
    history: DayRange = TIMELINE.history,
    eligibility: Eligibility = ELIGIBILITY,
) -> DataFrame:
    """Compare each eligible part's history as of the window's last day with the current data."""
    is_changed = F.abs(col("now") - col("known")) > ZERO_TOLERANCE
    is_late = ~loaded_before(history.last + ONE_DAY)
    has_date = col("process_date").isNotNull()
    return (
        mask_outside_window(movements, history, eligibility.part_type)
        .groupBy(*MOVEMENT_KEY)
        .agg(
            F.sum("n_movements").alias("n_movements"),
            count_if(is_late).alias("n_late_rows"),
            avg(when(~is_late, col("usage_qty"))).alias("known"),
            avg("usage_qty").alias("now"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("n_movements").alias("n_movements"),
            when(has_date, F.sum("n_late_rows")).alias("n_late_rows"),
            when(has_date, zero_if_null(F.sum("known"))).alias("known"),
            when(has_date, zero_if_null(F.sum("now"))).alias("now"),
        )
        .groupBy("part_id")
        .agg(
            F.sum("n_movements").alias("n_movements"),
            F.sum("n_late_rows").alias("n_late_rows"),
            F.sum("known").alias("total_known"),
            F.sum("now").alias("total_now"),
            count_if(is_changed).cast("int").alias("n_changed_days"),
        )
        .filter(
            (col("n_movements") >= eligibility.min_movements)
            & col("total_now").isNotNull()
        )
        .drop("n_movements")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
