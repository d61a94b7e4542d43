"""Individual backtest transformations, exposed as queries for tracing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from partcast.evaluation.contests import submitted_entries
from partcast.forecasters.custom import predict_series_paths
from partcast.forecasters.simple import RANDOM_RANGE
from partcast.functions import draws
from partcast.functions.horizons import build_horizon_columns, unpivot_horizons
from partcast.functions.numeric import zero_if_null, round_total
from partcast.operators import cohort
from partcast.operators.arrivals import with_delay
from partcast.operators.consumption import (
    MOVEMENT_KEY,
    Demand,
    filter_valid_keys,
    daily_consumption,
    movement_usage,
)
from partcast.operators.joins import filter_to_parts
from partcast.operators.paths import prefix_sum
from partcast.operators.scoring import compute_part_errors, score_models
from partcast.operators.series import (
    calendar_days,
    build_calendar_grid,
    fill_gaps,
    horizon_actuals,
)
from partcast.operators.submissions import path_validation_error
from partcast.queries.inputs import QueryInputs
from partcast.queries.options import get_query_options
from partcast.session import single_row_df
from partcast.settings import COHORT_SIZE, HORIZONS, SEED
from partcast.sources.schemas import LOADED_MOVEMENTS


def scan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movement export with its declared schema."""
    return QueryInputs(spark, data_dir).movements()


def scan_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored forecasts with their declared schema."""
    return QueryInputs(spark, data_dir).stored_forecasts()


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecasts with columns renamed by horizon."""
    return QueryInputs(spark, data_dir).baseline()


def filter_part_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movements to the configured part type."""
    return scan_movements(spark, data_dir).filter(
        cohort.has_part_type(get_query_options().eligibility.part_type)
    )


def filter_valid_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movements to rows with both a movement ID and a usage quantity."""
    return scan_movements(spark, data_dir).filter(cohort.is_valid_movement())


def filter_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movements to the history window."""
    return scan_movements(spark, data_dir).filter(
        get_query_options().timeline.history.contains()
    )


def filter_holdout_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movements to the holdout window."""
    return scan_movements(spark, data_dir).filter(
        get_query_options().timeline.holdout.contains()
    )


def filter_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movements to pinned parts."""
    inputs = QueryInputs(spark, data_dir)
    return cohort.cohort_movements(inputs.movements(), inputs.pin_list().dropna())


def distinct_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null part IDs in the movements."""
    return scan_movements(spark, data_dir).select("part_id").dropna().distinct()


def count_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movement rows per part that contribute to eligibility."""
    return cohort.count_movements(
        scan_movements(spark, data_dir), get_query_options().eligibility.part_type
    )


def having_min_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parts whose movement count meets the eligibility threshold."""
    return QueryInputs(spark, data_dir).eligible_parts()


def case_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible part's sampling priority: 0 if pinned, otherwise 1."""
    inputs = QueryInputs(spark, data_dir)
    flagged_df = cohort.flag_pinned(inputs.eligible_parts(), inputs.pin_list())
    return flagged_df.select("part_id", cohort.pin_priority().alias("priority"))


def sort_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all eligible parts in seeded random order."""
    movements = scan_movements(spark, data_dir)
    return cohort.select_parts(
        movements, None, None, get_query_options().eligibility
    ).drop("pinned")


def sort_pinned_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all eligible parts in sampling order, pinned parts first."""
    inputs = QueryInputs(spark, data_dir)
    return cohort.select_parts(
        inputs.movements(), inputs.pin_list(), None, get_query_options().eligibility
    )


def top_n_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first 11 parts in sampling order as the cohort."""
    inputs = QueryInputs(spark, data_dir)
    movements = inputs.movements()
    pinned_parts = inputs.pin_list()
    return cohort.select_parts(
        movements, pinned_parts, COHORT_SIZE, get_query_options().eligibility
    )


def semi_join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movements to eligible parts."""
    movements = scan_movements(spark, data_dir)
    return filter_to_parts(
        movements, cohort.eligible_parts(movements, get_query_options().eligibility)
    )


def avg_per_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean usage per movement, or null if all its usage values are null."""
    return movement_usage(scan_movements(spark, data_dir)).select(
        *MOVEMENT_KEY, "usage_qty"
    )


def max_per_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part and maximum usage for each movement."""
    grouped = filter_valid_keys(scan_movements(spark, data_dir)).groupBy(*MOVEMENT_KEY)
    return grouped.agg(F.max("usage_qty").alias("max_usage_qty"))


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean usage per movement, replacing null with 0."""
    return avg_per_movement(spark, data_dir).withColumn(
        "usage_qty", zero_if_null("usage_qty")
    )


def sum_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse daily consumption for every part, regardless of eligibility."""
    return daily_consumption(scan_movements(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history sorted by date and part ID."""
    return (
        QueryInputs(spark, data_dir)
        .history()
        .daily()
        .orderBy("process_date", "part_id")
    )


def date_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the arrival date and arrival delay to each movement row."""
    return with_delay(QueryInputs(spark, data_dir).movements(LOADED_MOVEMENTS))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movement rows for every date in the history window to reveal gaps in the export."""
    calendar_df = single_row_df(spark).select(
        calendar_days(get_query_options().timeline.history)
    )
    movements = filter_history_window(spark, data_dir)
    counts_df = movements.groupBy("process_date").agg(count("*").alias("n_rows"))
    return calendar_df.join(counts_df, "process_date", "left").fillna(0)


def part_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine over the history window for each eligible part with history."""
    return build_calendar_grid(QueryInputs(spark, data_dir).history())


def history_on_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense daily history, with null for missing days and 0 for rows without usage."""
    return fill_gaps(QueryInputs(spark, data_dir).history(), filler=None)


def regular_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's gap-filled series in date order, as passed to a custom forecaster."""
    return predict_series_paths(
        QueryInputs(spark, data_dir).history(),
        list,
        get_query_options().timeline.history.n_days,
    )


def random_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's random placeholder forecast for the first day after the cutoff."""
    random_amount = draws.random_int(*RANDOM_RANGE, SEED, "part_id", lit(1))
    return distinct_parts(spark, data_dir).withColumn("amount", random_amount)


def array_prefix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded horizon totals for each valid submitted forecast path."""
    valid_df = (
        QueryInputs(spark, data_dir)
        .forecast_paths()
        .filter(path_validation_error().isNull())
    )
    total_cols = build_horizon_columns(
        "total", HORIZONS, lambda days: prefix_sum("daily_values", days)
    )
    return valid_df.select("submission_id", *total_cols)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the stored forecasts with the half-even rule used for challenger totals."""
    total_cols = build_horizon_columns(
        "baseline", HORIZONS, lambda days: round_total(col(f"baseline_{days}d"))
    )
    return QueryInputs(spark, data_dir).baseline().select("part_id", *total_cols)


def date_add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the challenger totals and add the end date of each horizon."""
    forecast = QueryInputs(spark, data_dir).challenger_forecasts()
    totals_df = forecast.select("part_id", unpivot_horizons(HORIZONS, "forecast"))
    return totals_df.withColumn(
        "last_date", get_query_options().timeline.holdout.date_of(col("horizon_days"))
    )


def conditional_horizon_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return horizon actuals for every part with holdout rows, regardless of eligibility."""
    movements = scan_movements(spark, data_dir)
    holdout = Demand.from_movements(
        movements, get_query_options().timeline.holdout, eligibility=None
    )
    return horizon_actuals(holdout)


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the scorable baseline and challenger rows, keeping duplicates."""
    return QueryInputs(spark, data_dir).entries()


def inner_join_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join actuals and challenger totals to get the rows used for scoring."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.actuals().join(inputs.challenger_forecasts(), "part_id")


def r2_per_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared per submitted model and horizon, before averaging into a score."""
    inputs = QueryInputs(spark, data_dir)
    errors = compute_part_errors(
        inputs.actuals(), submitted_entries(inputs.forecast_paths())
    )
    return score_models(errors).select("model_name", unpivot_horizons(HORIZONS, "r2"))
