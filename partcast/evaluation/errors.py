"""Forecast error metrics and breakdowns by horizon, lead day, part and volume band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    map_from_entries,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    try_element_at,
    when,
)

from partcast.functions.aggregates import sum_where
from partcast.functions.horizons import horizon_column_names, unpivot_horizons
from partcast.functions.numeric import (
    ZERO_TOLERANCE,
    TOLERANCE,
    round_for_comparison,
    zero_if_null,
    snap_to_zero,
)
from partcast.operators.consumption import Demand
from partcast.operators.joins import join_parts
from partcast.operators.scoring import (
    BASELINE,
    CHALLENGER,
    model_names_df,
    value_for_model,
    compute_part_errors,
)
from partcast.operators.series import actual_totals
from partcast.operators.submissions import get_latest_valid_paths
from partcast.session import materialize
from partcast.settings import HORIZONS, TIMELINE, Horizons, Timeline

VOLUME_THRESHOLDS = (100, 1_000, 10_000)


def error_metrics(
    actuals_df: DataFrame,
    forecasts_df: DataFrame,
    horizons: Horizons = HORIZONS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``bias``, ``mae``, ``rmse`` and ``wape`` by model, horizon and ``group_cols``."""
    error = col("forecast") - col("actual")
    volume = F.sum(F.abs("actual"))
    return (
        join_parts(forecasts_df, actuals_df)
        .select(
            *group_cols, "model_name", unpivot_horizons(horizons, "actual", "forecast")
        )
        .groupBy(*group_cols, "model_name", "horizon_days")
        .agg(
            count("*").alias("n_rows"),
            *[metric.alias(name) for name, metric in _error_aggregates(error).items()],
            when(
                volume >= ZERO_TOLERANCE, try_divide(F.sum(F.abs(error)), volume)
            ).alias("wape"),
        )
    )


def error_report(metrics_df: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Return the ``error_metrics`` of baseline and challenger, even if one has no rows."""
    keys_df = model_names_df(metrics_df.sparkSession).select(
        "model_name", unpivot_horizons(horizons)
    )
    return keys_df.join(metrics_df, ["model_name", "horizon_days"], "left").fillna(
        {"n_rows": 0}
    )


def errors_by_lead_day(paths_df: DataFrame, holdout: Demand) -> DataFrame:
    """Compute error metrics per model and day after the cutoff, over the paths covering that day.

    A part with no rows on a day, or in the entire holdout, is treated as having zero consumption.
    """
    consumption_df = holdout.series(keep_idle=True).select(
        "part_id", map_from_entries("series").alias("used_on")
    )
    lead_day = col("position") + 1
    error = col("forecast") - zero_if_null(try_element_at("used_on", lead_day))
    return (
        get_latest_valid_paths(paths_df, [holdout.window.n_days])
        # Force a sort-merge join: paths compress so well on disk that Spark might broadcast them.
        .join(consumption_df.hint("merge"), "part_id")
        .select(
            "model_name",
            "used_on",
            posexplode("daily_values").alias("position", "forecast"),
        )
        .select("model_name", lead_day.alias("lead_day"), error.alias("error"))
        .groupBy("model_name", "lead_day")
        .agg(
            count("*").alias("n_parts"),
            *[
                snap_to_zero(metric).alias(name)
                for name, metric in _error_aggregates(col("error")).items()
            ],
        )
    )


def worst_parts(
    errors_df: DataFrame, horizons: Horizons = HORIZONS, top_n: int = 20
) -> DataFrame:
    """Return each model's ``top_n`` parts by squared error, with their share of the total.

    ``errors_df`` is the output of ``compute_part_errors``.
    """
    loss = sum(map(col, horizon_column_names("squared_error", horizons)))
    losses_df = materialize(
        errors_df.select("model_name", "part_id", loss.alias("squared_error"))
    )
    totals_df = losses_df.groupBy("model_name").agg(
        F.sum("squared_error").alias("total")
    )
    # Spark pushes the row-number limit down to each task before shuffling for this window.
    rank_window = Window.partitionBy("model_name").orderBy(
        -round_for_comparison("squared_error"), "part_id"
    )
    share = when(col("total") > ZERO_TOLERANCE**2, col("squared_error") / col("total"))
    return (
        losses_df.withColumn("standing", row_number().over(rank_window))
        .filter(col("standing") <= top_n)
        .join(totals_df, "model_name")
        .select(
            "model_name",
            "standing",
            "part_id",
            "squared_error",
            share.alias("error_share"),
        )
    )


def count_model_wins(
    demand: Demand,
    forecasts_df: DataFrame,
    timeline: Timeline = TIMELINE,
    thresholds: Sequence[float] = VOLUME_THRESHOLDS,
) -> DataFrame:
    """Count baseline wins, challenger wins and ties by absolute error, per horizon and volume band.

    ``demand`` covers history and holdout. A part's ``volume_band`` is the number of ``thresholds``
    that its history total reaches. Multiple forecasts for the same model and part are averaged.
    """
    horizons = timeline.horizons
    volume = round_for_comparison(sum_where(timeline.history.contains()))
    actuals_df = demand.per_part(
        sum((volume >= threshold).cast("int") for threshold in thresholds).alias(
            "volume_band"
        ),
        bool_or(timeline.holdout.contains()).alias("has_holdout"),
        *actual_totals(timeline.holdout, horizons),
    ).filter("has_holdout")
    error_diff = col("baseline_lead")
    return (
        compute_part_errors(actuals_df, forecasts_df, horizons)
        .select("*", unpivot_horizons(horizons, "actual", "forecast"))
        .withColumn("miss", F.abs(col("forecast") - col("actual")))
        .groupBy("part_id", "volume_band", "horizon_days")
        .agg(
            (
                value_for_model(CHALLENGER, "miss") - value_for_model(BASELINE, "miss")
            ).alias("baseline_lead")
        )
        .filter(error_diff.isNotNull())
        .groupBy("volume_band", "horizon_days")
        .agg(
            count_if(error_diff > TOLERANCE).alias("baseline_wins"),
            count_if(error_diff < -TOLERANCE).alias("challenger_wins"),
            count_if(F.abs(error_diff) <= TOLERANCE).alias("n_ties"),
        )
    )


def _error_aggregates(error: Column) -> dict[str, Column]:
    return {
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
    }
