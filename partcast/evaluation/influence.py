"""Leave-one-out influence of each part on a model's score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    map_from_entries,
    max_by,
    min_by,
    struct,
    try_divide,
    try_element_at,
    when,
)

from partcast.functions.aggregates import r_squared, sum_squared_deviations
from partcast.functions.horizons import build_horizon_columns
from partcast.operators.scoring import MODELS, score_models
from partcast.session import materialize
from partcast.settings import HORIZONS, Horizons

_EXTREMES = ((min_by, "actual"), (max_by, "actual"), (max_by, "squared_error"))


def score_influence(errors_df: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Compute ``score_all`` and each part's leave-one-out ``score_without`` for both models.

    ``errors_df`` is the output of ``compute_part_errors``. Each part's contribution is subtracted
    from the model's sums of squares, so the cost stays linear. This causes catastrophic
    cancellation if one part dominates a sum, which is only possible for parts with the minimum or
    maximum actual or the maximum error. Scores for those few parts are recomputed from scratch.
    """
    errors_df = materialize(errors_df.filter(col("model_name").isin(*MODELS)))
    weight = col("n_rows")
    total_rows = col("all_rows")
    extreme_part_ids = [
        agg_func("part_id", struct(f"{metric}_{days}d", "part_id"))
        for days in horizons
        for agg_func, metric in _EXTREMES
    ]
    model_stats_df = errors_df.groupBy("model_name").agg(
        F.sum(weight).alias("all_rows"),
        array_distinct(array(*extreme_part_ids)).alias("extremes"),
        *build_horizon_columns("sums", horizons, _r2_components),
    )
    # Both broadcasts hold one row per model, and there are two models.
    parts_df = errors_df.join(broadcast(model_stats_df), "model_name")
    leave_one_out_df = parts_df.withColumn("left_out", explode("extremes")).filter(
        "part_id != left_out"
    )
    rescored_df = (
        score_models(leave_one_out_df, horizons, ["left_out"])
        .groupBy("model_name")
        .agg(
            map_from_entries(collect_list(struct("left_out", "score"))).alias(
                "rescored"
            )
        )
    )

    def compute_overall_r2(days: int) -> Column:
        stats = col(f"sums_{days}d")
        return r_squared(total_rows, stats.residual, stats.total)

    def compute_loo_r2(days: int) -> Column:
        stats = col(f"sums_{days}d")
        remaining_rows = total_rows - weight
        deviation = col(f"actual_{days}d") - stats.mean
        ss_part = deviation**2 * weight * try_divide(total_rows, remaining_rows)
        ss_residual = stats.residual - col(f"squared_error_{days}d")
        return r_squared(
            remaining_rows, ss_residual, when(stats.total > 0, stats.total - ss_part)
        )

    part_id = col("part_id")
    recomputed_score = when(
        array_contains("extremes", part_id), try_element_at("rescored", part_id)
    )
    loo_score = recomputed_score.otherwise(
        sum(map(compute_loo_r2, horizons)) / len(horizons)
    )
    return parts_df.join(broadcast(rescored_df), "model_name", "left").select(
        "model_name",
        "part_id",
        (sum(map(compute_overall_r2, horizons)) / len(horizons)).alias("score_all"),
        loo_score.alias("score_without"),
    )


def _r2_components(days: int) -> Column:
    actual = col(f"actual_{days}d")
    weight = col("n_rows")
    return struct(
        (F.sum(weight * actual) / F.sum(weight)).alias("mean"),
        F.sum(f"squared_error_{days}d").alias("residual"),
        sum_squared_deviations(actual, weight).alias("total"),
    )
