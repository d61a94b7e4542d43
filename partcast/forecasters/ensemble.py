"""Ensembles of externally submitted forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    shiftright,
    size,
    sort_array,
    transform,
)

from partcast.functions.numeric import VARIANCE_TOLERANCE, zero_if_null
from partcast.operators.matrices import triangular_factor
from partcast.operators.paths import daily_path, prefix_sum, with_path_totals
from partcast.operators.scoring import value_for_model
from partcast.operators.submissions import get_latest_valid_paths
from partcast.session import materialize, create_literal_df, task_count
from partcast.settings import HORIZONS, Horizons

# Blend weights are solved on a square matrix with one column per model.
MAX_BLENDED_MODELS = 1_000


def median_ensemble(paths_df: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Forecast each part using the daily median of its ``n_models`` latest valid paths.

    Paths shorter than the horizon are zero-padded.
    """
    n_models = col("n_models")

    def compute_median(sorted_values: Column) -> Column:
        lower_idx = shiftright(n_models - 1, 1)
        upper_idx = shiftright(n_models, 1)
        return get(sorted_values, lower_idx) / 2 + get(sorted_values, upper_idx) / 2

    def get_sorted_forecasts(lead_day: Column) -> Column:
        return sort_array(
            transform("paths", lambda path: zero_if_null(get(path, lead_day - 1)))
        )

    parts_df = (
        get_latest_valid_paths(paths_df, horizons)
        .repartition(task_count(paths_df.sparkSession), "part_id")
        .groupBy("part_id")
        .agg(collect_list("daily_values").alias("paths"))
        .withColumn("n_models", size("paths"))
    )
    medians = transform(daily_path(horizons, get_sorted_forecasts), compute_median)
    return with_path_totals(parts_df, medians, horizons).drop("paths")


def fit_blend_weights(
    paths_df: DataFrame, actuals_df: DataFrame, horizon: int = max(HORIZONS)
) -> DataFrame:
    """Fit model weights that minimize the squared error (``sse``) of blended ``horizon`` totals.

    Weights are non-negative and sum to 1. If a model has no forecast for a part, its total is
    imputed with the mean of the models that do.
    """
    spark = paths_df.sparkSession
    total = prefix_sum("daily_values", horizon).alias("total")
    totals_df = get_latest_valid_paths(paths_df, [horizon]).select(
        "model_name", "part_id", total
    )
    residual = (col("total") - col(f"actual_{horizon}d")).alias("miss")
    residuals_df = materialize(
        totals_df.join(actuals_df, "part_id").select("model_name", "part_id", residual)
    )
    model_rows = (
        residuals_df.select("model_name").distinct().take(MAX_BLENDED_MODELS + 1)
    )
    if len(model_rows) > MAX_BLENDED_MODELS:
        raise ValueError(f"cannot blend more than {MAX_BLENDED_MODELS} models")
    models = sorted(row.model_name for row in model_rows)
    weight_rows = []
    if models:
        model_residuals = array(
            *[coalesce(value_for_model(name, "miss"), avg("miss")) for name in models]
        )
        parts_df = residuals_df.groupBy("part_id").agg(model_residuals.alias("misses"))
        factor = triangular_factor(parts_df, col("misses"), len(models))
        weights = min_norm_convex_weights(factor)
        sse = float(np.sum((factor @ weights) ** 2))
        weight_rows = [
            (model, weight, sse) for model, weight in zip(models, weights.tolist())
        ]
    return create_literal_df(
        spark, weight_rows, "model_name string, weight double, sse double"
    )


def min_norm_convex_weights(matrix: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the columns (Wolfe, 1976).

    Columns enter the active set while they reduce the norm, and leave when their weight would
    become negative.
    """
    norms = np.linalg.norm(matrix, axis=0)
    weights = np.eye(len(norms))[norms.argmin()]
    while (point := matrix @ weights).any():
        gain = np.where(weights > 0, 0, (point @ point - point @ matrix) / norms)
        if gain.max() <= 0:
            break
        active_mask, trial_weights = weights > 0, weights
        active_mask[gain.argmax()] = True
        while (
            affine_weights := _min_norm_affine_weights(matrix, active_mask)
        ).min() < 0:
            neg_idx = np.flatnonzero(affine_weights < 0)
            step_sizes = trial_weights[neg_idx] / (
                trial_weights[neg_idx] - affine_weights[neg_idx]
            )
            trial_weights = trial_weights + step_sizes.min() * (
                affine_weights - trial_weights
            )
            active_mask[neg_idx[step_sizes.argmin()]] = False
        if np.sum((matrix @ affine_weights) ** 2) >= (1 - VARIANCE_TOLERANCE) * (
            point @ point
        ):
            break
        weights = affine_weights
    return weights


def _min_norm_affine_weights(matrix: np.ndarray, active_mask: np.ndarray) -> np.ndarray:
    """Return minimum-norm affine weights for the active columns; they sum to 1 but may be negative."""
    ref_idx, *other_indices = sorted(
        np.flatnonzero(active_mask), key=lambda i: np.linalg.norm(matrix[:, i])
    )
    directions = matrix[:, other_indices] - matrix[:, [ref_idx]]
    scale = np.maximum(np.linalg.norm(directions, axis=0), VARIANCE_TOLERANCE)
    weights = np.zeros(len(active_mask))
    weights[other_indices] = (
        np.linalg.lstsq(directions / scale, -matrix[:, ref_idx])[0] / scale
    )
    weights[ref_idx] = 1 - weights.sum()
    return weights
