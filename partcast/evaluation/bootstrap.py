"""Bootstrap estimate of how often the baseline wins.

Each resample draws ``n_parts`` parts with replacement. Parts are partitioned into blocks, and each
block independently derives its share of a resample's draws from the shared seed. Resamples are
therefore exact, sampled rows are never shuffled, and a task processes only one block at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from partcast.functions.aggregates import r_squared, sum_squared_deviations
from partcast.functions.draws import lottery_ticket
from partcast.functions.horizons import horizon_column_names, build_horizon_columns
from partcast.functions.numeric import VARIANCE_TOLERANCE
from partcast.operators.ranking import rank_by_sampling_key
from partcast.operators.scoring import (
    BASELINE,
    MODELS,
    mean_r2,
    value_for_model,
    compute_part_errors,
    winner,
)
from partcast.session import materialize, task_count
from partcast.settings import HORIZONS, SEED, Horizons

PARTS_PER_BLOCK = 1_024

_BLOCK_SUMS = ("mean", "within", "residual")


def baseline_win_share(
    actuals_df: DataFrame,
    forecasts_df: DataFrame,
    horizons: Horizons = HORIZONS,
    n_resamples: int = 2_000,
    seed: int = SEED,
    parts_per_block: int = PARTS_PER_BLOCK,
) -> DataFrame:
    """Return one row with ``n_parts`` (parts with actuals) and the baseline's bootstrap win rate."""
    ranked_df = materialize(
        rank_by_sampling_key(actuals_df, [], lottery_ticket(seed, "part_id"))
    )
    n_parts = ranked_df.count()

    def resample_block(errors_pdf: pd.DataFrame) -> pd.DataFrame:
        offset = int(errors_pdf["block"].iloc[0]) * parts_per_block
        draw_counts = draw_block_counts(
            offset, parts_per_block, n_parts, n_resamples, seed
        )
        model_stats = [
            _block_sums(
                draw_counts[:, model_pdf["rank"] - 1 - offset], model_pdf, horizons
            )
            for _, model_pdf in errors_pdf.sort_values("rank").groupby("model_name")
        ]
        return pd.concat(model_stats)

    def compute_r2(days: int) -> Column:
        ss_between = sum_squared_deviations(col(f"mean_{days}d"), col("n_rows"))
        ss_total = F.sum(f"within_{days}d") + ss_between
        return r_squared(F.sum("n_rows"), F.sum(f"residual_{days}d"), ss_total)

    stat_cols = [
        "n_rows",
        *(
            name
            for stat in _BLOCK_SUMS
            for name in horizon_column_names(stat, horizons)
        ),
    ]
    schema = ", ".join(
        ["resample long", "model_name string", *(f"{n} double" for n in stat_cols)]
    )
    return (
        compute_part_errors(ranked_df, forecasts_df, horizons)
        .withColumn("block", floor((col("rank") - 1) / parts_per_block))
        .repartition(task_count(actuals_df.sparkSession), "block")
        .groupBy("block")
        .applyInPandas(resample_block, schema)
        .groupBy("resample", "model_name")
        .agg(*build_horizon_columns("r2", horizons, compute_r2))
        .withColumn("score", mean_r2(horizons))
        .groupBy("resample")
        .agg(
            *[value_for_model(model, "score").alias(f"r2_{model}") for model in MODELS]
        )
        .agg(
            lit(n_parts).cast("long").alias("n_parts"),
            (count_if(winner() == BASELINE) / n_resamples).alias("baseline_win_share"),
        )
    )


def draw_block_counts(
    offset: int, block_size: int, n_parts: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return draw counts per resample (row) and part (column) for the block starting at ``offset``.

    The range of blocks is repeatedly bisected, with a binomial split of the draws at each step.
    Each split is seeded by its range, so all blocks agree on it and their draws sum to ``n_parts``.
    """
    low = 0
    high = n_parts
    draws = np.full(n_resamples, n_parts)
    while high - low > block_size:
        mid = low + block_size * max(1, (high - low) // block_size // 2)
        left_prob = (mid - low) / (high - low)
        left_draws = np.random.default_rng([seed, low, high]).binomial(draws, left_prob)
        low, high, draws = (
            (low, mid, left_draws) if offset < mid else (mid, high, draws - left_draws)
        )
    width = high - low
    part_indices = np.random.default_rng([seed, low, high]).integers(
        width, size=draws.sum()
    )
    flat_indices = np.repeat(np.arange(n_resamples) * width, draws) + part_indices
    return (
        np.bincount(flat_indices, minlength=n_resamples * width)
        .reshape(n_resamples, width)
        .astype(float)
    )


def _block_sums(
    draw_counts: np.ndarray, errors_pdf: pd.DataFrame, horizons: Horizons
) -> pd.DataFrame:
    """Compute one model's partial aggregates for each resample that draws from this block."""
    weights = errors_pdf["n_rows"].to_numpy(float)
    n_rows = draw_counts @ weights
    stats = {
        "resample": np.arange(len(n_rows)),
        "model_name": errors_pdf["model_name"].iloc[0],
    }
    for days in horizons:
        median = errors_pdf[f"actual_{days}d"].median()
        deviation = errors_pdf[f"actual_{days}d"].to_numpy() - median
        mean_deviation = draw_counts @ (weights * deviation) / np.maximum(n_rows, 1)
        sum_squares = draw_counts @ (weights * deviation**2)
        ss_within = sum_squares - n_rows * mean_deviation**2
        stats[f"mean_{days}d"] = median + mean_deviation
        stats[f"within_{days}d"] = np.where(
            ss_within > VARIANCE_TOLERANCE * (1 + sum_squares), ss_within, 0.0
        )
        stats[f"residual_{days}d"] = (
            draw_counts @ errors_pdf[f"squared_error_{days}d"].to_numpy()
        )
    return pd.DataFrame(stats).assign(n_rows=n_rows)[n_rows > 0]
