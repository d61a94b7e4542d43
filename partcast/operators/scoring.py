"""Forecast evaluation against actuals, and model selection between baseline and challenger.

A forecast *entry* is a row of ``model_name``, ``part_id`` and one forecast per horizon. Each model
is scored on its own entries that have actuals, so two models can cover different parts, and a part
listed twice gets double weight. The optional ``keys`` group rows into independent comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    format_string,
    lit,
    raise_error,
    var_pop,
    when,
    zeroifnull,
)

from partcast.functions.aggregates import r_squared, sum_squared_deviations
from partcast.functions.horizons import (
    horizon_column_names,
    build_horizon_columns,
    unpivot_horizons,
)
from partcast.functions.numeric import VARIANCE_TOLERANCE, is_finite
from partcast.operators.baseline import is_complete
from partcast.operators.joins import join_parts
from partcast.session import single_row_df
from partcast.settings import HORIZONS, Horizons

BASELINE = "baseline"
CHALLENGER = "challenger"
MODELS = (BASELINE, CHALLENGER)


def comparison_table(
    actuals: DataFrame,
    baseline: DataFrame,
    forecast: DataFrame,
    horizons: Horizons = HORIZONS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join actuals and challenger forecasts to each baseline row, for parts in all three inputs."""
    totals = forecast.select(
        *keys, "part_id", *horizon_column_names("forecast", horizons)
    )
    measures = [
        horizon_column_names(measure, horizons)
        for measure in ("actual", "baseline", "forecast")
    ]
    joined = join_parts(baseline, actuals.join(totals, [*keys, "part_id"]))
    return joined.select(
        *keys, "part_id", *[name for names in measures for name in names]
    )


def validated_forecast_columns(horizons: Horizons = HORIZONS) -> list[Column]:
    """Return forecast columns that raise an error with the part id on null or non-finite totals."""

    def validate_total(days: int) -> Column:
        total = col(f"forecast_{days}d")
        error_message = format_string(
            f"no finite {days}-day forecast for part '%s'", "part_id"
        )
        return when(is_finite(total), total).otherwise(raise_error(error_message))

    return build_horizon_columns("forecast", horizons, validate_total)


def baseline_entries(baseline: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Build the baseline entries, dropping rows with a missing prediction."""
    totals = build_horizon_columns(
        "forecast", horizons, lambda days: col(f"baseline_{days}d")
    )
    complete_rows = baseline.filter(is_complete(horizons))
    return complete_rows.select(lit(BASELINE).alias("model_name"), "part_id", *totals)


def challenger_entries(
    forecast: DataFrame, horizons: Horizons = HORIZONS, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the challenger entries. Fail on a missing total, as skipping it inflates the score."""
    model_name = lit(CHALLENGER).alias("model_name")
    return forecast.select(
        *keys, model_name, "part_id", *validated_forecast_columns(horizons)
    )


def union_model_forecasts(
    baseline: DataFrame, forecast: DataFrame, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Union the baseline and challenger entries."""
    return baseline_entries(baseline, horizons).unionByName(
        challenger_entries(forecast, horizons)
    )


def summarize_forecasts(
    entries: DataFrame, horizons: Horizons = HORIZONS, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries per model and part to ``n_rows`` and the forecast mean and variance.

    Squared errors can be derived exactly from these three statistics, so a key with millions of
    duplicates is reduced to one row before the join with the actuals.
    """
    return entries.groupBy(*keys, "model_name", "part_id").agg(
        count("*").alias("n_rows"),
        *build_horizon_columns(
            "variance", horizons, lambda days: var_pop(f"forecast_{days}d")
        ),
        *build_horizon_columns(
            "forecast", horizons, lambda days: avg(f"forecast_{days}d")
        ),
    )


def compute_part_errors(
    actuals: DataFrame,
    entries: DataFrame,
    horizons: Horizons = HORIZONS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``squared_error`` per horizon, with one row per model and part that has actuals."""

    def squared_error(days: int) -> Column:
        error = col(f"forecast_{days}d") - col(f"actual_{days}d")
        return col("n_rows") * (error * error + col(f"variance_{days}d"))

    return (
        summarize_forecasts(entries, horizons, keys)
        .join(actuals, [*keys, "part_id"])
        .select("*", *build_horizon_columns("squared_error", horizons, squared_error))
        .drop(*horizon_column_names("variance", horizons))
    )


def mean_r2(horizons: Horizons = HORIZONS) -> Column:
    """Compute a model's score as the unweighted mean R-squared across horizons."""
    return sum(map(col, horizon_column_names("r2", horizons))) / len(horizons)


def score_models(
    errors: DataFrame, horizons: Horizons = HORIZONS, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-part errors to each model's ``n_rows``, R-squared per horizon and ``score``."""
    weight = col("n_rows")

    def r2(days: int) -> Column:
        total_sum_squares = sum_squared_deviations(col(f"actual_{days}d"), weight)
        return r_squared(
            F.sum(weight), F.sum(f"squared_error_{days}d"), total_sum_squares
        )

    return (
        errors.groupBy(*keys, "model_name")
        .agg(*build_horizon_columns("r2", horizons, r2), F.sum(weight).alias("n_rows"))
        .withColumn("score", mean_r2(horizons))
    )


def model_names_df(spark: SparkSession) -> DataFrame:
    """Return one row per model, so that reports also include a model with no entries."""
    return single_row_df(spark).select(explode(lit(list(MODELS))).alias("model_name"))


def build_score_report(scores: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Unpivot the baseline and challenger scores to one row per model and horizon."""
    return (
        model_names_df(scores.sparkSession)
        .join(scores, "model_name", "left")
        .select("model_name", unpivot_horizons(horizons, "r2"), "n_rows", "score")
        .select(
            "model_name",
            "horizon_days",
            zeroifnull("n_rows").alias("n_rows"),
            "r2",
            "score",
        )
    )


def value_for_model(model: str, column: str) -> Column:
    """Build an aggregate that selects ``column`` from a group's single row for ``model``."""
    return F.max(when(col("model_name") == model, col(column)))


def winner() -> Column:
    """Return the higher-scoring model's name; ties and undefined scores go to the challenger."""
    baseline = col("r2_baseline")
    challenger = col("r2_challenger")
    # Summation order is nondeterministic, so equal forecasts can get slightly different scores.
    return when(
        baseline - challenger > VARIANCE_TOLERANCE * (1 - baseline), BASELINE
    ).otherwise(CHALLENGER)


def verdict(
    errors: DataFrame, horizons: Horizons = HORIZONS, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-part errors to both models' row counts and scores, and add the ``winner``."""
    return (
        score_models(errors, horizons, keys)
        .groupBy(*keys)
        .agg(
            *[
                zeroifnull(value_for_model(model, "n_rows")).alias(f"n_{model}")
                for model in MODELS
            ],
            *[value_for_model(model, "score").alias(f"r2_{model}") for model in MODELS],
        )
        .withColumn("winner", winner())
    )


def pick_winner(
    actuals: DataFrame,
    baseline: DataFrame,
    forecast: DataFrame,
    horizons: Horizons = HORIZONS,
) -> DataFrame:
    """Compare baseline and challenger, always returning one row with the scores and the winner."""
    entries = union_model_forecasts(baseline, forecast, horizons)
    return verdict(compute_part_errors(actuals, entries, horizons), horizons)
