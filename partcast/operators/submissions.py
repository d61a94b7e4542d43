"""Daily forecast paths submitted by external models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    greatest,
    max_by,
    struct,
    when,
)

from partcast.operators.paths import with_path_totals
from partcast.settings import HORIZONS, Horizons

SUBMISSION_KEY = ("model_name", "part_id")
SUBMISSION_ORDER = ("submitted_at", "submission_id")


def path_validation_error(horizons: Horizons = HORIZONS) -> Column:
    """Return why ``daily_values`` is invalid, or null. Days past the longest horizon are ignored."""
    scored_values = F.slice("daily_values", 1, max(horizons))
    # Spark sorts NaN above infinity, so checking the largest magnitude detects both.
    max_magnitude = greatest(array_max(scored_values), -array_min(scored_values))
    # When there is no match, array_contains returns null if and only if the array contains a null.
    has_null = array_contains(scored_values, float("inf")).isNull()
    return (
        when(col("daily_values").isNull(), "no_values")
        .when(max_magnitude >= float("inf"), "non_finite_value")
        .when(has_null, "null_value")
    )


def with_horizon_totals(paths: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Add each path's validation error (``fault``) and rounded horizon totals (null if invalid)."""
    valid_values = when(col("fault").isNull(), col("daily_values"))
    return with_path_totals(
        paths.withColumn("fault", path_validation_error(horizons)),
        valid_values,
        horizons,
    )


def get_latest_valid_paths(
    paths: DataFrame, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Return the latest path per model and part if it is valid, with no fallback to older ones."""
    valid_values = when(
        path_validation_error(horizons).isNull(),
        F.slice("daily_values", 1, max(horizons)),
    )
    return (
        paths.filter(col("part_id").isNotNull())
        .withColumn("daily_values", valid_values)
        .groupBy(*SUBMISSION_KEY)
        .agg(max_by("daily_values", struct(*SUBMISSION_ORDER)).alias("daily_values"))
        .filter(col("daily_values").isNotNull())
    )
