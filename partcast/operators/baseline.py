"""Baseline forecasts stored by an existing system."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from partcast.functions.horizons import horizon_column_names
from partcast.settings import HORIZONS, Horizons

PREDICTIONS = ("prediction_1_value", "prediction_2_value", "prediction_3_value")


def select_stored_predictions(
    predictions: DataFrame, horizons: Horizons = HORIZONS, measure: str = "baseline"
) -> DataFrame:
    """Rename the prediction columns by horizon, in order, preserving duplicate keys and nulls."""
    if len(horizons) > len(PREDICTIONS):
        raise ValueError(
            f"stored forecasts cover {len(PREDICTIONS)} horizons, got {horizons}"
        )
    renames = zip(PREDICTIONS, horizon_column_names(measure, horizons))
    return predictions.select(
        col("group_by_value").alias("part_id"),
        *[col(old).alias(new) for old, new in renames],
    )


def is_complete(horizons: Horizons = HORIZONS, measure: str = "baseline") -> Column:
    """Check whether a row is non-null for every horizon; only such rows can be scored."""
    return reduce(
        and_,
        (col(name).isNotNull() for name in horizon_column_names(measure, horizons)),
    )
