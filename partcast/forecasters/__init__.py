"""Forecasters: functions that map the history of all parts to one row of horizon totals per part.

A forecaster is called as ``forecaster(history, horizons)`` and returns ``part_id``, any fitted
values to report, and one ``forecast_<days>d`` column per horizon. ``FORECASTERS`` is the registry
of built-in forecasters, and ``series_forecaster`` wraps a function that handles one pandas Series.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from partcast.forecasters import (
    simple,
)
from partcast.forecasters.custom import series_forecaster
from partcast.operators.consumption import Demand
from partcast.settings import Horizons

Forecaster = Callable[[Demand, Horizons], DataFrame]

FORECASTERS: dict[str, Forecaster] = {
    "random": simple.random_amounts,
    "mean": simple.history_mean,
    "moving_average": simple.moving_average,
    "repeat_last": simple.repeat_last,
    "seasonal_naive": simple.seasonal_naive,
    "weekday_mean": simple.weekday_mean,
    "linear_trend": simple.linear_trend,
}

# Forecasters that train one global model on all parts. Each saves it when given a ``model_path``,
# and maps to the function that runs inference on any parts using the saved model.
SHARED_MODELS: dict[Forecaster, Callable[..., DataFrame]] = {}

__all__ = ["FORECASTERS", "SHARED_MODELS", "Forecaster", "series_forecaster"]
