"""Apply a user-defined forecasting function to each part's time series."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from partcast.operators.consumption import Demand
from partcast.operators.matrices import dense_blocks
from partcast.operators.paths import with_path_totals
from partcast.operators.scoring import validated_forecast_columns
from partcast.settings import HORIZONS, WEEK, Horizons

SeriesModel = Callable[[pd.Series], Iterable[float]]


def predict_series_paths(
    history: Demand, model: SeriesModel, n_days: int = max(HORIZONS)
) -> DataFrame:
    """Call ``model`` once per part and return the first ``n_days`` predictions as ``daily_values``.

    The model receives the part's consumption as a Series named after the part, with a sorted daily
    index covering the full history. It returns an iterable with one prediction per future day.
    """
    start_date = history.window.first
    history_days = history.window.n_days

    def predict_series(series: pd.Series) -> np.ndarray | None:
        try:
            values = model(series)
            return (
                None
                if values is None
                else np.array(list(islice(values, n_days)), dtype=float)
            )
        except Exception as error:
            raise RuntimeError(
                f"the forecaster failed on part '{series.name}'"
            ) from error

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date_index = pd.date_range(
            start_date, periods=history_days, name="process_date"
        )
        for part_ids, matrix in dense_blocks(batches, history_days):
            paths = [
                predict_series(pd.Series(values, index=date_index, name=part_id))
                for part_id, values in zip(part_ids.to_pylist(), matrix)
            ]
            daily_values = pa.array(paths, pa.list_(pa.float64()))
            yield pa.record_batch({"part_id": part_ids, "daily_values": daily_values})

    return history.series().mapInArrow(
        predict_batches, "part_id string, daily_values array<double>"
    )


def series_forecaster(model: SeriesModel) -> Callable[[Demand, Horizons], DataFrame]:
    """Build a forecaster from a function that maps one daily series to daily forecasts.

    If a forecast is shorter than the horizon, the available values are summed. A null or non-finite
    total fails the job with an error identifying the part.
    """
    return partial(_forecast_series, model=model)


def _forecast_series(
    history: Demand, horizons: Horizons = HORIZONS, *, model: SeriesModel
) -> DataFrame:
    paths_df = predict_series_paths(history, model, max(horizons))
    totals_df = with_path_totals(paths_df, col("daily_values"), horizons)
    return totals_df.select("part_id", *validated_forecast_columns(horizons))


def cycle_last_weeks(series: pd.Series, weeks: int = 4) -> Iterator[float]:
    """Example model that repeats the last ``weeks`` weeks of the series indefinitely."""
    return cycle(series.to_numpy()[-weeks * WEEK :])
