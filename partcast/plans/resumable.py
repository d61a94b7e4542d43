"""Forecast a large catalogue in checkpointed chunks, so the job can resume after a restart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from partcast.forecasters import SHARED_MODELS, Forecaster
from partcast.operators.consumption import Demand
from partcast.operators.scoring import validated_forecast_columns
from partcast.settings import HORIZONS, Horizons
from partcast.sources.folders import Folder
from partcast.sources.result_table import Partitioning, ResultTable
from partcast.sources.runs import current_run, new_run


def forecast_in_chunks(
    history: Demand,
    forecaster: Forecaster,
    folder: str,
    horizons: Horizons = HORIZONS,
    n_chunks: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Forecast the parts still missing from ``folder``, and return all forecasts stored so far.

    The first run persists the daily history, hash-partitioned by part into ``n_chunks`` chunks, so
    later runs see the same input and never reread the movements. A chunk is complete only once all
    its forecasts are stored. ``stop_after`` limits the number of chunks processed per run.

    A forecaster in ``SHARED_MODELS`` is fitted once, on all parts. A run is rejected if its
    history, eligibility, forecaster or horizons differ from those of the first run.
    """
    if n_chunks < 1:
        raise ValueError(f"need at least one chunk, got {n_chunks}")
    spark = history.rows.sparkSession
    window = history.window
    chunk_partitioning = Partitioning("chunk", pmod(xxhash64("part_id"), lit(n_chunks)))
    inputs = ResultTable(spark, f"{folder}/history", partitioning=chunk_partitioning)
    results = ResultTable(spark, f"{folder}/forecasts")
    Folder(spark, folder).claim(
        {
            "history": f"{window.first} to {window.last}",
            "eligibility": f"{history.min_movements} rows of type {history.part_type}",
            "forecaster": _describe(forecaster),
            "set of horizons": list(horizons),
        }
    )
    inputs.replace(history.daily(), "prepared")
    if inputs.partitions():
        full_history = Demand.from_daily(inputs.read(), window)
        forecaster = _prefit_forecaster(
            forecaster, full_history, horizons, f"{folder}/model"
        )

    # An empty catalogue still gets one chunk, so that the result table exists.
    chunks = inputs.partitions() or ["0"]
    completed_chunks = results.labels()
    for chunk in [chunk for chunk in chunks if chunk not in completed_chunks][
        :stop_after
    ]:
        forecast = forecaster(Demand.from_daily(inputs.read([chunk]), window), horizons)
        results.append(
            forecast.select("part_id", *validated_forecast_columns(horizons)), chunk
        )
    return results.read()


def _prefit_forecaster(
    forecaster: Forecaster, history: Demand, horizons: Horizons, folder: str
) -> Forecaster:
    """Return a forecaster whose output is independent of chunking, prefitting any shared model."""
    base_func = forecaster.func if isinstance(forecaster, partial) else forecaster
    if base_func not in SHARED_MODELS:
        return forecaster
    spark = history.rows.sparkSession
    if (run := current_run(spark, folder)) is None:
        with new_run(spark, folder) as run:
            forecaster(history, horizons, model_path=run.folder)
    return partial(SHARED_MODELS[base_func], model_path=run.folder)


def _describe(value: object) -> str:
    """Return a repr of a function and its bound arguments that is stable across processes."""
    if isinstance(value, partial):
        kwarg_reprs = [
            f"{name}={_describe(arg)}" for name, arg in sorted(value.keywords.items())
        ]
        return f"{_describe(value.func)}({', '.join([*map(_describe, value.args), *kwarg_reprs])})"
    if hasattr(value, "__qualname__"):
        return f"{value.__module__}.{value.__qualname__}"
    return (
        _describe(type(value))
        if type(value).__repr__ is object.__repr__
        else repr(value)
    )
