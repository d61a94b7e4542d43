"""Test forecasters with no SQL equivalent against brute force, synthetic series and the holdout."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from partcast.forecasters import FORECASTERS, series_forecaster
from partcast.forecasters.occurrence import predict_demand_probability
from partcast.queries import forecasts
from partcast.queries.inputs import QueryInputs
from partcast.settings import HORIZONS, TIMELINE
from tests.building import (
    collect_by_part,
    make_demand,
    sql_rows,
    sql_daily_series,
    totals,
)

WORKING_WEEK = np.array([20, 22, 24, 22, 20, 5, 5])


def relative_holdout_error(forecast: dict[str, tuple], data_dir: str) -> float:
    """Return the 90-day absolute error relative to that of a historical-mean forecast."""
    actual = dict(sql_rows("SELECT part_id, actual_90d FROM actuals", data_dir))
    series = sql_daily_series(data_dir)
    assert forecast.keys() == series.keys()
    model_error = sum(abs(forecast[part][-1] - actual.get(part, 0)) for part in series)
    return model_error / sum(
        abs(90 * history.mean() - actual.get(part, 0))
        for part, history in series.items()
    )


def simulate_smoothing_process(
    rng: np.random.Generator, alpha: float, n_days: int
) -> np.ndarray:
    shocks = rng.normal(size=n_days)
    return 100 + alpha * (shocks.cumsum() - shocks) + shocks


def test_custom_model_receives_date_indexed_gap_filled_series(spark):
    def model(series):
        assert series.name == "007" and series.index.freq == "D"
        assert series.index[0] == pd.Timestamp("2021-06-14")
        return series[::-1]

    forecast = series_forecaster(model)(
        make_demand(spark, {"007": [1, 0, 0, 4, 0]}), (1, 2, 90)
    )
    assert totals(forecast) == {"007": (0, 4, 5)}


@pytest.mark.parametrize("answer", [None, [1, None], [math.nan], [1e308, 1e308]])
def test_invalid_model_output_raises_error_with_part_id(spark, answer):
    with pytest.raises(SparkRuntimeException, match="part '007'"):
        series_forecaster(lambda series: answer)(
            make_demand(spark, {"007": [1]})
        ).collect()


def test_custom_model_exception_includes_part_id(spark):
    with pytest.raises(PythonException, match="part '007'"):
        series_forecaster(lambda series: 1 / 0)(
            make_demand(spark, {"007": [1]})
        ).collect()


@pytest.mark.parametrize("name", sorted(set(FORECASTERS) - {"random"}))
def test_constant_demand_yields_constant_forecast_at_custom_horizons(spark, name):
    forecast = FORECASTERS[name](
        make_demand(spark, {"steady": [2] * 400, "idle": [0]}), (7, 20)
    )
    # The bias correction in Croston's method reduces the forecast by 5%.
    expected = (13, 38) if name == "croston" else (14, 40)
    approx = partial(pytest.approx, abs=1e-9)
    assert totals(forecast) == {"steady": approx(expected), "idle": approx((0, 0))}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_tuned_smoothing_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fits = collect_by_part(forecasts.forecast_tuned_smoothing(spark, data_dir))
    series = sql_daily_series(data_dir)
    assert fits.keys() == series.keys()
    for part, history in series.items():
        alphas = np.append(np.geomspace(0.001, 0.5, 1_000), fits[part].alpha)
        level, sse = history[:28].mean(), 0
        for amount in history:
            sse = sse + (amount - level) ** 2
            level = level + alphas * (amount - level)
        assert 0.001 <= fits[part].alpha <= 0.5
        assert fits[part].sse == pytest.approx(sse[-1], abs=1e-9)
        assert fits[part].sse <= sse.min() * (1 + 1e-5) + 1e-9
        assert fits[part].forecast_90d == round(round(90 * level[-1], 6))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_autoregression_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fits = collect_by_part(forecasts.forecast_autoregression(spark, data_dir))
    series = sql_daily_series(data_dir)
    assert fits.keys() == series.keys()
    for part, history in series.items():
        demeaned = list(history - history.mean())
        autocov = np.correlate(demeaned, demeaned, "full")[640:648] / 641
        autocov_matrix = [[autocov[abs(i - j)] for j in range(7)] for i in range(7)]
        coefs = (
            np.linalg.solve(autocov_matrix, autocov[1:])
            if autocov[0] >= 1e-12
            else [0] * 7
        )
        for _ in range(90):
            demeaned.append(np.dot(coefs, demeaned[:-8:-1]))
        expected = [
            round(round(h * history.mean() + sum(demeaned[641:][:h]), 6))
            for h in HORIZONS
        ]
        assert fits[part].coefficients == pytest.approx(coefs, abs=1e-9)
        assert list(fits[part][2:]) == expected


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_pooled_regression_matches_least_squares_on_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    series = sql_daily_series(data_dir)

    def build_features(origin):
        lookbacks = (30, 90, 180, 360)
        return [
            [*(x[origin - n : origin].sum() for n in lookbacks), 1]
            for x in series.values()
        ]

    targets = [
        [history[551:][:h].sum() for h in HORIZONS] for history in series.values()
    ]
    expected = np.maximum(
        build_features(641) @ np.linalg.lstsq(build_features(551), targets)[0], 0
    )
    result = totals(forecasts.forecast_pooled_regression(spark, data_dir))
    assert np.array([result[part] for part in series]) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "name, without_season", [("auto_arima", "(0,0,0)[7]"), ("auto_state_space", ",N)")]
)
def test_auto_models_detect_seasonality_and_track_level_shift(
    spark, name, without_season
):
    noise = np.random.default_rng(2).normal(size=641)
    seasonal = np.resize(WORKING_WEEK, 641 + 30)
    series = {
        "weekly": seasonal[:641] + noise,
        "shifted": np.repeat([10, 30], [400, 241]) + noise,
    }
    forecast = FORECASTERS[name](
        make_demand(spark, series | {"flat": 10 + noise}), (3, 30)
    )
    fits = collect_by_part(forecast)
    result = totals(forecast)
    assert fits["flat"].model_name.endswith(without_season)
    assert not fits["weekly"].model_name.endswith(without_season)
    assert result["weekly"] == pytest.approx(
        (seasonal[641:644].sum(), seasonal[641:].sum()), rel=0.07
    )
    assert result["shifted"] == pytest.approx((90, 900), rel=0.07)


def test_state_space_intervals_achieve_nominal_coverage_on_holdout(spark, large_dir):
    actual = {
        part_id: values
        for part_id, *values in sql_rows("SELECT * FROM actuals", large_dir)
    }
    fits = forecasts.forecast_auto_state_space(spark, large_dir)
    lower = totals(fits, "lower")
    upper = totals(fits, "upper")
    bounds_and_actuals = np.array(
        [(lower[part], actual.get(part, [0] * 3), upper[part]) for part in lower]
    )
    coverage = (np.diff(bounds_and_actuals, axis=1) >= 0).all(axis=1).mean(axis=0)
    assert coverage == pytest.approx([0.955] * 3, abs=0.025)


@pytest.mark.parametrize(
    "query", [forecasts.forecast_auto_arima, forecasts.forecast_auto_state_space]
)
def test_auto_models_outperform_mean_and_handle_edge_cases(
    spark, large_dir, awkward_dir, query
):
    assert relative_holdout_error(totals(query(spark, large_dir)), large_dir) < 0.95
    edge_case_totals = totals(query(spark, awkward_dir))
    assert edge_case_totals.keys() == sql_daily_series(awkward_dir).keys()
    assert all(
        0 <= total < math.inf
        for values in edge_case_totals.values()
        for total in values
    )


def test_conformal_intervals_achieve_nominal_coverage(spark, large_dir):
    outcomes = sql_rows("SELECT part_id, horizon_days, actual FROM outcomes", large_dir)
    actual = {(part_id, horizon): total for part_id, horizon, total in outcomes}
    intervals = forecasts.forecast_conformal_ranges(spark, large_dir).collect()
    assert len(intervals) == 3 * len(sql_daily_series(large_dir))
    assert all(row.lower >= min(row.forecast, 0) for row in intervals)
    for horizon in HORIZONS:
        rows = [row for row in intervals if row.horizon_days == horizon]
        covered = [
            row.lower <= actual.get((row.part_id, horizon), 0) <= row.upper
            for row in rows
        ]
        assert np.mean(covered) == pytest.approx(0.8, abs=0.08)


def test_global_model_outperforms_mean_on_holdout(spark, large_dir):
    forecast = totals(forecasts.forecast_global_model(spark, large_dir))
    assert relative_holdout_error(forecast, large_dir) < 0.85


def test_demand_probability_outperforms_constant_without_leakage(
    spark, medium_dir, tmp_path
):
    predictions = collect_by_part(forecasts.demand_occurrence_model(spark, medium_dir))
    outcomes_sql = """
        SELECT part_id, bool_or(consumption > 1e-9 AND day BETWEEN 642 AND 671) FROM all_days
        GROUP BY part_id HAVING bool_or(day BETWEEN 1 AND 641)
    """
    had_demand = {part: row.had_demand for part, row in predictions.items()}
    assert had_demand == dict(sql_rows(outcomes_sql, medium_dir))
    probabilities, labels = np.array([row[1:] for row in predictions.values()]).T
    assert np.mean((probabilities - labels) ** 2) < 0.75 * labels.var()

    history_df = (
        QueryInputs(spark, medium_dir).movements().where(TIMELINE.history.contains())
    )
    history_only = collect_by_part(
        predict_demand_probability(history_df, model_path=str(tmp_path / "model"))
    )
    assert [history_only[part].demand_chance for part in predictions] == pytest.approx(
        probabilities, abs=1e-9
    )
    assert (tmp_path / "model" / "metadata").exists()


def test_demand_probability_is_one_when_demand_always_occurred(spark, awkward_dir):
    movements = (
        QueryInputs(spark, awkward_dir).movements().where("part_id = 'constant'")
    )
    assert predict_demand_probability(movements).collect() == [("constant", 1.0, True)]
