"""Queries that run each forecaster on the history of all eligible parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partcast.forecasters import ensemble, intermittent, rare_parts, simple, smoothing
from partcast.forecasters.arima import auto_arima
from partcast.forecasters.autoregression import autoregression
from partcast.forecasters.custom import cycle_last_weeks, series_forecaster
from partcast.forecasters.global_model import global_model
from partcast.forecasters.occurrence import predict_demand_probability
from partcast.forecasters.pooled import pooled_regression
from partcast.forecasters.ranges import conformal_intervals, quantile_intervals
from partcast.forecasters.selection import best_rule
from partcast.forecasters.state_space import auto_state_space
from partcast.plans.resumable import forecast_in_chunks
from partcast.queries.inputs import QueryInputs
from partcast.queries.options import get_query_options, output_folder
from partcast.sources.runs import new_run


def random_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a placeholder forecast of 90 random daily values from 0 to 5 per part."""
    return simple.random_amounts(QueryInputs(spark, data_dir).history())


def custom_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an example Python forecaster that repeats the last four weeks of each series."""
    return series_forecaster(cycle_last_weeks)(QueryInputs(spark, data_dir).history())


def forecast_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chunked historical-mean forecast, stop it early, then resume it to completion."""
    history = QueryInputs(spark, data_dir).history()
    output_dir = output_folder(spark, "forecast")
    forecast_in_chunks(history, simple.history_mean, output_dir, stop_after=2)
    return forecast_in_chunks(history, simple.history_mean, output_dir)


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using the mean of the last 12 weeks."""
    return simple.moving_average(QueryInputs(spark, data_dir).history())


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day using the same weekday one year earlier."""
    return simple.seasonal_naive(QueryInputs(spark, data_dir).history())


def forecast_weekday_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day using its day-of-week mean over the last 26 weeks."""
    return simple.weekday_mean(QueryInputs(spark, data_dir).history())


def forecast_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast by extrapolating a linear trend fitted to the history."""
    return simple.linear_trend(QueryInputs(spark, data_dir).history())


def forecast_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using simple exponential smoothing."""
    return smoothing.exponential_smoothing(QueryInputs(spark, data_dir).history())


def forecast_tuned_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using exponential smoothing with the smoothing factor tuned per part."""
    return smoothing.tuned_smoothing(QueryInputs(spark, data_dir).history())


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using Holt-Winters with a damped trend and weekly seasonality."""
    return smoothing.holt_winters(QueryInputs(spark, data_dir).history())


def forecast_croston(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using Croston's method, which smooths demand sizes and inter-demand intervals."""
    return intermittent.croston(QueryInputs(spark, data_dir).history())


def forecast_fading_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using a smoothed demand probability that decays for discontinued parts."""
    return intermittent.fading_demand(QueryInputs(spark, data_dir).history())


def forecast_rare_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast parts below the eligibility threshold from per-part and pooled demand rates."""
    movements = QueryInputs(spark, data_dir).movements()
    options = get_query_options()
    return rare_parts.forecast_rare_parts(
        movements, options.timeline.history, options.eligibility
    )


def forecast_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using an autoregressive model with seven daily lags, fitted per part."""
    return autoregression(QueryInputs(spark, data_dir).history())


def forecast_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using seasonal ARIMA with the best order selected per part."""
    return auto_arima(QueryInputs(spark, data_dir).history())


def forecast_auto_state_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with 95% intervals, selecting state-space trend and seasonality per part."""
    return auto_state_space(QueryInputs(spark, data_dir).history())


def best_model_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each part using the simple model that best predicted its last 90 days."""
    return best_rule(QueryInputs(spark, data_dir).history())


def forecast_quantile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return empirical quantile intervals per part and horizon, and whether they cover actuals."""
    timeline = get_query_options().timeline
    return quantile_intervals(
        QueryInputs(spark, data_dir).demand(timeline.span), timeline
    )


def forecast_conformal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average with 80% intervals calibrated on the last 90 history days."""
    history, _ = QueryInputs(spark, data_dir).history_and_holdout()
    return conformal_intervals(history, simple.moving_average)


def forecast_pooled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using one linear regression for all parts and save its coefficients to a table."""
    model_path = output_folder(spark, "coefficients")
    return pooled_regression(
        QueryInputs(spark, data_dir).history(), model_path=model_path
    )


def forecast_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one random forest on all parts, save it, and forecast with the saved model."""
    with new_run(spark, output_folder(spark, "forest")) as run:
        return global_model(
            QueryInputs(spark, data_dir).history(), model_path=run.folder
        )


def demand_occurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each part's probability of demand in the next 30 days, regardless of eligibility."""
    movements = QueryInputs(spark, data_dir).movements()
    with new_run(spark, output_folder(spark, "occurrence")) as run:
        return predict_demand_probability(
            movements, get_query_options().timeline.history, model_path=run.folder
        )


def forecast_median_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble the submitted models by taking the median forecast for each day."""
    return ensemble.median_ensemble(QueryInputs(spark, data_dir).forecast_paths())


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blend weights for the submitted models that best fit the holdout actuals."""
    inputs = QueryInputs(spark, data_dir)
    return ensemble.fit_blend_weights(inputs.forecast_paths(), inputs.actuals())
