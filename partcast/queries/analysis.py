"""Input data quality audits and demand profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partcast.analysis import audits, breaks, classes, holidays, sketches
from partcast.analysis.clusters import cluster_demand_profiles
from partcast.analysis.decomposition import decompose
from partcast.analysis.month_factors import month_factors
from partcast.analysis.neighbours import find_similar_parts
from partcast.forecasters.autoregression import autocorrelation
from partcast.operators.cohort import stratified_sample
from partcast.operators.consumption import daily_consumption
from partcast.operators.series import period_totals, rolling_totals
from partcast.queries.inputs import QueryInputs
from partcast.queries.options import get_query_options, output_folder
from partcast.sources.result_table import save
from partcast.sources.schemas import LOADED_MOVEMENTS


def movement_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, negative and duplicate values in the movement export, per month."""
    movements = QueryInputs(spark, data_dir).movements()
    return audits.audit_movements(movements, get_query_options().eligibility.part_type)


def stored_forecast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete, negative, decreasing and unmatched stored forecasts, per key."""
    inputs = QueryInputs(spark, data_dir)
    return audits.audit_stored_forecasts(inputs.stored_forecasts(), inputs.movements())


def part_coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known part reaches the comparison, or which stage filters it out."""
    inputs = QueryInputs(spark, data_dir)
    return audits.comparison_coverage(
        inputs.movements(),
        inputs.baseline(),
        inputs.challenger_forecasts(),
        inputs.pin_list(),
        get_query_options().timeline,
        get_query_options().eligibility,
    )


def late_booking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each part's history arrived after the cutoff."""
    movements = QueryInputs(spark, data_dir).movements(LOADED_MOVEMENTS)
    return audits.late_arrival_impact(
        movements, get_query_options().timeline.history, get_query_options().eligibility
    )


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each part's consumption by week, month and quarter."""
    return period_totals(daily_consumption(QueryInputs(spark, data_dir).movements()))


def rolling_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's trailing 30, 60 and 90-day consumption for every history day."""
    return rolling_totals(QueryInputs(spark, data_dir).history())


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each part as smooth, erratic, intermittent or lumpy."""
    return classes.classify_demand_patterns(QueryInputs(spark, data_dir).history())


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each part by consumption share (ABC) and demand variability (XYZ)."""
    return classes.classify_abc_xyz(QueryInputs(spark, data_dir).history())


def outlier_capped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with spikes and data entry errors capped."""
    return breaks.cap_outliers(QueryInputs(spark, data_dir).history())


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-demand periods of at least 30 days."""
    return breaks.find_zero_demand_periods(QueryInputs(spark, data_dir).history())


def works_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect plant holidays: history days with far fewer active parts than usual for the weekday."""
    daily = daily_consumption(QueryInputs(spark, data_dir).movements())
    return holidays.detect_plant_holidays(daily, get_query_options().timeline.history)


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the largest level shift in each part's consumption."""
    return breaks.detect_level_shifts(QueryInputs(spark, data_dir).history())


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each part's consumption for lags of up to four weeks."""
    return autocorrelation(QueryInputs(spark, data_dir).history())


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each part's daily history into trend, weekly seasonality and residual."""
    return decompose(QueryInputs(spark, data_dir).history())


def pooled_month_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand factors pooled across the whole catalogue."""
    return month_factors(QueryInputs(spark, data_dir).history())


def demand_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parts to eight clusters by monthly demand profile and write the clusters to a table."""
    clustering = cluster_demand_profiles(QueryInputs(spark, data_dir).history())
    save(clustering.groups, output_folder(spark, "shape-groups"))
    return clustering.parts


def approx_similar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each part's five approximate nearest neighbours by monthly consumption pattern."""
    return find_similar_parts(QueryInputs(spark, data_dir).history())


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily demand sizes, per month."""
    return sketches.demand_size_quantiles(
        daily_consumption(QueryInputs(spark, data_dir).movements())
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of parts and movements."""
    return sketches.monthly_distinct_counts(QueryInputs(spark, data_dir).movements())


def stratified_cohort_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a reproducible 10% sample of the eligible parts, stratified by activity level."""
    return stratified_sample(QueryInputs(spark, data_dir).eligible_parts())
