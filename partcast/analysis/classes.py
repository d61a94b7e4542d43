"""Classify parts by demand variability and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    size,
    sqrt,
    transform,
    var_pop,
    when,
)

from partcast.functions.numeric import (
    array_sum,
    round_for_comparison,
    is_demand,
    snap_to_zero,
)
from partcast.operators.consumption import Demand
from partcast.operators.ranking import running_total
from partcast.operators.series import monthly_totals
from partcast.session import materialize, task_count

# Cutoffs from Syntetos, Boylan and Croston (2005): average demand interval (ADI) in days, and
# squared coefficient of variation (CV2) of demand sizes.
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49
# Upper bound per class: cumulative consumption share (ABC), monthly coefficient of variation (XYZ).
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1.0}

_MAX_BANDS_PER_DOUBLING = 1_024


def classify_demand_patterns(history: Demand) -> DataFrame:
    """Classify each part as smooth, erratic, intermittent or lumpy.

    Parts with fewer than two demand days are labelled ``too_few``.
    """
    demand_size = when(is_demand(), col("consumption"))
    n_demands = count(demand_size)
    cv_squared = var_pop(demand_size) / avg(demand_size) ** 2
    part_stats = history.by_day().per_part(
        n_demands.cast("int").alias("n_demand_days"),
        when(n_demands >= 2, history.window.n_days / n_demands).alias("mean_gap"),
        snap_to_zero(when(n_demands >= 2, cv_squared)).alias("cv_squared"),
    )
    is_frequent = round_for_comparison("mean_gap") < ADI_THRESHOLD
    is_stable = round_for_comparison("cv_squared") < CV2_THRESHOLD
    pattern = (
        when(col("mean_gap").isNull(), "too_few")
        .when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
        .otherwise("lumpy")
    )
    return part_stats.withColumn("demand_class", pattern)


def classify_abc_xyz(history: Demand) -> DataFrame:
    """Classify each part by its share of total consumption (ABC) and its variability (XYZ).

    ``abc_class`` is based on the share of all positive totals held by parts with a strictly larger
    total, so ties get the same class. ``xyz_class`` is based on ``monthly_cv``, the coefficient of
    variation over complete months.
    """
    mean, n_months = col("mean"), size("monthly")
    sum_of_squares = array_sum(transform("monthly", lambda x: (x - mean) ** 2))
    monthly_cv = when(
        round_for_comparison(mean) > 0, snap_to_zero(col("deviation") / mean)
    )
    part_stats = materialize(
        monthly_totals(
            history, snap_to_zero(F.sum("consumption")).alias("total_consumption")
        )
        .withColumn("mean", array_sum("monthly") / n_months)
        .withColumn("deviation", sqrt(sum_of_squares / n_months))
        .select("part_id", "total_consumption", monthly_cv.alias("monthly_cv"))
    )
    total = round_for_comparison("total_consumption")
    cutoffs = _abc_cutoff_totals(part_stats.select(total.alias("total")))
    abc = [when(total >= cutoff, name) for name, cutoff in cutoffs.items()]
    xyz = [
        when(round_for_comparison("monthly_cv") < limit, name)
        for name, limit in XYZ_THRESHOLDS.items()
    ]
    return part_stats.select(
        "part_id",
        "total_consumption",
        coalesce(*abc, lit("C")).alias("abc_class"),
        "monthly_cv",
        coalesce(*xyz, lit("Z")).alias("xyz_class"),
    )


def _abc_cutoff_totals(totals: DataFrame) -> dict[str, float | None]:
    """Return the minimum total that qualifies for each class, avoiding a single-partition sort."""
    total = col("total")
    value_counts = totals.filter(total > 0).groupBy("total").count()
    bands_per_doubling = min(task_count(totals.sparkSession), _MAX_BANDS_PER_DOUBLING)
    band = -floor(log2(total) * bands_per_doubling)
    cumulative = running_total(
        value_counts, [], band, [total.desc()], total * col("count")
    )
    share = round_for_comparison(col("preceding") / col("group_total"))
    cutoffs = [
        F.min(when(share < limit, total)).alias(name)
        for name, limit in ABC_THRESHOLDS.items()
    ]
    return cumulative.agg(*cutoffs).first().asDict()
