"""Compute the consumption delta for each micro-batch of a movement stream.

A late row changes the mean of its movement, so the delta depends on earlier rows. Their sum and
count are kept in Spark's keyed state, where each batch looks up only its own movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from partcast.functions.numeric import zero_if_null
from partcast.operators.consumption import MOVEMENT_KEY, Demand, mask_outside_window
from partcast.settings import PART_TYPE, DayRange


def with_running_usage(
    movements: DataFrame, window: DayRange, part_type: int = PART_TYPE
) -> DataFrame:
    """Return an update-mode stream of each batch's rows and their movements' running totals.

    Rows outside ``window`` count only towards eligibility and create no state.
    """
    masked_df = mask_outside_window(movements, window, part_type)
    running_totals = (
        masked_df.filter(col("process_date").isNotNull())
        .groupBy(*MOVEMENT_KEY)
        .agg(
            F.sum("usage_qty").alias("usage_so_far"),
            count("usage_qty").alias("n_so_far"),
        )
    )
    new_rows = masked_df.select(*MOVEMENT_KEY, "usage_qty", "n_movements")
    return running_totals.unionByName(new_rows, allowMissingColumns=True)


def compute_demand_delta(batch_df: DataFrame, window: DayRange) -> Demand:
    """Return the demand delta of a ``with_running_usage`` batch; deltas sum to total demand."""
    total = F.sum("usage_so_far")
    n_usages = F.sum("n_so_far")
    prev_total = total - zero_if_null(F.sum("usage_qty"))
    n_prev = n_usages - count("usage_qty")
    delta = zero_if_null(try_divide(total, n_usages)) - zero_if_null(
        try_divide(prev_total, n_prev)
    )
    deltas = batch_df.groupBy(*MOVEMENT_KEY).agg(
        when(col("process_date").isNotNull(), delta).alias("consumption"),
        F.sum("n_movements").alias("n_movements"),
    )
    return Demand(deltas.drop("movement_id"), window)
