"""Cohort selection: filtering and sampling the parts to forecast."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from partcast.functions.draws import lottery_ticket
from partcast.operators.joins import filter_to_parts
from partcast.operators.ranking import rank_by_sampling_key
from partcast.settings import COHORT_SIZE, ELIGIBILITY, PART_TYPE, SEED, Eligibility

# Cohorts up to this size use top-k; larger ones are ranked in parallel to avoid a single-task sort.
TOP_K_LIMIT = 1_000


def has_part_type(part_type: int = PART_TYPE) -> Column:
    """Check whether a movement row has the part type to forecast."""
    return col("part_type") == part_type


def is_valid_movement() -> Column:
    """Check whether a movement row has a non-null movement id and usage quantity."""
    return col("movement_id").isNotNull() & col("usage_qty").isNotNull()


def is_qualifying_movement(part_type: int = PART_TYPE) -> Column:
    """Check whether a movement row counts towards its part's eligibility."""
    return col("part_id").isNotNull() & has_part_type(part_type) & is_valid_movement()


def count_movements(movements: DataFrame, part_type: int = PART_TYPE) -> DataFrame:
    """Count qualifying rows per part as ``n_movements``, across all dates, including duplicates."""
    qualifying = movements.filter(is_qualifying_movement(part_type))
    return qualifying.groupBy("part_id").agg(count("*").alias("n_movements"))


def eligible_parts(
    movements: DataFrame, eligibility: Eligibility = ELIGIBILITY
) -> DataFrame:
    """Return the parts with enough qualifying rows, along with their ``n_movements``."""
    counts = count_movements(movements, eligibility.part_type)
    return counts.filter(col("n_movements") >= eligibility.min_movements)


def flag_pinned(parts: DataFrame, pins: DataFrame | None) -> DataFrame:
    """Add the ``pinned`` flag. Unknown, duplicate and null ids in ``pins`` have no effect."""
    if pins is None:
        return parts.withColumn("pinned", lit(False))
    pinned_parts = pins.select("part_id").distinct().withColumn("pinned", lit(True))
    return parts.join(pinned_parts, "part_id", "left").fillna({"pinned": False})


def pin_priority() -> Column:
    """Return the sort priority: 0 for pinned parts and 1 otherwise."""
    return when(col("pinned"), 0).otherwise(1)


def sampling_key(seed: int = SEED) -> Column:
    """Build a sort key that puts pinned parts first, with random order within each group."""
    return concat(pin_priority().cast("string"), lottery_ticket(seed, "part_id"))


def sample_cohort(
    parts: DataFrame, size: int | None = COHORT_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` of the flagged ``parts`` (all if ``None``), numbered by ``pick_order``."""
    if size is not None and size < 0:
        raise ValueError(f"the cohort size must not be negative, got {size}")
    sort_key = sampling_key(seed)
    if size is None or size > TOP_K_LIMIT:
        ranked = rank_by_sampling_key(parts, [], sort_key)
        sampled = ranked if size is None else ranked.filter(col("rank") <= size)
        return sampled.select(
            col("rank").cast("int").alias("pick_order"), *parts.columns
        )
    sorted_parts = sort_array(
        collect_list(struct(sort_key.alias("ticket"), *parts.columns))
    )
    return (
        parts.orderBy(sort_key, "part_id")
        .limit(size)
        .agg(sorted_parts.alias("drawn"))
        .select(posexplode("drawn").alias("position", "part"))
        .select((col("position") + 1).alias("pick_order"), "part.*")
        .drop("ticket")
    )


def select_parts(
    movements: DataFrame,
    pins: DataFrame | None = None,
    size: int | None = COHORT_SIZE,
    eligibility: Eligibility = ELIGIBILITY,
    seed: int = SEED,
) -> DataFrame:
    """Select the cohort, returning ``pick_order``, ``part_id``, ``n_movements`` and ``pinned``.

    Pinning only prioritizes an eligible part, so pinned parts beyond ``size`` are dropped.
    """
    return sample_cohort(
        flag_pinned(eligible_parts(movements, eligibility), pins), size, seed
    )


def cohort_movements(movements: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter movement rows to the parts in a stored cohort.

    Uses a semi join. For a small cohort, the ids are also pushed down to the scan to enable data
    skipping. To filter a database source by a cohort of any size, see ``DatabaseTotals``.
    """
    members = cohort.select("part_id").take(TOP_K_LIMIT + 1)
    if len(members) <= TOP_K_LIMIT:
        movements = movements.filter(
            col("part_id").isin([part_id for (part_id,) in members])
        )
    return filter_to_parts(movements, cohort)


def stratified_sample(
    parts: DataFrame,
    fraction: Fraction = Fraction(1, 10),
    boundaries: tuple[int, int] = (100, 500),
    seed: int = SEED,
) -> DataFrame:
    """Flag an exact ``fraction`` of each activity ``stratum`` as ``selected``, rounding up.

    ``boundaries`` are the lower bounds on ``n_movements`` for the ``middle`` and ``high`` strata.
    ``sample_weight`` is the number of parts that each selected part represents.
    """
    activity = col("n_movements")
    stratum = when(activity < boundaries[0], "low").when(
        activity < boundaries[1], "middle"
    )
    ranked = rank_by_sampling_key(
        parts.withColumn("stratum", stratum.otherwise("high")),
        ["stratum"],
        lottery_ticket(seed, "part_id"),
    )
    sample_size = ceil(col("group_size") * fraction.numerator / fraction.denominator)
    return ranked.select(
        *parts.columns,
        "stratum",
        (col("rank") <= sample_size).alias("selected"),
        (col("group_size") / sample_size).alias("sample_weight"),
    )
