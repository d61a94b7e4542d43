"""Mixing sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    col,
    explode,
    expm1,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_replace,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from partcast.llm.documents import broadcast_if_small, row_key, unique_column_name
from partcast.llm.expressions import or_empty, words
from partcast.operators.ranking import running_total
from partcast.session import materialize, task_count

MIN_QUALITY_WEIGHT = 1e-3
_BUCKETS_PER_TASK = 8


def cycling_weights(cycle: Sequence[float]) -> Column:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    index = (col("source_rank") % len(cycle)).cast("int")
    return lit([float(weight) for weight in cycle])[index]


def named_weights(weights: Mapping[str, float]) -> Column:
    """Look up source weights by name. Unlisted sources are excluded from the mix."""
    names = lit(list(weights))
    values = lit([float(weight) for weight in weights.values()])
    return try_element_at(map_from_arrays(names, values), col("source"))


def prose_ratio(text: Column | str = "text") -> Column:
    """Return the fraction of whitespace and non-uppercase letters, as a cheap quality weight."""
    non_prose = regexp_replace(or_empty(text), r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "")
    return 1 - try_divide(length(non_prose), length(text))


@dataclass(frozen=True, eq=False)
class TrainingMix:
    """Determines how many copies of each document to include in a training mix.

    The word budget is ``budget_share`` of the corpus, allocated to sources by ``source_weight``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. A source is first repeated for as many full epochs as fit. To fill the remainder,
    each document gets an exponential sampling key divided by its ``quality`` (default: uniform),
    and whole documents are selected in key order while that brings the total closer to the target.
    Keys are derived from hashes, so sampling is deterministic.

    Duplicate rows are all counted, and rows with equal keys are selected or skipped together. A
    null source is treated as its own source, a null text has zero words, and quality is raised to
    ``MIN_QUALITY_WEIGHT`` if it is null, NaN or below that. Empty input produces an empty mix.
    """

    source_weight: Column
    quality: Column | None = None
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each input row's word count (``size``), ``copies`` and sampled words (``taken``).

        The result also includes ``doc_id``, ``source``, ``source_size`` and the source ``target``.
        """
        keyed_df = self._draw(docs)
        joined_df, quota_col = _with_quota(keyed_df, self._quotas(keyed_df))
        quota = col(quota_col)
        copies = _copy_count(col("key"), quota)
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mix by emitting each row of ``docs`` zero or more times, according to ``plan``.

        Each row's sampling key is recomputed and compared with its source's cutoff key, so the
        texts are not shuffled unless there are too many sources to broadcast.
        """
        joined_df, tmp_col = _with_quota(docs, self._quotas(self._draw(docs)))
        copies_df = joined_df.withColumn(
            tmp_col, _copy_count(self._key(), col(tmp_col))
        )
        return copies_df.withColumn(
            tmp_col, explode(array_repeat(lit(0), tmp_col))
        ).drop(tmp_col)

    def _quality(self) -> Column:
        raw_quality = lit(1.0) if self.quality is None else self.quality.cast("double")
        return greatest(nanvl(raw_quality, lit(0.0)), lit(MIN_QUALITY_WEIGHT))

    def _key(self) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(self.seed), *row_key()), 12)
        return -log((hash_bits + 0.5) / 2.0**52) / self._quality()

    def _draw(self, docs: DataFrame) -> DataFrame:
        size = F.size(words("text")).cast("bigint").alias("size")
        quality = self._quality().alias("quality")
        key = self._key().alias("key")
        return materialize(docs.select("doc_id", "source", size, quality, key))

    def _quotas(self, keyed_df: DataFrame) -> DataFrame:
        """Compute each source's target, full ``epochs`` and partial-epoch cutoff (``last_key``)."""
        targets = _source_targets(
            keyed_df, self.source_weight, self.budget_share, self.max_epochs
        )
        key, size = col("key"), col("size")
        key_sizes = keyed_df.groupBy("source", key).agg(F.sum(size).alias("size"))
        key_sizes = key_sizes.join(
            broadcast_if_small(targets, targets.count()),
            col("source").eqNullSafe(col("source_name")),
        )
        # Use the keys' CDF to split each source into balanced buckets that sort independently.
        n_buckets = _BUCKETS_PER_TASK * task_count(keyed_df.sparkSession)
        bucket = floor(-expm1(-key * col("mean_quality")) * n_buckets)
        ranked_df = running_total(key_sizes, ["source_rank"], bucket, [key], size)

        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        remainder = col("target") - epochs * col("source_size")
        last_key = F.max(when(col("preceding") + size / 2 < remainder, key))
        return materialize(
            ranked_df.groupBy("source_name", "source_size", "target")
            .agg(last_key.alias("last_key"))
            .withColumn("epochs", epochs.cast("int"))
        )


def _with_quota(df: DataFrame, quotas: DataFrame) -> tuple[DataFrame, str]:
    """Add each row's source quota as a struct column. Return the DataFrame and the column name."""
    quota_col = unique_column_name(df, "quota")
    lookup_df = broadcast_if_small(
        quotas.select(struct("*").alias(quota_col)), quotas.count()
    )
    return (
        df.join(lookup_df, col("source").eqNullSafe(col(quota_col)["source_name"])),
        quota_col,
    )


def _copy_count(key: Column, quota: Column) -> Column:
    return quota["epochs"] + when(key <= quota["last_key"], 1).otherwise(0)


def _source_targets(
    doc_stats: DataFrame, source_weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target without collecting the sources, which may be numerous."""
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), avg("quality").alias("mean_quality")
    )
    allocation_cols = {
        "weight": greatest(source_weight, lit(0.0)),
        "cap": col("source_size") * float(max_epochs),
    }
    sources = materialize(_with_source_ranks(sources).withColumns(allocation_cols))
    uncapped_target = _solve_words_per_weight(sources, budget_share) * col("weight")
    return sources.select(
        col("source").alias("source_name"),
        "source_rank",
        "source_size",
        "mean_quality",
        least("cap", uncapped_target).alias("target"),
    )


def _with_source_ranks(sources: DataFrame) -> DataFrame:
    """Rank sources from 0 by code point, nulls last, sorting each range partition separately."""
    order = asc_nulls_last("source")
    partitioned_df = sources.repartitionByRange(order)
    ranked_df = running_total(partitioned_df, [], spark_partition_id(), [order], lit(1))
    return ranked_df.withColumnRenamed("preceding", "source_rank").drop("group_total")


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for the words per unit weight that exhaust the budget, given each source's ``cap``.

    Each iteration redistributes the budget left by capped sources among the others, until no more
    reach their cap. This is Newton's method on a concave piecewise linear function, so it
    converges exactly in a few iterations.
    """
    rate = 0.0
    while True:
        is_capped = col("cap") <= rate * col("weight")
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (total * budget_share - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if not next_rate > rate:
            return rate
        rate = next_rate
