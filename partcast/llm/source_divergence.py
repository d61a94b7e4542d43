"""Vocabulary divergence audit between sources in the same language.

The metric is a chi-square divergence between smoothed term frequencies, computed with exact integer
arithmetic. A term's contribution for a pair of sources depends only on its count in each. Each
source therefore stores one bitmap of term ids per count level, and the popcount of two bitmaps' AND
gives the number of terms with that pair of counts. Terms absent from a source have no bitmap and
are counted by complement.

Bitmaps are stored as their nonzero 64-bit words, one per row, and joined on the word index. This
distributes the work for a large source or language across all tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    dense_rank,
    desc,
    lit,
    pmod,
    row_number,
    shiftleft,
    stack,
    struct,
    when,
    xxhash64,
)

from partcast.llm.documents import broadcast_if_small
from partcast.llm.expressions import or_empty
from partcast.session import materialize, task_count

GROUP_KEY = ["lang", "source"]

# Terms consist of ASCII letters, which are lowercased, and any non-ASCII characters.
_TERM_BYTES = {*string.ascii_letters.encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    n if n in _TERM_BYTES else ord(" ") for n in range(256)
).lower()
_WORD_BITS = 64


@dataclass(frozen=True)
class DivergenceAudit:
    """Computes source divergence with configurable vocabulary filtering and smoothing.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its
    documents. Given N total occurrences of vocabulary terms, a term with count c has share (scaled
    relative frequency) 1 + floor(scale * (c + smoothing) / (N + smoothing * V)). The divergence of
    share p from share q is floor((p - q)^2 / q).
    """

    min_documents: int = 3
    smoothing: int = 1
    scale: int = 1_000_000_000
    top_terms: int = 200

    def __post_init__(self) -> None:
        if min(self.min_documents, self.smoothing) < 1 or not 1 <= self.scale <= 10**9:
            raise ValueError(
                "the settings must be positive, and the scale at most 10**9"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Rank each ``item`` by descending ``value`` within its ``lang``, ``source`` and ``part``.

        ``pair`` rows give the divergence from each other source in the language over the whole
        vocabulary. ``term`` rows give the ``top_terms`` overrepresented in the source relative to
        its language, with their divergence from it. Ties are broken by the item's UTF-8 bytes.

        A null ``text``, ``lang`` or ``source`` is treated as empty, and other columns are ignored.
        Texts are not truncated, and duplicate rows count as separate documents. A source without
        terms still gets ``pair`` rows, all with value 0 if its language's vocabulary is empty.
        Empty input returns no rows.
        """
        docs = docs.select(
            *(or_empty(name).alias(name) for name in (*GROUP_KEY, "text"))
        )
        counts = materialize(self.kept_terms(docs))
        groups = materialize(self._groups(docs, counts))
        lookup = broadcast_if_small(groups, groups.count())

        bitmaps = materialize(
            level_bitmaps(counts).join(lookup, GROUP_KEY).select(self._level())
        )
        pairs = _rank_items(_pair_divergence(bitmaps, groups, lookup), "pair")
        terms = _rank_items(
            self._overused_terms(counts.join(lookup, GROUP_KEY)), "term"
        )
        return pairs.union(terms.filter(col("rank") <= self.top_terms))

    def kept_terms(self, docs: DataFrame) -> DataFrame:
        """Return ``count``, ``lang_count`` and ``term_id`` per source and vocabulary ``term``.

        Ids are assigned in frequency order within each hash shard of a language. Adjacent ids
        therefore tend to have equal counts, which packs the bitmaps into fewer, denser words.
        """
        n_shards = task_count(docs.sparkSession)
        term_window = Window.partitionBy("lang", "shard", "term")
        shard_window = Window.partitionBy("lang", "shard").orderBy("lang_count", "term")
        return (
            term_counts(docs)
            .withColumn("shard", pmod(xxhash64("term"), lit(n_shards)))
            .repartition(n_shards, "lang", "shard")
            .withColumn("lang_count", F.sum("count").over(term_window))
            .withColumn("n_documents", F.sum("n_documents").over(term_window))
            .filter(col("n_documents") >= self.min_documents)
            .withColumn(
                "term_id", shiftleft("shard", 32) + dense_rank().over(shard_window) - 1
            )
            .select(*GROUP_KEY, "term", "term_id", "count", "lang_count")
        )

    def share(self, count: Column, mass: Column) -> Column:
        """Return a term's scaled share of the smoothed total ``mass``; 1 if there are no terms."""
        scaled = (count + self.smoothing).cast("decimal(20, 0)") * self.scale
        return when(mass > 0, 1 + call_function("div", scaled, mass)).otherwise(1)

    def _groups(self, docs: DataFrame, counts: DataFrame) -> DataFrame:
        """Compute each group's smoothed total and the share of a zero-count term (``absent``)."""
        source_totals = counts.groupBy(GROUP_KEY).agg(F.sum("count").alias("total"))
        lang_totals = counts.groupBy("lang").agg(
            count_distinct("term_id").alias("n_terms"),
            F.sum("count").alias("lang_total"),
        )
        prior = self.smoothing * col("n_terms")
        return (
            docs.select(GROUP_KEY)
            .distinct()
            .join(source_totals, GROUP_KEY, "left")
            .join(lang_totals, "lang", "left")
            .fillna(0)
            .withColumns(
                {"mass": col("total") + prior, "lang_mass": col("lang_total") + prior}
            )
            .withColumn("absent", self.share(lit(0), col("mass")))
            .drop("total", "lang_total")
        )

    def _level(self) -> list[Column | str]:
        share = self.share(col("count"), col("mass")).alias("share")
        return [*GROUP_KEY, "word", "bits", share, "absent"]

    def _overused_terms(self, counts: DataFrame) -> DataFrame:
        observed = self.share(col("count"), col("mass"))
        expected = self.share(col("lang_count"), col("lang_mass"))
        value = _divergence(observed, expected).alias("value")
        return counts.filter(observed > expected).select(
            *GROUP_KEY, col("term").alias("item"), value
        )


def term_counts(docs: DataFrame) -> DataFrame:
    """Compute each ``term``'s ``count`` and document frequency (``n_documents``) per source."""
    schema = "lang string, source string, term string, count bigint, n_documents bigint"
    partial_counts = docs.select(*GROUP_KEY, "text").mapInArrow(_count_batches, schema)
    sums = [F.sum(name).alias(name) for name in ("count", "n_documents")]
    return (
        partial_counts.filter(col("term") != "").groupBy(*GROUP_KEY, "term").agg(*sums)
    )


def level_bitmaps(counts: DataFrame) -> DataFrame:
    """Build a term id bitmap per group and ``count``, as the ``bits`` of each nonzero ``word``."""
    word_index = call_function("div", col("term_id"), lit(_WORD_BITS)).alias("word")
    bit_offset = (col("term_id") % _WORD_BITS).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    return counts.groupBy(*GROUP_KEY, "count", word_index).agg(
        bit_or(bit_mask).alias("bits")
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute term and document counts per batch from runs sorted by term, group and document."""
    for batch in filter(len, batches):
        lang, source, texts = batch.sort_by(
            [(name, "ascending") for name in GROUP_KEY]
        ).columns
        normalized = [
            text.as_py().translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.large_binary())
        ]
        term_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
        terms = term_lists.flatten().dictionary_encode()

        keys = terms.indices.to_numpy().astype(np.int64) << 32
        keys |= term_lists.value_parent_indices().to_numpy()
        keys.sort()
        term_codes = (keys >> 32).astype(np.int32)
        doc_indices = keys.astype(np.int32)
        group_codes = [
            column.dictionary_encode().indices.to_numpy() for column in (lang, source)
        ]
        group_ids = np.cumsum(_is_run_start(*group_codes), dtype=np.int32)
        run_starts = np.flatnonzero(_is_run_start(term_codes, group_ids[doc_indices]))
        yield pa.record_batch(
            {
                "lang": lang.take(doc_indices[run_starts]),
                "source": source.take(doc_indices[run_starts]),
                "term": terms.dictionary.take(term_codes[run_starts]),
                "count": np.diff(run_starts, append=len(keys)),
                "n_documents": np.add.reduceat(
                    _is_run_start(keys), run_starts, dtype=np.int64
                ),
            }
        )


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def _pair_divergence(
    bitmaps: DataFrame, groups: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Sum the divergence over each source pair's contingency table of term counts.

    Zero-count cells are derived by complement. The baseline assigns all terms to cell (0, 0). The
    marginal correction moves each count level's terms along that source's axis, and the joint
    correction moves terms present in both sources to the cell for their two counts.
    """
    left, right = col("one"), col("two")

    def join_pairs(left_df: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
        left_structs = left_df.select(*keys, struct("*").alias("one"))
        return left_structs.join(
            right_df.select(*keys, struct("*").alias("two")), list(keys)
        )

    def sum_divergence(
        cells: DataFrame, n_terms: Column, *deltas: tuple[int, str, str]
    ) -> DataFrame:
        """Add or subtract ``n_terms`` at each (sign, left share field, right share field) delta."""
        forward = sum(sign * _divergence(left[p], right[q]) for sign, p, q in deltas)
        reverse = sum(sign * _divergence(right[q], left[p]) for sign, p, q in deltas)
        by_pair = cells.groupBy(
            "lang", left["source"].alias("one"), right["source"].alias("two")
        )
        return by_pair.agg(
            F.sum(n_terms * forward).alias("forth"),
            F.sum(n_terms * reverse).alias("back"),
        )

    n_tasks = task_count(groups.sparkSession)
    is_ordered = left["source"] < right["source"]
    shared_bits = left["bits"].bitwiseAND(right["bits"])
    levels = bitmaps.groupBy(*GROUP_KEY, "share", "absent").agg(
        F.sum(bit_count("bits")).alias("n")
    )
    words = bitmaps.repartition(n_tasks, "lang", "word").hint("merge")
    baseline = sum_divergence(
        join_pairs(groups.repartition(n_tasks, *GROUP_KEY), lookup, "lang").filter(
            is_ordered
        ),
        left["n_terms"],
        (1, "absent", "absent"),
    )
    marginal = sum_divergence(
        join_pairs(levels, lookup, "lang").filter(left["source"] != right["source"]),
        left["n"],
        (1, "share", "absent"),
        (-1, "absent", "absent"),
    )
    joint = sum_divergence(
        join_pairs(words, words, "lang", "word").filter(
            (shared_bits != 0) & is_ordered
        ),
        bit_count(shared_bits),
        (1, "share", "share"),
        (-1, "share", "absent"),
        (-1, "absent", "share"),
        (1, "absent", "absent"),
    )
    directed_pairs = stack(lit(2), left, right, "forth", right, left, "back")
    return (
        baseline.union(marginal)
        .union(joint)
        .select("lang", directed_pairs.alias("source", "item", "value"))
        .groupBy(*GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _divergence(observed: Column, expected: Column) -> Column:
    return call_function("div", (observed - expected) * (observed - expected), expected)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(GROUP_KEY).orderBy(desc("value"), "item")
    )
    return items.select(
        *GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
