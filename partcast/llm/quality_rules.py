"""Quality filtering by weak supervision.

Each rule votes positive, votes negative or abstains. Expectation-maximisation estimates each rule's
accuracy from the agreement between rules (Dawid and Skene, 1979), without labels. Documents are
classified by their posterior probability of being good, so one noisy rule does not reject them.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    concat_ws,
    exp,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from partcast.llm.common_words import COMMON_WORDS
from partcast.llm.documents import row_key, drop_rejected
from partcast.llm.expressions import let, or_empty, words
from partcast.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

# Cap the estimated accuracy so that no single rule can override all the others.
_MAX_ACCURACY = 0.99
# The priors assume that a rule accepts most good documents and rejects half of the bad ones.
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 4.0
_TOLERANCE = 1e-9
# EM only reaches this iteration limit when the votes barely separate the two classes.
_MAX_STEPS = 20_000


@dataclass(frozen=True)
class Rule:
    """A labelling function on the ratio of two signals.

    Votes positive inside ``good`` and negative outside ``tolerable``. Abstains in between, or if
    the denominator is 0.
    """

    name: str
    numerator: str
    denominator: str | None
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 for a positive vote, -1 for a negative vote, or 0 to abstain."""
        ratio = try_divide(self.numerator, self.denominator or lit(1))
        out_of_range = ~ratio.between(*self.tolerable)
        return when(ratio.between(*self.good), 1).when(out_of_range, -1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("punctuation", "n_marks", "word_chars", (0, 0.06), (0, 0.12)),
    Rule("digits", "n_digits", "word_chars", (0, 0.05), (0, 0.3)),
    Rule("capitals", "n_capitals", "word_chars", (0, 0.1), (0, 0.4)),
    Rule("letterless_words", "n_letterless_words", "n_words", (0, 0.05), (0, 0.2)),
    Rule("word_length", "word_chars", "n_words", (4, 7), (3, 10)),
    Rule("common_words", "n_common_words", None, (4, math.inf), (2, math.inf)),
    Rule("sentence_ends", "n_sentence_marks", "n_words", (0.025, 0.2), (0.008, 0.4)),
    Rule("finished_lines", "n_finished_lines", "n_lines", (0.9, 1), (0.5, 1)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.35)),
    Rule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.15), (0, 0.35)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for i, (sensitivity, specificity) in enumerate(
            zip(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            pos_weight, neg_weight = map(
                float, _vote_log_odds(sensitivity, specificity)
            )
            log_odds += (
                when(votes[i] > 0, pos_weight)
                .when(votes[i] < 0, neg_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the row key, quality signals and filter decision for each input row.

    ``votes`` follows the order of ``rules``, and ``p_quality`` is the posterior. ``base_failed``
    flags texts with under 50 words, or with over half of their words in repeated trigrams. A row
    is ``kept`` if it is not flagged and ``p_quality`` is at least ``min_probability``.

    A null or empty text has zero counts and fails. Duplicate rows get the same result and all
    count in the fit. Texts are read once and never shuffled.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    signals_df = materialize(
        docs.select(*row_key(), inline(array(quality_signals("text"))))
    )
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = fit_label_model(votes_df, len(rules))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        votes_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("p_quality", model.posterior(col("votes")))
        .withColumn("kept", ~col("base_failed") & (col("p_quality") >= min_probability))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving duplicates and all columns."""
    return drop_rejected(
        docs, evaluate_quality(docs, rules, min_probability).filter(~col("kept"))
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Run expectation-maximisation on the ``votes`` of all rows until convergence.

    Spark counts the rows for each vote pattern. The fit only needs those counts, and there are at
    most ``3 ** n_rules`` of them regardless of corpus size. Warns if the fit does not converge,
    which can happen when the votes barely separate the two classes.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns]).reshape(len(patterns), n_rules)
    counts = np.array([row["count"] for row in patterns], dtype=float)
    is_positive, is_negative = votes > 0, votes < 0

    def estimate_accuracy(
        weights: np.ndarray, is_correct: np.ndarray, prior: float
    ) -> np.ndarray:
        n_votes = weights @ (is_positive | is_negative) + _PRIOR_DOCUMENTS
        return (weights @ is_correct + prior * _PRIOR_DOCUMENTS) / n_votes

    p_good = 0.5 ** is_negative.sum(axis=1)
    for _ in range(_MAX_STEPS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        good_share = (n_good.sum() + 1) / (counts.sum() + 2)
        # Constrain rules to be no worse than chance, which prevents label switching.
        sensitivity = estimate_accuracy(n_good, is_positive, _PRIOR_ON_GOOD).clip(
            0.5, _MAX_ACCURACY
        )
        specificity = estimate_accuracy(n_bad, is_negative, _PRIOR_ON_BAD).clip(
            1 - sensitivity, _MAX_ACCURACY
        )
        pos_weights, neg_weights = _vote_log_odds(sensitivity, specificity)
        log_odds = (
            np.log(good_share / (1 - good_share))
            + is_positive @ pos_weights
            + is_negative @ neg_weights
        )
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"the rules' accuracies had not settled in {_MAX_STEPS} steps", stacklevel=2
        )
    return LabelModel(
        float(good_share), tuple(sensitivity.tolist()), tuple(specificity.tolist())
    )


def quality_signals(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules, computed over the full text."""
    text = or_empty(text)

    def count_matches(column: Column, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def compute_signals(parsed: Column) -> Column:
        tokens = parsed["words"]
        lines = parsed["lines"]
        non_prose = parsed["unusual"]
        terminated_lines = F.filter(
            lines, lambda line: right(line, lit(4)).rlike(r"[.!?。！？]\W*$")
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_matches(non_prose, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(tokens),
            "n_lines": size(lines),
            "n_finished_lines": size(terminated_lines),
            "n_marks": count_matches(non_prose, r"[^\p{L}\p{N}]"),
            "n_digits": count_matches(non_prose, r"\p{N}"),
            "n_capitals": count_matches(non_prose, r"\p{Lu}"),
            "n_sentence_marks": count_matches(non_prose, "[.!?。！？]"),
            "n_letterless_words": count_matches(
                concat(lit(" "), text), r"\s[^a-z\s\p{L}]++(?!\S)"
            ),
            "n_common_words": size(array_intersect(tokens, lit(sorted(COMMON_WORDS)))),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    parsed = struct(
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("unusual"),
    )
    return let(parsed, compute_signals)


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Trigrams are first sorted as packed integers, with a hash in the upper 32 bits and the position
    in the lower 32. Only the few that share a hash are then sorted by text, so the count is exact.
    """

    def trigram_at(i: Column) -> list[Column]:
        return [tokens[i], tokens[i + 1], tokens[i + 2]]

    def decode_entry(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return let(start, lambda i: concat_ws(" ", *trigram_at(i), i))

    def get_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return let(start, lambda i: array(i, i + 1, i + 2))

    starts = sequence(lit(0), size(tokens) - 3)
    packed_keys = transform(
        starts, lambda i: shiftleft(xxhash64(*trigram_at(i)), 32).bitwiseOR(i)
    )
    candidates = _entries_with_duplicate_prefix(
        packed_keys, lambda key: shiftright(key, 32)
    )
    entries = transform(candidates, decode_entry)
    duplicates = _entries_with_duplicate_prefix(
        entries, lambda entry: substring_index(entry, " ", 3)
    )
    covered_positions = array_distinct(flatten(transform(duplicates, get_positions)))
    return when(size(tokens) > 3, size(covered_positions)).otherwise(0)


def _entries_with_duplicate_prefix(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix, as extracted by ``get_prefix``, with another one."""

    def find_duplicates(sorted_entries: Column, prefixes: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (prefixes[i] == get(prefixes, i + 1))
            | (prefixes[i] == get(prefixes, i - 1)),
        )

    return let(
        sort_array(entries),
        lambda arr: let(
            transform(arr, get_prefix), lambda prefixes: find_duplicates(arr, prefixes)
        ),
    )


def _vote_log_odds(sensitivity, specificity):
    """Return the log-likelihood ratios (good vs. bad) of a positive and a negative vote."""
    return np.log(sensitivity / (1 - specificity)), np.log(
        (1 - sensitivity) / specificity
    )
