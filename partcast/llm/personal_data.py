"""Personal data (PII) detection by bootstrapping from seed entities (Agichtein and Gravano, 2000).

Seeds are email addresses, IP addresses, card numbers and phone numbers that pass format validation.
An identifier's lexical patterns are the unigram and bigram preceding it. Confidence propagates from
known identifiers to their patterns, then to the unknown identifiers those patterns precede, and on
to further patterns. For example, "call me on" is learned from valid phone numbers and then detects
local ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from partcast.llm.documents import (
    ROW_KEY,
    broadcast_if_small,
    join_decisions,
    row_key,
    unique_column_name,
)
from partcast.llm.expressions import let, or_empty
from partcast.llm.spans import (
    Detector,
    detect,
    merge_sorted_spans,
    find_matches,
    empty_spans,
    redact,
    span,
)
from partcast.session import materialize


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: length(_extract_digits(m)).between(10, 15),
    ),
)


def _has_seed(value: Column) -> Column:
    return exists(
        split(value, " "), lambda token: size(detect(token, SEED_DETECTORS)) > 0
    )


# Adjacent numbers match as one and fail validation, so flag the whole run if any token is valid.
_ADJACENT_NUMBERS_DETECTOR = Detector(
    "adjoining",
    r"[+0-9][\x20().0-9-]{18,}[0-9]",
    lambda m: m.contains(" ") & _has_seed(m),
)

# Matches candidate identifiers: a token containing a digit or @, plus any trailing digit groups.
_IDENTIFIER = (
    r"(?<![A-Za-z0-9._%+@/\p{L}-])[+(]?(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9]++"
    r"(?:[._%+@/-]++[A-Za-z0-9]++|(?<=[0-9])[\x20()-]{1,3}+[0-9]++)*+"
)
_HAS_IDENTIFIER = "[0-9@]"
_MIN_DIGITS = 5
_CONTEXT_CHARS = 64
# Reliabilities are rounded down to this many levels. They never decrease, so they must converge.
_RELIABILITY_STEPS = 1_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of patterns to count.
_BLOOM_FILTER_WORDS = 1 << 20
# Patterns are first counted in a 1-in-N document sample, which is enough to prune common words.
_INITIAL_SCAN_SIZE = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern learning.

    A pattern's confidence is the fraction of its corpus occurrences that precede a known
    identifier, each weighted by that identifier's confidence. A pattern is accepted if it reaches
    ``min_confidence`` and is supported by at least ``min_support`` distinct identifiers. Confidence
    decays with each hop from the seeds, so these thresholds limit semantic drift. Scoring runs
    until convergence, unless ``iterations`` is set to stop it earlier.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    iterations: int | None = None


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    output_col: str = "spans",
) -> DataFrame:
    """Add a column of personal data spans found in the full ``text``, sorted by start and kind.

    The seed kinds ``email``, ``ip``, ``card`` and ``phone`` are always reported. The kind
    ``learned`` marks every mention of an identifier discovered by bootstrapping, and ``adjoining``
    marks a run of adjacent numbers that contains a seed.

    A null or empty text has no spans. Duplicate rows get the same spans and all count as evidence.
    No patterns are learned from a corpus without seeds.
    """
    mentions = materialize(_extract_mentions(docs))
    graph = _build_pattern_graph(docs, mentions, config)
    discovered_df = _discovered_identifiers(graph, _accepted_patterns(graph, config))
    learned_spans = materialize(
        mentions.join(discovered_df, "instance", "left_semi")
        .select(*ROW_KEY, span(col("start"), col("end"), "learned").alias("span"))
        .distinct()
    )
    doc_spans = learned_spans.groupBy(*ROW_KEY).agg(collect_list("span").alias("spans"))
    joined_df, learned_col = join_decisions(
        docs, broadcast_if_small(doc_spans, learned_spans.count()), "left"
    )
    regex_spans = seed_spans(col("text"), (*SEED_DETECTORS, _ADJACENT_NUMBERS_DETECTOR))
    spans = merge_sorted_spans(
        regex_spans, coalesce(col(learned_col)["spans"], empty_spans())
    )
    return joined_df.withColumn(output_col, spans).drop(learned_col)


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each accepted ``pattern`` that discovered an identifier, with its ``reliability``."""
    graph = _build_pattern_graph(docs, _extract_mentions(docs), config)
    return _accepted_patterns(graph, config)


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
    also: Sequence[Detector] = (),
) -> DataFrame:
    """Replace personal data with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Matches from the extra detectors in ``also`` are redacted in the same pass. If ``docs`` has
    ``length_column``, it is updated to the new length wherever the text changes. Rows with no
    spans, including those with a null text, are unchanged.
    """
    tmp_col = unique_column_name(docs, "redacted")
    redacted, text = col(tmp_col), col("text")
    updates = {"text": redacted}
    if length_column in docs.columns:
        updates[length_column] = when(redacted != text, length(redacted)).otherwise(
            col(length_column)
        )
    annotated_df = find_personal_data(docs, config, tmp_col)
    spans = merge_sorted_spans(
        col(tmp_col), *(detector.spans(or_empty(text)) for detector in also)
    )
    return (
        annotated_df.withColumn(tmp_col, redact(text, spans))
        .withColumns(updates)
        .drop(tmp_col)
    )


def seed_spans(text: Column, detectors: Sequence[Detector] = SEED_DETECTORS) -> Column:
    """Return the spans of identifiers that can be detected by format alone."""
    return when(text.rlike(_HAS_IDENTIFIER), detect(text, detectors)).otherwise(
        empty_spans()
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per candidate identifier mention, with its preceding patterns."""
    value = col("value")
    left_context = _context_words(right("gap", lit(_CONTEXT_CHARS)))
    patterns = let(
        left_context, lambda tokens: _patterns_ending_at(tokens, size(tokens) - 1)
    )
    is_seed = size(seed_spans(value)) > 0
    return (
        docs.filter(col("text").rlike(_HAS_IDENTIFIER))
        .select(*row_key(), find_matches(col("text"), _IDENTIFIER).alias("found"))
        .select(*ROW_KEY, inline_outer("found"))
        .filter(
            value.contains("@")
            | (length(_extract_digits(value)) >= _MIN_DIGITS)
            | is_seed
        )
        .select(
            *ROW_KEY,
            "start",
            "end",
            xxhash64(lower(value)).alias("instance"),
            is_seed.alias("is_seed"),
            array_compact(patterns).alias("patterns"),
        )
    )


def _context_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _patterns_ending_at(tokens: Column, index: Column) -> Column:
    """Return the unigram and bigram ending at ``index``. Each is null if a token is missing."""
    word = get(tokens, index)
    return array(word, concat(get(tokens, index - 1), lit(" "), word))


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the pattern-identifier edges for all patterns that could be accepted.

    An edge's ``share`` is the fraction of the pattern's occurrences that precede the identifier.
    Counting occurrences requires a corpus scan, so candidates are pruned in two stages. First,
    bootstrapping runs on the optimistic assumption that patterns only occur before identifiers.
    Second, most remaining candidates are dropped for being too frequent in a small sample, since
    more occurrences can only lower their confidence. The rest are counted over the full corpus.
    Neither stage drops a pattern that an exhaustive count would accept.
    """
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance", "is_seed")
        .groupBy("pattern", "instance", "is_seed")
        .agg(count("*").alias("n_mentions"))
    )
    is_eligible = (count("*") >= config.min_support) & ~every("is_seed")
    eligible_patterns = materialize(
        edges.groupBy("pattern")
        .agg(F.sum("n_mentions").alias("n_followed"), is_eligible.alias("could_teach"))
        .filter("could_teach")
    )
    n_mentions = col("n_mentions")
    n_followed = col("n_followed")
    optimistic_graph = edges.join(eligible_patterns, "pattern").withColumn(
        "share", n_mentions / n_followed
    )
    optimistic_graph = materialize(optimistic_graph)
    candidates = _accepted_patterns(optimistic_graph, config, trusting=True)
    n_occurrences = greatest("count", n_followed)
    for scan_df in (docs.filter(xxhash64("text") % _INITIAL_SCAN_SIZE == 0), docs):
        if candidates.isEmpty():
            return optimistic_graph.limit(0)
        candidates = materialize(
            eligible_patterns.join(candidates, "pattern", "left_semi")
            .join(_count_pattern_occurrences(scan_df, candidates), "pattern", "left")
            .filter(F.round(n_followed / n_occurrences, 9) >= config.min_confidence)
            .select("pattern", "count")
        )
    pruned_graph = optimistic_graph.join(candidates.dropna(), "pattern")
    return materialize(pruned_graph.withColumn("share", n_mentions / n_occurrences))


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count all occurrences of each pattern in the corpus.

    A blocked Bloom filter (three bits in one 64-bit word per pattern) removes nearly all other
    unigrams and bigrams before the shuffle.
    """
    digest = xxhash64("pattern")
    one = lit(1).cast("bigint")
    word_index = pmod(digest, lit(_BLOOM_FILTER_WORDS))
    bit_offsets = [
        shiftrightunsigned(digest, shift).cast("int") for shift in (40, 48, 56)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, offset) for offset in bit_offsets
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = broadcast(
        patterns.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    might_contain = (word_index == col("word")) & (mask.bitwiseAND(col("bits")) == mask)
    return (
        docs.select(_context_words(col("text")).alias("tokens"))
        .select("tokens", posexplode_outer("tokens"))
        .select(
            explode(_patterns_ending_at(col("tokens"), col("pos"))).alias("pattern")
        )
        .join(bloom, might_contain, "left_semi")
        .groupBy("pattern")
        .count()
    )


def _accepted_patterns(
    graph: DataFrame, config: BootstrapConfig, trusting: bool = False
) -> DataFrame:
    """Alternately score patterns and identifiers, and return the accepted patterns.

    If ``trusting`` is set, discovered identifiers get the same confidence as seeds.
    """
    patterns = graph.select("pattern", lit(0.0).alias("reliability")).limit(0)
    total = 0.0
    confidence = ceil("confidence") if trusting else col("confidence")
    weight = when(col("is_seed"), 1.0).otherwise(confidence)
    steps = floor(F.round(F.sum(weight * col("share")) * _RELIABILITY_STEPS, 6))
    for _ in itertools.islice(itertools.count(), config.iterations):
        patterns = materialize(
            graph.join(_discovered_identifiers(graph, patterns), "instance", "left")
            .groupBy("pattern")
            .agg(
                (steps / _RELIABILITY_STEPS).alias("reliability"),
                count(weight).alias("support"),
            )
            .filter(col("reliability") >= config.min_confidence)
            .filter(col("support") >= config.min_support)
            .drop("support")
        )
        prev_total = total
        total = patterns.agg(F.sum("reliability")).first()[0] or 0.0
        if total - prev_total < 0.5 / _RELIABILITY_STEPS:
            break
    return patterns


def _discovered_identifiers(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the non-seed identifiers that follow an accepted pattern, with their confidence."""
    return materialize(
        graph.filter(~col("is_seed"))
        .join(patterns, "pattern")
        .groupBy("instance")
        .agg((1 - F.product(1 - col("reliability"))).alias("confidence"))
    )
