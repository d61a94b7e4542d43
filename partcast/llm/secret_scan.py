"""Secret detection based on known credential formats and the entropy of long strings."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    btrim,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from partcast.llm.expressions import let, or_empty
from partcast.llm.spans import Detector, detect

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMAT_DETECTORS = (
    Detector(
        "assign", _ASSIGNMENT, lambda m: length(regexp_extract(m, _ASSIGNMENT, 2)) >= 8
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)

_ALPHABET = string.digits + string.ascii_letters + "+/_-"
_CANDIDATE = "[A-Za-z0-9+/_-]{20,}+={0,2}"


@dataclass(frozen=True)
class CharacterClass:
    """Flags strings matching ``pattern`` if any sliding ``window`` has entropy >= ``min_bits``."""

    name: str
    pattern: str
    window: int
    min_bits: float


# The first matching class applies. More than 90% of random windows reach their class's threshold.
# The letters-only threshold must also exceed the entropy of long words, so that class needs a
# 40-character string to achieve the same recall.
CHARACTER_CLASSES = (
    CharacterClass("digits", "[0-9_/+-]+", window=40, min_bits=2.97),
    CharacterClass("hex", "[0-9a-fA-F]+", window=20, min_bits=3.0),
    CharacterClass("letters", "[A-Z]?[a-z_/+-]+|[A-Z_/+-]+", window=32, min_bits=3.92),
    CharacterClass("base32", "[A-Z2-7]+|[a-z2-7]+", window=20, min_bits=3.38),
    CharacterClass("base36", "[A-Z0-9]+|[a-z0-9]+", window=20, min_bits=3.5),
    CharacterClass("base64", ".+", window=20, min_bits=3.7),
)

# High-entropy false positives: UUIDs, Subresource Integrity hashes, placeholders, sequential
# characters, a year between words, constant names, and identifiers or paths made of words and
# short numbers delimited by separators or capital letters.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|dummy|x{6}",
    r"(?i)abcdefgh|01234567",
    r"(?i)^[a-z]{0,24}(19|20)[0-9]{2}[a-z]{0,24}$",
    r"^[A-Z]{1,24}+(?:[_/+-][A-Z]{1,24}+)++$",
    (
        r"^(?:[A-Z]?[a-z]{3,24}+(?![a-z])"
        r"|[_/+-](?:[a-z]{1,2}+|[0-9]{1,4}+)(?![A-Za-z0-9])|[_/+-])++$"
    ),
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``spans`` column of the secrets in the full ``text``, ordered by start, then kind.

    The known formats ``assign`` (name and value), ``access`` and ``hex`` are always reported.
    The ``entropy`` kind marks strings of 20 or more base64 or base64url characters in which any
    window reaches the entropy threshold of the string's character class, unless the string matches
    an ``allow_list`` pattern. Spans of different kinds may overlap; ``spans.redact`` redacts them.

    Rows are scanned independently, without a shuffle. Null or empty text has no spans.
    """
    return docs.withColumn(
        "spans", detect(or_empty("text"), secret_detectors(classes, allow_list))
    )


def secret_detectors(
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> list[Detector]:
    """Return the known-format detectors plus a detector for high-entropy strings."""

    def is_secret(candidate: Column) -> Column:
        value = btrim(candidate, lit("="))
        flagged = lit(False)
        for charset in reversed(classes):
            is_random = (
                max_window_entropy(value, charset.window, charset.min_bits)
                >= charset.min_bits
            )
            flagged = when(
                value.rlike(f"^(?:{charset.pattern})$"), is_random
            ).otherwise(flagged)
        for allowed_pattern in allow_list:
            flagged = ~value.rlike(allowed_pattern) & flagged
        return flagged

    return [*KNOWN_FORMAT_DETECTORS, Detector("entropy", _CANDIDATE, is_secret)]


def max_window_entropy(
    value: Column, window: int, stop_threshold: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits, over a sliding ``window``; 0 if too short.

    A window's entropy is log2(window) - mass / window, where mass is the sum of c * log2(c) over
    its character counts. Each step changes two counts by one, so only two terms need updating.
    Updates stop once a window reaches ``stop_threshold``, which keeps long random strings cheap.
    """

    def xlog2x(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(counts: Column, mass: Column, peak: Column) -> Column:
        return struct(counts.alias("counts"), mass.alias("mass"), peak.alias("peak"))

    def scan_windows(symbols: Column) -> Column:
        def slide(acc: Column, i: Column) -> Column:
            counts, incoming = acc["counts"], symbols[i]
            outgoing = when(i >= window, symbols[i - window]).otherwise(-1)
            removed = when(
                outgoing >= 0, xlog2x(counts[outgoing]) - xlog2x(counts[outgoing] - 1)
            )
            count = counts[incoming] - (incoming == outgoing).cast("int")
            mass = (
                acc["mass"] - removed.otherwise(0.0) + xlog2x(count + 1) - xlog2x(count)
            )
            entropy = when(i >= window - 1, log2(lit(window)) - mass / window)
            new_counts = _update_count(_update_count(counts, outgoing, -1), incoming, 1)
            new_state = make_state(new_counts, mass, greatest(acc["peak"], entropy))
            return when(acc["peak"] < stop_threshold, new_state).otherwise(acc)

        initial = make_state(array_repeat(lit(0), len(_ALPHABET)), lit(0.0), lit(0.0))
        return aggregate(sequence(lit(0), size(symbols) - 1), initial, slide)["peak"]

    symbols = transform(split(value, ""), lambda c: position(c, lit(_ALPHABET)) - 1)
    return when(length(value) >= window, let(symbols, scan_windows)).otherwise(0.0)


def _update_count(counts: Column, symbol: Column, delta: int) -> Column:
    return let(
        symbol,
        lambda index: transform(
            counts, lambda n, i: when(i == index, n + delta).otherwise(n)
        ),
    )
