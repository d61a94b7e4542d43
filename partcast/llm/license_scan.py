"""Detect short license notices in text, using fuzzy matching to tolerate typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so every
occurrence contains at least one exact seed match (Wu and Manber, 1992). A single pass over the text
finds the seeds of all notices. Only the few candidate word spans around each seed are then verified
with the fuzzy matching of the ``regex`` package.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from partcast.llm.documents import unique_column_name
from partcast.llm.expressions import or_empty

_SCAN_SCHEMA = """
    n_words bigint,
    notices array<struct<
        start: int, end: int, word: bigint, label: string, phrase: string,
        edits: int, score: double, prevails: boolean
    >>
"""
# Words consist of ASCII letters, digits and any non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    n if _WORD.match(chr(n)) else ord(" ") for n in range(256)
).lower()


def normalize(text: str) -> str:
    """Lowercase ASCII letters and join the words with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, matched within an edit distance of ``max_edits``."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(normalize(self.phrase)):
            raise ValueError(
                f"'{self.phrase}' must have more characters than it allows edits"
            )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the normalized phrase into ``max_edits + 1`` seeds, as (offset, seed) pairs."""
        phrase = normalize(self.phrase)
        n_seeds = self.max_edits + 1
        boundaries = [len(phrase) * n // n_seeds for n in range(n_seeds + 1)]
        return [
            (start, phrase[start:end]) for start, end in itertools.pairwise(boundaries)
        ]


# The names of the three most common open-source licenses.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License", 1),
    Notice("gpl", "General Public License", 2),
)
# Additional license names and boilerplate from well-known notices. Each phrase allows about one
# edit per ten characters, or none if a single edit could turn it into a different phrase.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "MIT Licence"),
    Notice("mit", "under the MIT License", 1),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("mit", "free of charge, to any person obtaining a copy of this software", 5),
    Notice("apache", "apache.org/licenses/LICENSE-2.0", 2),
    Notice("apache", "SPDX-License-Identifier: Apache", 2),
    Notice("gpl", "GNU GPL"),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice("lgpl", "Lesser General Public License", 2),
    Notice("agpl", "Affero General Public License", 2),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "BSD License"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution", 2),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 4),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 4),
    Notice("public-domain", "CC0 1.0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "All rights reserved", 1),
    Notice("all-rights-reserved", "Alle Rechte vorbehalten", 2),
    Notice("all-rights-reserved", "Tous droits réservés", 2),
    Notice("all-rights-reserved", "Todos los derechos reservados", 2),
)


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, the matched ``notices`` and ``licenses``.

    A notice matches a span of whole words that, once normalized, is within ``max_edits``
    insertions, deletions and substitutions of its phrase. Overlapping matches of the same notice
    are resolved by fewest edits, then earliest start, then shortest length. Each match has
    ``start`` and ``end`` code point offsets, the index of its first ``word``, its ``edits``, and a
    ``score`` of 1 - edits / normalized phrase length. Matches are sorted by start and end.

    ``prevails`` is true unless the match overlaps one with more matching characters, as "General
    Public License" does after "Lesser". ``licenses`` holds the sorted, distinct labels of the
    matches where ``prevails`` is true.

    Rows, including duplicates, are scanned independently in linear time and without a shuffle.
    Null or empty text has no words or matches, and empty input yields no rows. Existing columns
    named ``n_words``, ``notices`` or ``licenses`` are overwritten.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan_for_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = NoticeMatcher(notices)
        for texts in batches:
            yield pa.array([matcher.scan(text.as_py()) for text in texts], arrow_type)

    # The UDF is marked non-deterministic only to stop Spark re-evaluating it per column reference.
    name = unique_column_name(docs, "scan")
    scanned = docs.withColumn(
        name, scan_for_notices.asNondeterministic()(or_empty("text"))
    )
    columns = {field: col(name)[field] for field in schema.names}
    best_matches = F.filter(columns["notices"], lambda match: match["prevails"])
    columns["licenses"] = array_sort(array_distinct(best_matches["label"]))
    return scanned.withColumns(columns).drop(name)


class _Match(NamedTuple):
    """A verified match, with offsets into the normalized text."""

    start: int
    end: int
    notice: int
    edits: int


class NoticeMatcher:
    """Per-task matcher holding the Aho-Corasick seed automaton and compiled fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = list(dict.fromkeys(notices))
        self._phrases = [normalize(notice.phrase) for notice in self._notices]
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                for n in range(limit + 1)
            ]
            for phrase, limit in zip(
                self._phrases, (notice.max_edits for notice in self._notices)
            )
        ]
        positions_by_seed = defaultdict(list)
        for notice_id, notice in enumerate(self._notices):
            for offset, seed in notice.seeds():
                positions_by_seed[seed].append((notice_id, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            self._seeds.add_word(seed, positions)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for a text."""
        normalized = normalize(text)
        matches = sorted(
            match
            for notice_id, starts in self._locate(normalized).items()
            for match in self._verify(normalized, notice_id, starts)
        )
        n_words = normalized.count(" ") + bool(normalized)
        return n_words, list(self._report(text, normalized, matches)) if matches else []

    def _locate(self, normalized: str) -> dict[int, set[int]]:
        """Find candidate start offsets for each notice, assuming no edits precede the seed."""
        starts = defaultdict(set)
        for seed_end, positions in (
            self._seeds.iter(normalized) if self._notices else ()
        ):
            for notice_id, end_in_phrase in positions:
                starts[notice_id].add(seed_end - end_in_phrase)
        return starts

    def _verify(
        self, normalized: str, notice_id: int, starts: Iterable[int]
    ) -> Iterator[_Match]:
        """Fuzzy-match word spans near the candidate starts, allowing one more edit in each pass."""
        patterns = self._patterns[notice_id]
        length = len(self._phrases[notice_id])
        shifts = range(
            -self._notices[notice_id].max_edits, self._notices[notice_id].max_edits + 1
        )

        def is_word_boundary(i: int) -> bool:
            return i in (-1, len(normalized)) or (
                0 <= i < len(normalized) and normalized[i] == " "
            )

        candidates = [
            (start, end)
            for start in sorted({start + shift for start in starts for shift in shifts})
            if is_word_boundary(start - 1)
            for end in (start + length + shift for shift in shifts)
            if is_word_boundary(end)
        ]
        covered = bytearray(len(normalized))
        for edits, pattern in enumerate(patterns):
            for start, end in candidates:
                if covered.find(1, start, end) < 0 and pattern.fullmatch(
                    normalized[start:end]
                ):
                    covered[start:end] = b"\1" * (end - start)
                    yield _Match(start, end, notice_id, edits)

    def _report(
        self, text: str, normalized: str, matches: Sequence[_Match]
    ) -> Iterator[tuple]:
        """Score matches, flag the best among overlaps, and map offsets to the original text."""
        word_spans = np.fromiter(
            (word.span() for word in _WORD.finditer(text)), (np.int64, 2)
        )
        normalized_ends = np.cumsum(word_spans[:, 1] - word_spans[:, 0] + 1) - 1
        weights = [len(self._phrases[match.notice]) - match.edits for match in matches]
        max_weights = np.zeros(len(normalized), np.int32)
        for (start, end, _, _), weight in zip(matches, weights):
            max_weights[start:end] = np.maximum(max_weights[start:end], weight)
        for (start, end, notice_id, edits), weight in zip(matches, weights):
            first, last = normalized_ends.searchsorted([start, end])
            notice = self._notices[notice_id]
            score = weight / len(self._phrases[notice_id])
            is_best = bool(max_weights[start:end].max() == weight)
            location = int(word_spans[first, 0]), int(word_spans[last, 1]), int(first)
            yield *location, notice.label, notice.phrase, edits, score, is_best
