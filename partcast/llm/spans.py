"""Spark expressions for detecting, formatting and redacting text spans.

A span is a struct of ``start``, ``end`` and ``kind``. Positions are zero-based code point offsets,
and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from partcast.llm.expressions import let, prefix_scan, extract_substrings

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Detector:
    """Finds leftmost, non-overlapping matches of ``pattern``, filtered by ``accepts`` if set."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the matching spans in order. ``text`` must not be null."""
        matches = find_matches(text, self.pattern)
        if self.accepts:
            matches = F.filter(matches, lambda match: self.accepts(match["value"]))
        return transform(
            matches, lambda match: span(match["start"], match["end"], self.kind)
        )


def span(start: Column, end: Column, kind: str) -> Column:
    """Build a span struct."""
    return struct(start.alias("start"), end.alias("end"), lit(kind).alias("kind"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value`` and the ``gap`` since the previous match.

    Spark does not return match offsets, so they are prefix sums of the match and gap lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("gap"),
            ),
        )

    def build_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: add_offsets(values, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches)


def merge_sorted_spans(*span_lists: Column) -> Column:
    """Merge span arrays into one sorted by start, breaking ties by argument order."""
    return array_sort(concat(*span_lists), lambda a, b: a["start"] - b["start"])


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Run all detectors and return their spans sorted by start, then by detector order."""
    return merge_sorted_spans(*(detector.spans(text) for detector in detectors))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null text stays null.
    """

    def replace_spans(matches: Column, max_ends: Column) -> Column:
        def make_placeholder(match: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(match["kind"]), lit("]"))
            return when(match["start"] >= max_ends[i], placeholder)

        gap_ends = array_append(matches["start"], length(text))
        gaps = extract_substrings(
            text, zip_with(max_ends, gap_ends, lambda a, b: span(a, b, "gap"))
        )
        parts = zip_with(
            gaps, transform(matches, make_placeholder), lambda a, b: concat_ws("", a, b)
        )
        return array_join(parts, "")

    def apply_redaction(matches: Column) -> Column:
        max_ends = prefix_scan(concat(array(lit(0)), matches["end"]), greatest)
        redacted = let(max_ends, lambda bound_ends: replace_spans(matches, bound_ends))
        return when(text.isNotNull() & (size(matches) > 0), redacted).otherwise(text)

    return let(spans, apply_redaction)
