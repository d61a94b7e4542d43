"""String and array column expressions shared by the text operators."""

from __future__ import annotations

import codecs
import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    decode,
    encode,
    greatest,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    # Splitting on a single literal character costs half as much as matching words with a regex.
    return array_remove(
        split(regexp_replace(or_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside an array lambda for every element. Binding it to a
    lambda variable first keeps the cost linear in the text length.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring from ``start`` to ``end`` for each span; empty if ``end <= start``.

    Slicing a string scans it from the beginning, so slices are taken in a fixed-width encoding.
    """

    def extract(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips a leading byte order mark, so prepend an extra one to each slice.
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract(utf32, s)),
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative ``combine`` (sum by default).

    Each pass doubles the range that an element covers, so the cost is O(n log n), compared with
    O(n^2) for appending to an accumulator.
    """

    def step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda k: F.pow(2, k).cast("int")), array, step
        )

    return let(values, scan)
