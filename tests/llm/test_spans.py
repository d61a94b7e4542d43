"""Tests for span redaction against a reference implementation."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from partcast.llm.spans import SPANS_TYPE, Detector, redact
from tests.building import table


def reference_redact(text: str, spans: list[tuple]) -> str:
    result, offset = "", 0
    for start, end, kind in spans:
        if start >= offset:
            result += f"{text[offset:start]}[{kind.upper()}]"
        offset = max(offset, end)
    return result + text[offset:]


def test_redacts_adjacent_nested_and_overlapping_spans(spark):
    rng, cases = random.Random(1), []
    for n in range(300):
        text = "".join(rng.choices("ab \né😀\ufeff\ufffe\x00", k=12))
        ranges = sorted(sorted(rng.sample(range(13), 2)) for _ in range(n % 4))
        cases.append(
            (text, [(start, end, rng.choice(["ip", "card"])) for start, end in ranges])
        )
    empty_cases = [("", []), (None, []), (None, [(0, 1, "ip")])]
    df = table(spark, cases + empty_cases, f"text string, spans {SPANS_TYPE}")
    actual = [
        text for (text,) in df.select(redact(col("text"), col("spans"))).collect()
    ]
    assert actual == [*(reference_redact(*case) for case in cases), "", None, None]


def test_redacts_long_text_with_many_spans(spark):
    df = table(spark, [("é is number 12, and so on; " * 60_000,)], "text string")
    spans = Detector("n", "[0-9]+").spans(col("text"))
    (redacted,) = df.repartition(1).select(redact(col("text"), spans)).first()
    assert redacted == "é is number [N], and so on; " * 60_000
