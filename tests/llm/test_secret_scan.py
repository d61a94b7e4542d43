"""Tests for secret scanning against reference implementations. All credentials are synthetic."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from partcast.llm import queries
from partcast.llm.secret_scan import find_secrets, max_window_entropy
from partcast.llm.spans import format_spans, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_span_report,
    documents,
    make_edge_case_documents,
    reference_spans,
)

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    ("assign", _ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 8),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 32),
)


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [*'=" 😀\n', ": ", "Token", "api_key", "paſswd", "AKIA", "Q7" * 3, "0f" * 8]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)] + EDGE_CASE_TEXTS
    texts.append("token=12345678 " * 5000)
    rows = find_secrets(documents(spark, texts)).collect()
    assert {span.kind for row in rows for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        pattern_spans = [span for span in row.spans if span.kind != "entropy"]
        assert pattern_spans == reference_spans(row.text, SECRET_PATTERNS)


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(n / 12 * math.log2(n / 12) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choices("aB3+/_-xyz0"[: 1 + n % 11], k=n)) for n in range(60)]
    entropies = documents(spark, texts).select(
        "text", max_window_entropy(col("text"), 12)
    )
    for text, max_entropy in entropies.collect():
        windows = [text[start : start + 12] for start in range(len(text) - 11)]
        assert max_entropy == pytest.approx(
            max(map(entropy, windows), default=0), abs=1e-9
        )


def test_detects_random_strings_and_ignores_benign_strings(spark):
    rng = random.Random(3)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"] * 50
    secrets = ["".join(rng.choices(alphabet, k=36)) for alphabet in alphabets]
    secrets.append("0" * 300 + secrets[0] + "0" * 300)
    benign = [
        "3f2b8c1e-9d4a-4e67-b5a0-7c18d92ef640",
        f"sha256-{secrets[0]}",
        f"{secrets[0]}EXAMPLE",
        "AbstractSingletonProxyFactoryBean",
        "org/blog/2023/why-quick-brown-foxes-jump",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "4111111111111111222233334444",
        "MAX_NUMBER_OF_QUICK_BROWN_FOXES_THAT_JUMP",
        "summerholiday2023photos",
    ]
    rows = find_secrets(
        documents(spark, [f"é😀 {s}." for s in secrets + benign])
    ).collect()
    detected = [
        row.text[s.start : s.end]
        for row in rows
        for s in row.spans
        if s.kind == "entropy"
    ]
    assert detected == secrets
    unsuppressed = find_secrets(documents(spark, benign[1:3]), allow_list=())
    assert [len(row.spans) for row in unsuppressed.collect()] == [1, 1]


def test_recall_is_at_least_90_percent_per_alphabet_at_min_length(spark):
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    digits = string.digits
    lengths = {
        digits: 40,
        lower: 40,
        upper: 40,
        "0123456789abcdef": 20,
        upper + "234567": 20,
    }
    lengths |= dict.fromkeys([lower + digits, upper + digits, lower + upper], 20)
    lengths[lower + upper + digits + "+/"] = 20
    rng = random.Random(4)
    keys = [
        ["".join(rng.choices(chars, k=n)) for _ in range(1000)]
        for chars, n in lengths.items()
    ]
    rows = find_secrets(documents(spark, map(" ".join, keys))).collect()
    detection_counts = [
        sum(span.kind == "entropy" for span in row.spans) for row in rows
    ]
    assert min(detection_counts) >= 900, dict(zip(lengths, detection_counts))


def test_overlapping_spans_are_reported_separately_and_merged_for_redaction(spark):
    texts = [f"😀 token={'ab' * 16}.x, AKIA{'A' * 12}", "clean", None]
    spans_df = find_secrets(documents(spark, texts))
    spans = col("spans")
    assert spans_df.select(
        format_spans(spans), redact(col("text"), spans)
    ).collect() == [
        ("assign:2:42,hex:8:40,access:44:60", "😀 [ASSIGN], [ACCESS]"),
        ("", "clean"),
        ("", None),
    ]


def test_secret_report_matches_reference(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    assert_span_report(queries.secret_report(spark, medium_dir), docs, SECRET_PATTERNS)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = find_secrets(docs).collect()
    assert len(rows) == docs.count()
    assert {row.doc_id: row.spans for row in rows if row.spans} == {
        8: [(0, 50_000, "hex")]
    }
    assert find_secrets(docs.limit(0)).collect() == []
