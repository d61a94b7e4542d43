"""Tests for PII seed detection and bootstrapping. All addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from partcast.llm import queries
from partcast.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
    seed_spans,
)
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_span_report,
    documents,
    make_edge_case_documents,
    reference_spans,
)


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


PII_PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
)


def get_learned_values(spans_df) -> set[str]:
    rows = spans_df.collect()
    return {
        row.text[s.start : s.end]
        for row in rows
        for s in row.spans
        if s.kind == "learned"
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [*"a_@. -(😀", "@b.c", ".1", ".0255", ".256", "+1", "4111", "0" * 7]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(600)] + [
        "a@b.c_d@e.f",
        None,
        "",
    ]
    rows = documents(spark, texts).select("text", seed_spans(col("text"))).collect()
    assert {span.kind for _, spans in rows for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for text, spans in rows:
        assert spans == reference_spans(text, PII_PATTERNS)


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    texts = [
        "x" * 200_000 + " @",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "+1" + "-" * 200_000,
    ]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == [[], [], [(0, 200_003, "email")], []]


def test_confidence_propagates_from_seeds_to_new_identifiers(spark):
    local_numbers = [f"555-01{n}0" for n in range(8)]
    texts = [f"Please ring +1 202 555 01{n:02}." for n in range(40)]
    texts += [f"Please ring {number}, or pager: {number}" for number in local_numbers]
    texts += ["New pager: X99-1234.", "Ask X99-1234 today", "We sold 123456 units."]
    # A word that only occasionally precedes a seed must not be learned as a pattern.
    texts += [f"the cat, the dog and the user{n}@example.com" for n in range(20)] + [
        "the 7654321"
    ]
    docs = documents(spark, texts)
    assert get_learned_values(
        find_personal_data(docs, BootstrapConfig(iterations=1))
    ) == set(local_numbers)
    assert get_learned_values(
        find_personal_data(docs, BootstrapConfig(iterations=2))
    ) == {*local_numbers, "X99-1234"}


def test_bootstrap_follows_chain_of_seven_cue_words(spark):
    numbers = [[f"+1 202 555 010{n}" for n in range(3)]]
    numbers += [[f"555-{step}10{n}" for n in range(3)] for step in range(7)]
    cues = "ring dial call page fax beep telex".split()
    texts = [
        f"{cue} {n}"
        for i, cue in enumerate(cues)
        for n in numbers[i] * 30 + numbers[i + 1]
    ]
    assert get_learned_values(find_personal_data(documents(spark, texts))) == set(
        sum(numbers[1:], [])
    )


def test_pattern_reliabilities_match_reference_fixed_point(spark):
    seeds = [f"10.0.0.{n}" for n in range(20)]
    candidates = [f"555-010{n}" for n in range(5)]
    cue_values = {
        "ring": seeds * 2 + candidates[:3],
        "dial": candidates[:3] * 9 + candidates[3:4],
    }
    cue_values |= {"the": seeds + candidates[4:]}
    n_unmatched = {"ring": 4, "dial": 1, "the": 50}
    texts = [f"{cue} {value}" for cue, values in cue_values.items() for value in values]
    texts += [f"{cue} again" for cue in Counter(n_unmatched).elements()]

    def confidence(value: str) -> float:
        error_probs = (
            1 - score for cue, score in accepted.items() if value in cue_values[cue]
        )
        return 1 if value in seeds else 1 - math.prod(error_probs)

    accepted = {}
    for _ in range(100):
        support = {
            cue: sum(map(confidence, values)) for cue, values in cue_values.items()
        }
        scores = {
            cue: support[cue] / (len(cue_values[cue]) + n_unmatched[cue])
            for cue in cue_values
        }
        accepted = {cue: score for cue, score in scores.items() if score >= 0.6}
    assert set(accepted) == {"ring", "dial"}
    actual = dict(learn_patterns(documents(spark, texts)).collect())
    assert actual == pytest.approx(accepted, abs=0.003)


def test_redacts_learned_values_without_broadcast_joins(spark, without_broadcasts):
    texts = [f"Please ring +1 202 555 01{n:02}." for n in range(40)] + [
        "Please ring 555-0100."
    ] * 2
    redacted = redact_personal_data(
        documents(spark, texts), BootstrapConfig(iterations=1)
    )
    counts = Counter(row.text for row in redacted.collect())
    assert counts == {"Please ring [PHONE].": 40, "Please ring [LEARNED].": 2}


def test_redaction_modifies_only_rows_with_personal_data(spark):
    rows = [(None, "Mail jo@example.com from 10.0.0.1!", None, None, None)] * 2
    rows += [(1, "Version 1.2.3 of 2020", "en", "web", -1)]
    redacted = redact_personal_data(
        table(spark, rows, DOCUMENTS_SCHEMA), length_column="n_chars"
    )
    assert (
        redacted.collect()
        == [(None, "Mail [EMAIL] from [IP]!", None, None, 23)] * 2 + rows[2:]
    )


def test_redacts_adjacent_phone_and_card_numbers(spark):
    texts = [
        "a +1 (202) 555-0100 4111111111111111 b",
        "Years 1990 1991 1992 1993 1994 1995",
    ]
    redacted = redact_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == ["a [ADJOINING] b", texts[1]]


def test_personal_data_report_matches_reference(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    assert_span_report(
        queries.personal_data_report(spark, medium_dir), docs, PII_PATTERNS
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(redact_personal_data(docs), docs)
    assert find_personal_data(docs.limit(0)).collect() == []
