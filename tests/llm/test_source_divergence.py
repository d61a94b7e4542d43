"""Tests for the bitmap-based divergence audit against a reference that sums over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from partcast.llm import queries
from partcast.llm.source_divergence import DivergenceAudit, level_bitmaps
from tests.building import table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import make_edge_case_documents, prose

TEXTS_SCHEMA = "lang string, source string, text string"


def reference_report(rows, audit: DivergenceAudit) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
        total = sum(counts[term] + audit.smoothing for term in vocab)
        return {
            term: 1 + audit.scale * (counts[term] + audit.smoothing) // total
            for term in vocab
        }

    def divergence(p: dict, q: dict) -> dict[bytes, int]:
        return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}

    def rank_items(values: dict[bytes, int]) -> list[tuple]:
        ordered = sorted(values, key=lambda item: (-values[item], item))
        return [
            (item.decode(), values[item], rank) for rank, item in enumerate(ordered, 1)
        ]

    report = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= audit.min_documents
        ]
        baseline = compute_shares(sum(sources.values(), Counter()), vocab)
        shares = {
            source: compute_shares(counts, vocab) for source, counts in sources.items()
        }
        for source, p in shares.items():
            other_shares = {s.encode(): q for s, q in shares.items() if s != source}
            pairs = {
                other: sum(divergence(p, q).values())
                for other, q in other_shares.items()
            }
            overrepresented = {
                t: p[t] for t in vocab if sources[source][t] and p[t] > baseline[t]
            }
            terms = rank_items(divergence(overrepresented, baseline))[: audit.top_terms]
            report += [(lang, source, "pair", *row) for row in rank_items(pairs)]
            report += [(lang, source, "term", *row) for row in terms]
    return sorted(report)


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 6 + ["books", "Books", "￿", "😀", None, ""]
    rows = [
        (rng.choice(["en", "en", None]), rng.choice(sources), prose(n))
        for n in range(150)
    ]
    rows += [
        ("en", "numbers", "1 2_3"),
        ("en", "silent", None),
        ("solo", "web", "a a a"),
    ]
    rows += [("de", "web", "Ärger ärger ÄRGER 😀 ￿ it's")] * 3 + [("de", "mail", "s S")]
    return [*rows, ("rare", "web", "once once once"), ("rare", "mail", "")]


@pytest.mark.parametrize(
    "audit", [DivergenceAudit(), DivergenceAudit(1, 5, 1000, top_terms=3)]
)
def test_bitmap_report_matches_reference(spark, audit):
    report = audit.report(table(spark, make_mixed_rows(), TEXTS_SCHEMA))
    assert sorted(report.collect()) == reference_report(make_mixed_rows(), audit)


def test_report_matches_reference_without_broadcast_joins(spark, without_broadcasts):
    audit = DivergenceAudit()
    report = audit.report(table(spark, make_mixed_rows(), TEXTS_SCHEMA))
    assert sorted(report.collect()) == reference_report(make_mixed_rows(), audit)


def test_bitmaps_pack_terms_with_equal_counts_into_64_bit_words(spark):
    rows = [
        ("en", "web", term_id, 2 if term_id == 1 else 1)
        for term_id in (0, 1, 63, 64, 2**32)
    ]
    counts = table(spark, rows, "lang string, source string, term_id long, count long")
    actual = sorted(level_bitmaps(counts).select("count", "word", "bits").collect())
    assert actual == [(1, 0, 1 - 2**63), (1, 1, 1), (1, 2**26, 1), (2, 0, 2)]


def test_shares_are_exact_for_large_counts(spark):
    count, total = 10**13 - 2, 3 * 10**13
    share = (
        spark.range(1)
        .select(DivergenceAudit().share(lit(count), lit(total)))
        .first()[0]
    )
    assert share == 1 + 10**9 * (count + 1) // total


def test_plan_limits_top_terms_per_source_before_shuffle(spark):
    report = DivergenceAudit().report(table(spark, make_mixed_rows(), TEXTS_SCHEMA))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*, 200, Partial", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_source_divergence_matches_duckdb(spark, medium_dir):
    report = queries.source_divergence(spark, medium_dir)
    assert_matches_sql(report, queries.duckdb_sql("source_divergence"), medium_dir)


def test_handles_edge_cases_and_empty_input(spark):
    extra_columns = [
        f"0 AS {name}" for name in ("term", "terms", "item", "value", "rank", "part")
    ]
    docs = make_edge_case_documents(spark).selectExpr("*", *extra_columns)
    audit = DivergenceAudit()
    expected = reference_report(docs.select("lang", "source", "text").collect(), audit)
    assert sorted(audit.report(docs).collect()) == expected
    assert audit.report(docs.limit(0)).collect() == []
