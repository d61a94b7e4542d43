"""Tests for spot signatures, and for near-duplicate search against an all-pairs reference."""

from __future__ import annotations

import pytest
import xxhash
from pyspark.sql.functions import col, concat_ws, lit

from partcast.llm import queries
from partcast.llm.neighbours import with_next_text
from partcast.llm.spot_signatures import SpotSigs, as_hex
from tests.building import table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    reference_connected_components,
    prose,
)


def hash_chains(*chains: str) -> list[int]:
    digests = (xxhash.xxh3_64_digest(chain.encode()) for chain in chains)
    return sorted(int.from_bytes(digest, "little", signed=True) for digest in digests)


def test_chains_follow_anchors_and_skip_stop_words(spark):
    expected = {
        "Home | The cat of Anna is asleep. The": hash_chains(
            "the cat anna", "is asleep"
        ),
        "the cat Anna, the cat Anna": hash_chains("the cat anna"),
        "red green blue": hash_chains("red green blue", "green blue", "blue"),
        "?!": hash_chains("?!"),
        " ": [],
        None: [],
    }
    actual = documents(spark, expected).select("text", SpotSigs().signatures("text"))
    assert dict(actual.collect()) == expected
    strided = SpotSigs(chain_length=3, spot_distance=2).signatures(
        lit("the b c d a e f g")
    )
    assert spark.range(1).select(strided).first()[0] == hash_chains(
        "the b d f", "a e g"
    )


def test_single_anchor_does_not_dominate_similarity(spark):
    def make_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    suffix = " The end."
    rows = [
        (
            n,
            make_words("x", n) + suffix,
            make_words("x", n),
            make_words("y", n) + suffix,
        )
        for n in (20, 1000)
    ]
    rows.append(
        (
            2000,
            make_words("x", 1000) + prose(1, 1000),
            make_words("x", 1000),
            prose(1, 1000),
        )
    )
    versions = table(
        spark, rows, "doc_id long, text string, edited_text string, next_text string"
    )
    short, long, mixed = queries.fingerprint_report(versions).collect()
    assert long.near_edited > 0.95 and long.near_next < 0.01
    assert short.near_edited > 0.5 and short.near_next < 0.1
    assert 0.3 < mixed.near_edited < 0.7 and 0.3 < mixed.near_next < 0.7


def test_fingerprint_report_matches_reference_jaccard(spark, small_dir):
    def jaccard(left: set, right: set) -> float:
        if (
            min(len(left), len(right))
            < queries.MIN_SIMILARITY * max(len(left), len(right)) - 1e-6
        ):
            return 0.0
        return len(left & right) / len(left | right) if left else 1.0

    def parse_signatures(hex_string: str) -> set[str]:
        return {hex_string[i : i + 16] for i in range(0, len(hex_string), 16)}

    paired = with_next_text(queries.read_table(spark, small_dir, "documents"))
    versions = paired.withColumn("edited_text", concat_ws(" ", "next_text", "text"))
    rows = sorted(queries.fingerprint_report(versions).collect(), reverse=True)
    for row, next_row in zip(rows, rows[1:] + rows[:1]):
        sigs = parse_signatures(row.fingerprint)
        assert row.near_next == pytest.approx(
            jaccard(sigs, parse_signatures(next_row.fingerprint))
        )
        assert row.near_edited == pytest.approx(
            jaccard(sigs, parse_signatures(row.edited_fingerprint))
        )


def test_with_next_text_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "z"),
        (2, "b"),
        (2, "a"),
        (2, "a"),
        (9, None),
        (-5, "c"),
        (None, "y"),
    ]
    docs = table(spark, rows, "doc_id long, text string")
    paired = with_next_text(docs.selectExpr("*", "0 AS band"))
    cycle = ["", "a", "a", "b", "c", "y", "z", ""]
    assert sorted(row[1:] for row in paired.collect()) == list(zip(cycle, cycle[1:]))


def test_similarity_ignores_boilerplate_and_reflects_content_overlap(spark):
    text, other_text = prose(1, 400), prose(2, 400)
    half = len(text) // 2
    variants = [
        f"Home | Shop | Login\n{text}",
        text[:half] + other_text[:half],
        other_text,
    ]
    pairs = [(text, variant) for variant in variants]
    df = table(
        spark, [*pairs, (None, ""), (text, text[:300])], "one string, two string"
    )
    spot_sigs = SpotSigs(threshold=0.6)
    sets = (col("sets")[0], col("sets")[1])
    with_boilerplate, half_overlap, unrelated, empty, size_mismatch = (
        df.select(spot_sigs.signatures_of_each("one", "two").alias("sets"))
        .select(
            spot_sigs.likeness(*sets),
            spot_sigs.is_match(*sets),
            as_hex(sets[0]) == as_hex(sets[1]),
        )
        .collect()
    )
    assert with_boilerplate == empty == (1.0, True, True) and size_mismatch == (
        0.0,
        False,
        False,
    )
    assert 0.2 < half_overlap[0] < 0.5 and unrelated[0] < 0.02 and not half_overlap[1]


@pytest.mark.parametrize("threshold", [0.45, 0.8])
def test_pruned_search_matches_all_pairs_reference(spark, threshold):
    words = prose(3, 6000).split()
    texts = [" ".join(words[n * n : n * n + 100 + 37 * (n % 5)]) for n in range(70)]
    texts += [f"{prose(4, 300)} {prose(seed, 10)}" for seed in range(30)] + [
        texts[0],
        None,
        "",
    ]
    docs = documents(spark, texts)
    spot_sigs = SpotSigs(threshold=threshold)
    sets = [set(row[0]) for row in docs.select(spot_sigs.signatures("text")).collect()]
    expected = reference_connected_components(
        sets, lambda a, b: a == b or len(a & b) / len(a | b) >= threshold
    )
    assert 20 < len(set(expected)) < 70
    assert sorted(spot_sigs.near_duplicates(docs).collect()) == list(
        enumerate(expected)
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = SpotSigs().near_duplicates(docs).collect()
    assert len(rows) == docs.count() and {
        (1, 0),
        (2, 0),
        (None, 0),
        (None, None),
    } <= set(rows)
    assert SpotSigs().near_duplicates(docs.limit(0)).collect() == []
