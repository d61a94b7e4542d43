"""Tests for license notice matching, against a brute-force reference. All misspellings are synthetic."""

from __future__ import annotations

import random
import re
from unittest import mock

import pytest

from partcast.llm import queries
from partcast.llm.license_scan import (
    NOTICES,
    Notice,
    NoticeMatcher,
    find_licenses,
    normalize,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpus import documents, make_edge_case_documents, prose


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (source_char != target_char),
                )
            )
    return costs[-1]


def reference_matches(text: str, notice: Notice) -> list[tuple[int, int, int, int]]:
    """Return (start, end, first word index, edit distance) for each non-overlapping match."""
    words = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text))
    phrase = notice.phrase
    candidates = sorted(
        (
            edit_distance(
                " ".join(word[0] for word in words[first : last + 1]), phrase
            ),
            first,
            last,
        )
        for first in range(len(words))
        for last in range(first, min(len(words), first + len(phrase)))
    )
    matched_indices, matches = set(), []
    for edits, first, last in candidates:
        if edits <= notice.max_edits and matched_indices.isdisjoint(
            range(first, last + 1)
        ):
            matched_indices.update(range(first, last + 1))
            matches.append((words[first].start(), words[last].end(), first, edits))
    return sorted(matches)


def misspell(rng: random.Random, phrase: str, n_edits: int, alphabet: str) -> str:
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(phrase) + 1), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        phrase = (
            phrase[:pos] + rng.choice(alphabet) * n_inserted + phrase[pos + n_deleted :]
        )
    return phrase


def test_seeded_fuzzy_matching_agrees_with_brute_force():
    rng, n_inexact = random.Random(1), 0
    for _ in range(400):
        phrase = normalize(
            "".join(rng.choices("aab é", k=rng.randint(8, 14))) + " ab ba"
        )
        notice = Notice("label", phrase, rng.randrange(4))
        variants = [misspell(rng, phrase, rng.randrange(5), "ab -😀") for _ in range(3)]
        text = "".join(
            variant + rng.choice([" ", "", ",\n b "]) for variant in variants
        )
        matches = [
            (*match[:3], match[5]) for match in NoticeMatcher([notice]).scan(text)[1]
        ]
        assert matches == reference_matches(text, notice)
        n_inexact += sum(edits > 0 for *_, edits in matches)
    assert n_inexact > 100


def test_matches_every_notice_with_max_edits():
    rng = random.Random(2)
    matcher = NoticeMatcher(NOTICES)
    for notice in NOTICES * 10:
        misspelled = misspell(rng, normalize(notice.phrase), notice.max_edits, "xq1")
        # Deleting a whole word also removes a space, which counts as an extra edit.
        if misspelled == normalize(misspelled):
            _, matches = matcher.scan(f"{prose(1, 20)} {misspelled}. {prose(2, 20)}")
            assert notice.phrase in [match[4] for match in matches]


def test_skips_verification_when_no_seed_matches():
    with mock.patch.object(NoticeMatcher, "_verify") as mock_verify:
        assert NoticeMatcher(NOTICES).scan(prose(3, 2000)) == (2000, [])
    mock_verify.assert_not_called()


def test_spans_index_original_text_and_longer_notice_takes_precedence(spark):
    texts = [
        "😀 Under the APACHE\n  Licence, 2.0.",
        "GNU Lesser General Public License",
        "Creative Commons Attribution-NonComercial",
        "Submit licenses to the general public.",
    ]
    apache_row, lgpl_row, cc_row, unmatched_row = find_licenses(
        documents(spark, texts)
    ).collect()
    (match,) = apache_row.notices
    assert texts[0][match.start : match.end] == "APACHE\n  Licence"
    assert (match.word, match.edits, match.score) == (3, 1, 13 / 14)
    assert [(n.label, n.prevails) for n in lgpl_row.notices] == [
        ("lgpl", True),
        ("gpl", False),
    ]
    assert (lgpl_row.licenses, cc_row.licenses, unmatched_row.notices) == (
        ["lgpl"],
        ["cc-by-nc"],
        [],
    )


def test_report_exact_match_counts_agree_with_sql(spark, medium_dir):
    report = queries.license_report(spark, medium_dir)
    query = queries.duckdb_sql("license_names")
    assert_matches_sql(report.drop("labels", "score"), query, medium_dir)
    assert report.filter("labels <> base_labels").count() > 0


def test_report_includes_exact_and_fuzzy_match_labels(spark, tmp_path):
    texts = [
        "mit-LICENSE_mit license",
        "Lesser General Public License",
        "Apache Lisense",
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.license_report(spark, str(tmp_path)).collect()) == [
        (0, 4, 2, 0, 2, "mit", "mit", 1.0),
        (1, 4, 1, 1, 1, "gpl", "gpl,lgpl", 1.0),
        (2, 2, 0, None, None, "", "apache", 13 / 14),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_scans_long_text_without_truncation(spark):
    text = "General Public License " * 20_000 + prose(4, 20_000) + " All rights reservd"
    row = find_licenses(documents(spark, [text])).first()
    assert len(row.notices) == 20_001 and row.notices[-1].end == len(text)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "1 AS scan_0", "2 AS notices", "3 AS n_words"
    )
    result = find_licenses(docs)
    rows = result.collect()
    assert result.columns == [*docs.columns, "licenses"] and len(rows) == docs.count()
    assert [row.n_words for row in rows[:6]] == [0, 0, 0, 1, 2, 4]
    assert all(row.notices == row.licenses == [] and row.scan_0 == 1 for row in rows)
    assert find_licenses(docs.limit(0)).collect() == []
    assert (
        find_licenses(documents(spark, ["MIT License"]), notices=()).first().notices
        == []
    )


def test_rejects_notice_with_fewer_characters_than_seeds():
    with pytest.raises(ValueError, match="more characters"):
        Notice("short", "(c)", 1)
