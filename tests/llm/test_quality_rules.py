"""Tests for the text counts used by quality rules and the label model that combines their votes."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from partcast.llm import queries
from partcast.llm.quality_rules import (
    fit_label_model,
    evaluate_quality,
    filter_by_quality,
)
from tests.building import table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_edge_case_documents,
    reference_words,
    prose,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str) -> tuple:
    words = reference_words(text)
    lines = [line for line in text.split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "a\x01",
        "1",
        "#",
        "😀",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(parts, k=n)) for n in range(300)]
    texts += ["a a a", "a a a a", *EDGE_CASE_TEXTS]
    rows = (
        evaluate_quality(documents(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert rows == [reference_counts(text or "") for text in texts]


def test_quality_verdicts_match_duckdb_and_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    sql = queries.duckdb_sql("text_counts")
    assert_matches_sql(verdicts.drop("kept", "p_quality"), sql, medium_dir)
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = verdicts.filter("NOT base_failed").join(labels, "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows)


def test_expectation_maximisation_recovers_known_accuracies(spark):
    rng = random.Random(2)
    pos_accuracies = [0.95, 0.9, 0.7, 0.85, 0.6]
    neg_accuracies = [0.9, 0.6, 0.8, 0.7, 0.9]

    def sample_votes(label: int) -> list[int]:
        accuracies = pos_accuracies if label > 0 else neg_accuracies
        return [
            (rng.random() < 0.8) * label * (2 * (rng.random() < a) - 1)
            for a in accuracies
        ]

    rows = [(sample_votes(1 if n % 10 < 7 else -1),) for n in range(20_000)]
    model = fit_label_model(table(spark, rows, "votes array<int>"), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(pos_accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(neg_accuracies, abs=0.03)


@pytest.mark.parametrize("n_junk", [0, 30])
def test_single_negative_vote_does_not_reject_good_document(spark, n_junk):
    unfinished_lines = prose(99).replace(" ", "\n", 20)
    texts = [unfinished_lines, *map(prose, range(80)), *map(junk, range(n_junk))]
    rows = evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert -1 in rows[0].votes
    assert [row.kept for row in rows] == [True] * 81 + [False] * n_junk


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == {
        9: 1,
        100: 4,
        None: 1,
        -(2**63): 1,
    }
    assert filter_by_quality(docs.limit(0)).collect() == []


def test_posterior_matches_bayes_rule_and_fit_is_a_fixed_point(spark):
    rng = random.Random(5)
    labels = [rng.choice([1, 1, -1]) for _ in range(3000)]
    vote_matrix = [
        [label * rng.choice([1] * n + [0, -1]) for n in (3, 5, 9)] for label in labels
    ]
    votes_df = table(spark, [(votes,) for votes in vote_matrix], "votes array<int>")
    model = fit_label_model(votes_df, 3)

    def likelihood(
        votes: list[int], label: int, accuracies: tuple[float, ...]
    ) -> float:
        return math.prod(
            a if v == label else 1 - a for v, a in zip(votes, accuracies) if v
        )

    def posterior(votes: list[int]) -> float:
        joint = model.good_share * likelihood(votes, 1, model.accuracy_on_good)
        return joint / (
            joint
            + (1 - model.good_share) * likelihood(votes, -1, model.accuracy_on_bad)
        )

    actual = [
        row[0] for row in votes_df.select(model.posterior(votes_df["votes"])).collect()
    ]
    assert actual == pytest.approx(list(map(posterior, vote_matrix)))
    for rule, accuracy in enumerate(model.accuracy_on_good):
        correct, incorrect = (
            sum(posterior(votes) for votes in vote_matrix if votes[rule] == v)
            for v in (1, -1)
        )
        assert correct / (correct + incorrect) == pytest.approx(accuracy, abs=0.002)


def test_warns_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("partcast.llm.quality_rules._MAX_STEPS", 1)
    with pytest.warns(UserWarning, match="not settled"):
        fit_label_model(table(spark, [([1, -1],), ([1, 1],)], "votes array<int>"), 2)
