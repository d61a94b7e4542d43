"""Tests for target allocation, epochs and weighted sampling in the source mix."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from partcast.llm import documents, queries
from partcast.llm.mixing import TrainingMix, cycling_weights, named_weights
from tests.building import table
from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_rows,
    reference_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_capped_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate the total word count by weight, redistributing until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {name: weights[name] for name in sizes if name not in capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            n: 3 * sizes[n]
            for n, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[n]
        }
        if not newly_capped:
            return capped | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_targets_are_capped_and_filled_with_full_epochs_first(spark):
    counts = {"B": 400, "a": 3, "b": 45, "c": 200, "\uffff": 90, "😀": 150, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = table(
        spark,
        [(i, "w " * (i % 19), source) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    mix = TrainingMix(cycling_weights([1, 2, 3]))
    plan = mix.plan(docs).collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.doc_id % 19 for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_capped_allocation(
        sizes, dict(zip(counts, [1, 2, 3, 1, 2, 3, 1]))
    )
    assert targets["a"] == 3 * sizes["a"] and targets["b"] == 3 * sizes["b"]
    for source, rows in rows_by_source.items():
        epochs = targets[source] // sizes[source]
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 9
    assert set(mix.plan(docs.repartition(3)).collect()) == set(plan)


def test_many_sources_are_ranked_and_capped_across_partitions(
    spark, without_coalescing
):
    names = [*(f"host-{n:04d}" for n in range(1500)), None]
    sizes = {name: 1 + 4000 // (1 + n * 7 % len(names)) for n, name in enumerate(names)}
    docs = table(
        spark,
        [(n, "w " * sizes[name], name) for n, name in enumerate(names)],
        DOCUMENTS_SCHEMA,
    )
    targets = reference_capped_allocation(
        sizes, {name: 1 + n % 3 for n, name in enumerate(names)}
    )
    assert 100 < sum(targets[name] == 3 * sizes[name] for name in names) < len(names)
    plan = TrainingMix(cycling_weights([1, 2, 3])).plan(docs)
    assert dict(plan.select("source", "target").collect()) == pytest.approx(targets)


def test_excess_budget_fills_every_weighted_source_to_its_cap(spark):
    docs = table(
        spark, [(1, "w w", "a"), (2, "w", "b"), (3, "w", "unnamed")], DOCUMENTS_SCHEMA
    )
    plan = TrainingMix(named_weights({"a": 1, "b": 50}), budget_share=10).plan(docs)
    assert sorted(plan.select("doc_id", "target", "copies").collect()) == [
        (1, 6.0, 3),
        (2, 3.0, 3),
        (3, 0.0, 0),
    ]


def test_sampling_follows_quality_weights(spark):
    docs = table(
        spark,
        [(i, "w", "s" if i < 6000 else "t") for i in range(8000)],
        DOCUMENTS_SCHEMA,
    )
    quality = when(col("doc_id") % 2 == 0, 300).otherwise(100)
    mix = TrainingMix(named_weights({"s": 1}), quality, budget_share=(813 + 300) / 8000)
    # A 10% sampling rate for low-weight documents implies 1 - 0.9 ** 3 for those with 3x the weight.
    sample_counts = Counter(
        (row.source, row.doc_id % 2) for row in mix.apply(docs).collect()
    )
    assert sample_counts == {
        ("s", 0): pytest.approx(813, abs=45),
        ("s", 1): pytest.approx(300, abs=45),
    }


@pytest.mark.parametrize("broadcast_rows", [documents.BROADCAST_ROWS, 0])
def test_output_copy_counts_match_plan(
    spark, small_dir, monkeypatch, capsys, broadcast_rows
):
    monkeypatch.setattr(documents, "BROADCAST_ROWS", broadcast_rows)
    mixed_df = queries.standard_mix().apply(
        queries.read_table(spark, small_dir, "documents")
    )
    planned_copies = Counter(
        {r.doc_id: r.copies for r in queries.source_mix(spark, small_dir).collect()}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    if broadcast_rows:
        mixed_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mix = queries.standard_mix()
    rows = mix.plan(docs).collect()
    mixed_df = mix.apply(docs)
    expected_sizes = Counter(
        (row[0], len(reference_words(row[1]))) for row in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    assert all(row.taken <= 3 * row.size for row in rows)
    assert mixed_df.columns == docs.columns
    assert sum(len(reference_words(row.text)) for row in mixed_df.collect()) == sum(
        r.taken for r in rows
    )
    assert mix.plan(docs.limit(0)).collect() == []
    null_text_plan = mix.plan(docs.filter("text IS NULL")).select("target", "taken")
    assert set(null_text_plan.collect()) == {(0.0, 0)}


def test_partial_epoch_samples_prefix_in_exponential_key_order(spark):
    rows = [(n, "word " * (1 + n % 9), "ab"[n % 3 == 0]) for n in range(300)]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    quality = 1 + col("doc_id") % 4
    hashes = dict(
        docs.select("doc_id", xxhash64(lit(42), *documents.row_key())).collect()
    )
    plan = TrainingMix(cycling_weights([1, 2]), quality).plan(docs).collect()

    def exponential_key(row) -> float:
        return -math.log(hashes[row.doc_id] % 2**64 / 2**64) / (1 + row.doc_id % 4)

    cumulative_sizes = Counter()
    for row in sorted(plan, key=exponential_key):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 < remainder
        )
        cumulative_sizes[row.source] += row.size
    assert {row.copies for row in plan} == {0, 1, 2, 3}
