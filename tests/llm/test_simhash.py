"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from partcast.llm import queries
from partcast.llm.components import (
    connected_components,
    with_components,
    with_component_ids,
)
from partcast.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints
from tests.building import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    reference_connected_components,
    reference_words,
)


def reference_simhash(text: str | None) -> int:
    words = reference_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "ÄB c d", "w " * 70_000 + "v " * 70_001]
    rows = documents(spark, texts).select(fingerprint("text")).collect()
    assert [value % 2**64 for (value,) in rows] == [
        reference_simhash(text) for text in texts
    ]


def test_simhash_groups_match_all_pairs_reference(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    hashes = [reference_simhash(doc.text) for doc in docs]
    groups = reference_connected_components(
        hashes, lambda a, b: (a ^ b).bit_count() <= 3
    )
    expected = [
        (d.doc_id, f"{h:016x}", docs[g].doc_id) for d, h, g in zip(docs, hashes, groups)
    ]
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == expected


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 4096), (3, 40), (1, 40), (4, 60)]
)
def test_components_match_reference_for_sparse_and_skewed_buckets(
    spark, distance, bucket_size
):
    rng, hashes = random.Random(distance), []
    for _ in range(60):
        hashes.append(rng.getrandbits(64))
        for _ in range(3):
            flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
            hashes.append(hashes[-1] ^ sum(1 << bit for bit in flipped_bits))
    hashes += [hashes[0] ^ rng.getrandbits(16) << 40 for _ in range(150)]
    signed_rows = [
        (i, (value + 2**63) % 2**64 - 2**63) for i, value in enumerate(hashes)
    ]
    df = table(spark, signed_rows, "doc_id long, fingerprint long")
    members = with_components(
        df, "fingerprint", link_fingerprints(df, distance, bucket_size)
    )
    actual = [
        row.component_id
        for row in with_component_ids(members).orderBy("doc_id").collect()
    ]
    assert actual == reference_connected_components(
        hashes, lambda a, b: (a ^ b).bit_count() <= distance
    )


@pytest.mark.parametrize("last_links", [0, 30, 1000])
def test_path_and_star_graphs_each_form_one_component(spark, last_links):
    pairs = [(n, n + 1) for n in range(100)] + [(n, 1000) for n in range(101, 600)]
    edges = table(spark, pairs, "a long, b long")
    sizes = connected_components(edges, last_links).groupBy("component").count()
    assert sorted(row["count"] for row in sizes.collect()) == [101, 500]


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs.union(docs.withColumn("lang", lit("fr"))))
    assert deduplicated.columns == docs.columns
    expected = Counter([0, *range(3, 10), 100, 100, None, -(2**63)])
    assert Counter(row.doc_id for row in deduplicated.collect()) == expected
    assert drop_near_duplicates(docs.limit(0)).collect() == []
