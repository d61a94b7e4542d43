"""End-to-end pipeline tests. The email address, password and low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from partcast.llm import bpe
from tests.building import table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    junk,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)


def run_pipeline(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(docs.sparkSession, str(data_dir))


def test_pipeline_applies_all_stages(spark, tmp_path):
    original = prose(1, 3000)
    pii_text = f"{prose(2)} Use password=made-up-123 or ask jo@example.com now."
    texts = [original, original, f"{original} More.", pii_text]
    rows = [(i, text, "en", "small", len(text)) for i, text in enumerate(texts)]
    rows += [(i, junk(i), "en", "small", 0) for i in range(10, 25)]
    rows += [(i, prose(i, 500), "en", "large", 0) for i in range(100, 160)]
    result = run_pipeline(table(spark, rows, DOCUMENTS_SCHEMA), tmp_path).collect()

    assert Counter(row.doc_id for row in result if row.source == "small") == {
        0: 3,
        3: 3,
    }
    assert 40 < sum(row.source == "large" for row in result) < 60
    redacted_row = next(row for row in result if row.doc_id == 3)
    assert redacted_row.text.endswith("Use [ASSIGN] or ask [EMAIL] now.")
    assert redacted_row.n_chars == len(redacted_row.text)
    codec = bpe.PrefixCodec(bpe.Vocabulary.load())
    assert all(
        codec.decode(r.ids).decode() == r.text and r.n_tokens == len(r.ids)
        for r in result
    )


def test_preserves_input_columns_for_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    result = run_pipeline(docs, tmp_path)
    assert result.columns == [*docs.columns, "n_tokens"]
    assert {(row.spans, row["with.dot"]) for row in result.collect()} == {
        ("extra", "extra")
    }


# IDs of the edge-case rows that each stage retains. The mixing stage may repeat any of them.
ALL_IDS = [*range(10), 100, 100, 100, 100, None, None, -(2**63)]
RETAINED_IDS = {
    "quality_rules": [9, 100, 100, 100, 100, None, -(2**63)],
    "simhash_near_dedup": [0, *range(3, 10), 100, 100, None, -(2**63)],
    "pii": ALL_IDS,
    "byte_bpe": ALL_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_with_shuffle_joins(
    spark, without_broadcasts, name, stage
):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, "")
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = [row[:5] for row in result.collect()]
    assert rows and set(rows) <= set(make_edge_case_rows())
    if name in RETAINED_IDS:
        assert Counter(row[0] for row in rows) == Counter(RETAINED_IDS[name])


def test_handles_empty_input_and_removes_intermediate_outputs(spark, tmp_path):
    result = run_pipeline(table(spark, [], DOCUMENTS_SCHEMA), tmp_path)
    assert result.collect() == []
    output_dir = Path(urlparse(result.inputFiles()[0]).path).parent
    assert list(output_dir.parent.iterdir()) == [output_dir]
