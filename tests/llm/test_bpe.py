"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from partcast.llm import bpe, queries
from partcast.llm.splitting import Splitter, all_unicode_characters
from tests.building import table
from tests.llm.corpus import make_edge_case_documents

TEXT_FRAGMENTS = [*"ael0=-é😀' \n\x1c\x85", "aa", "th", "  ", "'ll"]
TEXTS = st.text(st.characters(max_codepoint=0x7FF)) | st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
).map("".join)


@functools.cache
def codecs(file: str = bpe.STANDARD_RANKS) -> tuple[bpe.PrefixCodec, tiktoken.Encoding]:
    vocabulary = bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / file)
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    reference = tiktoken.Encoding(
        file, pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.PrefixCodec(vocabulary), reference


def expected_ids(text: str | None) -> list[int]:
    return codecs()[1].encode_ordinary(text or "")


@pytest.mark.parametrize("file", [bpe.STANDARD_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_tiktoken_for_all_tokens_and_long_sequences(file):
    (codec, reference), rng = codecs(file), random.Random(1)
    tokens = [token.decode(errors="ignore") for token in reference.token_byte_values()]
    sequences = [
        "".join(map(str.strip, rng.choices(tokens, k=n % 20))) for n in range(3000)
    ]
    for text in [
        *tokens,
        *sequences,
        *(fragment * n for fragment in TEXT_FRAGMENTS for n in (47, 48, 49, 300)),
    ]:
        assert np.frombuffer(
            codec.encode(text), "<i4"
        ).tolist() == reference.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_all_code_points():
    # "'s" is the only merge, so the token IDs reveal exactly where the text was split.
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"'s": 256}
    pattern = bpe.SPLIT_PATTERN
    text = "'s".join(all_unicode_characters())
    reference = tiktoken.Encoding(
        "cuts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    pieces = Splitter(pattern, bpe.Vocabulary.load().stand_ins).pieces(text)
    ids = [
        token
        for piece in pieces
        for token in ([256] if piece == "'s" else piece.encode())
    ]
    assert np.array_equal(ids, reference.encode_ordinary(text))


def test_encode_matches_tiktoken_for_unicode_version_dependent_characters():
    version_dependent_chars = ["\u0558", *map(chr, bpe.Vocabulary.load().stand_ins)]
    text = "".join(f"a{char}'s 1{char}0 " for char in version_dependent_chars)
    assert np.array_equal(
        np.frombuffer(codecs()[0].encode(text), "<i4"), expected_ids(text)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(0, 20), st.integers(0, 20))
def test_incremental_splice_matches_full_encoding(text, replacement, start, end):
    codec = codecs()[0]
    edited, last_tokens = codec.splice(
        *codec.splice("", [], 0, 0, text), start, end, replacement
    )
    assert (edited, last_tokens) == codec.splice("", [], 0, 0, edited)
    assert codec.walk_back(last_tokens) == expected_ids(edited)


def test_splice_recomputes_only_entries_near_edit():
    codec, text = codecs()[0], "some words " * 50
    _, last_tokens = codec.splice(text, [0] * len(text), 275, 276, "XYZ")
    assert sum(token != 0 for token in last_tokens) < 10


def test_apply_edits_handles_appends_replacements_and_deletions(spark):
    rows = [("token", None, None, "isation"), ("a 😀 b", 2, 3, "’")]
    rows += [(None, -5, 99, "x"), ("abc", 1, 2, None)]
    vocabulary = bpe.Vocabulary.load()
    edits_df = table(spark, rows, "text string, s int, e int, new string")
    encoded_df = bpe.encode_editable(edits_df, vocabulary)
    actual = (
        bpe.apply_edits(encoded_df, vocabulary, "s", "e", "new")
        .select("text", "ids")
        .collect()
    )
    assert actual == [
        (text, expected_ids(text)) for text in ("tokenisation", "a ’ b", "x", "ac")
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    vocabulary = bpe.Vocabulary.load()
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )
    assert bpe.encode(docs.limit(0), vocabulary).collect() == []
    null_ids_df = bpe.decode(
        table(spark, [(None,), ([1, None],)], "ids array<int>"), vocabulary
    )
    assert [row.decoded for row in null_ids_df.collect()] == [None, None]


def test_round_trip_query_digests_match_tiktoken(spark, small_dir):
    def build_expected_row(doc):
        ids = np.array(expected_ids(doc.text), "<u4")
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (ids, doc.text.encode())),
        )

    docs = queries.read_table(spark, small_dir, "documents").collect()
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )
