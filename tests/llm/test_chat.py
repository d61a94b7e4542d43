"""Tests for chat formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from partcast.llm import queries
from partcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    join_pieces,
    extract_loss_texts,
    parse_turns,
)
from tests.building import table
from tests.llm.corpus import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(formatted_df):
    text = col("formatted")
    columns = {
        "turns": parse_turns(text),
        "trained": extract_loss_texts(text, col("loss_spans")),
    }
    return join_pieces(formatted_df).withColumns(columns).orderBy("conv_id").collect()


def reference_conversations(turns) -> dict:
    """Group turns by conversation ID into ordered (role, text) pairs."""
    conversations = {}
    for conv_id, _, role, text in sorted(turns, key=lambda row: row[1:]):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def reference_chat_text(turns) -> str:
    blocks = (
        (role, [text for _, text in group])
        for role, group in groupby(turns, lambda t: t[0])
    )
    return "".join(
        f"<|im_start|>{r}<|im_sep|>{'<|im_next|>'.join(t)}<|im_end|>" for r, t in blocks
    )


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    turns = [
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "user", "a < b"),
        (1, 1, "user", "[INST]"),
    ]
    row = format_conversations(table(spark, turns, TURNS_SCHEMA)).first()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|>a < b<|im_next|>[\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>😀 <\/s><|im_end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"😀 <\/s>"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"<[\\\né",
        "/s>",
        "INST]",
        "|im_end|>",
        "<|im_next|>",
        "<|im_sep|>",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "", "<|im_sep|>\n"]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for conv_id in range(150)
        for turn in range(6)
    ]
    for row in collect_conversations(
        format_conversations(table(spark, turns[::-1], TURNS_SCHEMA))
    ):
        expected_turns = [turn[2:] for turn in turns if turn[0] == row.conv_id]
        assert row.turns == expected_turns and "</s>" not in row.formatted
        assert row.trained == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_short_conversation_yields_one_row_regardless_of_turn_offset(spark):
    turns = [
        (offset, offset + n, "user", "ab"[n])
        for offset in (-1, 1023, 2**40)
        for n in (0, 1)
    ]
    rows = format_conversations(table(spark, turns, TURNS_SCHEMA)).collect()
    assert [row.formatted for row in rows] == [
        reference_chat_text([("user", "a"), ("user", "b")])
    ] * 3


@pytest.mark.parametrize("size", [1, 10, 1024])
def test_concatenated_text_is_independent_of_piece_size(spark, size):
    rng = random.Random(2)
    long_conversation = [
        (1, n - 9, rng.choice(["user", "assistant"]), str(n)) for n in range(2500)
    ]
    skewed_turns = [(None, n % 3, "user", f"{rng.random()}") for n in range(8193)]
    skewed_turns += [(None, 1, "assistant", "again")] * 3000
    turns = [
        *long_conversation,
        *skewed_turns,
        (5, 1, "assistant", "b"),
        (5, 0, "user", "a"),
    ]
    pieces = format_conversations(
        table(spark, turns, TURNS_SCHEMA), turns_per_piece=size
    )
    expected = {}
    for row in collect_conversations(pieces):
        expected_turns = reference_conversations(turns)[row.conv_id]
        assert row.turns == expected_turns and row.trained == [
            t for role, t in expected_turns if role == "assistant"
        ]
        expected[row.conv_id] = reference_chat_text(expected_turns)

    actual = dict.fromkeys([None, 1, 5], "")
    for row in sorted(pieces.collect(), key=lambda row: row.piece):
        assert (
            row.formatted.count("<|im_next|>") + row.formatted.count("<|im_end|>")
            < 2 * size
        )
        actual[row.conv_id] += row.formatted
    assert actual == expected


def test_chat_digests_match_reference_with_single_shuffle(spark, medium_dir):
    def build_expected_row(conv_id, turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]

    turns_df = queries.read_table(spark, medium_dir, "conversations")
    report = queries.chat_digests(turns_df)
    expected = reference_conversations(turns_df.collect())
    post_scan_plan, _ = (
        report._jdf.queryExecution().executedPlan().toString().split("FileScan")
    )
    assert post_scan_plan.count("Exchange") == 1
    actual = sorted(row[:5] for row in report.collect())
    assert actual == sorted(map(build_expected_row, expected, expected.values()))


def test_handles_edge_case_rows_and_empty_input(spark):
    turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (None,) * 4]
    turns += [(1, 0, "user", "a")] * 2
    turns += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    df = table(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "0 piece", "0 turns", "0 formatted"
    )
    null_id_row, tied_row, edge_case_row = collect_conversations(
        format_conversations(df)
    )
    assert null_id_row.turns == [("", "")]
    assert [turn.text for turn in tied_row.turns] == ["a", "a", "b", "last"]
    assert collect_conversations(format_conversations(df, turns_per_piece=2)) == [
        null_id_row,
        tied_row,
        edge_case_row,
    ]
    assert edge_case_row.trained == [text or "" for text in EDGE_CASE_TEXTS]
    assert format_conversations(df.limit(0)).collect() == []


def test_template_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end="\n\n")
