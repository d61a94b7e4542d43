"""Format conversation turns as training text with a loss mask, and parse that text back.

Formatted text is a sequence of blocks, one per run of consecutive turns with the same role::

    <|im_start|>user<|im_sep|>first turn<|im_next|>second turn<|im_end|>

A special token inside a role or text is escaped with a backslash after its first character. An
already escaped token gets an additional backslash, so escaping is always reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from partcast.llm.documents import broadcast_if_small
from partcast.llm.expressions import let, or_empty, prefix_scan, extract_substrings
from partcast.session import materialize, task_count

_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
# When sizing a piece, this many bytes of a turn's text count as one additional turn.
_TURN_BYTES = 16_384


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat format, plus other ``reserved`` special tokens to escape."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    next_turn: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", c) for c in self._controls()
        )
        if not bracketed or len(set(self._controls())) < len(self._controls()):
            raise ValueError(
                "control strings must differ, and each be one name in <> or []"
            )

    def escape(self, text: Column) -> Column:
        """Escape all special tokens; text that contains none is unchanged."""
        return regexp_replace(text, self._openings(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, self._openings() + r"\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.next_turn, self.end, *self.reserved)

    def _openings(self) -> str:
        """Build a regex matching the first character of a special token at any escape depth."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls()
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_piece: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``piece``, ``n_pieces``, ``formatted`` and ``loss_spans``, the code point
    ranges of the texts of ``trained_roles``. A typical conversation produces one row with one
    shuffle. Conversations longer than ``turns_per_piece`` are split across tasks and rows. This
    only affects storage: concatenating the pieces in order gives the same text for any piece size.

    Turns are never dropped or truncated. They are sorted by turn number (nulls last), role and
    text, and duplicates are preserved. A null role or text is treated as empty, null ids form one
    conversation, and empty input yields no rows.
    """
    text_cols = or_empty("role").alias("role"), or_empty("text").alias("text")
    turn = struct(isnull("turn").alias("is_unnumbered"), "turn", *text_cols)
    df = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    sizes = df.groupBy("conversation").agg(F.sum(_turn_size()).alias("size"))
    oversized = materialize(sizes.filter(col("size") > turns_per_piece))
    n_oversized, total_size = oversized.agg(count("*"), F.sum("size")).first()

    if n_oversized:
        oversized = broadcast_if_small(oversized, n_oversized)
        pieces = _as_single_piece(
            df.join(oversized, "conversation", "left_anti")
        ).unionByName(
            _split_into_pieces(
                df.join(oversized, "conversation", "left_semi"),
                turns_per_piece,
                total_size,
            )
        )
    else:
        pieces = _as_single_piece(df)
    blocks = _merge_adjacent_turns(col("turns"))
    fragments = let(
        blocks, lambda merged: _build_fragments(merged, template, trained_roles)
    )
    assembled = inline(array(let(fragments, _assemble_fragments)))
    return pieces.select("conversation.conv_id", "piece", "n_pieces", assembled)


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Merge pieces into one row of ``conv_id``, ``formatted`` and ``loss_spans`` per conversation.

    Only multi-piece conversations are shuffled. Each must fit in a single row.
    """

    def shift_spans(piece: Column, end: Column) -> Column:
        def shift_by(offset: Column) -> Column:
            return transform(
                piece["loss_spans"],
                lambda span: _span_struct(span["start"] + offset, span["end"] + offset),
            )

        return let(end - length(piece["formatted"]), shift_by)

    ordered = sort_array(collect_list(struct("piece", "formatted", "loss_spans")))
    end_offsets = prefix_scan(transform("pieces.formatted", lambda text: length(text)))
    spans = flatten(zip_with("pieces", end_offsets, shift_spans))
    grouped = (
        pieces.filter(col("n_pieces") > 1)
        .groupBy("conv_id")
        .agg(ordered.alias("pieces"))
    )
    unsplit = pieces.filter(col("n_pieces") == 1).select(
        "conv_id", "formatted", "loss_spans"
    )
    return unsplit.union(
        grouped.select("conv_id", array_join("pieces.formatted", ""), spans)
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a complete formatted conversation into one ``role`` and ``text`` struct per turn."""

    def parse_block(block: Column) -> Column:
        body = substring_index(block, template.separator, -1)
        texts = split(body, re.escape(template.next_turn))
        header = substring_index(block, template.separator, 1)
        return let(
            template.unescape(substr(header, lit(len(template.start) + 1))),
            lambda role: transform(
                texts,
                lambda t: struct(
                    role.alias("role"), template.unescape(t).alias("text")
                ),
            ),
        )

    blocks = array_remove(split(formatted, re.escape(template.end)), "")
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(extract_substrings(formatted, loss_spans), template.unescape)


def _turn_size() -> Column:
    return 1 + floor(octet_length("turn.text") / _TURN_BYTES)


def _as_single_piece(df: DataFrame) -> DataFrame:
    metadata = {
        "piece": 0,
        "n_pieces": 1,
        "resumes_block": False,
        "leaves_block_open": False,
    }
    grouped = df.groupBy("conversation").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return grouped.withColumns({name: lit(value) for name, value in metadata.items()})


def _split_into_pieces(df: DataFrame, piece_size: int, total_size: int) -> DataFrame:
    """Range-partition conversations by turn order into pieces, flagging blocks that span pieces.

    Duplicate rows are counted and split into bounded runs, so they cannot skew a partition. Only
    each piece's first and last roles, not its texts, are shuffled by conversation.
    """
    n_partitions = min(task_count(df.sparkSession), math.ceil(total_size / piece_size))
    max_run_length = ceil(piece_size / _turn_size())
    range_window = Window.partitionBy("conversation", "range").orderBy("turn", "n_left")
    cumulative_size = F.sum(col("n_turns") * _turn_size()).over(range_window)
    turns = flatten(collect_list(array_repeat("turn", col("n_turns"))))
    keys = ["conversation", "range", "slot"]
    pieces = materialize(
        df.groupBy("conversation", "turn")
        .agg(count("*").alias("n_equal"))
        .withColumn("n_left", explode(sequence("n_equal", lit(1), -max_run_length)))
        .withColumn("n_turns", least("n_left", max_run_length).cast("int"))
        .repartitionByRange(n_partitions, "conversation", "turn", "n_left")
        .withColumn("range", spark_partition_id())
        .withColumn("slot", ceil(cumulative_size / piece_size))
        .groupBy(keys)
        .agg(sort_array(turns).alias("turns"))
    )

    conversation_window = Window.partitionBy("conversation")
    ordered_window = conversation_window.orderBy("range", "slot")
    roles = {"first": element_at("turns.role", 1), "last": element_at("turns.role", -1)}
    metadata = pieces.withColumns(roles).select(
        *keys,
        (row_number().over(ordered_window) - 1).alias("piece"),
        count("*").over(conversation_window).cast("int").alias("n_pieces"),
        col("first")
        .eqNullSafe(lag("last").over(ordered_window))
        .alias("resumes_block"),
        col("last")
        .eqNullSafe(lead("first").over(ordered_window))
        .alias("leaves_block_open"),
    )
    return pieces.join(broadcast_if_small(metadata, pieces.count()), keys).drop(
        "range", "slot"
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        def append_block(preceding: Column, texts: Column) -> Column:
            block = struct(turn["role"].alias("role"), texts.alias("texts"))
            return concat(preceding, array(block))

        last = try_element_at(blocks, lit(-1))
        text = array(turn["text"])
        merged = append_block(
            F.slice(blocks, 1, size(blocks) - 1), concat(last["texts"], text)
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            append_block(blocks, text)
        )

    return aggregate(turns, array().cast(_BLOCKS_TYPE), merge_turn)


def _build_fragments(
    blocks: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return the delimiters and escaped texts in order, flagging those included in the loss."""

    def fragment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_block(block: Column, block_index: Column) -> Column:
        role, texts = block["role"], block["texts"]
        is_resumed = col("resumes_block") & (block_index == 0)
        stays_open = col("leaves_block_open") & (block_index == size(blocks) - 1)

        def render_turn(text: Column, i: Column) -> Column:
            has_next = stays_open | (i < size(texts) - 1)
            suffix = fragment(
                when(has_next, template.next_turn).otherwise(template.end)
            )
            return array(
                fragment(template.escape(text), role.isin(*trained_roles)), suffix
            )

        header = concat(
            lit(template.start), template.escape(role), lit(template.separator)
        )
        prefix = fragment(when(is_resumed, "").otherwise(header))
        return concat(array(prefix), flatten(transform(texts, render_turn)))

    return flatten(transform(blocks, render_block))


def _assemble_fragments(fragments: Column) -> Column:
    def loss_span(fragment: Column, end: Column) -> Column:
        return when(
            fragment["trained"], _span_struct(end - length(fragment["text"]), end)
        )

    end_offsets = prefix_scan(transform(fragments["text"], lambda text: length(text)))
    return struct(
        array_join(fragments["text"], "").alias("formatted"),
        array_compact(zip_with(fragments, end_offsets, loss_span)).alias("loss_spans"),
    )


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
