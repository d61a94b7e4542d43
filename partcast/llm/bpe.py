"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a pre-tokenised piece has exactly one valid last token: the one that forms a valid
pair with the preceding token, meaning BPE encodes their combined bytes as those same two tokens.
Backtracking through a table of these last tokens yields the encoding of any prefix. The table grows
byte by byte without changing earlier entries, so appending is exact and an edit recomputes only
nearby entries.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from partcast.llm.documents import unique_column_name
from partcast.llm.expressions import or_empty
from partcast.llm.splitting import Splitter, find_char_substitutes

# Pre-tokenisation regex for the standard vocabulary; each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
STANDARD_RANKS = "byte_bpe_50k.tiktoken"

_ID_TYPE = "<i4"
_CACHE_MAX_ENTRIES = 1 << 19
_CACHE_MAX_KEY_LENGTH = 48
_ROWS_PER_BATCH = 256
_EDITABLE_SCHEMA = "text string, ids array<int>, last_tokens array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes ordered by merge rank, together with the pre-tokenisation settings."""

    tokens: tuple[bytes, ...]
    pattern: str
    stand_ins: Mapping[int, str]

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file of base64 tokens and ranks; defaults to STANDARD_RANKS in TOKENIZER_DIR."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / STANDARD_RANKS)
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        tokens = tuple(
            tokens_by_rank.get(rank, b"")
            for rank in range(max(tokens_by_rank, default=-1) + 1)
        )
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(f"{path} lacks a token for some byte")
        return cls(tokens, pattern, find_char_substitutes(pattern))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise the full ``text`` into an ``ids`` column; null or empty text gives an empty array.

    No special tokens are used. Rows, including duplicates, are encoded independently with no shuffle.
    """

    def encode_row(codec: PrefixCodec, text: str) -> tuple:
        return (np.frombuffer(codec.encode(text), _ID_TYPE),)

    return _map_rows_with_codec(
        docs, vocabulary, encode_row, [or_empty("text")], "ids array<int>"
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null if the array or any ID is null.

    The result is binary because a token sequence may end mid-character. Unknown IDs raise an error.
    """

    def decode_row(codec: PrefixCodec, ids: list | None) -> tuple:
        return (None if ids is None or None in ids else codec.decode(ids),)

    return _map_rows_with_codec(docs, vocabulary, decode_row, ["ids"], "decoded binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each ``text`` in one pass, so token shards can be verified as lossless.

    Adds ``packed_ids``, the token IDs as little-endian 32-bit integers, and the bytes ``decoded``
    from them. Both are empty for null text.
    """

    def round_trip_row(codec: PrefixCodec, text: str) -> tuple:
        packed_ids = codec.encode(text)
        return packed_ids, codec.decode(np.frombuffer(packed_ids, _ID_TYPE))

    schema_ddl = "packed_ids binary, decoded binary"
    return _map_rows_with_codec(
        docs, vocabulary, round_trip_row, [or_empty("text")], schema_ddl
    )


def encode_editable(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` and ``last_tokens``, the per-byte token table used for incremental edits."""
    initial_args = [lit(""), array().cast("array<int>"), lit(0), lit(0)]
    return _map_rows_with_codec(
        docs,
        vocabulary,
        _apply_edit,
        [*initial_args, or_empty("text")],
        _EDITABLE_SCHEMA,
    )


def apply_edits(
    docs: DataFrame,
    vocabulary: Vocabulary,
    start_col: str,
    end_col: str,
    replacement_col: str,
) -> DataFrame:
    """Apply edits to rows from ``encode_editable``, updating ``text``, ``ids`` and ``last_tokens``.

    The code points from ``start_col`` up to ``end_col`` are replaced with ``replacement_col``.
    Positions are clamped to the text bounds. A null position means the end of the text, so two null
    positions append. A null replacement is treated as empty. The result is identical to re-encoding
    the edited text from scratch.
    """
    positions = [coalesce(name, length("text")) for name in (start_col, end_col)]
    inputs = ["text", "last_tokens", *positions, or_empty(replacement_col)]
    return _map_rows_with_codec(docs, vocabulary, _apply_edit, inputs, _EDITABLE_SCHEMA)


class PrefixCodec:
    """Per-task BPE encoder and decoder using dynamic programming over prefixes.

    Words often share prefixes, so the encodings of short prefixes are computed lazily and stored in
    a shared, bounded cache. Each entry is the encoding of a shorter prefix plus the last token.
    Long or edited pieces use their own last-token table.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._token_array = pa.array(self._tokens, pa.binary())
        self._ranks = {token: rank for rank, token in enumerate(self._tokens) if token}
        self._longest_ending_in = {
            token[-2:]: len(token) for token in sorted(self._ranks, key=len)
        }
        self._splitter = Splitter(vocabulary.pattern, vocabulary.stand_ins)
        self._halves = _BoundedCache(self._find_halves)
        self._may_end = _BoundedCache(self._check_ending)
        self._encodings = _BoundedCache(self._encode_prefix)

    def encode(self, text: str) -> bytes:
        """Encode text as token IDs packed into little-endian 32-bit integers."""
        return b"".join(map(self._encodings.__getitem__, self._splitter.pieces(text)))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token IDs to bytes."""
        token_bytes = self._token_array.take(np.asarray(ids, _ID_TYPE))
        return token_bytes.buffers()[2].to_pybytes()[: token_bytes.total_values_length]

    def forget(self) -> None:
        """Clear the token-pair and encoding caches without waiting for garbage collection."""
        self._may_end.clear()
        self._encodings.clear()

    def splice(
        self,
        text: str,
        last_tokens: Sequence[int],
        start: int,
        end: int,
        replacement: str,
    ) -> tuple[str, list[int]]:
        """Replace a range of ``text`` and return the edited text and updated last-token table."""
        start = max(start, 0)
        prefix = text[:start]
        suffix = text[max(start, end) :]
        edited = prefix + replacement + suffix
        prefix_size = len(prefix.encode())
        shift = len(edited.encode()) - len(last_tokens)
        suffix_start = len(last_tokens) - len(suffix.encode())
        piece_sizes = (len(piece.encode()) for piece in self._splitter.pieces(text))
        old_piece_ends = dict(
            itertools.pairwise(itertools.accumulate(piece_sizes, initial=0))
        )

        result: list[int] = []
        for piece in map(str.encode, self._splitter.pieces(edited)):
            offset = len(result)
            if offset - shift >= suffix_start and offset - shift in old_piece_ends:
                return edited, result + list(last_tokens[offset - shift :])
            reusable_end = min(
                old_piece_ends.get(offset, offset), offset + len(piece), prefix_size
            )
            result += self._extend(list(last_tokens[offset:reusable_end]), piece)
        return edited, result

    def walk_back(self, last_tokens: Sequence[int]) -> list[int]:
        """Recover the token IDs by backtracking through a last-token table."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _encode_prefix(self, text: str) -> bytes:
        """Encode a piece or prefix as packed IDs; partial UTF-8 characters use surrogate escapes."""
        prefix = text.encode("utf-8", "surrogateescape")
        ranks = self._ranks
        if len(prefix) <= _CACHE_MAX_KEY_LENGTH:
            for start in range(len(prefix)):
                if prefix[start:] in ranks:
                    preceding_ids = self._encodings[
                        prefix[:start].decode("utf-8", "surrogateescape")
                    ]
                    packed_ids = preceding_ids + ranks[prefix[start:]].to_bytes(
                        4, "little"
                    )
                    if self._may_end[packed_ids[-8:]]:
                        return packed_ids
        return np.array(self.walk_back(self._extend([], prefix)), _ID_TYPE).tobytes()

    def _extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Extend a prefix's last-token table in place to cover all of ``piece``."""
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            max_token_length = self._longest_ending_in.get(
                piece[max(end - 2, 0) : end], 1
            )
            for start in range(max(end - max_token_length, 0), end):
                if (token_id := self._ranks.get(piece[start:end])) is not None:
                    preceding_id = (
                        last_tokens[start - 1].to_bytes(4, "little") if start else b""
                    )
                    if self._may_end[preceding_id + token_id.to_bytes(4, "little")]:
                        break
            last_tokens.append(token_id)
        return last_tokens

    def _check_ending(self, packed_ids: bytes) -> bool:
        """Check whether BPE re-encodes the bytes of one or two packed tokens as the same tokens."""
        left = int.from_bytes(packed_ids[:4], "little")
        right = int.from_bytes(packed_ids[-4:], "little")
        if len(self._tokens[right]) > 1 and not self._halves[right]:
            return False
        merged = self._tokens[left] + self._tokens[right]
        return len(packed_ids) == 4 or (
            merged not in self._ranks and self._form_apart(left, right)
        )

    def _form_apart(self, left: int, right: int) -> bool:
        """Undo two tokens' merges in reverse, checking that no cross-boundary merge has priority."""
        tokens = self._tokens
        while len(tokens[left]) + len(tokens[right]) > 2:
            if len(tokens[right]) == 1 or (left > right and len(tokens[left]) > 1):
                rank_limit, left = left, self._halves[left][1]
            else:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit = right + 1
                right = self._halves[right][0]
            if self._ranks.get(tokens[left] + tokens[right], rank_limit) < rank_limit:
                return False
        return True

    def _find_halves(self, token_id: int) -> tuple[int, int] | None:
        """Return the pair of earlier tokens that merge into this one, or None if there is none."""

        def is_valid_merge_input(candidate_id: int | None) -> bool:
            if candidate_id is None or len(self._tokens[candidate_id]) == 1:
                return candidate_id is not None
            return candidate_id < token_id and self._halves[candidate_id] is not None

        token_bytes = self._tokens[token_id]
        for split_index in range(1, len(token_bytes)):
            left = self._ranks.get(token_bytes[:split_index])
            right = self._ranks.get(token_bytes[split_index:])
            if (
                is_valid_merge_input(left)
                and is_valid_merge_input(right)
                and self._form_apart(left, right)
            ):
                return left, right
        return None


class _BoundedCache(dict):
    """Memoisation cache that evicts all entries when full and does not store long string keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def _apply_edit(codec: PrefixCodec, *edit) -> tuple:
    text, last_tokens = codec.splice(*edit)
    return text, codec.walk_back(last_tokens), last_tokens


def _map_rows_with_codec(
    docs: DataFrame,
    vocabulary: Vocabulary,
    row_fn: Callable[..., tuple],
    inputs: Sequence[Column | str],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``row_fn`` to ``inputs`` with a per-task codec."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def codec_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        codec = PrefixCodec(vocabulary)
        for batch in batches:
            rows = zip(*batch) if isinstance(batch, tuple) else zip(batch)
            results = (row_fn(codec, *(value.as_py() for value in row)) for row in rows)
            for output_batch in itertools.batched(results, _ROWS_PER_BATCH):
                yield pa.array(output_batch, arrow_type)
        codec.forget()

    # Marked non-deterministic only to stop Spark re-evaluating the UDF for each column reference.
    temp_col = unique_column_name(docs, "coded")
    result_df = docs.withColumn(temp_col, codec_udf.asNondeterministic()(*inputs))
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)
