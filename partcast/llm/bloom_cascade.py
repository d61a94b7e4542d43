"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the listed keys. The second stores the first level's false positives
(unlisted keys), the third stores the second level's false positives (listed keys), and so on until
a level has none. For any key in the universe the cascade was built on, the first level that rejects
the key determines whether it is listed. The lookup is a plain column expression and needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    split,
    transform,
    xxhash64,
)

from partcast.llm.expressions import let
from partcast.session import materialize

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter; ``depth`` seeds its hashes so false positives differ across levels."""

    depth: int
    n_hashes: int
    words: tuple[int, ...]

    def might_contain(self, key: Column) -> Column:
        """Test membership in this level, with possible false positives but no false negatives."""
        # One string, constant-folded into an array, is faster to send to the JVM than many literals.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            position = _bit_position(key, self.depth, hash_index, len(self.words))
            return let(
                position,
                lambda bit: getbit(words[_word_index(bit)], _bit_offset(bit)) == 1,
            )

        return forall(_hash_indices(self.n_hashes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternate between storing listed and unlisted keys."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test whether a key is listed: exact within the universe, and never a false negative."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    listed: DataFrame,
    universe: DataFrame,
    bits_per_key: float = 10,
    max_bytes: int = 8 << 20,
    n_keys: int | None = None,
) -> BloomCascade:
    """Build a cascade from the string column ``key`` of ``listed`` and ``universe``.

    The first level is sized so that expected false positives do not outnumber the listed keys, so
    the cascade grows linearly with the list and logarithmically with the universe. Only keys that
    pass that level are shuffled. The cascade is serialised into every task, so exceeding
    ``max_bytes`` raises a ``ValueError``. ``n_keys`` is the size of the universe, if known.

    Null and duplicate keys are ignored. An empty list produces an empty cascade.
    """
    levels: list[BloomLevel] = []

    def add_level(keys: DataFrame, n_candidates: int = 0) -> bool:
        if not (n_level_keys := keys.count()):
            return False
        level_bits_per_key = max(
            bits_per_key, math.log2(1 + n_candidates / n_level_keys) / math.log(2)
        )
        n_words = math.ceil(n_level_keys * level_bits_per_key / _WORD_BITS)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(f"the cascade needs more than max_bytes={max_bytes}")
        levels.append(
            _build_level(
                keys,
                len(levels),
                max(1, round(level_bits_per_key * math.log(2))),
                n_words,
            )
        )
        return True

    key = col("key")
    listed = materialize(listed.select(key).dropna().distinct())
    if add_level(listed, universe.count() if n_keys is None else n_keys):
        first_level_matches = universe.select(key).filter(
            key.isNotNull() & levels[0].might_contain(key)
        )
        candidates = materialize(
            first_level_matches.withColumn("is_listed", lit(False))
            .union(listed.withColumn("is_listed", lit(True)))
            .groupBy(key)
            .agg(F.max("is_listed").alias("is_listed"))
        )
        while add_level(candidates.filter(col("is_listed") == (len(levels) % 2 == 0))):
            candidates = candidates.filter(levels[-1].might_contain(key))
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, depth: int, n_hashes: int, n_words: int
) -> BloomLevel:
    bit = col("bit")
    positions = transform(
        _hash_indices(n_hashes),
        lambda hash_index: _bit_position(col("key"), depth, hash_index, n_words),
    )
    mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_offset(bit))
    bits_by_word = keys.select(explode(positions).alias("bit")).groupBy(
        _word_index(bit)
    )
    words = dict(bits_by_word.agg(bit_or(mask)).collect())
    return BloomLevel(
        depth, n_hashes, tuple(words.get(index, 0) for index in range(n_words))
    )


def _hash_indices(n_hashes: int) -> Column:
    return sequence(lit(1), lit(n_hashes))


def _bit_position(key: Column, depth: int, hash_index: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_index, key), lit(n_words * _WORD_BITS))


def _word_index(bit: Column) -> Column:
    return floor(bit / _WORD_BITS).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % _WORD_BITS).cast("int")
