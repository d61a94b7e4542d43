"""Near-duplicate detection with 64-bit SimHash and deletion variants (Zhang et al., 2013).

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, then some segment
differs in at most one bit. Replacing that bit with a wildcard makes the two segments equal, so an
equi-join on single-wildcard variants finds every candidate pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from partcast.llm.components import with_components, with_component_ids
from partcast.llm.documents import ROW_KEY, join_decisions, row_key, drop_rejected
from partcast.llm.expressions import or_empty
from partcast.session import materialize

BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. Text with too few words forms a single
    shingle. Null text and text without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(values, pa.int64())

    return simhash(or_empty(text).cast("binary"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row key, ``fingerprint``, ``component`` and ``component_id`` of each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all its ids
    are null; ``component`` identifies the group in either case. Texts without words are linked like
    any others. Fingerprints are deduplicated first, so exact duplicates do not affect the search.
    """
    return with_component_ids(_group_near_duplicates(docs, shingle_words, max_distance))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties, such as duplicate
    rows, are broken by a content hash.
    """
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    members = _group_near_duplicates(docs, shingle_words, max_distance)
    min_keys = materialize(
        members.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    duplicate_keys = materialize(
        members.join(min_keys, "component")
        .groupBy(*ROW_KEY, (sort_key == col("first")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    unique_docs = drop_rejected(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    # Spark keeps only the first row per key in each task before shuffling for this window.
    tied_docs, rank_col = join_decisions(docs, tied_keys, "left_semi")
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(rank_col)
    ranked = tied_docs.withColumn(
        rank_col, xxhash64(struct("*").cast("string"))
    ).withColumn(rank_col, row_number().over(dedup_window))
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 4096
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same components as all matching pairs.

    Each candidate bucket is verified in one task and yields a spanning forest instead of all pairs.
    Buckets larger than ``bucket_size`` are split recursively on the bits their members do not
    already share. This preserves connectivity and keeps buckets from growing with the corpus.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = (
                members.values.to_numpy().view(np.uint64)
                for members in batch["members"]
            )
            edges = [
                edge
                for members in buckets
                for edge in _spanning_forest(members, max_distance)
            ]
            endpoints = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    n_segments = max_distance // 2 + 1
    remaining_bits = BITS
    finalized = None
    pending = fingerprints.select(
        lit(0).cast("bigint").alias("bucket"),
        "fingerprint",
        col("fingerprint").alias("rest"),
    ).distinct()
    while True:
        width = math.ceil(remaining_bits / n_segments)
        members = materialize(_candidate_buckets(pending, n_segments, width))
        previous_bits = remaining_bits
        remaining_bits = width * (n_segments - 1)
        is_final = (col("size") <= bucket_size) | lit(
            not 0 < remaining_bits < previous_bits
        )
        finalized = (
            members.filter(is_final)
            if finalized is None
            else finalized.union(members.filter(is_final))
        )
        pending = members.filter(~is_final)
        if pending.isEmpty():
            member_list = sort_array(collect_list("fingerprint")).alias("members")
            return (
                finalized.groupBy("bucket")
                .agg(member_list)
                .mapInArrow(verify, "a bigint, b bigint")
            )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(*row_key(), simhash))
    return with_components(
        hashed_docs, "fingerprint", link_fingerprints(hashed_docs, max_distance)
    )


def _candidate_buckets(members: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Split buckets into sub-buckets whose members differ in at most one bit of a segment.

    The index holds distinct segment values, so at most two rows share a variant and the join
    cannot be skewed. The new ``rest`` is the previous one with the segment removed.
    """
    splits = array(
        *(_split_segment(col("rest"), index, width) for index in range(n_segments))
    )
    segments = members.select("bucket", "fingerprint", inline(splits))
    segment_key = ["bucket", "segment"]
    value_counts = materialize(
        segments.groupBy(*segment_key, "value").agg(F.count("*").alias("size"))
    )

    value = col("value")
    wildcard = col("wildcard")
    size = col("size")
    wildcards = array(*(shiftleft(lit(1).cast("bigint"), bit) for bit in range(width)))
    variants = value_counts.withColumn("wildcard", explode(wildcards)).withColumn(
        "variant", value.bitwiseOR(wildcard)
    )
    join_key = [*segment_key, "variant", "wildcard"]
    is_bit_set = value == col("variant")
    unset_variants = variants.filter(~is_bit_set).select(
        *join_key, size.alias("other_size")
    )
    near_matches = (
        variants.filter(is_bit_set)
        .select(*join_key, size)
        .join(unset_variants, join_key)
        .select(
            *segment_key,
            explode(array("variant", col("variant").bitwiseXOR(wildcard))).alias(
                "value"
            ),
            xxhash64(*join_key).alias("new_bucket"),
            (size + col("other_size")).alias("size"),
        )
    )
    exact_matches = value_counts.filter(size > 1).select(
        *segment_key, value, xxhash64(*segment_key, value), size
    )
    return segments.join(
        near_matches.union(exact_matches), [*segment_key, "value"]
    ).select(col("new_bucket").alias("bucket"), "fingerprint", "rest", "size")


def _split_segment(bits: Column, index: int, width: int) -> Column:
    """Extract one segment as ``value`` and concatenate the other segments as ``rest``."""

    def shift_right(offset: int) -> Column:
        return (
            shiftrightunsigned(bits, offset) if offset < BITS else lit(0).cast("bigint")
        )

    def keep_low_bits(value: Column, count: int) -> Column:
        return value.bitwiseAND((1 << count) - 1) if count < BITS else value

    start = index * width
    rest = shiftleft(shift_right(start + width), start).bitwiseOR(
        keep_low_bits(bits, start)
    )
    value = keep_low_bits(shift_right(start), width)
    return struct(lit(index).alias("segment"), value.alias("value"), rest.alias("rest"))


def _spanning_forest(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield an edge from the first fingerprint of each connected component to each other member."""
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = np.bitwise_count(unvisited ^ frontier.pop()) <= max_distance
            neighbours, unvisited = unvisited[is_neighbour], unvisited[~is_neighbour]
            frontier.extend(neighbours)
            yield from ((root, member) for member in neighbours)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
