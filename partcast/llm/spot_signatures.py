"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common word (the anchor) followed by a chain of content words. Anchors are
frequent in prose and rare in menus and advertisements, so the signature set captures a page's
main content rather than its boilerplate. Two sets are compared by their Jaccard similarity.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from partcast.llm.common_words import ANCHOR_WORDS, COMMON_WORDS
from partcast.llm.components import (
    connected_components,
    relabel,
    with_components,
    with_component_ids,
)
from partcast.llm.expressions import let, or_empty
from partcast.session import materialize

_WORD = re.compile(r"\w+")
_EPSILON = 1e-9
# Sampling rate for fallback anchors in anchorless spans. The minimum raises it for short texts.
_WORDS_PER_FALLBACK_ANCHOR = 8
_MIN_FALLBACK_ANCHORS = 8


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction settings and the similarity threshold for near-duplicate detection.

    A chain has ``chain_length`` content words, starting with the first after the anchor and spaced
    ``spot_distance`` apart; ``stop_words`` are skipped. An anchorless span gets fallback anchors if
    it has at least ``bare_words`` words or covers at least half of the text.
    """

    anchors: frozenset[str] = ANCHOR_WORDS
    stop_words: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    threshold: float = 0.8
    bare_words: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.chain_length, self.spot_distance) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and length and distance positive"
            )

    def signatures(self, text: Column | str) -> Column:
        """Return the fingerprint of a text: the sorted set of its 64-bit signature hashes.

        In each long anchorless span, the words with the smallest chain hashes serve as fallback
        anchors. Tables, code and other languages therefore get about the same weight as prose of
        equal length, while short boilerplate is ignored. Null or blank text yields an empty set.
        """
        return self.signatures_of_each(text)[0]

    def signatures_of_each(self, *texts: Column | str) -> Column:
        """Fingerprint several text columns, reusing cached results from the previous row."""
        cache_size = 2 * len(texts)

        @arrow_udf("array<array<bigint>>")
        def spot_signatures(*columns: pa.Array) -> pa.Array:
            cached_hashes = functools.lru_cache(cache_size)(self._hashes)
            rows = [
                [cached_hashes(text.as_py()) for text in row] for row in zip(*columns)
            ]
            return pa.array(rows, pa.list_(pa.list_(pa.int64())))

        return spot_signatures(*map(or_empty, texts))

    def length_partition(self, length: Column) -> Column:
        """Bucket set sizes so that near duplicates fall in the same or adjacent buckets."""
        log_bucket_width = -math.log(self.threshold) + 1e-6
        return floor(log(greatest(length, lit(1))) / log_bucket_width)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the pruned Jaccard similarity of two fingerprints, or 1 if both are empty.

        Pairs whose sizes alone rule out reaching the threshold score 0 without being compared.
        """
        sizes = size(left), size(right)
        is_adjacent = (
            F.abs(self.length_partition(sizes[0]) - self.length_partition(sizes[1]))
            <= 1
        )
        jaccard = let(
            size(array_intersect(left, right)),
            lambda overlap: coalesce(
                try_divide(overlap, sum(sizes) - overlap), lit(1.0)
            ),
        )
        return when(is_adjacent & self._lengths_allow(*sizes), jaccard).otherwise(0.0)

    def is_match(self, left: Column, right: Column) -> Column:
        """Check whether the similarity of two fingerprints meets the threshold."""
        return self.likeness(left, right) >= self.threshold

    def near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` and ``component_id``, the smallest id in its cluster.

        The search is exact. Identical signature sets are deduplicated first. Candidate pairs come
        from an inverted index that is partitioned by length and holds only each set's rarest
        signatures. Members of a posting list are compared with its first member, which already
        connects a large cluster of near duplicates. Only members left in different components are
        then compared pairwise.

        Texts without signatures form one component. Null ids are preserved, but are never used as
        the id of a component that has a non-null id.
        """
        fingerprints = materialize(
            docs.select("doc_id", self.signatures("text").alias("signatures"))
        ).withColumn("node", unhex(md5(as_hex(col("signatures")))))
        nodes = materialize(
            fingerprints.select("node", "signatures").dropDuplicates(["node"])
        )
        postings = materialize(self._postings(nodes))

        first_nodes = materialize(
            postings.groupBy("list").agg(F.min("node").alias("first"))
        )
        with_first = postings.join(first_nodes, "list")
        edges = materialize(self._verify(with_first.select("node", "first"), nodes))
        components = connected_components(edges)

        labeled = relabel(
            with_first.withColumn("group", col("node")), "group", components
        )
        labeled = materialize(relabel(labeled, "first", components))
        unmatched = labeled.filter(col("group") != col("first")).select(
            "list", struct("node", "group", "length", "is_guest").alias("stray")
        )
        candidates = labeled.join(unmatched, "list").filter(
            ((col("group") == col("first")) | (col("group") < col("stray.group")))
            & ~(col("is_guest") & col("stray.is_guest"))
            & self._lengths_allow(col("length"), col("stray.length"))
        )
        edges = edges.union(
            self._verify(candidates.select("node", "stray.node"), nodes)
        )
        members = with_components(fingerprints.select("doc_id", "node"), "node", edges)
        return with_component_ids(members).select("doc_id", "component_id")

    def _lengths_allow(self, left: Column, right: Column) -> Column:
        return least(left, right) >= (self.threshold - _EPSILON) * greatest(left, right)

    def _postings(self, nodes: DataFrame) -> DataFrame:
        """Index each set in its length partition and replicate it to the next (``is_guest``).

        Uses prefix filtering: a match lacks at most ``(1 - threshold) * length`` of a set's
        signatures, so indexing that many of the rarest, plus one, guarantees that matching sets
        share a posting. Signatures unique to one set produce no candidates and are dropped.
        """
        length = col("length")
        entries = nodes.select(
            "node",
            size("signatures").alias("length"),
            explode("signatures").alias("signature"),
        )
        frequencies = materialize(
            entries.groupBy("signature").count().filter(col("count") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("count"), "signature"
        )
        partition = self.length_partition(length) + col("is_guest").cast("int")
        return (
            entries.join(frequencies, "signature")
            .withColumn("place", row_number().over(frequency_window))
            .filter(col("place") >= (self.threshold - _EPSILON) * length)
            .withColumn("is_guest", explode(lit([False, True])))
            .select(
                xxhash64("signature", partition).alias("list"),
                "node",
                "length",
                "is_guest",
            )
        )

    def _verify(self, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
        pairs = candidates.toDF("a", "b").filter(col("a") != col("b")).distinct()
        joined = pairs.join(nodes.toDF("a", "left"), "a").join(
            nodes.toDF("b", "right"), "b"
        )
        return joined.filter(self.is_match(col("left"), col("right"))).select("a", "b")

    def _hashes(self, text: str) -> np.ndarray:
        words = _WORD.findall(text.lower()) or text.split()
        stop_words = self.stop_words
        anchors = self.anchors
        step = self.spot_distance
        chain_span = self.chain_length * step
        is_content = [word not in stop_words for word in words]
        content_words = list(itertools.compress(words, is_content))
        offsets = list(itertools.accumulate(is_content))

        def hash_chains(positions: Iterable[int]) -> set[bytes]:
            chains = (
                " ".join(
                    [
                        words[i],
                        *content_words[offsets[i] : offsets[i] + chain_span : step],
                    ]
                )
                for i in positions
            )
            return set(map(xxhash.xxh3_64_digest, map(str.encode, chains)))

        candidates = itertools.compress(
            itertools.count(), map(anchors.__contains__, words)
        )
        anchor_positions = [i for i in candidates if offsets[i] < len(content_words)]
        digests = hash_chains(anchor_positions)
        for span, n_fallback_anchors in self._bare_stretches(
            anchor_positions, len(words)
        ):
            digests.update(sorted(hash_chains(span))[:n_fallback_anchors])
        return np.sort(np.frombuffer(b"".join(digests), "<i8"))

    def _bare_stretches(
        self, positions: list[int], n_words: int
    ) -> Iterator[tuple[range, int]]:
        """Yield each long span between anchor ``positions`` and its number of fallback anchors."""
        min_length = min(self.bare_words, n_words / 2)
        sample_rate = max(
            1 / _WORDS_PER_FALLBACK_ANCHOR, _MIN_FALLBACK_ANCHORS / max(n_words, 1)
        )
        for prev_anchor, next_anchor in itertools.pairwise([-1, *positions, n_words]):
            if (length := next_anchor - prev_anchor - 1) >= min_length:
                yield range(prev_anchor + 1, next_anchor), math.ceil(
                    sample_rate * length
                )


def as_hex(signatures: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per signature."""
    return lower(
        array_join(transform(signatures, lambda s: lpad(F.hex(s), 16, "0")), "")
    )
