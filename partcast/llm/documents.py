"""Helpers for computing per-document decisions on narrow rows and joining them back to the text."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

ROW_KEY = ("doc_id", "text_hash")
BROADCAST_ROWS = 200_000


def row_key() -> list[Column]:
    """Return the id and text hash, which identify a document even with null or duplicate ids."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that is not already in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"{prefix}_{n}") not in existing
    )


def broadcast_if_small(df: DataFrame, n_items: int) -> DataFrame:
    """Add a broadcast hint if ``n_items`` is within the threshold; assumes bounded item size."""
    return broadcast(df) if n_items <= BROADCAST_ROWS else df


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Join ``docs`` to ``decisions`` on the row key and ``extra_keys``, using null-safe equality.

    Decision columns are nested in one struct to avoid name collisions with ``docs``. Returns the
    joined DataFrame and the name of the struct column.
    """
    name = unique_column_name(docs, "decision")
    decision = col(name)
    join_conditions = [
        col(key).eqNullSafe(decision[key]) for key in ("doc_id", *extra_keys)
    ]
    join_conditions.append(xxhash64("text") == decision["text_hash"])
    return (
        docs.join(decisions.select(struct("*").alias(name)), join_conditions, how),
        name,
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the row key; ``rejected`` must be cheap to count."""
    keys = broadcast_if_small(rejected.select(*ROW_KEY), rejected.count())
    return join_decisions(docs, keys, "left_anti")[0]
