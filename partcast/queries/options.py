"""Context-scoped timeline, eligibility and output options for the built-in queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from partcast.session import scratch_folder
from partcast.settings import ELIGIBILITY, TIMELINE, Eligibility, Timeline


@dataclass(frozen=True)
class QueryOptions:
    """Query configuration. ``output`` is the base directory for exports, tables and models."""

    timeline: Timeline = TIMELINE
    eligibility: Eligibility = ELIGIBILITY
    output: str | None = None


_CURRENT_OPTIONS = ContextVar("query_options", default=QueryOptions())


@contextmanager
def query_options(**changes) -> Iterator[None]:
    """Override the given ``QueryOptions`` fields for queries called within this context."""
    token = _CURRENT_OPTIONS.set(replace(get_query_options(), **changes))
    try:
        yield
    finally:
        _CURRENT_OPTIONS.reset(token)


def get_query_options() -> QueryOptions:
    """Return the active query options."""
    return _CURRENT_OPTIONS.get()


def output_folder(spark: SparkSession, name: str) -> str:
    """Return ``<output>/<name>``, or a unique scratch path if ``output`` is not set."""
    output_dir = get_query_options().output
    return f"{output_dir}/{name}" if output_dir else scratch_folder(spark, name)
