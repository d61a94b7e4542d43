"""Literals that cross into the JVM as one piece of text and are folded into constants there."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, split


def date_literal(day: date) -> Column:
    """A date that means the same in every time zone and calendar era."""
    return expr(f"DATE '{day.isoformat()}'")


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """A non-empty array of numbers, without one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
