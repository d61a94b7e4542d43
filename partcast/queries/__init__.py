"""Predefined queries with default settings, each taking a Spark session and a data directory.

``options.query_options`` overrides their timeline, eligibility and output directory, which defaults
to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have a
DuckDB equivalent in ``sql/<query>.sql``, and the tests compare the two results.
"""

from __future__ import annotations

from importlib import resources


def with_shared_views(statement: str) -> str:
    """Make a DuckDB statement self-contained by prepending the views in ``sql/_views.sql``."""
    return f"{_read_sql('_views')}\nSELECT * FROM (\n{statement})"


def duckdb_sql(name: str) -> str:
    """Return a query's DuckDB equivalent, which reads views named after the input tables."""
    return with_shared_views(_read_sql(name))


def _read_sql(name: str) -> str:
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
