"""Lookup queries in plain Spark SQL with named parameters, usable without Python.

Each ``.sql`` file runs standalone via ``spark.sql(text, args)`` or ``EXECUTE IMMEDIATE``.
Standalone runs prune the scan by ID range; ``run_script`` pushes down the individual IDs.
"""

from __future__ import annotations

import re
import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

# ID lists are meant to be entered manually; for larger sets, join against a table.
MAX_LISTED_IDS = 10_000

_ID_FILTER_PATTERN = re.compile(
    r"array_contains\(CAST\(:part_ids AS ARRAY<STRING>\), (\w+)\)"
)


def read_script(name: str) -> str:
    """Return the SQL text of the named script."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def run_script(spark: SparkSession, name: str, **parameters) -> DataFrame:
    """Run the named SQL script. Table parameters accept a table name or a DataFrame."""
    sql_text, temp_views = read_script(name), {}
    # Spark can push down an IN predicate to the source, but not array_contains.
    if id_params := {
        f"part_id_{i}": value for i, value in enumerate(parameters.get("part_ids", ()))
    }:
        sql_text = _ID_FILTER_PATTERN.sub(
            rf"\1 IN ({', '.join(f':{marker}' for marker in id_params)})", sql_text
        )
    try:
        for parameter, value in parameters.items():
            if isinstance(value, DataFrame):
                temp_views[parameter] = f"{parameter}_{uuid.uuid4().hex}"
                value.createTempView(temp_views[parameter])
        return spark.sql(sql_text, args=parameters | id_params | temp_views)
    finally:
        for view_name in temp_views.values():
            spark.catalog.dropTempView(view_name)


def collect_part_ids(parts: DataFrame) -> list[str]:
    """Collect sorted, distinct part IDs from a small DataFrame for use as a SQL parameter."""
    rows = parts.select("part_id").dropna().distinct().take(MAX_LISTED_IDS + 1)
    if len(rows) > MAX_LISTED_IDS:
        raise ValueError(
            f"over {MAX_LISTED_IDS} ids; use operators.joins.restrict_to instead"
        )
    return sorted(row.part_id for row in rows)
