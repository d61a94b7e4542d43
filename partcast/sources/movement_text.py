"""Parse the lines of delivered movement files into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    trim,
    when,
)

from partcast.sources.schemas import MOVEMENTS

SEPARATOR = ";"
HEADER = SEPARATOR.join(MOVEMENTS.names)

_UNTRIMMED_COLUMNS = ("part_id", "movement_id")
_TYPE_PATTERN = r"\A[0-9]{1,9}\z"
_DATE_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_USAGE_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"


def parse_movement_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse and validate each line, dropping blank lines and headers.

    ``status`` is ``ok`` or the first failed check: ``bad_shape``, ``bad_type``, ``bad_date`` or
    ``bad_usage``. Valid lines populate the movement columns; invalid ones go in ``rejected_line``.
    Quotes are literal, and empty fields become null. Other columns of ``lines`` pass through.
    """
    line = col(column)
    passthrough_cols = [name for name in lines.columns if name != column]
    split_df = lines.filter((trim(line) != "") & (line != HEADER)).withColumn(
        "fields", split(line, SEPARATOR)
    )
    fields_df = split_df.select(
        "*",
        *[
            _extract_field(position, name)
            for position, name in enumerate(MOVEMENTS.names)
        ],
    ).withColumn(
        "day", regexp_extract("process_date", _DATE_PATTERN, 1).try_cast("date")
    )
    status = (
        when(size("fields") != len(MOVEMENTS), "bad_shape")
        .when(~col("part_type").rlike(_TYPE_PATTERN), "bad_type")
        .when(col("process_date").isNotNull() & col("day").isNull(), "bad_date")
        .when(~col("usage_qty").rlike(_USAGE_PATTERN), "bad_usage")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return fields_df.withColumns({"status": status, "process_date": col("day")}).select(
        "status",
        *[
            when(is_valid, col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in MOVEMENTS
        ],
        when(~is_valid, line).alias("rejected_line"),
        *passthrough_cols,
    )


def _extract_field(position: int, name: str) -> Column:
    text = get("fields", position)
    return nullif(text if name in _UNTRIMMED_COLUMNS else trim(text), lit("")).alias(
        name
    )
