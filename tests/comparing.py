"""Assertions for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame matches the query's columns, types and rows, ignoring row order."""
    assert_same_tables(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-8
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        is_list = pa.types.is_list(dtype) or pa.types.is_large_list(dtype)
        return (
            f"list of {format_type(dtype.value_type)}"
            if is_list
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, expanding lists into columns and sorting by non-float columns first."""
    pdf, expanded_lists = table.to_pandas(), []
    for name, type_name in _column_types(table):
        if type_name.startswith("list"):
            expanded_lists.append(pd.DataFrame(pdf.pop(name).tolist()).add_prefix(name))
        elif type_name == "double":
            pdf[f"{name} is null"] = table[name].is_null().to_numpy()
    pdf = pd.concat([pdf, *expanded_lists], axis=1)
    sort_keys = sorted(pdf.columns, key=lambda name: pdf[name].dtype == np.float64)
    return pdf.loc[pdf.round(5).sort_values(sort_keys).index].reset_index(drop=True)
