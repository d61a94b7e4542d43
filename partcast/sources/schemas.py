"""Input schemas, and helpers to validate and cast source data against them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MOVEMENTS = _build_schema(
    part_id=StringType(),
    part_type=IntegerType(),
    process_date=DateType(),
    movement_id=StringType(),
    usage_qty=DoubleType(),
)
LOADED_MOVEMENTS = StructType(
    [*MOVEMENTS, StructField("loaded_at", TimestampNTZType())]
)
MOVEMENT_EXPORT = StructType(
    [*LOADED_MOVEMENTS, StructField("booking_text", StringType())]
)
STORED_FORECASTS = _build_schema(
    group_by_value=StringType(),
    prediction_1_value=DoubleType(),
    prediction_2_value=DoubleType(),
    prediction_3_value=DoubleType(),
)
CHALLENGER_FORECASTS = _build_schema(
    part_id=StringType(),
    forecast_30d=DoubleType(),
    forecast_60d=DoubleType(),
    forecast_90d=DoubleType(),
)
FORECAST_PATHS = _build_schema(
    submission_id=LongType(),
    model_name=StringType(),
    part_id=StringType(),
    submitted_at=TimestampNTZType(),
    daily_values=ArrayType(DoubleType()),
)
PIN_LIST = _build_schema(part_id=StringType())
RUN_SETTINGS = _build_schema(
    run_id=LongType(),
    date_min=DateType(),
    date_end=DateType(),
    date_pred=DateType(),
    num_records=IntegerType(),
    part_ids=ArrayType(StringType()),
    min_num_movements=IntegerType(),
)

# Allowed source types for each target type. IDs must arrive as strings, because numeric IDs
# have already lost their leading zeros.
_CASTABLE_TYPES = {
    StringType: (StringType, VarcharType, CharType),
    IntegerType: (IntegralType, DecimalType),
    LongType: (IntegralType, DecimalType),
    DoubleType: (NumericType,),
    DateType: (DateType, TimestampType, TimestampNTZType),
    TimestampNTZType: (TimestampNTZType, TimestampType),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, or raise with all mismatches.

    Matching is case-insensitive. ``column_mapping`` maps target names to source names.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs, errors = [], []
    for target in schema:
        name = (column_mapping or {}).get(target.name, target.name)
        source = source_fields.get(name.lower())
        target_type = target.dataType.simpleString()
        if source is None:
            errors.append(f"column {name} is missing")
        elif not _is_castable(source.dataType, target.dataType):
            errors.append(
                f"column {name} is {source.dataType.simpleString()}, expected {target_type}"
            )
        else:
            select_exprs.append(
                f"CAST(`{source.name}` AS {target_type}) AS {target.name}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*select_exprs)


def _is_castable(source: DataType, target: DataType) -> bool:
    if isinstance(target, ArrayType):
        return isinstance(source, ArrayType) and _is_castable(
            source.elementType, target.elementType
        )
    return isinstance(source, _CASTABLE_TYPES[type(target)])
