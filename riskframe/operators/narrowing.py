"""Downcast numeric columns to the smallest type that fits their range.

Downcasting is meant for storage. Do arithmetic first: small integer types overflow and floats
lose precision.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from riskframe.functions.numeric import number
from riskframe.functions.sql import quote_identifier

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT32_MAX = (2 - 2**-23) * 2**127


class ColumnDowncast(NamedTuple):
    """A column's observed range and target type."""

    column_name: str
    source_type: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def narrowest_type(
    source_type: DataType, min_value: float | None, max_value: float | None
) -> str:
    """Return the smallest type in the same numeric family that strictly contains the range."""
    if min_value is None or max_value is None:
        return source_type.simpleString()
    if not isinstance(source_type, IntegralType):
        return "float" if max(-min_value, max_value) < _FLOAT32_MAX else "double"
    for type_name, bits in _INTEGER_BITS.items():
        if -(2 ** (bits - 1)) < min_value and max_value < 2 ** (bits - 1) - 1:
            return type_name
    return "bigint"


def plan_downcasts(df: DataFrame) -> list[ColumnDowncast]:
    """Choose a target type for each integer and floating-point column from one min/max scan."""
    numeric_exprs = {
        field.name: (
            quote_identifier(field.name)
            if isinstance(field.dataType, IntegralType)
            else number(quote_identifier(field.name))
        )
        for field in df.schema
        if isinstance(field.dataType, IntegralType | FloatType | DoubleType)
    }
    if not numeric_exprs:
        return []
    min_max_exprs = [
        f"array(min({expr}), max({expr}))" for expr in numeric_exprs.values()
    ]
    ranges = df.selectExpr(*min_max_exprs).first()
    plan = []
    for name, bounds in zip(numeric_exprs, ranges, strict=True):
        source_type = df.schema[name].dataType
        float_bounds = (None if bound is None else float(bound) for bound in bounds)
        plan.append(
            ColumnDowncast(
                name,
                source_type.simpleString(),
                *float_bounds,
                narrowest_type(source_type, *bounds),
            )
        )
    return plan


def narrowed(df: DataFrame, plan: Sequence[ColumnDowncast]) -> DataFrame:
    """Cast the columns in ``plan`` to their target types, leaving other columns unchanged."""
    target_types = {downcast.column_name: downcast.narrow_type for downcast in plan}
    return df.selectExpr(
        *(
            (
                f"CAST({quote_identifier(name)} AS {target_types[name]})"
                if name in target_types
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )
