"""Numeric typing that never aborts a job on a bad value.

Text that is not a number, or a number that does not fit, becomes NULL so
the order rules can quarantine the line instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import ColumnOrName, _col

INTEGRAL_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def to_integral(c: ColumnOrName, data_type: T.DataType, source_type: T.DataType | None = None) -> Column:
    """Cast to an integral type; text must be a whole number, else NULL."""
    col = _col(c)
    if source_type is None or isinstance(source_type, T.StringType):
        text = col.cast("string")
        return F.when(text.rlike(INTEGRAL_TEXT), F.trim(text).try_cast(data_type))
    return col.try_cast(data_type)


def to_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Cast to decimal(precision, scale), rounding half up; NULL if invalid."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def round_half_up(c: ColumnOrName, scale: int, precision: int = 18) -> Column:
    """Round half up (away from zero) and fix the result type."""
    return F.round(_col(c), scale).cast(T.DecimalType(precision, scale))


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType
