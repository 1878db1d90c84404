"""Column roles, missing-value tests and numeric casts, decided by Spark type."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Roles a column can play in a model build.
CATEGORICAL = "categorical"
NUMERIC = "numeric"
TEMPORAL = "temporal"
UNSUPPORTED = "unsupported"


def quote(name: str) -> str:
    """Back-quote a column name so any character is safe in expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that tolerates dots and spaces in the name."""
    return F.col(quote(name))


def column_role(data_type: T.DataType) -> str:
    """Modelling role of a column type.

    Strings are categories; integers, floats, decimals and booleans are
    numbers; dates and timestamps are temporal; nested, binary and interval
    types cannot be features.
    """
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return CATEGORICAL
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return NUMERIC
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return TEMPORAL
    return UNSUPPORTED


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def is_missing(name: str, data_type: T.DataType) -> Column:
    """True where the value is null, or NaN for float and double columns.

    An empty string or empty array is a value, not a missing one.  ``isnan``
    is applied to floating columns only; on other types it would fail under
    ANSI mode or mean nothing.
    """
    c = col(name)
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_as_double(name: str, data_type: T.DataType, fill_value: float | None) -> Column:
    """Cast a numeric or boolean column to double and fill null and NaN.

    Booleans become 1.0 and 0.0, decimals convert exactly as Spark casts
    them, and the fill value is applied after the cast so a fractional fill
    is never truncated by an integer column.
    """
    c = col(name)
    if isinstance(data_type, T.BooleanType):
        as_double = F.when(c, F.lit(1.0)).when(~c, F.lit(0.0))
    else:
        as_double = c.cast("double")
    if fill_value is None:
        return as_double
    fill = F.lit(float(fill_value))
    if is_floating(data_type):
        return F.coalesce(F.nanvl(as_double, fill), fill)
    return F.coalesce(as_double, fill)


def resolve_name(columns: list[str], wanted: str) -> str:
    """Find ``wanted`` among ``columns`` ignoring case and surrounding spaces."""
    key = wanted.strip().lower()
    for c in columns:
        if c.lower() == key:
            return c
    raise ValueError(f"column {wanted!r} not found among {columns}")
