"""Small helpers to add results to rows whose columns are not known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def packed(docs: DataFrame, **made: Column) -> DataFrame:
    """The whole input row as the column ``row``, beside columns made from it.

    Names of the input can't clash with the made ones this way.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[column.alias(name) for name, column in made.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The input's columns again, with ``results`` put in place of or after them."""
    kept = [results.pop(c).alias(c) if c in results else F.col("row").getField(c).alias(c) for c in columns]
    return df.select(*kept, *[column.alias(name) for name, column in results.items()])


def lower_ascii(text: Column) -> Column:
    """``A`` to ``Z`` in lower case, every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def row_schema(rows: DataFrame, added: str) -> StructType:
    """Schema of the column ``row`` of ``rows`` and the columns ``added``, such as ``"n long"``.

    Unlike a schema written as text, it allows any column name inside the row.
    """
    return StructType([rows.schema["row"], *StructType.fromDDL(added).fields])
