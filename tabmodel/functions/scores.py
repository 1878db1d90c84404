"""Expressions over model scores: the class-1 score, the predicted class,
safe ratios and report rounding."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tabmodel.functions.columns import col


def score_expr(data_type: T.DataType, name: str) -> Column:
    """Class-1 probability from a probability column of any supported type.

    An MLlib vector or an array yields its element 1 (counting from 0); a
    plain number is already a score and passes through as a double.
    """
    c = col(name)
    if isinstance(data_type, VectorUDT):
        return vector_to_array(c).getItem(1)
    if isinstance(data_type, T.ArrayType):
        return c.getItem(1).cast("double")
    if isinstance(data_type, (T.NumericType,)):
        return c.cast("double")
    raise TypeError(f"column {name!r} of type {data_type.simpleString()} holds no score")


def positive_score(df: DataFrame, probability_col: str = "probability",
                   score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the class-1 probability taken from ``probability_col``."""
    data_type = df.schema[probability_col].dataType
    return df.withColumn(score_col, score_expr(data_type, probability_col))


def predicted_class(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is above the threshold, else 0 (exactly 0.5 gives 0)."""
    return F.when(score > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def try_ratio(numerator: Column, denominator: Column, zero_value: float | None = None) -> Column:
    """numerator / denominator as double; a zero denominator gives ``zero_value``.

    With ``zero_value=None`` the result is null, which is how metrics report
    a group that lacks events or non-events.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    ratio = F.when(den != F.lit(0.0), num / den)
    if zero_value is None:
        return ratio
    return F.when(den == F.lit(0.0), F.lit(float(zero_value))).otherwise(ratio)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half up to ``places`` decimals with an explicit, portable formula.

    ``floor(x * 10^p + 0.5) / 10^p`` in doubles, so any engine that follows
    IEEE arithmetic gives the same value for the same input.
    """
    scale = float(10 ** places)
    return F.floor(value * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
