"""Profiles of modelling inputs: missing values, input checks and unseen
category values.  Each profile is one aggregate pass over its input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tabmodel.functions.columns import col, is_missing
from tabmodel.functions.scores import try_ratio


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Missing count and fraction per column (per ``by`` group if given).

    Missing means null, or NaN in float and double columns; an empty string
    or empty array is a value.  All columns are counted in one aggregate,
    which Spark combines per partition before the shuffle.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(c, fields[c])).alias(f"__m{i}") for i, c in enumerate(cols)]
    agg = df.groupBy(*[col(b) for b in by]).agg(*aggs)
    stacked = agg.select(*[col(b) for b in by], "__rows",
                         _stack([(c, F.col(f"__m{i}")) for i, c in enumerate(cols)],
                                "column_name", "missing_count"))
    return stacked.select(*[col(b) for b in by], "column_name", "missing_count",
                          try_ratio(F.col("missing_count"), F.col("__rows"))
                          .alias("missing_fraction"))


def drop_sparse_columns(profile: DataFrame, limit: float = 0.75) -> DataFrame:
    """Columns whose missing fraction is at most ``limit`` (the limit itself is kept)."""
    return profile.where(F.col("missing_fraction") <= F.lit(float(limit)))


def _unsupported(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))


def validate_input(df: DataFrame, table_name: str, reference_columns: Sequence[str],
                   target: str = "target", key_col: str = "obs_id") -> DataFrame:
    """One row of checks for a modelling input or a table to score.

    ``rows``, ``unlabelled`` (null target), ``bad_target`` (neither 0, 1 nor
    null), ``repeated_rows`` (rows minus distinct keys), ``missing_columns``
    (reference columns absent here, ignoring case) and
    ``unsupported_columns`` (nested or binary columns).
    """
    lower = {c.lower(): c for c in df.columns}
    missing = sum(1 for c in reference_columns
                  if c.lower() != target.lower() and c.lower() not in lower)
    unsupported = sum(1 for f in df.schema.fields if _unsupported(f.dataType))
    if target.lower() in lower:
        y = col(lower[target.lower()])
        unlabelled = F.count_if(y.isNull())
        bad = F.count_if(y.isNotNull() & ~y.cast("double").isin(0.0, 1.0))
    else:
        unlabelled = F.lit(0).cast("long")
        bad = F.lit(0).cast("long")
    key = col(lower[key_col.lower()])
    agg = df.agg(F.count(F.lit(1)).alias("rows"), unlabelled.alias("unlabelled"),
                 bad.alias("bad_target"), F.count_distinct(key).alias("__keys"),
                 F.count_if(key.isNull()).alias("__null_keys"))
    distinct_keys = F.col("__keys") + F.when(F.col("__null_keys") > 0, 1).otherwise(0)
    return agg.select(F.lit(table_name).alias("table_name"), "rows",
                      F.col("unlabelled").cast("long").alias("unlabelled"),
                      F.col("bad_target").cast("long").alias("bad_target"),
                      (F.col("rows") - distinct_keys).alias("repeated_rows"),
                      F.lit(missing).cast("int").alias("missing_columns"),
                      F.lit(unsupported).cast("int").alias("unsupported_columns"))


def validate_inputs(tables: Mapping[str, DataFrame], reference: DataFrame,
                    target: str = "target", key_col: str = "obs_id") -> DataFrame:
    """:func:`validate_input` for several tables, against one reference schema."""
    out = None
    for name, df in tables.items():
        row = validate_input(df, name, reference.columns, target, key_col)
        out = row if out is None else out.unionByName(row)
    return out


def unseen_category_profile(rows: DataFrame, dictionary: DataFrame, columns: Sequence[str],
                            by: Sequence[str] = ("source",)) -> DataFrame:
    """Per group and string column: rows, null rows, rows and distinct values
    absent from the training dictionary.

    The rows are unpivoted to (column, value) and counted before the join, so
    only distinct values meet the dictionary.
    """
    stacked = rows.select(*[col(b) for b in by],
                          _stack([(c, col(c).cast("string")) for c in columns],
                                  "column_name", "value"))
    counts = stacked.groupBy(*[col(b) for b in by], "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    known = dictionary.select("column_name", "value", F.lit(True).alias("__known"))
    joined = counts.join(known, ["column_name", "value"], "left")
    unseen = F.col("value").isNotNull() & F.col("__known").isNull()
    count_of = lambda kept: F.sum(F.when(kept, F.col("__n")).otherwise(F.lit(0)))
    return joined.groupBy(*[col(b) for b in by], "column_name").agg(
        F.sum("__n").alias("rows"),
        count_of(F.col("value").isNull()).alias("null_rows"),
        count_of(unseen).alias("unseen_rows"),
        F.count_if(unseen).alias("unseen_values"))
