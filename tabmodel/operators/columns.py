"""Choosing candidate feature columns from a table's schema.

These steps act on column names and types only, so they read no rows.  Names
are compared in lower case throughout, and results keep the table's column
order so a build is reproducible.  The order of application is: drop
temporal columns and the target, apply include rules, apply exclude rules
(exclusion wins), or take a kept-variable list instead of both, then add
always-wanted columns and remove identifiers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, types as T

from tabmodel.functions.columns import CATEGORICAL, NUMERIC, TEMPORAL, UNSUPPORTED, column_role


def _clean(rules: Iterable[str] | None) -> list[str]:
    """Lower-case, trimmed, non-blank rule entries."""
    return [r.strip().lower() for r in (rules or ()) if r is not None and r.strip()]


def drop_temporal_columns(schema: T.StructType, target: str) -> list[str]:
    """Lower-cased names of columns that are neither temporal nor the target."""
    tgt = target.strip().lower()
    return [f.name.lower() for f in schema.fields
            if column_role(f.dataType) != TEMPORAL and f.name.lower() != tgt]


def include_columns(candidates: Sequence[str], names: Iterable[str] = (),
                    prefixes: Iterable[str] = (), suffixes: Iterable[str] = ()) -> list[str]:
    """Keep candidates matching any include rule; no rules keeps them all."""
    names, prefixes, suffixes = _clean(names), _clean(prefixes), _clean(suffixes)
    if not (names or prefixes or suffixes):
        return list(candidates)
    return [c for c in candidates
            if c.lower() in names
            or any(c.lower().startswith(p) for p in prefixes)
            or any(c.lower().endswith(s) for s in suffixes)]


def exclude_columns(candidates: Sequence[str], names: Iterable[str] = (),
                    prefixes: Iterable[str] = (), suffixes: Iterable[str] = ()) -> list[str]:
    """Drop candidates matching any exclude rule; fail if nothing remains."""
    names, prefixes, suffixes = _clean(names), _clean(prefixes), _clean(suffixes)
    kept = [c for c in candidates
            if not (c.lower() in names
                    or any(c.lower().startswith(p) for p in prefixes)
                    or any(c.lower().endswith(s) for s in suffixes))]
    if not kept:
        raise ValueError("the exclude rules leave no candidate column")
    return kept


def resolve_features(table_columns: Sequence[str], candidates: Sequence[str],
                     add: Iterable[str] = (), ids: Iterable[str] = ()) -> list[str]:
    """Candidates plus always-added columns, minus identifiers, in table order.

    Names are trimmed and compared case-insensitively; repeats collapse.  An
    added name that is not a column of the table is an error.
    """
    lower_table = [c.lower() for c in table_columns]
    wanted = {c.strip().lower() for c in candidates}
    for a in _clean(add):
        if a not in lower_table:
            raise ValueError(f"added column {a!r} is not in the table")
        wanted.add(a)
    wanted -= set(_clean(ids))
    return [c for c in lower_table if c in wanted]


def classify_columns(schema: T.StructType) -> list[tuple[str, str]]:
    """(name, role) for every column: categorical, numeric, temporal or unsupported."""
    return [(f.name, column_role(f.dataType)) for f in schema.fields]


def usable_feature_columns(schema: T.StructType, target: str, ids: Iterable[str]) -> list[str]:
    """Columns that can be features: categorical or numeric, not target or id."""
    skip = {target.strip().lower(), *_clean(ids)}
    return [f.name for f in schema.fields
            if f.name.lower() not in skip
            and column_role(f.dataType) in (CATEGORICAL, NUMERIC)]


def split_by_role(schema: T.StructType, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """(categorical, numeric) columns of ``columns``, in the given order."""
    by_lower = {f.name.lower(): f for f in schema.fields}
    cats, nums = [], []
    for c in columns:
        role = column_role(by_lower[c.lower()].dataType)
        if role == CATEGORICAL:
            cats.append(by_lower[c.lower()].name)
        elif role == NUMERIC:
            nums.append(by_lower[c.lower()].name)
        else:
            raise ValueError(f"column {c!r} of role {role} cannot be a feature")
    return cats, nums


def names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(column_name, position) rows for a list of names, positions from 1."""
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)],
                                 "column_name string, position int")


__all__ = [
    "CATEGORICAL", "NUMERIC", "TEMPORAL", "UNSUPPORTED",
    "classify_columns", "drop_temporal_columns", "exclude_columns", "include_columns",
    "names_frame", "resolve_features", "split_by_role", "usable_feature_columns",
]
