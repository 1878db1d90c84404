"""Feature importance, top-k selection and shrinking very wide tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window, functions as F

from tabmodel.functions.columns import col
from tabmodel.operators.models import FEATURES, LABEL, assembler, spread_rows, with_label

# Default bin count of MLlib trees; category columns with more values need more.
DEFAULT_BINS = 32


def _category_sizes(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of values in each column's nominal metadata (0 if numeric)."""
    sizes = {}
    for c in columns:
        attr = df.schema[c].metadata.get("ml_attr", {})
        if attr.get("type") == "nominal":
            sizes[c] = len(attr.get("vals", [])) or int(attr.get("num_vals", 0))
    return sizes


def feature_importance(train: DataFrame, features: Sequence[str], seed: int = 12345,
                       target: str = "target", num_trees: int = 20, max_depth: int = 5,
                       max_bins_cap: int = 256) -> DataFrame:
    """Importance of each feature from a random forest, as ``(name, importance)``.

    Encoded string columns keep their category metadata, so the forest
    splits them as categories; ``maxBins`` grows to fit the largest such
    column up to ``max_bins_cap``, and a column with more values than the
    cap is treated as ordered.  Importances are non-negative and sum to 1.
    """
    sizes = _category_sizes(train, features)
    ordinal = {c for c, n in sizes.items() if n > max_bins_cap}
    bins = max([DEFAULT_BINS] + [n for c, n in sizes.items() if c not in ordinal])
    cols = [col(c).alias(c, metadata={}) if c in ordinal else col(c) for c in features]
    staged = spread_rows(train.select(*cols, col(target)))
    data = assembler(features).transform(with_label(staged, target)).select(FEATURES, LABEL)
    data = data.persist()
    try:
        forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=bins,
                                        seed=seed, featuresCol=FEATURES, labelCol=LABEL)
        scores = forest.fit(data).featureImportances.toArray().tolist()
    finally:
        data.unpersist()
    spark = train.sparkSession
    return spark.createDataFrame(list(zip(features, [float(s) for s in scores])),
                                 "name string, importance double")


def top_features(importance: DataFrame, k: int = 30) -> list[str]:
    """Names of the ``k`` most important features, ties by name."""
    rows = importance.orderBy(F.col("importance").desc(), F.col("name").asc()).limit(k).collect()
    return [r.name for r in rows]


def information_values(train: DataFrame, features: Sequence[str], target: str = "target",
                       bins: int = 20) -> DataFrame:
    """Information value of each feature, as ``(name, importance)``.

    Every feature is cut into about ``bins`` equal-count bins.  Its value is
    the sum over bins of (p - q) ln(p / q), p and q being the bin's shares of
    events and of non-events, less what chance alone gives; at least 0.  All
    features are binned in one pass and counted in a second.
    """
    binned = [f"__bin{i}" for i in range(len(features))]
    cuts = QuantileDiscretizer(numBuckets=bins, relativeError=0.002, handleInvalid="keep",
                               inputCols=list(features), outputCols=binned)
    data = train.select(*[col(f).cast("double").alias(f) for f in features], col(target).cast("long").alias("__y"))
    long = cuts.fit(data).transform(data).select("__y", F.inline(F.array(*[
        F.struct(F.lit(f).alias("name"), F.col(b).alias("bin")) for f, b in zip(features, binned)])))
    counts = long.groupBy("name", "bin").agg(F.sum("__y").alias("p"), F.sum(1 - F.col("__y")).alias("q"))
    whole = Window.partitionBy("name")  # a feature has few bins
    shares = counts.select("name", F.sum("p").over(whole).alias("events"), F.sum("q").over(whole).alias("others"),
                           *[((F.col(c) + 0.5) / (F.sum(c).over(whole) + 1)).alias(c) for c in ("p", "q")])
    chance = (F.count(F.lit(1)) - 1) * (1 / F.greatest(F.first("events"), F.lit(1)) + 1 / F.greatest(F.first("others"), F.lit(1)))
    return shares.groupBy("name").agg(F.greatest(
        F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))) - chance, F.lit(0.0)).alias("importance"))


def drop_near_copies(train: DataFrame, ranked: Sequence[str], limit: int, same_at: float = 0.995) -> list[str]:
    """The first ``limit`` names that are no near copies of an earlier one.

    A column is a near copy if its correlation with a kept one is at least
    ``same_at`` or at most ``-same_at``.  Columns are taken in batches of
    ``limit``, and the correlations of each batch with the kept columns come
    from one distributed pass, so the matrix never has more than ``2 limit`` rows.
    """
    kept: list[str] = []
    for start in range(0, len(ranked), limit):
        names = [*kept, *ranked[start:start + limit]]
        matrix = np.abs(Correlation.corr(assembler(names).transform(train.select(*map(col, names))), FEATURES).first()[0].toArray())
        places = list(range(len(kept)))
        for i in range(len(kept), len(names)):
            # A constant column has no correlation and counts as its own.
            if len(places) < limit and not (matrix[i, places] >= same_at).any():
                places.append(i)
        kept = [names[i] for i in places]
        if len(kept) == limit:
            break
    return kept


def reduce_wide_table(prepared_train: DataFrame, features: Sequence[str],
                      char_vars: Sequence[str], limit: int = 300,
                      target: str = "target") -> DataFrame:
    """Shrink a feature list to the ``limit`` names of highest information value.

    All features are compared on one scale, so it doesn't matter where in the
    table the strong ones stand.  Ties go to the alphabetically first name.
    Of columns that are near copies of one another only the first stays.
    Returns ``(variable, importance)`` with ``_index`` appended to encoded
    string columns, so the result reads back as a kept-variable list.
    """
    found = information_values(prepared_train, features, target).collect()  # one row per feature
    value = {r.name: r.importance for r in found}
    ranked = sorted(value, key=lambda name: (-value[name], name))
    rows = [(f"{name}_index" if name in char_vars else name, value[name]) for name in drop_near_copies(prepared_train, ranked, limit)]
    return prepared_train.sparkSession.createDataFrame(rows, "variable string, importance double")
