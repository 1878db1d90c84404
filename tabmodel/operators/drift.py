"""How far features have moved since training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tabmodel.functions.columns import col
from tabmodel.operators.ranking import running_totals

# Least share of a bin, so that an empty one gives a large but finite shift.
LEAST_SHARE = 0.0001


def _stacked(rows: DataFrame, features: Sequence[str], values: dict, keep: Sequence[str] = ()) -> DataFrame:
    """A row for each feature of each row, with ``values[feature]`` as ``value``."""
    return rows.select(*map(col, keep), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), values[f].alias("value")) for f in features])))


def quantile_cuts(rows: DataFrame, features: Sequence[str], bins: int = 10) -> dict[str, list[float]]:
    """Exact cuts of each feature: of n sorted values, those at the places n / bins, 2 n / bins, ..., rounded up.

    Equal values are counted before anything is sorted.
    """
    if not features:
        return {}
    counts = _stacked(rows, features, {f: col(f).cast("double") for f in features}).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = running_totals(counts, ["feature"], [F.col("value").asc()], {"n": F.col("n")})
    reached = lambda upto: f"{bins} * ({upto}) div total_n"
    cuts = totals.select("feature", "value", F.explode(F.expr(
        f"filter(sequence(1, {bins - 1}), i -> i > {reached('cum_n - n')} and i <= {reached('cum_n')})")).alias("i"))
    out = {f: [] for f in features}
    for r in sorted(cuts.collect(), key=lambda r: r.i):  # bins - 1 rows for each feature
        out[r.feature].append(r.value)
    return out


def population_stability(rows: DataFrame, features: Sequence[str], categories: Sequence[str], base: str = "train",
                         dataset_col: str = "dataset", bins: int = 10) -> DataFrame:
    """Population stability index of each feature in every dataset but ``base``.

    The index adds up (a - e) ln(a / e) over bins, a and e being the bin's
    shares of the dataset and of ``base``.  Each value of a category is a bin;
    other features are cut at the quantiles of ``base``.  Returns ``dataset``,
    ``feature`` and ``psi``, which is 0 for equal distributions and never negative.
    """
    numbers = [f for f in features if f not in set(categories)]
    cuts = quantile_cuts(rows.where(col(dataset_col) == base), numbers, bins)
    bin_of = {f: col(f).cast("double") for f in categories} | {
        f: F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda c: c < col(f))).cast("double") for f in numbers}
    counts = _stacked(rows, features, bin_of, [dataset_col]).groupBy(col(dataset_col).alias("dataset"), "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r[0]: r[1] for r in rows.groupBy(dataset_col).count().collect()}
    others = sorted(d for d in sizes if d != base) or [base]
    share = lambda d: F.greatest(F.sum(F.when(F.col("dataset") == d, F.col("n")).otherwise(0)) / F.lit(sizes.get(d, 1)), F.lit(LEAST_SHARE))
    shares = counts.groupBy("feature", "value").agg(share(base).alias("e"), F.array(*[
        F.struct(F.lit(d).alias("dataset"), share(d).alias("a")) for d in others]).alias("shares"))
    return (shares.select("feature", "e", F.inline("shares")).where(F.col("dataset") != base).groupBy("dataset", "feature")
            .agg(F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi")))
