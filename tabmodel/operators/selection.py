"""Leaderboards and the choice of Champion and Challenger.

A build logs metrics as a long table ``(model_type, dataset, metric, value)``,
optionally with a ``run_id`` when many builds share one log.  The
leaderboard pivots it to one row per model; the stability count and the
ranking then work row by row on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tabmodel.config import DATASETS, METRICS
from tabmodel.functions.columns import col

LEADERBOARD_COLUMNS = tuple(f"{m}_{d}" for d in DATASETS for m in METRICS)


def leaderboard(metrics_long: DataFrame, by: Sequence[str] = ("model_type",),
                metric_col: str = "metric", dataset_col: str = "dataset",
                value_col: str = "value") -> DataFrame:
    """One row per model (per ``by`` key) with the 15 ``<metric>_<dataset>`` values.

    Repeated log rows are identical, so ``max`` takes their common value; a
    metric that was never logged, or logged as null, stays null.  One
    conditional aggregate replaces a pivot, so the table is read once.
    """
    aggs = []
    for d in DATASETS:
        for m in METRICS:
            hit = (col(metric_col) == F.lit(m)) & (col(dataset_col) == F.lit(d))
            aggs.append(F.max(F.when(hit, col(value_col).cast("double"))).alias(f"{m}_{d}"))
    return metrics_long.groupBy(*[col(b) for b in by]).agg(*aggs)


def metrics_to_long(wide: DataFrame, by: Sequence[str] = ("model_type", "dataset"),
                    metrics: Sequence[str] = METRICS) -> DataFrame:
    """Turn per-dataset metric columns (roc, accuracy, ks) into long rows."""
    return wide.unpivot(list(by), list(metrics), "metric", "value")


def stability_count(board: DataFrame, metric: str = "ks", baseline: str = "train",
                    tolerance: float | None = None) -> DataFrame:
    """Add ``counter``: datasets whose metric differs from the baseline's by
    more than the tolerance.

    The test is strict and in doubles, so a gap of exactly the tolerance does
    not count; a comparison with a null on either side counts as a
    difference, because a missing metric is no evidence of stability.
    """
    tol = tolerance if tolerance is not None else (3.0 if metric == "ks" else 0.03)
    base = F.col(f"{metric}_{baseline}")
    flags = []
    for d in DATASETS:
        other = F.col(f"{metric}_{d}")
        differs = F.when(base.isNull() | other.isNull(), F.lit(1)).otherwise(
            (F.abs(base - other) > F.lit(float(tol))).cast("int"))
        flags.append(differs)
    total: Column = flags[0]
    for f in flags[1:]:
        total = total + f
    return board.withColumn("counter", total.cast("int"))


def champion_challenger(board: DataFrame, metric: str = "ks", baseline: str = "train",
                        partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``place`` and ``selected_model`` (Champion, Challenger or empty).

    Models are ordered by ``counter`` ascending, then the baseline metric
    descending with nulls last, then ``model_type``.  A stable weak model
    therefore beats an unstable strong one, and a single model gets no
    Challenger.  ``board`` must already carry ``counter``.
    """
    order = [F.col("counter").asc(), F.col(f"{metric}_{baseline}").desc_nulls_last(),
             F.col("model_type").asc()]
    w = Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*order)
    place = F.row_number().over(w).cast("int")
    selected = (F.when(F.col("place") == 1, F.lit("Champion"))
                .when(F.col("place") == 2, F.lit("Challenger")).otherwise(F.lit("")))
    return board.withColumn("place", place).withColumn("selected_model", selected)


def select_champion(metrics_long: DataFrame, metric: str = "ks", baseline: str = "train",
                    tolerance: float | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Leaderboard, stability count and selection in one step."""
    board = leaderboard(metrics_long, by=[*by, "model_type"])
    board = stability_count(board, metric, baseline, tolerance)
    return champion_challenger(board, metric, baseline, partition_by=by)


def select_top_features(importance: DataFrame, k: int = 30, by: Sequence[str] = ("run_id",),
                        name_col: str = "feature_name",
                        importance_col: str = "importance") -> DataFrame:
    """Keep the ``k`` most important features per ``by`` key, with rank 1..k.

    Ties in importance go to the alphabetically first name.  The filter on a
    row number lets Spark cut each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*[col(b) for b in by]).orderBy(
        col(importance_col).desc(), col(name_col).asc())
    ranked = importance.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(k))
