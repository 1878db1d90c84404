"""Classifier metrics over a long scored table, grouped by model and dataset.

The scored table has one row per (model, dataset, row) with the class-1
``score``, the 0/1 ``target``, a row key and optionally a stored
``prediction``.  Every metric is a grouped aggregate, so all models and
datasets are measured together in one job, and only report-sized results
ever leave the executors.

Exact metrics that depend on row order (deciles, AUC, the ROC curve) use the
distributed ranks of :mod:`tabmodel.operators.ranking`; the ``approx_*``
variants avoid the sort for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tabmodel.functions.columns import col
from tabmodel.functions.scores import predicted_class, round_half_up, try_ratio
from tabmodel.session import materialize
from tabmodel.operators.ranking import (
    assign_deciles,
    broadcast_if_small,
    equal_count_decile,
    null_safe_join,
    quantile_deciles,
    rank_by_score,
    running_totals,
)

GROUPS = ("model_type", "dataset")


def _g(group_cols: Sequence[str]) -> list[Column]:
    return [col(g) for g in group_cols]


def _y(label_col: str) -> Column:
    return col(label_col).cast("long")


def _slim(scored: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str,
          key_col: str | None) -> DataFrame:
    """Only the columns a ranking needs, so the sort and its checkpoint stay narrow."""
    keep = [*group_cols, score_col, label_col] + ([key_col] if key_col else [])
    return scored.select(*[col(c) for c in dict.fromkeys(keep)])


def outcome_columns(scored: DataFrame, score_col: str = "score", label_col: str = "target",
                    threshold: float = 0.5) -> DataFrame:
    """Add ``predicted`` (score above threshold), ``non_target`` and ``correct``."""
    predicted = predicted_class(col(score_col), threshold)
    return (scored.withColumn("predicted", predicted)
            .withColumn("non_target", (F.lit(1) - col(label_col)).cast("int"))
            .withColumn("correct", F.col("predicted") == col(label_col)))


def accuracy(scored: DataFrame, group_cols: Sequence[str] = GROUPS, label_col: str = "target",
             prediction_col: str = "prediction") -> DataFrame:
    """Rows and the share of rows whose prediction equals the target."""
    hit = (col(prediction_col) == col(label_col).cast("double")).cast("long")
    agg = scored.groupBy(*_g(group_cols)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("__hits"))
    return agg.select(*_g(group_cols), "rows",
                      try_ratio(F.col("__hits"), F.col("rows")).alias("accuracy"))


def _confusion_counts(scored: DataFrame, group_cols: Sequence[str], label_col: str,
                      prediction_col: str) -> DataFrame:
    y = col(label_col).cast("double")
    p = col(prediction_col).cast("double")

    def cell(actual: float, predicted: float) -> Column:
        return F.count_if((y == F.lit(actual)) & (p == F.lit(predicted)))

    return scored.groupBy(*_g(group_cols)).agg(
        F.count(F.lit(1)).alias("rows"),
        cell(1.0, 1.0).alias("tp"), cell(0.0, 1.0).alias("fp"),
        cell(1.0, 0.0).alias("fn"), cell(0.0, 0.0).alias("tn"))


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                     label_col: str = "target", prediction_col: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) pair, with all four cells present."""
    counts = _confusion_counts(scored, group_cols, label_col, prediction_col)
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("rows"))
        for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    return counts.select(*_g(group_cols), F.inline(cells))


def classification_report(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                          label_col: str = "target",
                          prediction_col: str = "prediction") -> DataFrame:
    """Confusion counts with accuracy, precision, recall and F1 (0 on 0/0)."""
    return rates_from_counts(_confusion_counts(scored, group_cols, label_col, prediction_col), group_cols)


def rates_from_counts(counts: DataFrame, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Add accuracy, precision, recall and F1 to the counts ``rows``, ``tp``, ``fp``, ``fn`` and ``tn``."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return counts.select(
        *_g(group_cols), "rows", "tp", "fp", "fn", "tn",
        try_ratio(tp + tn, F.col("rows"), 0.0).alias("accuracy"),
        try_ratio(tp, tp + fp, 0.0).alias("precision"),
        try_ratio(tp, tp + fn, 0.0).alias("recall"),
        try_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn, 0.0).alias("f1"))


def precision_recall_f1(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                        label_col: str = "target",
                        prediction_col: str = "prediction") -> DataFrame:
    """Precision, recall and F1 of class 1; a zero denominator gives 0."""
    report = classification_report(scored, group_cols, label_col, prediction_col)
    return report.select(*_g(group_cols), "precision", "recall", "f1")


def _gains_from_deciles(deciles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Cumulative shares and spread from per-decile ``count`` and ``target``.

    The input holds at most ten rows per group, so the windows here work on
    a report-sized table.
    """
    g = _g(group_cols)
    upto = Window.partitionBy(*g).orderBy("decile").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    hundred = F.lit(100.0)
    out = (deciles
           .withColumn("non_target", F.col("count") - F.col("target"))
           .withColumn("pct_target", hundred * F.col("target").cast("double")
                       / F.col("count").cast("double"))
           .withColumn("cum_target", F.sum("target").over(upto))
           .withColumn("cum_non_target", F.sum("non_target").over(upto))
           .withColumn("__P", F.sum("target").over(whole))
           .withColumn("__N", F.sum("non_target").over(whole)))
    out = (out
           .withColumn("dist_target", try_ratio(hundred * F.col("cum_target").cast("double"),
                                                F.col("__P")))
           .withColumn("dist_non_target",
                       try_ratio(hundred * F.col("cum_non_target").cast("double"), F.col("__N")))
           .withColumn("spread", F.abs(F.col("dist_target") - F.col("dist_non_target"))))
    return out.select(*g, "decile", "count", "target", "non_target", "pct_target",
                      "cum_target", "cum_non_target", "dist_target", "dist_non_target", "spread")


def _decile_aggregate(with_deciles: DataFrame, group_cols: Sequence[str],
                      label_col: str) -> DataFrame:
    return with_deciles.groupBy(*_g(group_cols), "decile").agg(
        F.count(F.lit(1)).alias("count"), F.sum(_y(label_col)).alias("target"))


def decile_counts(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                  score_col: str = "score", label_col: str = "target",
                  key_col: str | None = "obs_id") -> DataFrame:
    """Rows, events, non-events and event rate per equal-count decile."""
    d = assign_deciles(_slim(scored, group_cols, score_col, label_col, key_col), group_cols,
                       score_col, key_col)
    agg = _decile_aggregate(d, group_cols, label_col)
    return agg.select(*_g(group_cols), "decile", "count", "target",
                      (F.col("count") - F.col("target")).alias("non_target"),
                      (F.lit(100.0) * F.col("target").cast("double")
                       / F.col("count").cast("double")).alias("pct_target"))


def gains_table(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                score_col: str = "score", label_col: str = "target",
                key_col: str | None = "obs_id") -> DataFrame:
    """Per-decile cumulative event and non-event shares and their spread."""
    d = assign_deciles(_slim(scored, group_cols, score_col, label_col, key_col), group_cols,
                       score_col, key_col)
    return _gains_from_deciles(_decile_aggregate(d, group_cols, label_col), group_cols)


def ks_from_gains(gains: DataFrame, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Largest spread of each group, rounded half up to 2 places."""
    return gains.groupBy(*_g(group_cols)).agg(
        round_half_up(F.max("spread"), 2).alias("ks"))


def ks_statistic(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                 score_col: str = "score", label_col: str = "target",
                 key_col: str | None = "obs_id") -> DataFrame:
    """Decile KS on a 0-100 scale; null when a group lacks either class."""
    return ks_from_gains(gains_table(scored, group_cols, score_col, label_col, key_col),
                         group_cols)


def flag_peak_decile(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                     score_col: str = "score", label_col: str = "target",
                     key_col: str | None = "obs_id") -> DataFrame:
    """Mark every decile whose spread equals the group's largest spread."""
    gains = gains_table(scored, group_cols, score_col, label_col, key_col)
    peak = F.max("spread").over(Window.partitionBy(*_g(group_cols)))
    return gains.select(*_g(group_cols), "decile", "spread",
                        (F.col("spread") == peak).alias("is_peak"))


def stack_gains_tables(scored: DataFrame, model_type: str,
                       datasets: Sequence[str] = ("train", "valid", "test", "oot1", "oot2"),
                       score_col: str = "score", label_col: str = "target",
                       key_col: str | None = "obs_id") -> DataFrame:
    """One model's gains tables for each dataset, stacked in one report."""
    one_model = scored.where((col("model_type") == F.lit(model_type))
                             & col("dataset").isin(list(datasets)))
    return gains_table(one_model, GROUPS, score_col, label_col, key_col)


def signed_gains(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                 score_col: str = "score", label_col: str = "target",
                 key_col: str | None = "obs_id") -> DataFrame:
    """Gains over quantile deciles with a signed spread and unrounded KS.

    An inverted model, whose events sit in the low deciles, has ks 0 here
    because the spread never turns positive.
    """
    d = quantile_deciles(_slim(scored, group_cols, score_col, label_col, key_col), group_cols,
                         score_col, key_col)
    g = _g(group_cols)
    agg = d.groupBy(*g, "decile").agg(F.count(F.lit(1)).alias("total"),
                                       F.sum(_y(label_col)).alias("target"))
    upto = Window.partitionBy(*g).orderBy("decile").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    hundred = F.lit(100.0)
    out = (agg.withColumn("nontarget", F.col("total") - F.col("target"))
           .withColumn("pct_tar", hundred * F.col("target").cast("double")
                       / F.col("total").cast("double"))
           .withColumn("cum_tar", F.sum("target").over(upto))
           .withColumn("cum_nontar", F.sum("nontarget").over(upto))
           .withColumn("dist_tar", try_ratio(hundred * F.col("cum_tar").cast("double"),
                                             F.sum("target").over(whole)))
           .withColumn("dist_nontar", try_ratio(hundred * F.col("cum_nontar").cast("double"),
                                                F.sum("nontarget").over(whole)))
           .withColumn("spread", F.col("dist_tar") - F.col("dist_nontar")))
    out = out.withColumn("ks", F.max("spread").over(whole))
    return out.select(*g, "decile", "total", "target", "nontarget", "pct_tar", "cum_tar",
                      "cum_nontar", "dist_tar", "dist_nontar", "spread", "ks")


def _roc_from_blocks(blocks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """AUC from tie blocks of a descending rank (Mann-Whitney, ties half).

    A block of equal scores occupies descending ranks lo..hi, so its mean
    ascending rank is (2n + 2 - lo - hi) / 2.  Twice the U statistic is then
    ``sum(p (2n + 2 - lo - hi)) - P (P + 1)``, an exact integer kept in
    decimal(38, 0), divided once by 2PN at the end.
    """
    dec = "decimal(38,0)"
    part = (F.col("__p").cast(dec)
            * (F.lit(2) * F.col("__n") + F.lit(2) - F.col("__lo") - F.col("__hi")).cast(dec))
    agg = blocks.groupBy(*_g(group_cols)).agg(
        F.sum(part).alias("__s"), F.sum("__p").alias("__P"),
        F.sum(F.col("__cnt") - F.col("__p")).alias("__N"))
    two_u = F.col("__s") - F.col("__P").cast(dec) * (F.col("__P") + F.lit(1)).cast(dec)
    den = F.lit(2.0) * F.col("__P").cast("double") * F.col("__N").cast("double")
    roc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), two_u.cast("double") / den)
    return agg.select(*_g(group_cols), roc.alias("roc"))


def _score_counts(scored: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str) -> DataFrame:
    """Events ``p`` and non-events ``k`` of every distinct score (``threshold``)."""
    return scored.groupBy(*_g(group_cols), col(score_col).alias("threshold")).agg(
        F.sum(_y(label_col)).alias("p"), (F.count(F.lit(1)) - F.sum(_y(label_col))).alias("k"))


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = GROUPS, score_col: str = "score",
            label_col: str = "target") -> DataFrame:
    """Exact AUC per group: the chance an event outscores a non-event, ties half.

    Rows are counted by score first, so only distinct scores are sorted.
    """
    counts = running_totals(_score_counts(scored, group_cols, score_col, label_col), group_cols,
                            [F.col("threshold").desc()], {"p": F.col("p"), "k": F.col("k")})
    dec = "decimal(38,0)"
    # Twice the non-events that the events of a score outdo, ties counted once.
    outdone = F.lit(2) * (F.col("total_k") - F.col("cum_k")) + F.col("k")
    agg = counts.groupBy(*_g(group_cols)).agg(F.sum(F.col("p").cast(dec) * outdone.cast(dec)).alias("__s"),
                                              F.first("total_p").alias("__P"), F.first("total_k").alias("__N"))
    den = F.lit(2.0) * F.col("__P").cast("double") * F.col("__N").cast("double")
    roc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__s").cast("double") / den)
    return agg.select(*_g(group_cols), roc.alias("roc"))


def roc_curve(scored: DataFrame, group_cols: Sequence[str] = GROUPS, score_col: str = "score",
              label_col: str = "target") -> DataFrame:
    """One ROC point per distinct score (counting score >= threshold), plus the origin."""
    g = _g(group_cols)
    hist = _score_counts(scored, group_cols, score_col, label_col)
    cum = running_totals(hist, group_cols, [F.col("threshold").desc()],
                         {"p": F.col("p"), "k": F.col("k")})
    points = cum.select(*g, "threshold",
                        try_ratio(F.col("cum_k"), F.col("total_k")).alias("fpr"),
                        try_ratio(F.col("cum_p"), F.col("total_p")).alias("tpr"))
    origin = hist.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def evaluate_with_gains(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                        score_col: str = "score", label_col: str = "target",
                        key_col: str | None = "obs_id",
                        prediction_col: str | None = "prediction") -> tuple[DataFrame, DataFrame]:
    """Metrics (rows, AUC, accuracy, KS) and gains tables from one sort.

    One distributed ranking serves both AUC (tie blocks of scores) and the
    equal-count deciles, so the rows are sorted once.  Without a prediction
    column the class is ``score > 0.5``.
    """
    g = _g(group_cols)
    y = _y(label_col)
    if prediction_col is not None and prediction_col in scored.columns:
        hit = (col(prediction_col) == col(label_col).cast("double")).cast("long")
    else:
        hit = (predicted_class(col(score_col)) == col(label_col)).cast("long")
    slim = scored.select(*g, col(score_col).alias("score"), y.alias("__y"),
                         hit.alias("__hit"),
                         *([col(key_col).alias("__key")] if key_col else []))
    ranked = rank_by_score(slim, group_cols, "score", "__key" if key_col else None)
    ranked = ranked.withColumn("decile", equal_count_decile("rank", "group_rows"))
    # Two roll-ups of the ranked rows, which sit in the checkpoint folder and
    # are read again without another sort: tie blocks of equal scores (for
    # AUC) and deciles with hit counts (for KS and accuracy).  Rows arrive
    # sorted by score, so the map-side aggregation already folds most ties.
    blocks = ranked.groupBy(*g, "score").agg(
        F.min("rank").alias("__lo"), F.max("rank").alias("__hi"),
        F.count(F.lit(1)).alias("__cnt"), F.sum("__y").alias("__p"),
        F.first("group_rows").alias("__n"))
    roc = _roc_from_blocks(blocks, group_cols)
    deciles = materialize(ranked.groupBy(*g, "decile").agg(
        F.count(F.lit(1)).alias("count"), F.sum("__y").alias("target"),
        F.sum("__hit").alias("__hits")))
    gains = _gains_from_deciles(deciles.drop("__hits"), group_cols)
    ks = ks_from_gains(gains, group_cols)
    acc = deciles.groupBy(*g).agg(F.sum("count").alias("rows"), F.sum("__hits").alias("__hits"))
    acc = acc.select(*g, "rows", try_ratio(F.col("__hits"), F.col("rows")).alias("accuracy"))
    keys = list(group_cols)
    out = null_safe_join(null_safe_join(acc, roc, keys, "left"), ks, keys, "left")
    return out.select(*g, "rows", "roc", "accuracy", "ks"), gains


def evaluate_scores(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                    score_col: str = "score", label_col: str = "target",
                    key_col: str | None = "obs_id",
                    prediction_col: str | None = "prediction") -> DataFrame:
    """Rows, AUC, accuracy and decile KS of every group from one sort."""
    return evaluate_with_gains(scored, group_cols, score_col, label_col, key_col,
                               prediction_col)[0]


# Coarse cuts of the approximate AUC, and fine cuts between two coarse ones.
APPROX_CUTS = 32


def approx_roc_auc(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                   score_col: str = "score", label_col: str = "target",
                   cuts: int = APPROX_CUTS) -> DataFrame:
    """AUC from about ``cuts`` squared score bins of equal row counts, no sort.

    Cuts are approximate quantiles of each group's own scores, so bins stay
    small however concentrated the scores are.  Pairs inside one bin count
    half: the error is at most half the share of pairs that meet in a bin
    with different scores, about 1 / ``cuts`` squared.
    """
    g = _g(group_cols)
    s = col(score_col).cast("double")
    shares = F.array(*[F.lit(i / cuts ** 2) for i in range(cuts ** 2)])
    bounds = materialize(scored.groupBy(*g).agg(F.percentile_approx(s, shares, 20 * cuts ** 2).alias("__cuts")))
    bounds = bounds.withColumn("__coarse", F.transform(F.sequence(F.lit(0), F.lit(cuts - 1)),
                                                       lambda i: F.get("__cuts", i * cuts)))
    joined = null_safe_join(scored, bounds, list(group_cols))
    block = F.greatest(F.size(F.filter("__coarse", lambda c: c <= s)) - 1, F.lit(0))
    b = block * cuts + F.size(F.filter(F.slice("__cuts", block * cuts + 1, F.lit(cuts)), lambda c: c <= s))
    hist = joined.groupBy(*g, b.alias("__bin")).agg(
        F.sum(_y(label_col)).alias("__p"),
        (F.count(F.lit(1)) - F.sum(_y(label_col))).alias("__k"))
    below = Window.partitionBy(*g).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__b", F.coalesce(F.sum("__k").over(below), F.lit(0)))
    agg = hist.groupBy(*g).agg(
        F.sum(F.col("__p").cast("decimal(38,0)")
              * (F.lit(2) * F.col("__b") + F.col("__k")).cast("decimal(38,0)")).alias("__s"),
        F.sum("__p").alias("__P"), F.sum("__k").alias("__N"))
    den = F.lit(2.0) * F.col("__P").cast("double") * F.col("__N").cast("double")
    roc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__s").cast("double") / den)
    return agg.select(*g, roc.alias("roc_approx"))


def approx_decile_ks(scored: DataFrame, group_cols: Sequence[str] = GROUPS,
                     score_col: str = "score", label_col: str = "target",
                     accuracy_param: int = 10_000) -> DataFrame:
    """Decile KS from approximate score quantiles, with no full sort.

    Nine cut scores per group come from ``percentile_approx`` (rank error at
    most n / ``accuracy_param``); a row's decile is 1 plus the number of cuts
    above its score, so equal scores share a decile, and the KS over those
    deciles is then exact.
    """
    g = _g(group_cols)
    s = col(score_col).cast("double")
    shares = F.array(*[F.lit(1.0 - i / 10.0) for i in range(1, 10)])
    cuts = materialize(scored.groupBy(*g).agg(F.percentile_approx(s, shares, accuracy_param).alias("cuts")))
    joined = null_safe_join(scored, broadcast_if_small(cuts), list(group_cols))
    decile = (F.lit(1) + F.size(F.filter(F.col("cuts"), lambda c: c > s))).cast("int")
    agg = joined.groupBy(*g, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(_y(label_col)).alias("target"))
    gains = _gains_from_deciles(agg, group_cols)
    ks = gains.groupBy(*g).agg(F.max("spread").alias("ks_approx"))
    return null_safe_join(cuts, ks, list(group_cols), "left").select(*g, "cuts", "ks_approx")
