"""Reports over a table of scores from an earlier model build.

The input table ``scored_rows`` holds one row per model, dataset and scored
observation with the two class probabilities, the stored predicted class and
the label.  Every job here measures all models and datasets at once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tabmodel.functions.scores import positive_score as add_positive_score
from tabmodel.operators import metrics, ranking, selection
from tabmodel.session import materialize, work_path
from tabmodel.sources.readers import read_parquet_table

GROUPS = ["model_type", "dataset"]


def scored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``scored_rows`` with the class-1 probability as a plain ``score``."""
    raw = read_parquet_table(spark, tables_dir, "scored_rows")
    return add_positive_score(raw, "probability", "score")


def positive_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every scored row as a plain score."""
    return scored_table(spark, tables_dir).select("obs_id", "model_type", "dataset", "score")


def outcome_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class, non-event flag and correctness of every scored row."""
    s = metrics.outcome_columns(scored_table(spark, tables_dir))
    return s.select("obs_id", "model_type", "dataset", "target", "score", "predicted",
                    "non_target", "correct")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows whose stored prediction equals the label."""
    return metrics.accuracy(scored_table(spark, tables_dir), GROUPS)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC per model and dataset."""
    return metrics.roc_auc(scored_table(spark, tables_dir), GROUPS)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model and dataset."""
    return metrics.roc_curve(scored_table(spark, tables_dir), GROUPS)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four confusion cells per model and dataset."""
    return metrics.confusion_matrix(scored_table(spark, tables_dir), GROUPS)


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 per model and dataset."""
    return metrics.precision_recall_f1(scored_table(spark, tables_dir), GROUPS)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and the four rates per model and dataset."""
    return metrics.classification_report(scored_table(spark, tables_dir), GROUPS)


def rank_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row number of every scored row by descending score within its group."""
    slim = scored_table(spark, tables_dir).select("model_type", "dataset", "obs_id", "score")
    ranked = ranking.rank_by_score(slim, GROUPS)
    return ranked.select("model_type", "dataset", "rank", "obs_id", "score")


def assign_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-count decile of every scored row."""
    slim = scored_table(spark, tables_dir).select("obs_id", "model_type", "dataset", "score")
    d = ranking.assign_deciles(slim, GROUPS)
    return d.select("obs_id", "model_type", "dataset", "score", "decile")


def quantile_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile-cut decile of every scored row."""
    slim = scored_table(spark, tables_dir).select("obs_id", "model_type", "dataset", "score")
    d = ranking.quantile_deciles(slim, GROUPS)
    return d.select("obs_id", "model_type", "dataset", "score", "decile")


def decile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, events and event rate per decile."""
    return metrics.decile_counts(scored_table(spark, tables_dir), GROUPS)


def gains_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains table per model and dataset."""
    return metrics.gains_table(scored_table(spark, tables_dir), GROUPS)


def ks_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile KS per model and dataset."""
    return metrics.ks_statistic(scored_table(spark, tables_dir), GROUPS)


def flag_peak_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles whose spread equals the group's maximum."""
    return metrics.flag_peak_decile(scored_table(spark, tables_dir), GROUPS)


def signed_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile-decile gains with signed spread and unrounded KS."""
    return metrics.signed_gains(scored_table(spark, tables_dir), GROUPS)


def stack_gains_tables(spark: SparkSession, tables_dir: str,
                       model_type: str = "random_forest") -> DataFrame:
    """One model's five gains tables in one report."""
    return metrics.stack_gains_tables(scored_table(spark, tables_dir), model_type)


def evaluate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, AUC, accuracy and KS per model and dataset."""
    return metrics.evaluate_scores(scored_table(spark, tables_dir), GROUPS)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned AUC per model and dataset."""
    return metrics.approx_roc_auc(scored_table(spark, tables_dir), GROUPS)


def approx_decile_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS over approximate quantile deciles per model and dataset."""
    return metrics.approx_decile_ks(scored_table(spark, tables_dir), GROUPS)


def leaderboard_from_scores(scored: DataFrame, metric: str = "ks",
                            baseline: str = "train") -> DataFrame:
    """Leaderboard with counter and selection from a scored table."""
    measured = metrics.evaluate_scores(scored, GROUPS)
    long = selection.metrics_to_long(measured.drop("rows"))
    picked = selection.select_champion(long, metric, baseline)
    return picked.select("model_type", *selection.LEADERBOARD_COLUMNS, "counter",
                         "selected_model")


def select_champion_from_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the scored models with Champion and Challenger."""
    return leaderboard_from_scores(scored_table(spark, tables_dir))


def scored_with_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with the market of their source row.

    The market comes from the row with the same obs_id in the development or
    out-of-time tables.  Copies of a source row are identical, so each obs_id
    is kept once before the join, which keeps the join one-to-one; scored
    rows without a source row are left out.
    """
    sources = None
    for name in ("dev_accounts", "oot1_accounts", "oot2_accounts"):
        part = read_parquet_table(spark, tables_dir, name).select("obs_id", "market")
        sources = part if sources is None else sources.unionByName(part)
    markets = sources.dropDuplicates(["obs_id"])
    return scored_table(spark, tables_dir).join(markets, "obs_id", "inner")


def evaluate_scores_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, accuracy and KS per model, dataset and market."""
    groups = ["model_type", "dataset", "market"]
    return metrics.evaluate_scores(scored_with_market(spark, tables_dir), groups)


def gains_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains tables per model, dataset and market (market text used exactly).

    The decile view behind the by-market KS: where in the score range each
    market's events sit, which shows whether a model ranks every market or
    only the large ones.
    """
    groups = ["model_type", "dataset", "market"]
    return metrics.gains_table(scored_with_market(spark, tables_dir), groups)


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the leaderboard and every model's gains tables, then check them.

    Each report is written as Parquet, overwriting, and read back; ``equal``
    says whether the stored rows equal the computed ones as multisets.
    """
    from tabmodel.sources.store import write_report, read_report, same_rows

    if out_dir is None:
        digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
        out_dir = work_path(spark, "reports", f"scored-{digest}")
    scored = scored_table(spark, tables_dir)
    reports = {
        "leaderboard": leaderboard_from_scores(scored),
        "gains": metrics.gains_table(scored, GROUPS),
    }
    rows = []
    for name, df in reports.items():
        df = materialize(df)
        write_report(df, out_dir, name)
        back = read_report(spark, out_dir, name)
        rows.append((name, back.count(), same_rows(df, back)))
    return spark.createDataFrame(rows, "report string, rows bigint, equal boolean")
