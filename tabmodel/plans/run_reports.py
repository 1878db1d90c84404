"""Reports over the logs of many model builds.

``run_metrics`` holds one logged value per build (``run_id``), model, dataset
and metric; ``run_importance`` one feature importance per build and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmodel.operators import selection
from tabmodel.sources.readers import read_parquet_table

BOARD = ("run_id", "model_type", *selection.LEADERBOARD_COLUMNS)


def _board(spark: SparkSession, tables_dir: str) -> DataFrame:
    logged = read_parquet_table(spark, tables_dir, "run_metrics")
    return selection.leaderboard(logged, by=("run_id", "model_type"))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per build and model with its 15 metric values."""
    return _board(spark, tables_dir).select(*BOARD)


def stability_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets whose KS strays more than 3 points from train, per build and model."""
    board = selection.stability_count(_board(spark, tables_dir), "ks", "train")
    return board.select("run_id", "model_type", "counter")


def champion_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and Champion/Challenger mark of each model within its build."""
    board = selection.stability_count(_board(spark, tables_dir), "ks", "train")
    picked = selection.champion_challenger(board, "ks", "train", partition_by=("run_id",))
    return picked.select("run_id", "model_type", "counter", "place", "selected_model")


def champion_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full leaderboard of every build with counter and selection."""
    board = selection.stability_count(_board(spark, tables_dir), "ks", "train")
    picked = selection.champion_challenger(board, "ks", "train", partition_by=("run_id",))
    return picked.select(*BOARD, "counter", "selected_model")


def select_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 most important features of each build."""
    imp = read_parquet_table(spark, tables_dir, "run_importance")
    top = selection.select_top_features(imp, k=30, by=("run_id",))
    return top.select("run_id", "feature_name", "importance", "rank")
