"""The dense-network build: a fixed 64-20-10 network on prepared, scaled
features, measured with quantile-decile gains and a one-row leaderboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabmodel.functions.columns import col
from tabmodel.operators import metrics, models, selection
from tabmodel.session import materialize
from tabmodel.sources.store import write_report

MODEL_TYPE = "dense_network"


def dense_network_build(spark: SparkSession, scaled: DataFrame, features: Sequence[str],
                        out_root: str, seed: int = 12345, key_col: str = "obs_id",
                        target: str = "target", same_as: dict | None = None) -> DataFrame:
    """Train, save, score five datasets, write gains tables, return the board.

    ``scaled`` holds prepared, scaled rows with ``dataset``.  The network and
    its column order are saved under ``out_root/model``.  A dataset listed in
    ``same_as`` (for example oot2 identical to oot1) is not scored again: its
    metrics and gains are copied from its twin.
    """
    train = scaled.where(col("dataset") == F.lit("train"))
    fit = models.train_dense_network(train, list(features), seed=seed, target=target,
                                     key_col=key_col)
    fit.model.write().overwrite().save(f"{out_root}/model")
    model = PipelineModel.load(f"{out_root}/model")
    scored = models.score(model, scaled, keep=["dataset", key_col, target])
    scored = materialize(scored.withColumn("model_type", F.lit(MODEL_TYPE)))
    measured = metrics.evaluate_scores(scored, ("model_type", "dataset"), "score", target,
                                       key_col, "prediction")
    gains = materialize(metrics.signed_gains(scored, ("model_type", "dataset"), "score",
                                             target, key_col))
    for label, twin in (same_as or {}).items():
        measured = measured.unionByName(
            measured.where(col("dataset") == F.lit(twin)).withColumn("dataset", F.lit(label)))
        gains = gains.unionByName(
            gains.where(col("dataset") == F.lit(twin)).withColumn("dataset", F.lit(label)))
    write_report(gains, out_root, "gains")
    signed_ks = gains.groupBy("model_type", "dataset").agg(F.max("ks").alias("ks"))
    measured = measured.drop("ks").join(signed_ks, ["model_type", "dataset"], "left")
    long = selection.metrics_to_long(measured.drop("rows"))
    picked = selection.select_champion(long, "ks", "train", 3.0)
    board = picked.select("model_type", *selection.LEADERBOARD_COLUMNS, "counter",
                          "selected_model")
    write_report(board, out_root, "leaderboard")
    return spark.read.parquet(f"{out_root}/leaderboard")


def score_prepared(spark: SparkSession, model_path: str, prepared: DataFrame,
                   key_col: str = "obs_id") -> DataFrame:
    """Score an already prepared, scaled table with a saved model.

    The model's assembler names its input columns, so columns are matched by
    name in the saved order and the input's column order does not matter.
    """
    model = PipelineModel.load(model_path)
    needed = models.model_features(model)
    missing = [c for c in needed if c not in prepared.columns]
    if missing:
        raise ValueError(f"prepared table lacks model columns {missing}")
    return models.score(model, prepared.select(col(key_col), *[col(c) for c in needed]),
                        keep=[key_col])
