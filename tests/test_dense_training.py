"""The dense network's training loop; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmodel.operators import dense_training, metrics, models


def test_gradient_equals_differences():
    rng, sizes = np.random.default_rng(1), [3, 4, 2]
    weights, x, y = dense_training.start_weights(sizes, 2), rng.normal(size=(9, 3)), rng.integers(0, 2, 9)
    loss = lambda w: -np.log(dense_training._forward(w, sizes, x)[-1][np.arange(9), y]).mean()
    found = dense_training.gradient(weights, sizes, x, y)
    for i in range(len(weights)):
        step = np.zeros_like(weights)
        step[i] = 1e-5
        assert found[i] == pytest.approx((loss(weights + step) - loss(weights - step)) / 2e-5, abs=1e-7)


def _rows(spark, signal):
    noise = lambda i: (F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 500 - 1)
    return spark.range(3000).select(F.col("id").alias("obs_id"), *[noise(i).alias(f"x{i}") for i in range(4)],
                                    (signal * noise(0) * noise(1) + noise(9) > 0).cast("int").alias("target"))


def test_training_stops_early_and_keeps_the_best_epoch(spark, monkeypatch):
    monkeypatch.setattr(dense_training, "SHARD_ROWS", 800)  # several shards
    names = [f"x{i}" for i in range(4)]
    fit = models.train_dense_network(_rows(spark, 0), names, patience=2)  # nothing to learn
    assert len(fit.history) < 20 and fit.best_round == int(np.argmin(fit.history)) == len(fit.history) - 3
    rows = _rows(spark, 0)
    held = rows.where(dense_training.split_bucket("obs_id", 12346) < 2000)
    assert models.log_loss(fit.model, held) == pytest.approx(min(fit.history))  # MLlib gives what training measured
    again = models.train_dense_network(rows.repartition(5), names, patience=2)
    assert again.history == fit.history


def test_network_learns_a_product_of_columns(spark):
    rows = _rows(spark, 8)
    fit = models.train_dense_network(rows, [f"x{i}" for i in range(4)])
    scored = models.score(fit.model, rows, keep=["obs_id", "target"]).withColumn("model_type", F.lit("dense"))
    assert metrics.roc_auc(scored, ["model_type"]).first().roc > 0.85


def test_every_shard_has_a_partition_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(dense_training, "SHARD_ROWS", 300)
    stored, keep = [], dense_training.materialize
    monkeypatch.setattr(dense_training, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    models.train_dense_network(_rows(spark, 0), ["x0", "x1"], max_rounds=1)
    held = stored[0].groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in held] == [1] * 10
