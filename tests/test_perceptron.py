"""Training of the perceptron on large tables; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from tabmodel.operators import models, perceptron

NAMES = ["x0", "x1", "x2"]


def _rows(spark, rows=2048, parts=1):
    """A label that follows from two of three columns, with some noise."""
    noise = lambda i: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 500 - 1
    rows = spark.range(0, rows, 1, parts).select(*[noise(i).alias(c) for i, c in enumerate(NAMES)], (noise(9) / 2).alias("noise"))
    return rows.select(*NAMES, (F.col("x0") * F.col("x1") + F.col("x0") + F.col("noise") > 0).cast("int").alias("target"))


def _fit(rows, iterations):
    data = models.assembler(NAMES).transform(models.with_label(rows))
    return models.estimator("neural_network", len(NAMES)).setMaxIter(iterations).fit(data)


def test_large_tables_get_the_weights_of_mllib(spark, monkeypatch):
    expected = _fit(_rows(spark), 12)
    monkeypatch.setattr(perceptron, "LARGE", 1)
    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", _without_passes(MultilayerPerceptronClassifier._fit))
    found = _fit(_rows(spark), 12)
    assert type(found) is type(expected)
    assert found.weights.toArray() == pytest.approx(expected.weights.toArray(), rel=1e-6, abs=1e-6)


def _without_passes(fit):
    """MLlib's training, which may not iterate over the rows."""
    def checked(self, data):
        assert self.getMaxIter() == 0 and data.count() == 1
        return fit(self, data)
    return checked


def test_result_does_not_depend_on_which_task_ends_first(spark, monkeypatch):
    monkeypatch.setattr(perceptron, "LARGE", 1)
    first, second = (_fit(_rows(spark, 3001, 7), 8).weights.toArray() for _ in range(2))
    assert np.array_equal(first, second)


@pytest.mark.parametrize(("column", "value"), [("x1", float("inf")), ("target", 2), ("target", None)])
def test_wrong_values_stop_training(spark, monkeypatch, column, value):
    monkeypatch.setattr(perceptron, "LARGE", 1)
    rows = _rows(spark)
    wrong = rows.withColumn(column, F.when(F.col("x2") < -0.9, F.lit(value)).otherwise(F.col(column)))
    with pytest.raises(Exception, match="finite numbers"):
        _fit(wrong, 2)


def test_search_finds_the_bottom_of_a_curved_valley():
    valley = lambda p: ((1 - p[0]) ** 2 + 100 * (p[1] - p[0] ** 2) ** 2,
                        np.array([2 * (p[0] - 1) - 400 * p[0] * (p[1] - p[0] ** 2), 200 * (p[1] - p[0] ** 2)]))
    assert perceptron.minimise(valley, np.array([-1.2, 1.0]), 100, 1e-12) == pytest.approx([1, 1], abs=1e-5)
