"""How training rows are dealt to tasks; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmodel.operators import importance, models


def _uneven(spark, rows):
    """Four partitions, of which the first one holds every row."""
    return spark.range(0, 4 * rows, 1, 4).where(F.col("id") < rows).select(
        (F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 2).cast("int").alias("target"))


class _Watched:
    """Stands in for an estimator and notes the rows of each task instead of fitting."""

    def __init__(self, seen):
        self.seen = seen

    def fit(self, data):
        self.seen += sorted(r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect())
        assert data.agg(F.sum("label")).first()[0] == sum(self.seen) / 2


@pytest.mark.parametrize(("rows", "tasks"), [(4000, [4000]), (40_000, [10_000] * 4)])
def test_rows_of_one_task_are_dealt_to_all(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    seen = []
    monkeypatch.setattr(models, "estimator", lambda *_: _Watched(seen))
    models.train_model("neural_network", _uneven(spark, rows), ["x"])
    assert seen == tasks


def test_importance_forest_trains_on_even_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    seen, forest = [], importance.RandomForestClassifier

    class Noted(forest):
        def fit(self, data):
            _Watched(seen).fit(data)
            return super().fit(data)

    monkeypatch.setattr(importance, "RandomForestClassifier", Noted)
    found = importance.feature_importance(_uneven(spark, 40_000), ["x"])
    assert seen == [10_000] * 4 and [r.name for r in found.collect()] == ["x"]
