"""Hand-checked metric cases, laws and differential checks on small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from tabmodel.operators import metrics, ranking

SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
TARGETS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]


@pytest.fixture()
def tiny(spark):
    rows = [("m", "test", i + 1, s, t, 1.0 if s > 0.5 else 0.0)
            for i, (s, t) in enumerate(zip(SCORES, TARGETS))]
    schema = "model_type string, dataset string, obs_id long, score double, target int, prediction double"
    return spark.createDataFrame(rows, schema)


def one(df, column):
    return df.collect()[0][column]


def test_auc_counts_ties_half(tiny):
    assert one(metrics.roc_auc(tiny), "roc") == pytest.approx(41 / 48, abs=1e-15)


def test_confusion_and_rates(tiny):
    report = metrics.classification_report(tiny).collect()[0]
    assert (report.tp, report.fp, report.fn, report.tn) == (3, 2, 1, 4)
    assert report.accuracy == pytest.approx(0.7)
    assert report.precision == pytest.approx(0.6)
    assert report.recall == pytest.approx(0.75)
    assert report.f1 == pytest.approx(2 / 3)
    cells = metrics.confusion_matrix(tiny).collect()
    assert len(cells) == 4


def test_ks_peaks_at_decile_six(tiny):
    assert one(metrics.ks_statistic(tiny), "ks") == 66.67
    peaks = [r.decile for r in metrics.flag_peak_decile(tiny).collect() if r.is_peak]
    assert peaks == [6]


def test_inverted_scores(tiny):
    flipped = tiny.withColumn("score", F.lit(1.0) - F.col("score"))
    assert one(metrics.ks_statistic(flipped), "ks") == 66.67
    assert one(metrics.signed_gains(flipped).limit(1), "ks") == 0.0
    assert one(metrics.roc_auc(flipped), "roc") == pytest.approx(1 - 41 / 48, abs=1e-12)


def test_decile_sizes_for_thirteen_rows(spark):
    rows = [("m", "d", i, float(i), i % 2) for i in range(13)]
    df = spark.createDataFrame(rows, "model_type string, dataset string, obs_id long, score double, target int")
    equal = ranking.assign_deciles(df).groupBy("decile").count().orderBy("decile").collect()
    assert [r["count"] for r in equal] == [2, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    quant = ranking.quantile_deciles(df).groupBy("decile").count().orderBy("decile").collect()
    assert [r["count"] for r in quant] == [2, 1, 1, 1, 1, 2, 1, 1, 1, 2]


def test_single_class_gives_null_auc_and_ks(spark):
    rows = [("m", "d", i, i / 10.0, 0, 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "model_type string, dataset string, obs_id long, score double, target int, prediction double")
    out = metrics.evaluate_scores(df).collect()[0]
    assert out.roc is None and out.ks is None and out.accuracy == 1.0


def test_ranks_equal_a_plain_window_with_ties_and_copies(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = rnd.randrange(800)
        group = rnd.choice(["a", "b", "c"])
        score = round(rnd.random(), 1)  # many ties
        rows.append((group, "d", key, score, key % 3 == 0))
    df = spark.createDataFrame(rows, "model_type string, dataset string, obs_id long, score double, target boolean")
    df = df.withColumn("target", F.col("target").cast("int")).repartition(5)
    ours = ranking.assign_deciles(df).select("model_type", "obs_id", "score", "decile")
    w = Window.partitionBy("model_type").orderBy(F.desc("score"), "obs_id")
    plain = df.withColumn("decile", F.ntile(10).over(w)).select("model_type", "obs_id", "score", "decile")
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))


def test_auc_matches_mllib_exact_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rnd = random.Random(3)
    rows = [("m", "d", i, round(rnd.random(), 2), int(rnd.random() < 0.3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "model_type string, dataset string, obs_id long, score double, target int")
    ours = one(metrics.roc_auc(df), "roc")
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = ev.evaluate(df.withColumn("label", F.col("target").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-12)
    approx = one(metrics.approx_roc_auc(df), "roc_approx")
    assert abs(approx - ours) <= 0.005


def test_approx_ks_cuts_respect_rank_error(spark):
    rnd = random.Random(5)
    n = 5000
    rows = [("m", "d", i, rnd.random(), int(rnd.random() < 0.4)) for i in range(n)]
    df = spark.createDataFrame(rows, "model_type string, dataset string, obs_id long, score double, target int")
    out = metrics.approx_decile_ks(df).collect()[0]
    scores = sorted(r[3] for r in rows)
    for i, cut in enumerate(out.cuts, start=1):
        above = sum(1 for s in scores if s > cut)
        at_or_above = sum(1 for s in scores if s >= cut)
        assert above <= i * n / 10 + 0.001 * n
        assert at_or_above >= i * n / 10 - 0.001 * n


def test_metric_plans_have_no_python_udf(spark, tiny):
    for df in (metrics.evaluate_scores(tiny), metrics.roc_curve(tiny),
               metrics.signed_gains(tiny)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        assert "SinglePartition" not in plan
