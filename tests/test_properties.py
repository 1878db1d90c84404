"""Property tests: the decile formulas against ntile and pandas.qcut, and
results that do not depend on partitioning."""

from __future__ import annotations

import re

import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from tabmodel.operators import metrics, ranking


def _frame(spark, scores, targets):
    rows = [("m", "d", i, float(s), int(t)) for i, (s, t) in enumerate(zip(scores, targets))]
    return spark.createDataFrame(
        rows, "model_type string, dataset string, obs_id long, score double, target int")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=60))
def test_equal_count_deciles_are_ntile(spark, values):
    df = _frame(spark, values, [v % 2 for v in values])
    ours = ranking.assign_deciles(df).select("obs_id", "decile")
    w = Window.partitionBy("model_type").orderBy(F.desc("score"), "obs_id")
    theirs = df.select("obs_id", F.ntile(10).over(w).alias("decile"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))


@settings(max_examples=12, deadline=None)
@given(st.integers(2, 400).filter(lambda n: n % 10 != 1))
def test_quantile_deciles_follow_qcut_of_the_rank(spark, n):
    scores = [float(i) for i in range(n)]
    df = _frame(spark, scores, [0] * n)
    ours = {r.obs_id: r.decile for r in ranking.quantile_deciles(df).collect()}
    rank = pd.Series(range(1, n + 1))
    cut = pd.qcut(rank, 10, labels=list(range(10, 0, -1)))
    theirs = {i: int(cut[i]) for i in range(n)}
    assert ours == theirs


def test_metrics_do_not_depend_on_partitioning(spark, sf001):
    from tabmodel.plans.scored_reports import scored_table

    scored = scored_table(spark, sf001)
    one = metrics.evaluate_scores(scored.coalesce(1)).collect()
    many = metrics.evaluate_scores(scored.repartition(13)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_scoring_plan_has_no_python_udf(spark, sf001):
    from tabmodel.plans import account_jobs

    plan = account_jobs.score_champion(spark, sf001)._jdf.queryExecution().executedPlan()
    assert "EvalPython" not in plan.toString()


def test_scoring_reads_only_the_key_and_features(spark, sf001):
    from tabmodel.plans import account_jobs

    _, manifest = account_jobs.default_build(spark, sf001)
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = account_jobs.score_champion(spark, sf001)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    line = next(l for l in plan.splitlines() if "ReadSchema" in l)
    schema = line[line.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
    read = set(re.findall(r"(?:^|,)(\w+):", schema))
    assert read == {"obs_id", *manifest["features"]}
