"""Hot groups and huge blocks of copies stay exact and spread over tasks."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from tabmodel.operators import metrics, ranking


def _skewed(spark):
    # Made-up scores: 12,000 copies of one row sit in the hot group, next to
    # 24,000 ordinary rows with heavy score ties.
    hot = spark.range(12_000).select(
        F.lit("hot").alias("model_type"), F.lit("test").alias("dataset"),
        F.lit(7).cast("long").alias("obs_id"), F.lit(0.5).alias("score"),
        F.lit(1).alias("target"))
    rest = spark.range(24_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise("cold").alias("model_type"),
        F.lit("test").alias("dataset"), (F.col("id") + 100).alias("obs_id"),
        (F.col("id") % 50 / 50.0).alias("score"),
        (F.col("id") % 7 == 0).cast("int").alias("target"))
    return hot.unionByName(rest).repartition(8)


def test_copies_are_spread_over_sorted_partitions(spark):
    # Small data would be merged into one partition by adaptive execution;
    # switch that off to see how the range sort splits the copies.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = _skewed(spark)
        ranked = ranking.rank_by_score(df)
        sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert len(sizes) > 1
    assert max(sizes) < 0.25 * df.count()


def test_skewed_deciles_match_a_plain_window(spark):
    df = _skewed(spark)
    ours = ranking.assign_deciles(df).groupBy("model_type", "decile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("events"))
    w = Window.partitionBy("model_type").orderBy(F.desc("score"), "obs_id")
    plain = df.withColumn("decile", F.ntile(10).over(w)).groupBy("model_type", "decile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("events"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))
    auc = {r.model_type: r.roc for r in metrics.roc_auc(df).collect()}
    assert set(auc) == {"hot", "cold"} and all(0 <= v <= 1 for v in auc.values())
