"""Shrinking a table wider than the limit keeps the columns that carry signal."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabmodel.config import BuildConfig
from tabmodel.operators.importance import reduce_wide_table
from tabmodel.plans import build as B
from tabmodel.sources.readers import read_variable_list


def test_wide_table_shrinks_and_keeps_its_signal(spark):
    # Made-up table: 320 hash-noise columns, one numeric and one string signal.
    base = spark.range(600).withColumnRenamed("id", "obs_id")
    noise = [(F.abs(F.xxhash64(F.col("obs_id"), F.lit(i))) % 1000 / 1000.0).alias(f"noise_{i:03d}")
             for i in range(320)]
    signal = (F.col("obs_id") % 10).cast("double")
    df = base.select("obs_id", *noise, signal.alias("strong"),
                     F.when(F.col("obs_id") % 10 > 5, "high").otherwise("low").alias("band"),
                     (F.col("obs_id") % 10 > 4).cast("int").alias("target"))
    config = BuildConfig(id_cols=("obs_id",))
    prepared = B.prepare(spark, B.BuildInputs(df, use_oot=False), config)
    train = prepared.rows.where(F.col("dataset") == "train")
    prep = prepared.preparation
    assert len(prep.features) == 322
    kept = reduce_wide_table(train, prep.features, prep.char_vars, limit=300)
    rows = kept.collect()
    assert len(rows) == 300
    names = {r.variable for r in read_variable_list(kept).collect()}
    assert "strong" in names and "band" in names
    assert "band_index" in {r.variable for r in rows}


def test_strong_columns_side_by_side_all_survive(spark):
    # Made-up table: 1,000 columns, of which the 60 from c400 on follow the target.
    noise = lambda i: F.abs(F.xxhash64(F.col("id"), F.lit(i))) % 1000
    target = (F.col("id") % 3 == 0).cast("int")
    names = [f"c{i:03d}" for i in range(1000)]
    df = spark.range(800).select(target.alias("target"), *[
        (noise(i) + (600 * target if 400 <= i < 460 else 0)).cast("double").alias(c) for i, c in enumerate(names)])
    kept = {r.variable for r in reduce_wide_table(df, names, [], limit=100).collect()}
    assert len(kept) == 100 and set(names[400:460]) <= kept
    assert reduce_wide_table(df.select("target", *names[398:401]), names[398:401], [], limit=1).first().variable == "c400"
