"""What keeps jobs within bounds on large inputs; all rows are made up for the tests."""

from __future__ import annotations

import gc
import glob
import os
import time

from pyspark.sql import functions as F

from tabmodel.config import BuildConfig
from tabmodel.operators import metrics
from tabmodel.operators.importance import reduce_wide_table
from tabmodel.operators.key_filter import build_key_filter, look_up
from tabmodel.operators.prepare import attach_target, encoder_from_dictionary, fit_label_encoder
from tabmodel.plans import build as B
from tabmodel.session import checkpoint_root


def test_key_filter_passes_every_key_and_few_others(spark):
    keys, rows = spark.range(0, 40_000, 4), spark.range(40_000)
    known = build_key_filter(keys, F.xxhash64("id"))
    passed = {r.id for r in known.may_hold(rows, F.xxhash64("id")).collect()}
    assert set(range(0, 40_000, 4)) <= passed and len(passed) < 10_000 + 0.12 * 30_000
    hashes = rows.select("id", F.xxhash64("id").alias("h")).toPandas()
    assert set(hashes.id[look_up(known.bits(), hashes.h.to_numpy().view("uint64"))]) == passed
    assert build_key_filter(keys.limit(0), F.xxhash64("id")).may_hold(rows, F.xxhash64("id")).isEmpty()


def test_rows_without_a_label_are_dropped_before_the_join(spark):
    labels = spark.range(0, 30_000, 100).select(F.col("id").cast("int").alias("obs_id"), F.lit(1).alias("target"))
    features = spark.range(30_000).select(F.col("id").alias("OBS_ID"), F.lit("x" * 50).alias("wide"))
    features = features.union(spark.createDataFrame([(None, "null"), (100, "copy")], "id long, w string"))
    joined = attach_target(features, labels.union(labels))
    assert joined.count() == 301 and joined.where("wide = 'copy'").first().target == 1
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.index("LeftSemi") > plan.index("Inner")  # the filter lies below the join


def test_many_values_and_nulls_encode_in_even_tasks(spark):
    n = 150_000
    rows = spark.range(2 * n).select("id", F.when(F.col("id") % 2 == 0, F.concat(F.lit("v"), F.col("id") / 2)).alias("code"))
    rows = rows.union(spark.range(n).select("id", F.lit("often"))).union(spark.createDataFrame([(-1, "long" * 90)], "id long, code string"))
    dictionary = fit_label_encoder(rows, ["code"])
    encoder = encoder_from_dictionary(dictionary, ["code"], spread_by=["id"])
    assert encoder.getOrDefault(encoder.rare) == [n + 2 - 10_000 + (0 if dictionary.where("length(value) > 256").first().idx >= 10_000 else 1)]
    new = rows.union(spark.createDataFrame([(-2, "never seen")], "id long, code string"))
    wanted = new.join(dictionary, new.code == dictionary.value, "left").select("id", "code", F.coalesce("idx", F.lit(float(n + 2))))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        encoded = encoder.transform(new).select("id", "code", "code__index")
        sizes = [r["count"] for r in encoded.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
        assert encoded.exceptAll(wanted).isEmpty() and encoded.count() == wanted.count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_copies_of_a_column_take_one_place(spark):
    target = (F.col("id") % 3 == 0).cast("int")
    noise = lambda i: (F.abs(F.xxhash64("id", F.lit(i))) % 1000).cast("double")
    strong = noise(0) + 700 * target
    df = spark.range(900).select(target.alias("target"), *[(strong * (i + 1) * (-1) ** i + i).alias(f"copy{i:03d}") for i in range(300)],
                                 *[(noise(i) + 40 * target).alias(f"own{i}") for i in range(1, 8)], F.lit(1.0).alias("constant"))
    kept = [r.variable for r in reduce_wide_table(df, df.columns[1:], [], limit=20).collect()]
    assert len(kept) == 9 and sum(name.startswith("copy") for name in kept) == 1


def test_metric_runs_leave_no_sorted_copies(spark):
    rows = spark.range(3000).select(F.lit("a").alias("model_type"), F.lit("test").alias("dataset"), (F.col("id") / 3000).alias("score"),
                                    (F.col("id") % 5 == 0).cast("int").alias("target"), F.col("id").alias("obs_id"))
    folder = checkpoint_root(spark).removeprefix("file:")
    copies = lambda: {os.path.basename(p) for p in glob.glob(f"{folder}/rdd-*")}
    before = copies()
    for _ in range(3):
        metrics.gains_table(rows).collect()
    made = copies() - before
    assert made
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if not made & copies():
            break
        time.sleep(0.5)
    assert not made & copies()


def test_input_files_are_listed_not_read(spark, sf0001):
    path = f"{sf0001}/dev_accounts.parquet"
    from tabmodel.sources.readers import list_files
    listed = list_files(spark, path)
    assert "ReadSchema: struct<path:string" in listed._jdf.queryExecution().toString() or "binaryFile" in listed._jdf.queryExecution().toString()
    size = sum(os.path.getsize(p) for p in ([path] if os.path.isfile(path) else glob.glob(f"{path}/*.parquet")))
    assert listed.agg(F.sum("length")).first()[0] == size
    frame = spark.read.parquet(path)
    assert B.files_digest(spark, B.BuildInputs(frame)) == B.files_digest(spark, B.BuildInputs(path))


def test_build_stops_on_impossible_labels(spark, tmp_path):
    rows = spark.range(400).select(F.col("id").alias("obs_id"), (F.col("id") % 7).alias("x"), (F.col("id") % 3).cast("int").alias("target"))
    try:
        B.build_models(spark, B.BuildInputs(rows), BuildConfig(id_cols=("obs_id",)), str(tmp_path))
    except ValueError as error:
        assert "'dev': 133" in str(error)
    else:
        raise AssertionError("labels of 2 were accepted")


def test_build_reads_its_inputs_three_times_at_most(spark, sf0001, tmp_path):
    # Rows read are counted where every scan ends, by a column that counts its own evaluations.
    seen = spark.sparkContext.accumulator(0)
    source = spark.read.parquet(f"{sf0001}/dev_accounts.parquet").select("obs_id", "market", "plan_tier", "tenure_months", "monthly_charge", "target")

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counted = source.mapInArrow(count, source.schema)
    B.build_models(spark, B.BuildInputs(counted), BuildConfig(id_cols=("obs_id",), models=("logistic",)), str(tmp_path))
    assert 0 < seen.value <= 3 * 3 * source.count()  # development rows stand in for both out-of-time inputs
