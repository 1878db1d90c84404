"""Streaming jobs end where the batch jobs do, and resume after a stop."""

from __future__ import annotations

from tabmodel.operators import metrics
from tabmodel.operators.prepare import attach_target
from tabmodel.plans.scored_reports import scored_table
from tabmodel.streaming import jobs

from helpers import norm


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def land(spark, tables_dir, name, folder, files=3):
    spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(files).write.parquet(folder)
    return spark.read.parquet(folder).schema


def test_kept_scores_give_the_batch_metrics(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    schema = land(spark, sf001, "scored_rows", landing)
    query = jobs.keep_scored_stream(spark, landing, schema, str(tmp_path / "state"),
                                    str(tmp_path / "ckpt"), max_files_per_trigger=1)
    jobs.run_until_idle(query)
    streamed = jobs.stream_metrics(spark, str(tmp_path / "state"))
    batch = metrics.evaluate_scores(scored_table(spark, sf001))
    assert rows(streamed) == rows(batch)


def test_label_stream_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    landing = str(tmp_path / "labels")
    schema = land(spark, sf001, "label_feed", landing)
    features = spark.read.parquet(f"{sf001}/score_accounts.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = jobs.attach_target_stream(spark, features, landing, schema, out, ckpt,
                                      max_files_per_trigger=1, trigger="continuous",
                                      interval="0 seconds")
    while first.lastProgress is None:
        first.awaitTermination(0.5)
    first.stop()
    jobs.run_until_idle(jobs.attach_target_stream(spark, features, landing, schema, out, ckpt,
                                                  max_files_per_trigger=1))
    streamed = spark.read.parquet(out).select(*features.columns, "target")
    batch = attach_target(features, spark.read.parquet(f"{sf001}/label_feed.parquet"))
    assert rows(streamed) == rows(batch)
