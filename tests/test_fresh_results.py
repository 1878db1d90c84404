"""Results follow the tables they are given, and earlier ones stay readable."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tabmodel.operators import metrics
from tabmodel.plans import account_jobs
from tabmodel.sources.readers import load_datasets, read_delimited, read_typed_delimited
from tabmodel.sources.store import same_rows


@pytest.fixture
def tables(tmp_path, sf0001):
    for name in ("dev_accounts", "oot1_accounts", "oot2_accounts", "score_accounts"):
        # Not shutil.copy: test tables may be read-only, and the copies are written to.
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def _halve(spark, tables):
    half = spark.read.parquet(f"{tables}/dev_accounts.parquet").where("obs_id % 2 = 0").toArrow()
    import pyarrow.parquet as pq
    pq.write_table(half, f"{tables}/dev_accounts.parquet")


def test_prepared_rows_follow_a_changed_table(spark, tables):
    before = account_jobs.prepare_modelling_tables(spark, tables).where("dataset in ('train', 'valid', 'test')").count()
    _halve(spark, tables)
    spark.catalog.refreshByPath(tables)
    after = account_jobs.prepare_modelling_tables(spark, tables).where("dataset in ('train', 'valid', 'test')").count()
    wanted = spark.read.parquet(f"{tables}/dev_accounts.parquet").where("target is not null").count()
    assert after == wanted < before


def test_builds_follow_their_files_and_leave_earlier_ones(spark, tables):
    board = account_jobs.build_models(spark, tables)
    root, first = account_jobs.default_build(spark, tables)
    assert account_jobs.default_build(spark.newSession(), tables)[1]["build_id"] == first["build_id"]
    scores = account_jobs.score_champion(spark, tables)
    account_jobs.build_models(spark, tables)
    assert account_jobs.default_build(spark, tables)[1]["build_id"] != first["build_id"]
    assert board.count() == len(first["models"]) and scores.count() > 0
    _halve(spark, tables)
    assert account_jobs._known_inputs(spark, tables, account_jobs.DEFAULTS)[1] != root


def test_approximate_auc_with_rare_events_and_one_extreme_score(spark):
    rows = spark.range(20000).select(F.lit("a").alias("model_type"), F.lit(None).cast("string").alias("dataset"),
                                     F.when(F.col("id") == 7, 1.0).otherwise(F.col("id") * 1e-9).alias("score"),
                                     F.col("id").isin(7, 19990).cast("int").alias("target"), F.col("id").alias("obs_id"))
    exact = metrics.evaluate_scores(rows, prediction_col=None).first()
    assert exact.roc is not None and exact.ks is not None
    assert metrics.approx_roc_auc(rows).first().roc_approx == pytest.approx(exact.roc, abs=0.005)


def test_reserved_column_and_quoted_line_breaks(spark, tmp_path):
    with pytest.raises(ValueError, match="source"):
        load_datasets(spark, spark.createDataFrame([(1, "x")], "obs_id int, source string"))
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    assert [r.note for r in read_delimited(spark, str(tmp_path / "notes.csv")).orderBy("id").collect()] == ["two\nlines", "one"]


def test_known_types_hold_for_text_files(spark, tmp_path):
    # Made-up file: digits that are text, quoted empties, and columns in another order.
    (tmp_path / "new.csv").write_text('Code|n|note\n007|"5"|""\n12||\n3|""|x\n')
    read = read_typed_delimited(spark, str(tmp_path / "new.csv"), "|", {"n": "double", "code": "string", "note": "string"})
    assert [tuple(r) for r in read.orderBy("Code").collect()] == [("007", 5.0, ""), ("12", None, None), ("3", None, "x")]


def test_exported_text_holds_the_scaled_rows(spark, sf0001):
    account_jobs.export_prepared_datasets(spark, sf0001)
    exported = account_jobs.export_prepared_datasets(spark, sf0001)  # replaces the first
    scaled = account_jobs.scale_features(spark, sf0001).select(exported.columns)
    assert exported.columns[:2] == ["dataset", "target"] and len(exported.columns) == 21
    assert same_rows(exported, scaled)
