"""Build options: an out-of-time input equal to another, fitting on all
development rows, and a kept-variable list in place of column rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabmodel.config import BuildConfig
from tabmodel.plans import build as B
from tabmodel.session import work_path


def test_identical_out_of_time_input_is_scored_once(spark, sf001):
    dev = f"{sf001}/dev_accounts.parquet"
    oot1 = f"{sf001}/oot1_accounts.parquet"
    config = BuildConfig(models=("logistic",))
    root = work_path(spark, "test-builds", "same-oot")
    board = B.build_models(spark, B.BuildInputs(dev, oot1, oot1), config, root).collect()[0]
    scores = spark.read.parquet(f"{B.read_manifest(spark, root)['folder']}/scores")
    assert scores.where(F.col("dataset") == "oot2").count() == 0
    assert (board.roc_oot1, board.accuracy_oot1, board.ks_oot1) == \
        (board.roc_oot2, board.accuracy_oot2, board.ks_oot2)
    manifest = B.read_manifest(spark, root)
    assert manifest["same_as"] == {"oot2": "oot1"} and manifest["oot_fallback"] is False


def test_missing_out_of_time_input_uses_development_rows(spark, sf001):
    dev = f"{sf001}/dev_accounts.parquet"
    config = BuildConfig(models=("logistic",))
    root = work_path(spark, "test-builds", "fallback")
    B.build_models(spark, B.BuildInputs(dev, None, None), config, root)
    manifest = B.read_manifest(spark, root)
    assert manifest["oot_fallback"] is True and manifest["fallbacks"] == ["oot1", "oot2"]
    counts = {r.dataset: r["count"] for r in
              spark.read.parquet(f"{manifest['folder']}/prepared").groupBy("dataset").count().collect()}
    labelled = spark.read.parquet(dev).where("target IS NOT NULL").count()
    assert counts["oot1"] == counts["oot2"] == labelled


def test_variable_list_and_dev_fitting(spark, sf001):
    dev = f"{sf001}/dev_accounts.parquet"
    config = BuildConfig(models=("logistic",), fit_on="dev",
                         variable_list=("tenure_months", "contract_type", "MONTHLY_CHARGE",
                                        "no_such_column"))
    root = work_path(spark, "test-builds", "variables")
    B.build_models(spark, B.BuildInputs(dev, f"{sf001}/oot1_accounts.parquet",
                                        f"{sf001}/oot2_accounts.parquet"), config, root)
    manifest = B.read_manifest(spark, root)
    assert manifest["features"] == ["contract_type", "tenure_months", "monthly_charge"]
    assert manifest["char_vars"] == ["contract_type"]
