"""The command line builds with the given options and scores with the bundle."""

from __future__ import annotations

from tabmodel.__main__ import main
from tabmodel.plans.build import read_manifest
from tabmodel.session import work_path


def test_build_then_score_from_the_command_line(spark, sf0001):
    out = work_path(spark, "test-cli", "build")
    main(["build", "--dev", f"{sf0001}/dev_accounts.parquet",
          "--oot1", f"{sf0001}/oot1_accounts.parquet", "--oot2", f"{sf0001}/oot2_accounts.parquet",
          "--out", out, "--models", "logistic", "--fill", "0.5"])
    manifest = read_manifest(spark, out)
    assert manifest["status"] == "complete" and manifest["models"] == ["logistic"]
    assert manifest["impute_with"] == 0.5
    scores = work_path(spark, "test-cli", "scores")
    main(["score", "--bundle", out, "--table", f"{sf0001}/score_accounts.parquet",
          "--out", scores])
    written = spark.read.parquet(scores)
    assert written.columns == ["obs_id", "score", "prediction"]
    assert written.count() == spark.read.parquet(f"{sf0001}/score_accounts.parquet").count()
