"""Feature drift against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmodel.operators.drift import population_stability, quantile_cuts
from tabmodel.plans import account_jobs


def index(base, other, category):
    if not category:
        cuts = [np.sort(base)[-(-i * len(base) // 10) - 1] for i in range(1, 10)]
        base, other = ([sum(c < v for c in cuts) for v in x] for x in (base, other))
    shares = [(max(np.mean(np.equal(other, b)), 1e-4), max(np.mean(np.equal(base, b)), 1e-4)) for b in {*base, *other}]
    return sum((a - e) * np.log(a / e) for a, e in shares)


def test_job_equals_numpy(spark, sf0001):
    found = {(r.dataset, r.feature): r.psi for r in account_jobs.feature_drift(spark, sf0001).collect()}
    rows = account_jobs.prepare_modelling_tables(spark, sf0001).toPandas()
    features = rows.columns[3:]
    assert {d for d, _ in found} == {"valid", "test", "oot1", "oot2", "score"} and len(found) == 5 * len(features) == 95
    text = {f.name for f in spark.read.parquet(f"{sf0001}/dev_accounts.parquet").schema if f.dataType.simpleString() == "string"}
    for dataset in ("valid", "test", "oot1", "oot2"):
        for f in features:
            base, other = (rows[f][rows.dataset == d].to_numpy() for d in ("train", dataset))
            assert found[dataset, f] == pytest.approx(index(base, other, f in text), abs=1e-9)
    assert min(found.values()) >= 0


def test_shift_ties_and_empty_input(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 2 == 0, "train").otherwise("new").alias("dataset"), F.lit(1.0).alias("same"),
                                    F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(F.col("id") + 500).cast("double").alias("moved"))
    psi = {r.feature: r.psi for r in population_stability(rows, ["same", "moved"], []).collect()}
    assert psi["same"] == 0 and psi["moved"] > 1
    assert quantile_cuts(rows.where("dataset = 'train'"), ["same"]) == {"same": [1.0] * 9}
    assert population_stability(rows.limit(0), ["same"], []).isEmpty()
