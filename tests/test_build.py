"""The model build and everything that depends on trained models.

Trained values are never pinned: forests sample by partition.  The tests
check laws instead -- AUC floors, the selection rule, score ranges, reloads
that score identically, importances that sum to one.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmodel.config import DATASETS
from tabmodel.plans import account_jobs

from conftest import duckdb_query


@pytest.fixture(scope="module")
def board(spark, sf001):
    return account_jobs.build_models(spark, sf001).collect()


def test_build_ranks_models_by_stability_then_ks(board):
    assert {r.model_type for r in board} == {"logistic", "random_forest"}
    for r in board:
        assert r.roc_test >= 0.70
        counter = sum(1 for d in DATASETS
                      if r.ks_train is None or r[f"ks_{d}"] is None
                      or abs(r.ks_train - r[f"ks_{d}"]) > 3.0)
        assert r.counter == counter
    ordered = sorted(board, key=lambda r: (r.counter, -(r.ks_train or -1e9), r.model_type))
    assert [r.selected_model for r in ordered] == ["Champion", "Challenger"]


def test_validate_models_laws(spark, sf001, board):
    rows = account_jobs.validate_models(spark, sf001).collect()
    assert len(rows) == 10
    for r in rows:
        assert 0 <= r.roc <= 1 and 0 <= r.accuracy <= 1 and 0 <= r.ks <= 100
        if r.dataset == "test":
            assert r.roc >= 0.70


def test_importance_sums_to_one_with_signal_on_top(spark, sf001, board):
    rows = account_jobs.feature_importance(spark, sf001).collect()
    assert len(rows) == 19 and len({r.name for r in rows}) == 19
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    top5 = {r.name for r in sorted(rows, key=lambda r: -r.importance)[:5]}
    assert {"contract_type", "tenure_months"} & top5


def test_scoring_bundle_manifest(spark, sf001, board):
    row = account_jobs.scoring_bundle(spark, sf001).collect()[0]
    assert row.id_vars == ["obs_id", "account_id", "household_key"]
    assert row.char_vars == ["market", "plan_tier", "contract_type", "channel", "region_zone",
                             "credit_band"]
    assert sorted(row.final_vars) == sorted(row.char_vars + row.num_vars)
    assert row.impute_with == 0.0 and row.oot_fallback is False
    assert row.dev_table_name == "dev_accounts"
    champion = [r.model_type for r in board if r.selected_model == "Champion"]
    assert row.selected_model == champion[0]


def test_reloaded_preprocessing_replays_the_prepared_rows(spark, sf001, board):
    prepared = account_jobs.prepare_modelling_tables(spark, sf001)
    scaled = account_jobs.scale_features(spark, sf001)
    assert prepared.count() == scaled.count()
    replay = account_jobs.apply_preprocessing(spark, sf001)
    assert replay.count() == spark.read.parquet(f"{sf001}/score_accounts.parquet").count()
    assert replay.columns[0] == "obs_id" and len(replay.columns) == 20


def test_scores_are_probabilities_and_deterministic(spark, sf001, board):
    scored = account_jobs.score_champion(spark, sf001)
    stats = scored.agg(F.min("score"), F.max("score"), F.count(F.lit(1))).collect()[0]
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == spark.read.parquet(f"{sf001}/score_accounts.parquet").count()
    again = account_jobs.score_champion(spark, sf001)
    assert scored.exceptAll(again).isEmpty()
    bad = scored.where((F.col("score") > 0.5) != (F.col("prediction") == 1.0)).count()
    assert bad == 0


def test_unknown_model_name_is_an_error(spark, sf001, board):
    with pytest.raises(ValueError):
        account_jobs.score_with_model(spark, sf001, model_type="no_such_model")


def test_saved_models_score_exactly_as_in_memory(spark, sf001, board):
    rows = account_jobs.model_store(spark, sf001).collect()
    assert {r.model_type for r in rows} == {"logistic", "random_forest"}
    for r in rows:
        assert r.rows_compared > 0 and r.max_abs_diff == 0.0


@pytest.mark.parametrize("job", ["train_decision_tree", "train_gradient_boosting"])
def test_tree_models_meet_the_auc_floor(spark, sf001, board, job):
    from tabmodel.operators.metrics import roc_auc

    scored = getattr(account_jobs, job)(spark, sf001)
    test_auc = roc_auc(scored.where(F.col("dataset") == "test")).collect()[0].roc
    assert test_auc >= 0.70
    ranges = scored.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= ranges[0] <= ranges[1] <= 1.0
    if job == "train_decision_tree":
        assert scored.select("score").distinct().count() <= 32


@pytest.mark.parametrize("job", ["train_logistic", "train_random_forest", "train_neural_network", "train_dense_network"])
def test_models_meet_the_auc_floor_on_every_row(spark, sf001, job):
    from tabmodel.operators.metrics import roc_auc

    scored = getattr(account_jobs, job)(spark, sf001)
    assert roc_auc(scored.where(F.col("dataset") == "test")).first().roc >= 0.70
    assert scored.where("score is null or score < 0 or score > 1 or (score > 0.5) <> (prediction = 1)").isEmpty()
    labelled = sum(spark.read.parquet(f"{sf001}/{t}.parquet").where("target is not null").count() for t in account_jobs.MODELLING_TABLES)
    assert scored.count() == labelled


def test_same_seed_gives_the_same_scores(spark, sf001):
    from tabmodel.operators import models

    scaled, features, _ = account_jobs.training_rows(spark, sf001)
    train, test = (scaled.where(F.col("dataset") == d) for d in ("train", "test"))
    for kind in ("logistic", "random_forest"):
        first, again = (models.score(models.train_model(kind, train, features, seed=5), test, keep=["obs_id"]) for _ in range(2))
        far = first.distinct().join(again.distinct().withColumnRenamed("score", "other"), "obs_id").where("abs(score - other) > 1e-9")
        assert far.isEmpty()


def test_named_model_scores_every_new_row(spark, sf001, board):
    champion = next(r.model_type for r in board if r.selected_model == "Champion")
    named = account_jobs.score_with_model(spark, sf001, champion)
    assert {r.model_type for r in named.select("model_type").distinct().collect()} == {champion}
    chosen = account_jobs.score_champion(spark, sf001).select("obs_id", "score", "prediction")
    assert named.drop("model_type").exceptAll(chosen).isEmpty() and named.count() == chosen.count()


def test_dense_network_build_measures_every_dataset(spark, sf001):
    row = account_jobs.dense_network_build(spark, sf001).first()
    assert all(0.65 <= row[f"roc_{d}"] <= 1 and 0 <= row[f"accuracy_{d}"] <= 1 for d in DATASETS)
    assert row.roc_test >= 0.70


def test_validation_equals_the_build_on_stored_rows(spark, sf001, board):
    measured = {(r.model_type, r.dataset): r for r in account_jobs.validate_models(spark, sf001).collect()}
    for r in board:
        assert all(measured[r.model_type, d].roc == pytest.approx(r[f"roc_{d}"]) for d in DATASETS)
        assert measured[r.model_type, "train"].roc == pytest.approx(r.roc_train)


def test_backtest_counts_come_from_the_tables(spark, sf001, board):
    row = account_jobs.score_and_backtest_labels(spark, sf001).collect()[0]
    expected = duckdb_query(sf001, "SELECT count(*), sum(l.target) FROM score_accounts s JOIN "
                                   "(SELECT DISTINCT obs_id, target FROM label_feed) l "
                                   "USING (obs_id)")[1][0]
    assert (row.rows, row.events) == expected


def test_wide_table_shrinks_to_a_readable_variable_list(spark, sf001):
    from tabmodel.sources.readers import read_variable_list

    kept = account_jobs.reduce_wide_table(spark, sf001)
    assert 0 < kept.count() <= 300
    names = {r.variable for r in read_variable_list(kept).collect()}
    wide = {c.lower() for c in spark.read.parquet(f"{sf001}/wide_accounts.parquet").columns}
    assert names <= wide


def test_reloaded_bundle_reproduces_development_rows_exactly(spark, sf001, board):
    from tabmodel.plans import build as B

    root, manifest = account_jobs.default_build(spark, sf001)
    _, preprocessing = B.load_bundle(spark.newSession(), root)
    dev = spark.read.parquet(f"{sf001}/dev_accounts.parquet").where("target IS NOT NULL")
    replayed = preprocessing.transform(dev).select("obs_id", *manifest["features"])
    original = account_jobs.scale_features(spark, sf001).where(
        F.col("dataset").isin("train", "valid", "test")).select("obs_id", *manifest["features"])
    assert replayed.exceptAll(original).isEmpty() and original.exceptAll(replayed).isEmpty()


def test_reports_are_stored_and_read_back_equal(spark, sf001):
    from tabmodel.plans import scored_reports

    rows = {r.report: r for r in scored_reports.write_reports(spark, sf001).collect()}
    assert set(rows) == {"leaderboard", "gains"}
    assert all(r.equal for r in rows.values())
    assert rows["leaderboard"].rows == 5 and rows["gains"].rows == 250


def test_validation_report_agrees_with_its_stored_parts(spark, sf001, board):
    rows = account_jobs.validation_report(spark, sf001).collect()
    measured = {(r.model_type, r.dataset): r for r in account_jobs.validate_models(spark, sf001).collect()}
    assert len(rows) == len(measured) == 10
    for r in rows:
        same = measured[r.model_type, r.dataset]
        assert (r.rows, r.roc, r.ks) == (same.rows, same.roc, same.ks)
        assert r.tp + r.fn == r.events and r.tp + r.fp + r.fn + r.tn == r.rows and r.accuracy == same.accuracy
        assert 2 <= r.roc_points <= r.rows + 1


def test_build_stores_roc_points_and_confusion_counts(spark, sf001, board):
    _, manifest = account_jobs.default_build(spark, sf001)
    points = spark.read.parquet(f"{manifest['folder']}/roc_points").where("model_type = 'logistic' and dataset = 'test'")
    curve = sorted((r.fpr, r.tpr) for r in points.collect())
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(next(r.roc_test for r in board if r.model_type == "logistic"), abs=1e-9)
    assert spark.read.parquet(f"{manifest['folder']}/confusion").count() == 2 * 5 * 4
    assert spark.read.parquet(f"{manifest['folder']}/gains").where("is_peak").count() >= 10


def test_account_deciles_hold_each_account_once(spark, sf001, board):
    rows = account_jobs.score_account_deciles(spark, sf001).collect()
    newest = duckdb_query(sf001, "SELECT account_id, arg_max(obs_id, (snapshot_date, obs_id)) FROM score_accounts GROUP BY account_id")[1]
    assert sorted((r.account_id, r.obs_id) for r in rows) == sorted(newest)
    ordered = sorted(rows, key=lambda r: (-r.score, r.obs_id))
    assert [r.decile for r in ordered] == sorted(r.decile for r in rows)
    sizes = [sum(r.decile == d for r in rows) for d in range(1, 11)]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_champion_is_rechecked_on_new_labels(spark, sf001, board):
    rows = {r.previous: r for r in account_jobs.recheck_champion(spark, sf001).collect()}
    old, tested = rows["Champion"], account_jobs.score_and_backtest_labels(spark, sf001).first()
    assert (old.rows, old.events, old.roc, old.accuracy, old.ks) == (tested.rows, tested.events, tested.roc, tested.accuracy, tested.ks)
    saved = {r.model_type: r.counter for r in board}
    assert all(r.counter == saved[r.model_type] + (abs(r.ks - r.ks_train) > 3.0) for r in rows.values())
    assert {r.selected_model for r in rows.values()} == {"Champion", "Challenger"}


def test_wide_build_uses_its_own_list_and_development_rows(spark, sf001):
    for r in account_jobs.build_wide_models(spark, sf001).collect():
        assert (r.roc_oot1, r.accuracy_oot1, r.ks_oot1) == (r.roc_oot2, r.accuracy_oot2, r.ks_oot2)
