"""Jobs over the subscriber-account tables.

A folder of tables holds ``dev_accounts`` (development), ``oot1_accounts``
and ``oot2_accounts`` (out of time), ``score_accounts`` (new rows to score),
``label_feed`` (labels that arrive later), ``wide_accounts`` and
``variable_list``.  Each job takes ``(spark, tables_dir)`` and returns a
DataFrame.  Preparation and training are computed from the tables every time.
Validation and scoring load the saved build of the same settings and the same
files; if a file has changed or there is no build, a new one runs first.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabmodel.config import BuildConfig
from tabmodel.functions.columns import col
from tabmodel.operators import columns as colsel
from tabmodel.operators import metrics, models, profile, selection
from tabmodel.operators.drift import population_stability
from tabmodel.operators.prepare import (
    assemble_features as pack_features,
    assign_split,
    attach_target as join_labels,
    drop_unlabelled as labelled_rows,
    encoder_from_dictionary,
    fit_label_encoder as learn_dictionary,
    impute_constant as fill_numeric,
    label_encode as encode_strings,
    replace_encoded as put_indices_in_place,
)
from tabmodel.operators.ranking import assign_deciles
from tabmodel.plans import build as B
from tabmodel.session import materialize, work_path
from tabmodel.sources import readers, store

DEFAULTS = BuildConfig()
WIDE = BuildConfig(id_cols=("obs_id", "account_id"))
MODELLING_TABLES = ("dev_accounts", "oot1_accounts", "oot2_accounts")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return readers.read_parquet_table(spark, tables_dir, name)


def build_inputs(tables_dir: str) -> B.BuildInputs:
    """The three modelling inputs of a folder of account tables."""
    dev, oot1, oot2 = (readers.table_path(tables_dir, t) for t in MODELLING_TABLES)
    return B.BuildInputs(dev, oot1, oot2, dev_name="dev_accounts")


def _known_inputs(spark: SparkSession, tables_dir: str, config: BuildConfig) -> tuple[B.BuildInputs, str]:
    """The modelling inputs with their files' digest, and the folder for builds of them."""
    inputs = build_inputs(tables_dir)
    inputs = replace(inputs, files=B.files_digest(spark, inputs))
    return inputs, B.build_root(spark, tables_dir, config, files=inputs.files)


def default_build(spark: SparkSession, tables_dir: str,
                  config: BuildConfig = DEFAULTS) -> tuple[str, dict]:
    """Folder and manifest of the complete build of these tables' present files."""
    inputs, root = _known_inputs(spark, tables_dir, config)
    return root, B.ensure_build(spark, inputs, config, root)


def _prepared(spark: SparkSession, tables_dir: str, use_oot: bool = True) -> B.Prepared:
    return B.prepare(spark, replace(build_inputs(tables_dir), use_oot=use_oot), DEFAULTS)


def _importance(prepared: B.Prepared) -> DataFrame:
    train = prepared.rows.where(col("dataset") == F.lit("train"))
    return B.feature_importance(train, prepared.preparation.features, seed=DEFAULTS.seed,
                                target=DEFAULTS.target, max_bins_cap=DEFAULTS.max_bins_cap)


def training_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], dict]:
    """Prepared, scaled rows of all inputs, the top features, and inputs equal to others."""
    prepared = _prepared(spark, tables_dir)
    same_as = {k: v for k, v in prepared.bound.same_as.items() if v != "dev"}
    return B.scaled_rows(prepared), B.top_features(_importance(prepared), DEFAULTS.top_k), same_as


# ---------------------------------------------------------------- whole builds

def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, measure and select models; save models, reports and bundle."""
    inputs, root = _known_inputs(spark, tables_dir, DEFAULTS)
    return B.build_models(spark, inputs, DEFAULTS, root)


def _validation_scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    """Scores of every built model on the build's prepared rows, and inputs equal to others.

    The build belongs to the present files, so its stored rows are what preparing them again would give.
    """
    root, manifest = default_build(spark, tables_dir)
    scaled = B.stored_scaled_rows(spark, root)
    return reduce(DataFrame.unionByName, [
        B.score_rows(B.load_build_model(spark, root, manifest, m), m, scaled, DEFAULTS.key_col, DEFAULTS.target)
        for m in manifest["models"]]), manifest["same_as"]


def validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, accuracy and KS of every built model, scored anew on every dataset."""
    scores, same_as = _validation_scores(spark, tables_dir)
    measured = B.copy_reused_metrics(metrics.evaluate_scores(scores), same_as)
    return measured.select("model_type", "dataset", "rows", "roc", "accuracy", "ks")


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ROC points, confusion counts and gains tables of every built model; sum them up."""
    scores, same_as = _validation_scores(spark, tables_dir)
    scores, folder = materialize(scores), work_path(spark, "validation", uuid.uuid4().hex)
    measured, gains = metrics.evaluate_with_gains(scores)
    B.write_validation(scores, gains, same_as, folder)
    return B.validation_summary(spark, B.copy_reused_metrics(measured, same_as), folder)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest importance of every prepared feature on train rows, from the stored report."""
    found = _importance(_prepared(spark, tables_dir, use_oot=False)).select("name", "importance")
    return store.keep_report(found, work_path(spark, "importance", uuid.uuid4().hex), "importance")


def prepare_modelling_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, split, encoded and filled rows of all three inputs."""
    return _prepared(spark, tables_dir).rows


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows divided by train deviations."""
    return B.scaled_rows(_prepared(spark, tables_dir))


def export_prepared_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled rows as pipe-delimited text for trainers outside the cluster, read back from that text.

    The text of each dataset holds the target and the features only.  An
    export replaces the earlier one of the same tables.
    """
    prepared = _prepared(spark, tables_dir)
    rows = B.scaled_rows(prepared).select("dataset", DEFAULTS.target, *prepared.preparation.features)
    return store.export_delimited(rows, B.build_root(spark, tables_dir, DEFAULTS, "export"), by="dataset")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with the features packed into one array, table order."""
    prepared = _prepared(spark, tables_dir)
    return pack_features(prepared.rows, prepared.preparation.features, ["obs_id", "dataset", "target"])


def apply_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation learned on development rows, applied to the table to score."""
    learned = _prepared(spark, tables_dir, use_oot=False).preparation
    out = learned.model().transform(_table(spark, tables_dir, "score_accounts"))
    return out.select("obs_id", *learned.features)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stability index of every feature since training, for each dataset and for the table to score."""
    prepared = _prepared(spark, tables_dir)
    learned = prepared.preparation
    new = learned.unscaled_model().transform(_table(spark, tables_dir, "score_accounts"))
    rows = prepared.rows.select("dataset", *learned.features).unionByName(
        new.select(F.lit("score").alias("dataset"), *learned.features))
    return population_stability(rows, learned.features, learned.char_vars)


def scoring_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved manifest, reloaded in a fresh session as one row."""
    root, _ = default_build(spark, tables_dir)
    fresh = spark.newSession()
    manifest, _ = B.load_bundle(fresh, root)
    row = (manifest["final_vars"], manifest["id_vars"], manifest["char_vars"],
           manifest["num_vars"], float(manifest["impute_with"]), manifest["selected_model"],
           manifest["dev_table_name"], bool(manifest["oot_fallback"]))
    schema = ("final_vars array<string>, id_vars array<string>, char_vars array<string>, "
              "num_vars array<string>, impute_with double, selected_model string, "
              "dev_table_name string, oot_fallback boolean")
    return spark.createDataFrame([row], schema)


def score_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the new table by the Champion; lazy until rows are asked for."""
    root, _ = default_build(spark, tables_dir)
    return B.score_table(spark, root, _table(spark, tables_dir, "score_accounts"))


def score_with_model(spark: SparkSession, tables_dir: str,
                     model_type: str = "random_forest") -> DataFrame:
    """Scores of the new table by one named model of the build."""
    root, _ = default_build(spark, tables_dir)
    scored = B.score_table(spark, root, _table(spark, tables_dir, "score_accounts"), model_type)
    return scored.select("obs_id", F.lit(model_type).alias("model_type"), "score", "prediction")


def score_and_backtest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion scores of the new table measured against labels that arrived."""
    root, manifest = default_build(spark, tables_dir)
    scored = B.score_table(spark, root, _table(spark, tables_dir, "score_accounts"))
    labelled = join_labels(scored, _table(spark, tables_dir, "label_feed"))
    # Scored and joined once; the metrics and the sum of events both read the result.
    labelled = materialize(labelled.select(
        F.lit(manifest["selected_model"]).alias("model_type"), "obs_id", "target", "score", "prediction"))
    measured = metrics.evaluate_scores(labelled, ["model_type"], "score", "target", "obs_id",
                                       "prediction")
    events = labelled.groupBy("model_type").agg(F.sum(col("target").cast("long")).alias("events"))
    return measured.join(events, "model_type").select(
        "model_type", "rows", "events", "roc", "accuracy", "ks")


def score_account_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion score of each account's newest snapshot, in ten deciles, highest risk first."""
    root, _ = default_build(spark, tables_dir)
    scored = B.score_table(spark, root, _table(spark, tables_dir, "score_accounts"), keep=("account_id", "obs_id", "snapshot_date"))
    newest = scored.groupBy("account_id").agg(F.max(F.struct("snapshot_date", "obs_id", "score")).alias("last"))
    accounts = newest.select("account_id", "last.obs_id", "last.snapshot_date", "last.score")
    return assign_deciles(accounts, [], "score", "obs_id").select("account_id", "obs_id", "snapshot_date", "score", "decile")


def recheck_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model measured on newly labelled accounts, with a new choice of Champion.

    A model whose KS on them strays from its train KS counts one more unstable dataset.
    """
    root, manifest = default_build(spark, tables_dir)
    labelled = materialize(join_labels(_table(spark, tables_dir, "score_accounts"), _table(spark, tables_dir, "label_feed")))
    scores = materialize(reduce(DataFrame.unionByName, [
        B.score_table(spark, root, labelled, m, keep=("obs_id", "target")).withColumn("model_type", F.lit(m)) for m in manifest["models"]]))
    events = scores.groupBy("model_type").agg(F.sum(col("target").cast("long")).alias("events"))
    saved = store.read_report(spark, manifest["folder"], "leaderboard").select(
        "model_type", "ks_train", "counter", F.col("selected_model").alias("previous"))
    board = metrics.evaluate_scores(scores, ["model_type"]).join(events, "model_type").join(saved, "model_type")
    strays = F.coalesce(F.abs(F.col("ks") - F.col("ks_train")) > DEFAULTS.tolerance, F.lit(True)).cast("int")
    chosen = selection.champion_challenger(board.withColumn("counter", F.col("counter") + strays))
    return chosen.select("model_type", "rows", "events", "roc", "accuracy", "ks", "ks_train", "counter", "previous", "selected_model")


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each built model refitted in memory, saved twice, reloaded and compared."""
    scaled, features, _ = training_rows(spark, tables_dir)
    train = scaled.where(col("dataset") == F.lit("train"))
    test = scaled.where(col("dataset") == F.lit("test"))
    store_root = work_path(spark, "model-store", uuid.uuid4().hex)

    def round_trip(model_type: str) -> DataFrame:
        fitted = models.train_model(model_type, train, features, seed=DEFAULTS.seed)
        store.save_model(fitted, store_root, model_type)
        store.save_model(fitted, store_root, model_type)
        reloaded = store.load_model(store_root, model_type)
        first = models.score(fitted, test, keep=["obs_id", *features])
        first = first.select("obs_id", *features, F.col("score").alias("__s1"))
        both = models.score(reloaded, first, keep=["__s1"])
        return both.agg(F.lit(model_type).alias("model_type"),
                        F.count(F.lit(1)).alias("rows_compared"),
                        F.coalesce(F.max(F.abs(F.col("__s1") - F.col("score"))),
                                   F.lit(0.0)).alias("max_abs_diff"))

    with ThreadPoolExecutor(max_workers=max(1, len(DEFAULTS.models))) as pool:
        parts = list(pool.map(round_trip, DEFAULTS.models))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _train_job(spark: SparkSession, tables_dir: str, model_type: str) -> DataFrame:
    scaled, features, _ = training_rows(spark, tables_dir)
    train = scaled.where(col("dataset") == F.lit("train"))
    if model_type == "dense_network":
        fitted = models.train_dense_network(train, features, seed=DEFAULTS.seed).model
    else:
        fitted = models.train_model(model_type, train, features, seed=DEFAULTS.seed)
    folder = work_path(spark, "trained", uuid.uuid4().hex)
    store.save_model(fitted, folder, model_type)
    reloaded = store.load_model(folder, model_type)
    return B.score_rows(reloaded, model_type, scaled, "obs_id", "target")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised logistic regression, 10 iterations; scores of every row."""
    return _train_job(spark, tables_dir, "logistic")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of 10 trees of depth 5; scores of every row."""
    return _train_job(spark, tables_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees, 10 rounds of depth 5; scores of every row."""
    return _train_job(spark, tables_dir, "gradient_boosting")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision tree of depth 5; scores of every row."""
    return _train_job(spark, tables_dir, "decision_tree")


def train_neural_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptron with hidden layers of 3n and 2n units; scores of every row."""
    return _train_job(spark, tables_dir, "neural_network")


def train_dense_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 64-20-10 network with early stopping; scores of every row."""
    return _train_job(spark, tables_dir, "dense_network")


def dense_network_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense network build: train, score five datasets, quantile gains, one-row board."""
    from tabmodel.plans.dense import dense_network_build as run
    scaled, features, same_as = training_rows(spark, tables_dir)
    return run(spark, scaled, features, work_path(spark, "dense-network", uuid.uuid4().hex),
               seed=DEFAULTS.seed, same_as=same_as)


# ---------------------------------------------------------------- column choice

def _dev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "dev_accounts")


def select_modelling_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept feature columns with their role and missing fraction on train rows."""
    dev = _dev(spark, tables_dir)
    candidates = B.candidate_columns(dev, DEFAULTS)
    train = assign_split(labelled_rows(dev)).where(col("dataset") == F.lit("train"))
    prof = profile.drop_sparse_columns(profile.missing_profile(train, candidates),
                                       DEFAULTS.missing_limit)
    roles = dict(colsel.classify_columns(dev.schema))
    kept = {r.column_name: r.missing_fraction for r in prof.collect()}
    names = [c for c in candidates if c in kept]
    rows = [(c.lower(), "categorical" if roles[c] == colsel.CATEGORICAL else "numeric",
             float(kept[c]), i + 1) for i, c in enumerate(names)]
    return spark.createDataFrame(
        rows, "column_name string, role string, missing_fraction double, position int")


def _kept_columns(spark: SparkSession, tables_dir: str) -> tuple[list[str], list[str], DataFrame]:
    """(string, numeric) kept features and the labelled, split dev rows."""
    dev = _dev(spark, tables_dir)
    split = assign_split(labelled_rows(dev))
    train = split.where(col("dataset") == F.lit("train"))
    candidates = B.candidate_columns(dev, DEFAULTS)
    prof = profile.drop_sparse_columns(profile.missing_profile(train, candidates),
                                       DEFAULTS.missing_limit)
    keep = {r.column_name for r in prof.collect()}
    kept = [c for c in candidates if c in keep]
    chars, nums = colsel.split_by_role(dev.schema, kept)
    return chars, nums, split


def split_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, valid or test for each labelled development row."""
    split = assign_split(labelled_rows(_dev(spark, tables_dir)))
    return split.select("obs_id", "bucket", "dataset")


def fit_label_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value-to-index dictionaries of the string features, from train rows."""
    chars, _, split = _kept_columns(spark, tables_dir)
    train = split.where(col("dataset") == F.lit("train"))
    return learn_dictionary(train, chars).select("column_name", "value", "frequency", "idx")


def _encoder(spark: SparkSession, tables_dir: str):
    chars, nums, split = _kept_columns(spark, tables_dir)
    train = split.where(col("dataset") == F.lit("train"))
    dictionary = store.keep_report(learn_dictionary(train, chars), work_path(spark, "dictionaries"), name := uuid.uuid4().hex)
    return chars, nums, dictionary, encoder_from_dictionary(dictionary, chars, work_path(spark, "dictionaries", name))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first out-of-time table with string features replaced by indices."""
    chars, _, _, encoder = _encoder(spark, tables_dir)
    oot1 = _table(spark, tables_dir, "oot1_accounts").select("obs_id", *chars)
    return encode_strings(oot1, encoder, chars).select("obs_id", *chars)


def replace_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development rows with each string feature replaced by its index in place."""
    chars, _, _, encoder = _encoder(spark, tables_dir)
    dev = _dev(spark, tables_dir).select("obs_id", *chars, "tenure_months", "monthly_charge")
    return put_indices_in_place(encoder.transform(dev), chars)


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features as double with null and NaN set to 0."""
    _, nums, _ = _kept_columns(spark, tables_dir)
    dev = _dev(spark, tables_dir).select("obs_id", *nums)
    return fill_numeric(dev, nums, DEFAULTS.fill_value)


def unseen_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per out-of-time table and string feature: null and never-seen values."""
    chars, _, dictionary, _ = _encoder(spark, tables_dir)
    oot = None
    for name, label in (("oot1_accounts", "oot1"), ("oot2_accounts", "oot2")):
        part = _table(spark, tables_dir, name).select(*chars).withColumn("source", F.lit(label))
        oot = part if oot is None else oot.unionByName(part)
    return profile.unseen_category_profile(oot, dictionary, chars, ["source"]).select(
        "source", "column_name", "rows", "null_rows", "unseen_rows", "unseen_values")


def drop_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development rows with a label."""
    return labelled_rows(_dev(spark, tables_dir))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and share of every development column."""
    return profile.missing_profile(_dev(spark, tables_dir))


def missing_profile_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing counts and shares per source table, side by side."""
    out = None
    for name, label in zip(MODELLING_TABLES, ("dev", "oot1", "oot2")):
        part = profile.missing_profile(_table(spark, tables_dir, name))
        part = part.select(F.lit(label).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of labelled development rows missing at most 75% of the time."""
    labelled = labelled_rows(_dev(spark, tables_dir)).drop("target")
    return profile.drop_sparse_columns(profile.missing_profile(labelled), 0.75).select(
        "column_name", "missing_fraction")


def classify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every development column."""
    return spark.createDataFrame(colsel.classify_columns(_dev(spark, tables_dir).schema),
                                 "column_name string, role string")


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type and place of every development column."""
    return readers.describe_columns(_dev(spark, tables_dir))


def drop_temporal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns left after removing dates, timestamps and the target."""
    names = colsel.drop_temporal_columns(_dev(spark, tables_dir).schema, "target")
    return colsel.names_frame(spark, names)


def include_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates kept by the include rules of this report."""
    base = colsel.drop_temporal_columns(_dev(spark, tables_dir).schema, "target")
    kept = colsel.include_columns(base, ["market", "Tenure_Months"], ["late"], ["_90d"])
    return colsel.names_frame(spark, kept)


def exclude_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates left after this report's include and exclude rules."""
    base = colsel.drop_temporal_columns(_dev(spark, tables_dir).schema, "target")
    inc = colsel.include_columns(base, [], ["avg", "promo", "late"], ["_key"])
    kept = colsel.exclude_columns(inc, ["promo_amt"], ["AVG"], ["_key"])
    return colsel.names_frame(spark, kept)


def resolve_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates plus always-added columns, minus identifiers."""
    dev = _dev(spark, tables_dir)
    base = colsel.drop_temporal_columns(dev.schema, "target")
    kept = colsel.resolve_features(dev.columns, base, [" total_charges", "device_count"],
                                   ["obs_id", "account_id ", "household_key"])
    return colsel.names_frame(spark, kept)


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The development table projected to four features and the target."""
    return readers.read_table(spark, readers.table_path(tables_dir, "dev_accounts"),
                              ["tenure_months", "monthly_charge", "plan_tier", "contract_type"],
                              "target")


def load_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the three modelling inputs with their source label."""
    inputs = build_inputs(tables_dir)
    return readers.load_datasets(spark, inputs.dev, inputs.oot1, inputs.oot2).rows


def read_variable_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of a kept-variable list and whether the wide table has them."""
    names = readers.read_variable_list(_table(spark, tables_dir, "variable_list"))
    wide = {c.lower() for c in _table(spark, tables_dir, "wide_accounts").columns}
    present = F.col("variable").isin(sorted(wide)) if wide else F.lit(False)
    return names.select("variable", present.alias("in_table"))


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the three modelling inputs and the table to score."""
    tables = {t: _table(spark, tables_dir, t) for t in (*MODELLING_TABLES, "score_accounts")}
    return profile.validate_inputs(tables, tables["dev_accounts"])


def attach_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to score joined with the labels that arrived for them."""
    return join_labels(_table(spark, tables_dir, "score_accounts"),
                       _table(spark, tables_dir, "label_feed"))


def reduce_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A kept-variable list of at most 300 columns for the wide table."""
    return B.reduce_table(spark, readers.table_path(tables_dir, "wide_accounts"), WIDE)


def build_wide_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the wide table to a kept-variable list, then build models on that list.

    There are no out-of-time tables, so development rows stand in for them.
    """
    folder = work_path(spark, "wide-builds", uuid.uuid4().hex)
    listed = store.keep_report(reduce_wide_table(spark, tables_dir), folder, "variable_list")
    names = tuple(sorted(r.variable for r in readers.read_variable_list(listed).collect()))
    inputs = B.BuildInputs(readers.table_path(tables_dir, "wide_accounts"), dev_name="wide_accounts")
    return B.build_models(spark, inputs, replace(WIDE, variable_list=names), folder)
