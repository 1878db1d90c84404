"""The model build: from raw development and out-of-time tables to a
leaderboard, saved models, reports and a scoring bundle.

Steps, each a Spark job over the whole input:

1. bind the inputs and check them (labels, required columns);
2. drop unlabelled rows; split development rows by a seeded key hash;
3. choose candidate columns from the schema, drop sparse ones (missing
   rates on train rows), learn dictionaries on train rows;
4. write the prepared (encoded, filled) table once and read it back;
5. learn deviations on train rows; rank features with a forest; keep top k;
6. train each model on scaled train rows, save it, score all five datasets;
7. measure every model on every dataset in one grouped pass, pick Champion
   and Challenger, write reports, and finally the manifest.

Every build writes to a run folder of its own and adds its manifest last, so
a stopped build is never seen, and results of an earlier one can still be read
while and after a new one runs.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabmodel.config import BuildConfig
from tabmodel.functions.columns import col, resolve_name
from tabmodel.functions.hashing import SPLIT_BUCKETS, split_bucket
from tabmodel.operators import columns as colsel
from tabmodel.operators import metrics, models, profile, selection
from tabmodel.operators.importance import feature_importance, reduce_wide_table, top_features
from tabmodel.operators.prepare import (
    Preparation,
    drop_unlabelled,
    encoder_from_dictionary,
    fit_deviations,
    fit_label_encoder,
)
from tabmodel.operators.transformers import ScaleBySd
from tabmodel.session import materialize, timed, work_path
from tabmodel.sources.readers import BoundDatasets, list_files, load_datasets
from tabmodel.sources.store import keep_report, load_model, read_report, save_model, write_report

SOURCE = "source"
DATASET = "dataset"
# Layout version of a build folder; a change makes older folders unused.
BUILD_FORMAT = 6


@dataclass(frozen=True)
class BuildInputs:
    """The three modelling inputs (tables, Parquet paths or DataFrames)."""

    dev: object
    oot1: object = None
    oot2: object = None
    dev_name: str = "dev"
    # False prepares development rows only, e.g. to rank columns of a table
    # that has no out-of-time companions.
    use_oot: bool = True
    # Digest of the input files, noted in the manifest.
    files: str = ""


@dataclass
class Prepared:
    """Everything the preparation learned, plus the prepared rows."""

    rows: DataFrame
    preparation: Preparation
    dictionary: DataFrame
    missing: DataFrame
    bound: BoundDatasets
    id_vars: list[str] = field(default_factory=list)
    # Type of every development column, for reading text files to score.
    column_types: dict = field(default_factory=dict)


def files_digest(spark: SparkSession, inputs: BuildInputs) -> str:
    """Digest of the input files: it changes with any file's path, size or time of change.

    Files are listed, not read.
    """
    found = []
    for source in (inputs.dev, inputs.oot1, inputs.oot2):
        if source is not None:
            listed = list_files(spark, source).select("path", "length", "modificationTime")
            found.append(listed.agg(F.bit_xor(F.xxhash64("*")), F.count(F.lit(1))).first())
    return hashlib.sha1(repr([tuple(r) for r in found]).encode()).hexdigest()


def build_root(spark: SparkSession, tables_dir: str, config: BuildConfig, name: str = "build",
               files: str = "") -> str:
    """Output folder for builds of the tables in ``tables_dir`` as their files are now."""
    key = f"{BUILD_FORMAT}|{tables_dir.rstrip('/')}|{config.describe()}|{files}"
    digest = hashlib.sha1(key.encode()).hexdigest()
    return work_path(spark, "builds", f"{name}-{digest[:16]}")


# ---------------------------------------------------------------- columns

def candidate_columns(df: DataFrame, config: BuildConfig) -> list[str]:
    """Feature candidates by the column rules, before the missing-value filter.

    A kept-variable list replaces the include and exclude rules.  Only
    string, numeric and boolean columns can be features; identifiers and the
    target never are.
    """
    schema = df.schema
    if config.variable_list is not None:
        wanted = {v.strip().lower() for v in config.variable_list if v and v.strip()}
        base = [c.lower() for c in df.columns if c.lower() in wanted]
    else:
        base = colsel.drop_temporal_columns(schema, config.target)
        base = colsel.include_columns(base, config.include_names, config.include_prefixes,
                                      config.include_suffixes)
        base = colsel.exclude_columns(base, config.exclude_names, config.exclude_prefixes,
                                      config.exclude_suffixes)
    resolved = colsel.resolve_features(df.columns, base, config.add_cols, config.id_cols)
    usable = {c.lower() for c in colsel.usable_feature_columns(schema, config.target,
                                                               config.id_cols)}
    out = [resolve_name(df.columns, c) for c in resolved if c in usable]
    if not out:
        raise ValueError("no feature column remains after the column rules")
    return out


# ---------------------------------------------------------------- preparation

def label_and_split(bound: BoundDatasets, config: BuildConfig) -> DataFrame:
    """Labelled rows with their dataset: train/valid/test by key hash for
    development rows, the source label for out-of-time rows."""
    labelled = drop_unlabelled(bound.rows, config.target)
    reused = list(bound.same_as)
    if reused:
        # A source identical to an earlier one is scored once; its metrics
        # are copied later.
        keep_twins = [k for k, v in bound.same_as.items() if v == "dev"]
        skip = [k for k in reused if k not in keep_twins]
        if skip:
            labelled = labelled.where(~col(SOURCE).isin(skip))
    train_cut = int(round(config.train_fraction * SPLIT_BUCKETS))
    valid_cut = int(round((config.train_fraction + config.valid_fraction) * SPLIT_BUCKETS))
    bucket = split_bucket(config.key_col, config.seed)
    dataset = (F.when(col(SOURCE) != F.lit("dev"), col(SOURCE))
               .when(bucket < train_cut, F.lit("train"))
               .when(bucket < valid_cut, F.lit("valid"))
               .otherwise(F.lit("test")))
    return labelled.withColumn(DATASET, dataset)


def prepare(spark: SparkSession, inputs: BuildInputs, config: BuildConfig,
            root: str | None = None, check: bool = False) -> Prepared:
    """Bind, label, split, choose columns, fit dictionaries and prepare rows.

    With ``root`` the prepared rows, the dictionaries and the missing-value
    profile are written there and read back, which also cuts the lineage.
    """
    bound = load_datasets(spark, inputs.dev, inputs.oot1, inputs.oot2, SOURCE)
    if check:
        check_columns(bound, config)
    rows = label_and_split(bound, config)
    if not inputs.use_oot:
        rows = rows.where(col(SOURCE) == F.lit("dev"))
    dev_df = bound.rows.where(col(SOURCE) == F.lit("dev"))
    candidates = candidate_columns(dev_df.drop(SOURCE), config)
    fit_rows = rows.where(col(DATASET) == F.lit("train")) if config.fit_on == "train" \
        else rows.where(col(SOURCE) == F.lit("dev"))
    with timed("missing profile"):
        missing = profile.missing_profile(fit_rows, candidates)
        missing = keep_report(missing, root, "missing_profile") if root else materialize(missing)
        keep = {r.column_name for r in
                profile.drop_sparse_columns(missing, config.missing_limit).collect()}
    kept = [c for c in candidates if c in keep]
    if not kept:
        raise ValueError("every candidate column is missing more often than the limit")
    char_vars, num_vars = colsel.split_by_role(rows.schema, kept)
    with timed("dictionaries"):
        home = root or work_path(spark, "preparations", uuid.uuid4().hex)
        dictionary = keep_report(fit_label_encoder(fit_rows, char_vars), home, "dictionary")
        encoder = encoder_from_dictionary(dictionary, char_vars, f"{home}/dictionary", spread_by=kept)
    prep = Preparation(char_vars, num_vars, kept, float(config.fill_value), encoder)
    key, target = config.key_col, config.target
    prepared = prep.unscaled_model().transform(rows).select(
        col(key), col(DATASET), col(target), *[col(c) for c in kept])
    with timed("prepared rows"):
        if root is not None:
            prepared = keep_report(prepared, root, "prepared")
        else:
            prepared = materialize(prepared)
    if check:
        check_labels(prepared, config)
    train = prepared.where(col(DATASET) == F.lit("train"))
    with timed("deviations"):
        prep.deviations = fit_deviations(train, kept)
    ids = [c for c in config.id_cols if c.strip().lower() in {x.lower() for x in dev_df.columns}]
    types = {f.name.lower(): f.dataType.simpleString() for f in dev_df.drop(SOURCE).schema.fields}
    return Prepared(prepared, prep, dictionary, missing, bound, ids, types)


def scaled_rows(prepared: Prepared) -> DataFrame:
    """Prepared rows with every feature divided by its train deviation."""
    prep = prepared.preparation
    return ScaleBySd(inputCols=prep.features, sds=prep.deviations).transform(prepared.rows)


# ---------------------------------------------------------------- training

def score_rows(model: PipelineModel, model_type: str, rows: DataFrame,
               key_col: str, target: str) -> DataFrame:
    """Scores of one model: (model_type, dataset, key, target, score, prediction)."""
    scored = models.score(model, rows, keep=[DATASET, key_col, target])
    return scored.select(F.lit(model_type).alias("model_type"), col(DATASET), col(key_col),
                         col(target), "score", "prediction")


def _fit_one(model_type: str, train: DataFrame, features: list[str],
             config: BuildConfig, root: str) -> PipelineModel:
    with timed(f"train {model_type}"):
        if model_type == "dense_network":
            model = models.train_dense_network(train, features, seed=config.seed,
                                               target=config.target,
                                               key_col=config.key_col).model
        else:
            model = models.train_model(model_type, train, features, seed=config.seed,
                                       target=config.target)
        save_model(model, root, model_type)
    return model


def train_and_score(scaled: DataFrame, features: list[str], model_types, config: BuildConfig,
                    root: str) -> DataFrame:
    """Train each model on train rows, save it, and score every row.

    The models are fitted side by side from a few driver threads: each fit
    is a chain of small cluster jobs, so running them together keeps the
    executors busy instead of waiting on one model's iterations at a time.
    """
    train = scaled.where(col(DATASET) == F.lit("train"))
    with ThreadPoolExecutor(max_workers=max(1, len(model_types))) as pool:
        fitted = list(pool.map(lambda m: _fit_one(m, train, features, config, root),
                               model_types))
    parts = [score_rows(model, m, scaled, config.key_col, config.target)
             for m, model in zip(model_types, fitted)]
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return scores


def copy_reused_metrics(measured: DataFrame, same_as: dict) -> DataFrame:
    """Metric rows for datasets whose input equals an earlier one's."""
    out = measured
    for label, twin in same_as.items():
        if twin == "dev" or label == "dev":
            continue
        out = out.unionByName(measured.where(col(DATASET) == F.lit(twin))
                              .withColumn(DATASET, F.lit(label)))
    return out


def leaderboard(measured: DataFrame, config: BuildConfig) -> DataFrame:
    """Leaderboard with counter and Champion/Challenger from metric rows."""
    long = selection.metrics_to_long(measured.drop("rows"))
    picked = selection.select_champion(long, config.metric, config.baseline, config.tolerance)
    return picked.select("model_type", *selection.LEADERBOARD_COLUMNS, "counter",
                         "selected_model")


def write_validation(scores: DataFrame, gains: DataFrame, same_as: dict, folder: str) -> None:
    """Store ROC points, confusion counts and gains tables of every model and dataset."""
    peak = F.max("spread").over(Window.partitionBy("model_type", DATASET))  # ten rows each
    reports = {"roc_points": metrics.roc_curve(scores), "confusion": metrics.confusion_matrix(scores),
               "gains": gains.withColumn("is_peak", F.col("spread") == peak)}
    for name, report in reports.items():
        write_report(copy_reused_metrics(report, same_as), folder, name)


def validation_summary(spark: SparkSession, measured: DataFrame, folder: str) -> DataFrame:
    """One row per model and dataset from stored validation reports and metric rows."""
    cell = lambda actual, predicted: F.sum(F.when(
        (F.col("actual") == actual) & (F.col("predicted") == predicted), F.col("rows")).otherwise(0))
    keys = ["model_type", DATASET]
    counts = read_report(spark, folder, "confusion").groupBy(*keys).agg(
        F.sum("rows").alias("rows"), cell(1, 1).alias("tp"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(0, 0).alias("tn"))
    points = read_report(spark, folder, "roc_points").groupBy(*keys).agg(F.count(F.lit(1)).alias("roc_points"))
    return (metrics.rates_from_counts(counts, keys).join(measured.select(*keys, "roc", "ks"), keys).join(points, keys)
            .select(*keys, "rows", (F.col("tp") + F.col("fn")).alias("events"), "tp", "fp", "fn", "tn",
                    "accuracy", "precision", "recall", "f1", "roc", "ks", "roc_points"))


def reduce_table(spark: SparkSession, table, config: BuildConfig) -> DataFrame:
    """Kept-variable list of at most ``config.width_limit`` columns for a wide table."""
    prepared = prepare(spark, BuildInputs(table, use_oot=False), config)
    train = prepared.rows.where(col(DATASET) == F.lit("train"))
    return reduce_wide_table(train, prepared.preparation.features, prepared.preparation.char_vars,
                             config.width_limit, config.target)


# ---------------------------------------------------------------- manifest

def write_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Add a one-row JSON manifest beside earlier ones."""
    text = json.dumps(manifest | {"finished": time.time()}, sort_keys=True)
    spark.createDataFrame([(text,)], "manifest string").coalesce(1).write.mode(
        "append").text(f"{root}/manifest")


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The latest manifest of a build folder, or None if it has none."""
    try:
        rows = spark.read.text(f"{root}/manifest").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return max((json.loads(r[0]) for r in rows), key=lambda m: m["finished"], default=None)


def check_columns(bound: BoundDatasets, config: BuildConfig) -> None:
    """Stop a build whose inputs lack development columns; only schemas are read."""
    dev_cols = {c.lower() for c in bound.columns["dev"]} - {config.target.lower()}
    missing = {label: sorted(dev_cols - {c.lower() for c in cols})
               for label, cols in bound.columns.items()}
    missing = {k: v for k, v in missing.items() if v}
    if missing:
        raise ValueError(f"inputs lack development columns: {missing}")


def check_labels(prepared: DataFrame, config: BuildConfig) -> None:
    """Stop a build with labels other than 0, 1 and null.

    They are counted in the stored rows, of which only two columns are read, not in the inputs.
    """
    good = F.coalesce(col(config.target).try_cast("double").isin(0.0, 1.0), F.lit(False))
    source = F.when(col(DATASET).isin("train", "valid", "test"), "dev").otherwise(col(DATASET))
    bad = {r[0]: r[1] for r in prepared.where(~good).groupBy(source).count().collect()}
    if bad:
        raise ValueError(f"targets other than 0 and 1 per input: {bad}")


# ---------------------------------------------------------------- the build

def build_models(spark: SparkSession, inputs: BuildInputs, config: BuildConfig,
                 root: str) -> DataFrame:
    """Run a whole build into a new folder under ``root`` and return its leaderboard."""
    if inputs.dev is None:
        raise ValueError("a development input is required")
    home, build_id = root, uuid.uuid4().hex
    root = f"{home}/runs/{build_id}"
    prepared = prepare(spark, inputs, config, root, check=True)
    prep = prepared.preparation
    with timed("feature importance"):
        importance = feature_importance(
            prepared.rows.where(col(DATASET) == F.lit("train")), prep.features,
            seed=config.seed, target=config.target, max_bins_cap=config.max_bins_cap)
        importance = keep_report(importance, root, "importance")
    final_vars = top_features(importance, config.top_k)
    scaled = scaled_rows(prepared)
    scores = train_and_score(scaled, final_vars, config.models, config, root)
    with timed("scoring"):
        scores = keep_report(scores, root, "scores")
    with timed("evaluation"):
        measured, gains = metrics.evaluate_with_gains(scores, ("model_type", DATASET), "score",
                                                      config.target, config.key_col,
                                                      "prediction")
        measured = keep_report(copy_reused_metrics(measured, prepared.bound.same_as), root,
                               "metrics")
    board = keep_report(leaderboard(measured, config), root, "leaderboard")
    with timed("validation reports"):
        write_validation(scores, gains, prepared.bound.same_as, root)
    prep.model().write().overwrite().save(f"{root}/preprocessing")
    picked = {r.selected_model: r.model_type for r in board.collect() if r.selected_model}
    write_manifest(spark, home, {
        "status": "complete",
        "build_id": build_id,
        "folder": root,
        "input_files": inputs.files,
        "final_vars": final_vars,
        "id_vars": list(config.id_cols),
        "char_vars": prep.char_vars,
        "num_vars": prep.num_vars,
        "features": prep.features,
        "impute_with": float(config.fill_value),
        "selected_model": picked.get("Champion"),
        "challenger": picked.get("Challenger"),
        "models": list(config.models),
        "dev_table_name": inputs.dev_name,
        "oot_fallback": bool(prepared.bound.fallbacks),
        "fallbacks": list(prepared.bound.fallbacks),
        "same_as": {k: v for k, v in prepared.bound.same_as.items() if v != "dev"},
        "target": config.target,
        "key_col": config.key_col,
        "column_types": prepared.column_types,
    })
    return spark.read.parquet(f"{root}/leaderboard")


_BUILD_LOCKS: dict = {}
_LOCKS_GUARD = threading.Lock()


def ensure_build(spark: SparkSession, inputs: BuildInputs, config: BuildConfig,
                 root: str) -> dict:
    """Reuse a complete build in ``root``, or run one; return its manifest.

    Callers in one process that ask for the same folder at once wait for a
    single build instead of writing the folder twice.
    """
    with _LOCKS_GUARD:
        lock = _BUILD_LOCKS.setdefault(root, threading.Lock())
    with lock:
        manifest = read_manifest(spark, root)
        if manifest is None or manifest.get("status") != "complete":
            build_models(spark, inputs, config, root)
            manifest = read_manifest(spark, root)
    return manifest


# ---------------------------------------------------------------- scoring

# Loaded bundles by (session, folder, build id).  A build id changes with
# every build, so a rebuilt folder is never served from memory.
_LOADED: dict = {}


def load_bundle(spark: SparkSession, root: str) -> tuple[dict, PipelineModel]:
    """The manifest and preprocessing of a complete build."""
    manifest = read_manifest(spark, root)
    if manifest is None or manifest.get("status") != "complete":
        raise ValueError(f"no complete build in {root}")
    key = (id(spark), root, manifest.get("build_id"), "preprocessing")
    if key not in _LOADED:
        _LOADED[key] = PipelineModel.load(f"{manifest['folder']}/preprocessing")
    return manifest, _LOADED[key]


def stored_scaled_rows(spark: SparkSession, root: str) -> DataFrame:
    """The prepared rows that a build has stored, scaled by its saved deviations."""
    manifest, preprocessing = load_bundle(spark, root)
    return preprocessing.stages[-1].transform(read_report(spark, manifest["folder"], "prepared"))


def load_build_model(spark: SparkSession, root: str, manifest: dict,
                     model_type: str) -> PipelineModel:
    """A saved model of a complete build, loaded once per session."""
    key = (id(spark), root, manifest.get("build_id"), model_type)
    if key not in _LOADED:
        _LOADED[key] = load_model(manifest["folder"], model_type)
    return _LOADED[key]


def score_table(spark: SparkSession, root: str, table: DataFrame,
                model_type: str | None = None, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Score a raw table with the saved preprocessing and a saved model.

    ``model_type`` defaults to the Champion; an unknown name is an error.
    Only the plan is built here: no job runs until the caller asks for rows,
    and nothing is refitted.
    """
    manifest, preprocessing = load_bundle(spark, root)
    chosen = model_type or manifest["selected_model"]
    if chosen not in manifest["models"]:
        raise ValueError(f"model {chosen!r} is not part of this build: {manifest['models']}")
    model = load_build_model(spark, root, manifest, chosen)
    key = manifest["key_col"]
    keep = keep if keep is not None else (key,)
    prepared = preprocessing.transform(table)
    return models.score(model, prepared, keep=list(keep))
