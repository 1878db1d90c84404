"""Command line: build models or score a table with a saved bundle.

    spark-submit --py-files tabmodel.zip tabmodel/__main__.py build \\
        --dev dev.parquet --oot1 oot1.parquet --oot2 oot2.parquet \\
        --out /shared/models/churn --models logistic,random_forest
    spark-submit --py-files tabmodel.zip tabmodel/__main__.py score \\
        --bundle /shared/models/churn --table new.parquet --out /shared/scores/churn

(``python -m tabmodel ...`` does the same with a local session.)

Inputs are catalog table names or Parquet paths; ``--delimiter`` reads
delimited files with a header line instead.  The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings (including
``spark.checkpoint.dir``) come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabmodel.config import BuildConfig
from tabmodel.plans.build import BuildInputs, build_models, load_bundle, reduce_table, score_table
from tabmodel.sources.readers import delimited_schema, read_delimited, read_typed_delimited, read_variable_list, resolve_source


def _names(text: str | None) -> tuple[str, ...]:
    return tuple(t.strip() for t in (text or "").split(",") if t.strip())


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tabmodel")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build, measure and select models")
    b.add_argument("--dev", required=True)
    b.add_argument("--oot1")
    b.add_argument("--oot2")
    b.add_argument("--out", required=True, help="folder for models, reports and bundle")
    b.add_argument("--delimiter", help="read delimited files with this delimiter")
    b.add_argument("--target", default="target")
    b.add_argument("--key", default="obs_id")
    b.add_argument("--ids", default="obs_id,account_id,household_key")
    b.add_argument("--add", default="")
    b.add_argument("--include", default="")
    b.add_argument("--include-prefix", default="")
    b.add_argument("--include-suffix", default="")
    b.add_argument("--exclude", default="")
    b.add_argument("--exclude-prefix", default="")
    b.add_argument("--exclude-suffix", default="")
    b.add_argument("--variable-list", help="table or Parquet path with a variable column")
    b.add_argument("--models", default="logistic,random_forest")
    b.add_argument("--missing-limit", type=float, default=0.75)
    b.add_argument("--fill", type=float, default=0.0)
    b.add_argument("--train", type=float, default=0.4)
    b.add_argument("--valid", type=float, default=0.3)
    b.add_argument("--seed", type=int, default=12345)
    b.add_argument("--top", type=int, default=30)
    b.add_argument("--metric", default="ks", choices=["ks", "roc", "accuracy"])
    b.add_argument("--baseline", default="train")
    r = sub.add_parser("reduce", help="write a kept-variable list for a very wide table")
    r.add_argument("--table", required=True)
    r.add_argument("--out", required=True, help="folder for the list, to be given to build --variable-list")
    r.add_argument("--limit", type=int, default=300)
    r.add_argument("--target", default="target")
    r.add_argument("--key", default="obs_id")
    r.add_argument("--ids", default="obs_id,account_id,household_key")
    s = sub.add_parser("score", help="score a table with a saved bundle")
    s.add_argument("--bundle", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--model", help="model type; the Champion by default")
    s.add_argument("--delimiter")
    return p


def _read(spark: SparkSession, source: str | None, delimiter: str | None, schema=None):
    if source is None or delimiter is None:
        return source
    return read_delimited(spark, source, delimiter, schema=schema)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tabmodel-{args.command}").getOrCreate()
    if args.command == "build":
        dev = _read(spark, args.dev, args.delimiter)
        schema = delimited_schema(dev) if args.delimiter else None
        variables = None
        if args.variable_list:
            table = read_variable_list(resolve_source(spark, args.variable_list), args.target)
            variables = tuple(r.variable for r in table.collect())
        config = BuildConfig(
            target=args.target, key_col=args.key, id_cols=_names(args.ids),
            add_cols=_names(args.add), include_names=_names(args.include),
            include_prefixes=_names(args.include_prefix),
            include_suffixes=_names(args.include_suffix), exclude_names=_names(args.exclude),
            exclude_prefixes=_names(args.exclude_prefix),
            exclude_suffixes=_names(args.exclude_suffix), variable_list=variables,
            missing_limit=args.missing_limit, fill_value=args.fill,
            train_fraction=args.train, valid_fraction=args.valid, seed=args.seed,
            top_k=args.top, models=_names(args.models), metric=args.metric,
            baseline=args.baseline)
        inputs = BuildInputs(dev, _read(spark, args.oot1, args.delimiter, schema),
                             _read(spark, args.oot2, args.delimiter, schema),
                             dev_name=args.dev.rstrip("/").split("/")[-1])
        build_models(spark, inputs, config, args.out).show(truncate=False)
    elif args.command == "reduce":
        config = BuildConfig(target=args.target, key_col=args.key, id_cols=_names(args.ids), width_limit=args.limit)
        reduce_table(spark, args.table, config).write.mode("overwrite").parquet(args.out)
    else:
        if args.delimiter:
            types = load_bundle(spark, args.bundle)[0]["column_types"]
            table = read_typed_delimited(spark, args.table, args.delimiter, types)
        else:
            table = resolve_source(spark, args.table)
        scored = score_table(spark, args.bundle, table, args.model)
        scored.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
