"""Readers for modelling inputs: stored tables, Parquet folders, delimited
files and kept-variable lists, plus binding the development and out-of-time
tables into one DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabmodel.functions.columns import col, resolve_name
from tabmodel.sources.split_text import split_records

def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def resolve_source(spark: SparkSession, source) -> DataFrame:
    """Turn a DataFrame, a catalog table name or a Parquet path into a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if not isinstance(source, str) or not source.strip():
        raise ValueError(f"not a table, path or DataFrame: {source!r}")
    text = source.strip()
    if "/" in text or text.endswith(".parquet"):
        return spark.read.parquet(text)
    return spark.table(text)


def list_files(spark: SparkSession, source) -> DataFrame:
    """Path, length and time of change of the files behind a source; none of them is opened."""
    is_path = isinstance(source, str) and ("/" in source or source.strip().endswith(".parquet"))
    files = source.strip() if is_path else resolve_source(spark, source).inputFiles()
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return listing.load(files).drop("content")


def read_table(spark: SparkSession, source, features: Sequence[str], target: str) -> DataFrame:
    """Read a stored table projected to ``features`` and the target.

    Names match case-insensitively; a listed column that does not exist is
    an error.  Projection happens before any action, so only these columns
    are read from the files.
    """
    df = resolve_source(spark, source)
    names = [resolve_name(df.columns, f) for f in [*features, target]]
    return df.select(*[col(n) for n in names])


def _names(spark: SparkSession, path: str, delimiter: str) -> list[str]:
    """Column names in the header line of delimited text; nothing else is read."""
    return spark.read.option("header", True).option("sep", delimiter).option("quote", '"').option("escape", '"').csv(path).columns


def _ddl(names: Sequence[str], types: Sequence[str]) -> str:
    quoted = [n.replace("`", "``") for n in names]
    return ", ".join(f"`{n}` {t}" for n, t in zip(quoted, types))


def read_delimited(spark: SparkSession, path: str, delimiter: str = ",",
                   schema: T.StructType | str | None = None, multi_line: bool = True,
                   null_value: str = "") -> DataFrame:
    """Read delimited text with a header line.

    Types are inferred unless ``schema`` is given; infer once on the
    development file and pass :func:`delimited_schema`'s result for the
    out-of-time files so all three share one set of types.  Values keep
    their surrounding spaces; quotes inside quoted values are doubled.
    Many tasks share each large file.  ``multi_line`` allows quoted line
    breaks, for which the text is read once more; turn it off for files known
    to have none.  Values equal to ``null_value`` are null, as are places with
    no value at all.
    """
    options = {"sep": delimiter, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": null_value, "mode": "FAILFAST"}
    reader = spark.read.options(**options)
    if not multi_line:
        reader = reader.option("header", True)
        return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
    records = split_records(spark, path)
    if schema is None:
        found = reader.option("inferSchema", True).csv(records.rdd.map(lambda r: r.record)).schema
        schema = _ddl(_names(spark, path, delimiter), [f.dataType.simpleString() for f in found])
    elif isinstance(schema, T.StructType):
        schema = _ddl(schema.names, [f.dataType.simpleString() for f in schema])
    return records.select(F.from_csv("record", schema, options | {"multiLine": "true"}).alias("r")).select("r.*")


def read_typed_delimited(spark: SparkSession, path: str, delimiter: str, types: dict[str, str],
                         multi_line: bool = True) -> DataFrame:
    """Read delimited text whose column types are known, whatever the order of its columns.

    ``types`` maps lower-case column names to Spark SQL types.  A column that
    isn't listed is read as text.  Two quotes are an empty text, or null in a
    column of another type; a value that doesn't fit its type is an error.
    """
    names = _names(spark, path, delimiter)
    text = read_delimited(spark, path, delimiter, _ddl(names, ["string"] * len(names)), multi_line, null_value="\u0000")
    kind = {n: types.get(n.lower(), "string") for n in names}
    return text.select(*[col(n) if kind[n] == "string" else F.nullif(col(n), F.lit("")).cast(kind[n]).alias(n) for n in names])


def read_delimited_group(spark: SparkSession, paths: Sequence[str], delimiter: str = ",",
                         schema: T.StructType | str | None = None, multi_line: bool = True) -> list[DataFrame]:
    """Read several delimited sources with the column types of the first.

    Types are inferred on that one only, unless ``schema`` is given, so a table
    and its later snapshots can't end up with different types.
    """
    first = read_delimited(spark, paths[0], delimiter, schema, multi_line)
    return [first, *[read_delimited(spark, p, delimiter, schema or delimited_schema(first), multi_line) for p in paths[1:]]]


def delimited_schema(df: DataFrame) -> T.StructType:
    """The inferred schema of a delimited read, for reuse on sibling files."""
    return df.schema


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: lower-cased name, Spark SQL type name, 1-based place."""
    spark = df.sparkSession
    rows = [(f.name.lower(), f.dataType.simpleString().lower(), i + 1)
            for i, f in enumerate(df.schema.fields)]
    schema = "col_name string, data_type string, position int"
    return spark.createDataFrame(rows, schema)


@dataclass(frozen=True)
class BoundDatasets:
    """The development and out-of-time inputs as one DataFrame.

    ``rows`` holds every input row under its label (dev, oot1, oot2).
    ``fallbacks`` lists the out-of-time labels whose input was missing and
    was filled with the development rows.  ``same_as`` maps a label to an
    earlier label whose input is the very same source, so a consumer can
    score those rows once and copy the results.
    """

    rows: DataFrame
    fallbacks: tuple[str, ...]
    same_as: dict
    columns: dict


def _blank(source) -> bool:
    return source is None or (isinstance(source, str) and not source.strip())


def load_datasets(spark: SparkSession, dev, oot1=None, oot2=None,
                  source_col: str = "source") -> BoundDatasets:
    """Bind development, OOT1 and OOT2 into one DataFrame with a source label.

    A missing out-of-time input is replaced by the development input, never
    by the other out-of-time input, and the fallback is recorded.  Columns
    are matched by name; a column missing from one input is null there, and
    ``columns`` keeps each input's own column list so a check can report it.
    Each input is resolved on its own, so tables, Parquet paths and
    DataFrames can be mixed.
    """
    if _blank(dev):
        raise ValueError("a development input is required")
    fallbacks = []
    inputs = {"dev": dev}
    for label, source in (("oot1", oot1), ("oot2", oot2)):
        if _blank(source):
            fallbacks.append(label)
            inputs[label] = dev
        else:
            inputs[label] = source
    same_as = {}
    resolved = {}
    for label, source in inputs.items():
        twin = next((lbl for lbl, src in inputs.items()
                     if lbl != label and lbl in resolved and _same_source(src, source)), None)
        if twin is not None:
            same_as[label] = twin
        resolved[label] = resolve_source(spark, source)
    taken = [label for label, df in resolved.items() if source_col.lower() in map(str.lower, df.columns)]
    if taken:
        raise ValueError(f"inputs {taken} have a column named {source_col!r}, which the source label needs")
    frames = [resolved[label].withColumn(source_col, F.lit(label)) for label in inputs]
    rows = frames[0]
    for other in frames[1:]:
        rows = rows.unionByName(other, allowMissingColumns=True)
    columns = {label: list(df.columns) for label, df in resolved.items()}
    return BoundDatasets(rows, tuple(fallbacks), same_as, columns)


def _same_source(a, b) -> bool:
    if isinstance(a, str) and isinstance(b, str):
        return a.strip() == b.strip()
    return a is b


def read_variable_list(df: DataFrame, target: str = "target") -> DataFrame:
    """Feature names from a kept-variable table.

    Values of its ``variable`` column are trimmed, lower-cased and lose one
    trailing ``_index`` (the encoder's suffix); repeats collapse.  A table
    without a ``variable`` column yields its own column names minus the
    target.
    """
    names = [c for c in df.columns if c.lower() == "variable"]
    if names:
        trimmed = F.regexp_replace(col(names[0]), r"^\s+|\s+$", "")
        cleaned = F.regexp_replace(F.lower(trimmed), r"_index$", "")
        return (df.select(cleaned.alias("variable"))
                .where(F.col("variable").isNotNull() & (F.col("variable") != ""))
                .distinct())
    spark = df.sparkSession
    kept = [(c.lower(),) for c in df.columns if c.lower() != target.lower()]
    return spark.createDataFrame(kept, "variable string")
