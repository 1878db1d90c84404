"""Stores for reports, trained models and scoring bundles.

Everything is written with Spark's own writers, overwriting, into a folder
that every executor can reach.  Models are MLlib ``PipelineModel`` objects;
the scoring manifest is a one-row JSON dataset beside them, so a new session
(or a different cluster) reloads a bundle with no Python pickles.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, out_dir: str, name: str) -> str:
    """Write a report table as Parquet, replacing an earlier copy."""
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def keep_report(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a report and continue from the stored copy.

    The stored copy is both the report and the cut in lineage, so later steps
    read a few files instead of recomputing the report.
    """
    write_report(df, out_dir, name)
    return read_report(df.sparkSession, out_dir, name)


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")


def export_delimited(df: DataFrame, path: str, by: str, delimiter: str = "|") -> DataFrame:
    """Write each value of ``by`` as delimited text with a header line, and read it all back.

    Every value has a folder ``by=value`` of its own, so the text holds only the
    other columns, in the same order everywhere.  An earlier export to ``path`` is replaced.
    """
    df.write.mode("overwrite").partitionBy(by).option("header", True).option("sep", delimiter).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).option("sep", delimiter).csv(path).select(*df.columns)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same rows as multisets."""
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def model_path(root: str, model_type: str) -> str:
    """Folder of one saved model inside a build folder."""
    return f"{root.rstrip('/')}/models/{model_type}"


def save_model(model: PipelineModel, root: str, model_type: str) -> str:
    """Save a fitted model under its type, replacing an earlier one."""
    path = model_path(root, model_type)
    model.write().overwrite().save(path)
    return path


def load_model(root: str, model_type: str) -> PipelineModel:
    """Reload a saved model by its type."""
    return PipelineModel.load(model_path(root, model_type))
