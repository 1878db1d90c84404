"""Training-data pipeline: from raw documents to SentencePiece ids.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmodel.llm import language, pieces
from tabmodel.llm.benchmark_overlap import drop_contaminated
from tabmodel.llm.jobs import vocabulary
from tabmodel.llm.repeated_lines import drop_repeated_lines
from tabmodel.llm.shingle_join import near_duplicates
from tabmodel.session import materialize, work_path

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    scored = language.identify_language(docs, language.train_on(docs))
    known = (F.col("language") != "und") & (F.col("language_score") >= MIN_LANGUAGE_SCORE)
    return scored.where(known).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; every document stays."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Texts decide what is a copy: different ones stay also where they share an
    id or have none.  Of rows that repeat both id and text, one stays.  Texts
    without words are copies of nothing.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key").where("n_links > 0")
    linked = materialize(groups.groupBy("key").agg(F.min("component_id").alias("component"), F.count("*").alias("rows")))
    named = docs.select(key.alias("key"), "doc_id").join(linked, "key")
    first = materialize(named.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key", "rows")).alias("first")).select("first.*"))
    copies = linked.join(first, "key", "left_anti").select(F.col("key").alias("copied key"))
    kept = docs.join(copies, key == F.col("copied key"), "left_anti")
    repeated = first.where("rows > 1").select(F.col("key").alias("repeated key"))
    if repeated.isEmpty():
        return kept
    same = key == F.col("repeated key")
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    encoded = pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), keep_text=False)
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_documents),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
