"""The operations applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns a
DataFrame.  Vocabulary files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmodel.llm import language, licenses, personal_data, pieces, secret_scan, spans, token_files
from tabmodel.llm.benchmark_overlap import find_benchmark_passages
from tabmodel.llm.exact_copies import exact_copies
from tabmodel.llm.periodic_runs import find_periodic_runs
from tabmodel.llm.phrases import mine_phrases
from tabmodel.llm.quality import judge_quality
from tabmodel.llm.repeated_lines import drop_repeated_lines
from tabmodel.llm.shingle_join import near_duplicates
from tabmodel.session import work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with the failure rate of its source."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding gives its text again."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), keep_text=False).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decodes")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a network trained on three quarters of the ids."""
    docs = _table(spark, tables_dir, "documents")
    held_out = language.id_fold(F.col("doc_id")) == 2
    network = language.train_on(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the words they share."""
    return find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of strict matches and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.scan_personal_data(docs, personal_data.train_detector())
    counts = [spans.count_base(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(spans.as_text(spans.base_spans(F.col("spans"))), 256).alias("base_sha256"),
                        spans.as_text(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: where key phrases stand and which licences they name."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, licenses.word_rarity(docs))
    base = F.filter("licenses", lambda x: x["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new shared folder; the index read back from it."""
    path = work_path(spark, "token-ids", uuid.uuid4().hex)
    token_files.write_token_ids(_table(spark, tables_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_document_index(spark, path)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of dropping lines found in ten or more documents, with a digest of the remaining text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of pattern matches and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, vocabulary("byte_bpe_50k.tiktoken"))
    counts = [spans.count_base(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans.as_text(spans.base_spans(F.col("spans"))), 256).alias("base_sha256"),
                        spans.as_text(F.col("spans")).alias("spans"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of exact copies, white space apart, and which of them stays."""
    return exact_copies(_table(spark, tables_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language: 2 to 4 words, found 30 times or more."""
    return mine_phrases(_table(spark, tables_dir, "documents"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one said most often, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    # Exponents are compared as fractions; of equal ones the first run stays.
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
