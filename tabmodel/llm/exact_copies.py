"""Removal of exact copies: documents whose texts differ in white space at most.

Only hashes, lengths and ids of documents are grouped.  Texts move only where
a hash repeats, to compare the texts themselves, and there copies fold before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.operators.key_filter import build_key_filter
from tabmodel.session import materialize

BLANKS = " \t\n\x0b\x0c\r"


def without_blanks(text: Column) -> Column:
    """The text without any white space; null gives an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 hash_digits: int = 32) -> DataFrame:
    """Groups of documents that are equal once white space is deleted.

    Returns a row per input row: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``, the digest of the text without white space.  Of equal
    texts the row with the most characters stays, white space included, then
    the one with the smallest id; rows without an id come last.  Exactly one
    row of a group stays, also where rows repeat both id and text.  Null,
    empty and blank texts are equal to one another.  Other columns aren't read.

    Texts are grouped by the first ``hash_digits`` hexadecimal digits of their
    digest, 128 bits.  Different texts that share them are told apart by the texts.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    hashed = source.withColumn("bare", without_blanks(F.col("text"))).withColumn("sha256", F.sha2("bare", 256)).withColumn(
        "hash", F.substring("sha256", 1, hash_digits))
    narrow = ["row", "id", "n_chars", "sha256", "hash", "apart"]
    # The checkpoint fixes the row numbers, which settle ties between repeated rows.
    numbered = hashed.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    rows = materialize(numbered.withColumn("apart", F.lit("")).select(narrow))

    repeated = materialize(rows.groupBy("hash").count().where("count > 1").select("hash"))
    texts = build_key_filter(repeated, F.xxhash64("hash")).may_hold(hashed.select("hash", "bare"), F.xxhash64("hash"))
    colliding = materialize(texts.distinct().groupBy("hash").count().where("count > 1").select("hash", F.lit(True).alias("collides")))
    if not colliding.isEmpty():
        rows = materialize(numbered.join(colliding, "hash", "left").withColumn(
            "apart", F.when(F.col("collides"), F.col("bare")).otherwise("")).select(narrow))

    first = F.min(F.struct(-F.col("n_chars"), F.isnull("id"), F.col("id"), F.col("row")))
    groups = rows.groupBy("hash", "apart").agg(first.alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, ["hash", "apart"]).select(
        F.col("id").alias(id_column), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha256").alias("text_sha256"))
