"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.rows import lower_ascii, packed, unpacked

BLANKS = " \t\n\x0b\x0c\r"
PARTS = 64  # a line that very many documents hold is dealt to so many tasks


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    A line's key is the line without white space at either end and with ``A``
    to ``Z`` in lower case; keys under ``min_chars`` characters never count.
    The remaining lines stay in order, joined by line feeds.

    Returns the input rows with the new text and two columns, ``n_lines``
    (before dropping) and ``n_dropped``, which replace input columns of those
    names.  A null or empty text is one empty line and stays as it is.  Rows
    that repeat the same id and text count as one document, and each is kept.
    """
    text = docs[f"`{text_column}`"]
    rows = packed(docs, doc=F.xxhash64(docs[f"`{id_column}`"], text), text=text,
                  n_lines=F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)))

    lines = rows.where("text is not null").select("doc", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    keyed = lines.select("doc", "at", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("key"))
    # Two hashes with different seeds stand for the line: 128 bits.
    hashed = keyed.where(F.length("key") >= max(1, min_chars)).select(
        "doc", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"),
        F.pmod("doc", F.lit(PARTS)).cast("int").alias("part"))
    # One shuffle serves the grouping and the join below.
    in_doc = hashed.repartition("h1", "h2", "part").groupBy("h1", "h2", "part", "doc").agg(F.collect_list("at").alias("places"))
    common = (in_doc.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.expr("bit_or(shiftleft(1L, part))").alias("parts"))
              .where(F.col("documents") >= min_documents)
              .select("h1", "h2", F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit("parts", p) == 1)).alias("part")))
    dropped = (in_doc.join(common, ["h1", "h2", "part"]).groupBy("doc")
               .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))

    old = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), F.col("places"))
    joined = rows.join(dropped, "doc", "left").withColumn("lines", F.when(F.col("places").isNotNull(), old))
    return unpacked(
        joined, docs.columns, n_lines=F.col("n_lines").cast("long"),
        n_dropped=F.coalesce(F.size("places"), F.lit(0)).cast("long"),
        **{text_column: F.when(F.col("places").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))})
