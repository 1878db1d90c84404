"""Search for passages of evaluation sets in training documents.

Spaced seeds find the places: a fixed mask covers eight neighbouring words and
ignores some of them, so a passage is still met when single words were
replaced.  Both sides are hashed under every mask and joined on the hash.
Where a hit lines an item up with a document, the two are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.session import materialize

MASKS = ("11011011", "10110111")
SPAN = 8
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _seeds(texts: DataFrame) -> DataFrame:
    """A row for each mask and place in ``words``: the hash of the words it looks at."""
    at = texts.where(F.size("words") >= SPAN).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)))
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"])
              for m, mask in enumerate(MASKS)]
    return at.withColumn("seed", F.explode(F.array(*hashes)))


def _small(rows: DataFrame) -> DataFrame:
    """Rows of a few numbers each, marked for a broadcast join unless there are too many."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _most_equal(places: Column, share: float) -> Column:
    """Equal words of the fullest stretch in which they make up ``share`` of the words.

    ``places`` has the place of every equal word, in order.  A stretch between
    two edges has the share when equal words less ``share`` times all words,
    counted from the beginning, is no lower at its end than at its start.  So
    with edges sorted by that number, each looks back to the earliest one.
    """
    edge = lambda at, n: F.struct(F.round(n - share * at, 6).alias("surplus"), n.alias("n"))
    edges = F.flatten(F.transform(places, lambda at, n: F.array(edge(at, n), edge(at + 1, n + 1))))
    state = lambda first, most: F.struct(first.alias("first"), most.alias("most"))
    return F.aggregate(
        F.array_sort(edges), state(F.size(places), F.lit(0)),
        lambda s, e: state(F.least(s["first"], e["n"]), F.greatest(s["most"], e["n"] - s["first"])), lambda s: s["most"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_id_column: str = "item_id", item_text_column: str = "text",
                            min_words: int = 13, min_share: float = 0.6) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with replaced words.

    A document and an item are compared along each alignment that a seed
    gives.  They overlap when some stretch of it, however short a part of the
    item, has ``min_words`` equal words (for an item of fewer words, four
    fifths of it) and these make up ``min_share`` of the stretch.

    Returns one row per document id and item id: ``n_equal`` (equal words of
    the best stretch), ``n_item_words`` and ``first_word`` (place in the
    document where the item would begin).  Null and empty texts, and items of
    fewer than eight words, match nothing; repeated rows give one result.
    """
    bench = items.select(F.col(item_id_column).alias("item"), _words(F.col(item_text_column)).alias("item_words")).distinct()
    bench = bench.withColumn("item_key", F.xxhash64("item", "item_words"))
    seeds = _seeds(bench.withColumnRenamed("item_words", "words")).select("seed", "item_key", F.col("at").alias("item_at"))
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                        F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`")).alias("doc_key"))
    places = _seeds(texts.select("doc_key", _words(F.col("text")).alias("words"))).select("seed", "doc_key", "at")
    # Only hashes and places are shuffled; words are fetched for the alignments found.
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    met = materialize(places.join(_small(seeds), "seed").select("doc_key", "item_key", shift).distinct())
    held = texts.join(_small(met.select("doc_key").distinct()), "doc_key", "left_semi").select("id", "doc_key", _words(F.col("text")).alias("words"))
    aligned = met.join(bench, "item_key").join(held, "doc_key")

    start = F.greatest(F.lit(0), -F.col("shift"))  # an item may begin before the document does
    same = F.filter(F.sequence(start, F.size("item_words") - 1), lambda i: F.get("item_words", i) == F.get("words", i + F.col("shift")))
    found = aligned.withColumn("equal", _most_equal(same, min_share)).where(
        F.col("equal") >= F.least(F.lit(min_words), F.ceil(0.8 * F.size("item_words"))))
    best = found.groupBy("id", "item").agg(F.max(F.struct("equal", F.size("item_words").alias("n"), "shift")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_id_column),
                       F.col("best.equal").cast("long").alias("n_equal"), F.col("best.n").cast("long").alias("n_item_words"),
                       F.col("best.shift").cast("long").alias("first_word"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    key = F.xxhash64(F.col(f"`{text_column}`"))
    hits = find_benchmark_passages(docs.select(key.alias("doc_id"), F.col(f"`{text_column}`").alias("text")), items, **options)
    found = hits.select(F.col("doc_id").alias("found key")).distinct()
    return docs.join(found, key == F.col("found key"), "left_anti")
