"""Phrases that say more than their words: collocations mined from a word graph.

Running text is a path through a de Bruijn graph: nodes are runs of three
words, and an edge leads from one to the run that overlaps it by two, so an
edge is a run of four words.  Edges carry how often they were taken.

1. Each task folds its texts into weighted edges.  Shorter runs aren't counted
   in the texts again: what flows out of a node, plus what ends there with its
   piece of text, is the node's own count, and so on down to single words.
   Weights of all tasks are added up by hash, which shows what may be frequent.
2. The texts of those runs are fetched and counted exactly.
3. Frequent runs are scored.  Where nearly all flow through a phrase stays on
   one path, the phrase is only a part of that longer one and is left out.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.llm.word_hashes import BASE, mix, row_slices, text_bytes, word_places
from tabmodel.operators.key_filter import build_key_filter, look_up
from tabmodel.session import materialize

SLICE = 4 << 20         # bytes of text folded at a time
BLOCK = 32 << 20        # bytes of text whose runs are added up in one task
COUNT_BITS = 16         # of a packed weight; the rest are the run's hash
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
RUN = np.uint64(2**64 - (1 << COUNT_BITS))  # bits that a packed weight leaves to the hash


def _runs(langs: pa.Array, texts: pa.Array):
    """Per word: hashes of the runs of 1 to LONGEST words that begin there, and how many lie in its piece.

    Also the texts' bytes, where words start and end in them, the languages
    and each word's place among these.
    """
    data, offsets = text_bytes(texts)
    hashes, starts, ends = word_places(data, offsets, between=b" \t" + PIECE_ENDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    names = langs.dictionary_encode()
    languages = names.dictionary.to_pylist()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in languages], np.uint64)
    language = names.indices.to_numpy()[owner]
    is_end = np.zeros(256, bool)
    is_end[list(PIECE_ENDS)] = True
    piece = np.cumsum(is_end[data], dtype=np.int32)[starts] + owner  # never falls, and rises with every new piece
    n = len(hashes)
    last = np.flatnonzero(np.r_[piece[1:] != piece[:-1], True][:n])
    room = np.minimum(np.repeat(last + 1, np.diff(np.r_[-1, last])) - np.arange(n), LONGEST)
    runs = [mix(hashes + seeds[language])] if n else [hashes]
    for k in range(1, LONGEST):
        runs.append(mix(runs[-1][:n - k] * np.uint64(BASE) + hashes[k:]) if n > k else hashes[:0])
    return runs, room, data, starts, ends, languages, language


def _fold(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of one of each distinct key, and the sum of its weights.

    Sorting keys whose last bits hold their place is much faster than sorting
    places by key.  Should two keys differ in those bits alone, one may come
    out in several parts.
    """
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)])
    return order[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def _weighted_runs(runs, room):
    """Hash and weight of every distinct run: edges first, then the flow of ever shorter ones."""
    at, weight = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for k in range(LONGEST, 0, -1):
        ending = np.flatnonzero(room == k)  # pieces that end k words on; for the longest runs, all words with as much room
        at, weight = np.r_[at, ending], np.r_[weight, np.ones(len(ending), np.int64)]
        chosen, weight = _fold(runs[k - 1][at], weight)
        at = at[chosen]
        yield runs[k - 1][at], weight


def _packed(langs: pa.Array, texts: pa.Array) -> np.ndarray:
    """Weights of one slice of text, each in the last bits of its run's hash, in ascending order."""
    runs, room, *_ = _runs(langs, texts)
    keys, weights = (np.concatenate(x) for x in zip(*_weighted_runs(runs, room)))
    most = (1 << COUNT_BITS) - 1
    if weights.max(initial=0) > most:  # in several parts
        parts = -(-weights // most)
        keys, left = np.repeat(keys, parts), np.repeat(weights, parts)
        nth = np.arange(len(keys)) - np.repeat(np.cumsum(parts) - parts, parts)
        weights = np.minimum(left - nth * most, most)
    return np.sort(keys & RUN | weights.astype(np.uint64))


def _graph(batches, blocks: int):
    """Packed weights of one slice of text after another, dealt to blocks by hash."""
    for batch in batches:
        for a, z in row_slices(batch.column(1), SLICE):
            packed = _packed(batch.column(0).slice(a, z - a), batch.column(1).slice(a, z - a))
            cuts = np.r_[np.searchsorted(packed, np.arange(blocks, dtype=np.uint64) * np.uint64(2**64 // blocks)), len(packed)].tolist()
            used = [b for b in range(blocks) if cuts[b] < cuts[b + 1]]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
                [packed[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary())], names=["block", "packed"])


def _frequent(block: pa.Table, min_count: int) -> pa.Table:
    """Runs of one block whose weights add up to ``min_count`` or more."""
    packed = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("packed")])
    packed.sort()
    runs = packed & RUN
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    total = np.add.reduceat(packed & ~RUN, first)
    return pa.table({"run": runs[first[total >= min_count]].view(np.int64)})


def _counted(batches, bits):
    """Texts and counts of the runs that the filter lets through, and all words of each language."""
    bits = bits.value
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["lang", "phrase", "words", "n"])
    for batch in batches:
        for a, z in row_slices(batch.column(1), SLICE):
            runs, room, data, starts, ends, languages, language = _runs(batch.column(0).slice(a, z - a), batch.column(1).slice(a, z - a))
            yield pack([(x, None, 0, n) for x, n in zip(languages, np.bincount(language, minlength=len(languages)).tolist())])
            for k in range(1, LONGEST + 1):
                at = np.flatnonzero(room >= k)
                at = at[look_up(bits, runs[k - 1][at] & RUN)]
                chosen, counts = _fold(runs[k - 1][at], np.ones(len(at), np.int64))
                at = at[chosen]
                if len(at):
                    yield pack([(languages[i], b" ".join(data[s:e + 1].tobytes().lower().split()), k, n) for i, s, e, n in zip(
                        language[at].tolist(), starts[at].tolist(), ends[at + k - 1].tolist(), counts.tolist())])


def count_phrases(docs: DataFrame, min_count: int = 30, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """How often each run of 1 to 4 words occurs, for runs that occur ``min_count`` times or more.

    Returns ``lang``, ``phrase`` (words joined by one space), ``words`` (how
    many) and ``n``; a row per language with a null phrase holds the number of
    all its words.  ``A`` to ``Z`` count as lower case.  Words stand between
    spaces and tabs, and no run reaches over one of ``.,;:!?`` or a line end.
    Overlapping occurrences all count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang_column}`"), F.lit("und")).alias("lang"), F.col(f"`{text_column}`").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = max(size // BLOCK, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    packed = texts.mapInArrow(partial(_graph, blocks=1 << least.bit_length()), "block int, packed binary")

    def frequent_runs(block: pa.Table) -> pa.Table:
        return _frequent(block, min_count)

    # Two hashes can share their leading bits, which only lets a rare run through to the exact count.
    frequent = materialize(packed.groupBy("block").applyInArrow(frequent_runs, "run long"))
    bits = spark.sparkContext.broadcast(build_key_filter(frequent, F.col("run")).bits())
    counted = texts.mapInArrow(partial(_counted, bits=bits), "lang string, phrase string, words int, n long")
    total = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return materialize(total.where((F.col("n") >= min_count) | F.isnull("phrase")))


def _parts(phrase, first, length):
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def mine_phrases(docs: DataFrame, min_count: int = 30, keep_share: int = 80, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The strongest phrases of 2 to 4 words in each language, best first.

    A phrase that occurs ``a`` times is cut after each of its words in turn;
    with ``l`` and ``r`` the counts of both parts, its score is the lowest
    2,000,000 a / (l + r), rounded down, so 1,000,000 means that neither part
    occurs without the other.  Phrases of which ``keep_share`` percent or more
    lie inside the same longer phrase are left out.  Ties go to the more
    frequent phrase, then by code points.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.  Null and empty
    texts hold no words; other columns aren't read.
    """
    counts = count_phrases(docs, min_count, lang_column, text_column)
    words = counts.where("phrase is null").select("lang", F.col("n").alias("n_words"))
    runs = counts.where("phrase is not null").select("lang", "phrase", "words", "n")
    candidates = runs.where("words > 1").withColumnRenamed("n", "a")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", _parts("phrase", F.lit(1), F.col("k"))).withColumn(
        "right", _parts("phrase", F.col("k") + 1, F.col("words") - F.col("k")))
    part = lambda name, count: runs.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("words > 2").select("lang", F.col("a").alias("outer"), "phrase", "words", F.explode(F.expr(
        "filter(transform(sequence(0, 5), i -> struct(i % 3 + 1 as first, int(i div 3) + 2 as length)),"
        " x -> x.length < words and x.first + x.length - 1 <= words)")).alias("x"))
    longer = inner.groupBy("lang", _parts("phrase", F.col("x.first"), F.col("x.length")).alias("phrase")).agg(F.max("outer").alias("outer"))
    whole = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.isnull("outer") | (F.col("outer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * keep_share))

    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = whole.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score")
