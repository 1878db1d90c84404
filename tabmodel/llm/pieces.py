"""SentencePiece encoding as a max-plus scan, and decoding.

A text's best segmentation maximises the sum of its pieces' weights.  Texts of
up to ``CHUNK`` characters are segmented directly.  Longer ones are split into
chunks that many tasks work on:

1. Each chunk gives a transfer matrix: the best weight from every way a piece
   can reach in over the chunk's start to every way one can reach out over its end.
2. The matrices of a text are combined in the max-plus algebra, which settles
   how far the best path reaches over each boundary.
3. Between two settled boundaries every chunk is traced back by itself.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.functions.memory import frugal
from tabmodel.llm.rows import row_schema
from tabmodel.llm.word_hashes import row_slices
from tabmodel.session import materialize

CHUNK = 1 << 15
CACHE = 500_000     # words whose ids a worker remembers
SLICE = 2 << 20     # bytes of text encoded at a time
SPACE = "▁"
_WORD = re.compile(r" *[^ ]+| +")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Pieces:
    """Vocabulary of a SentencePiece model file with the weight of each piece.

    The scores of a unigram model are log-probabilities and are used as they
    are.  Those of a BPE model are merge ranks, all whole numbers; a piece of
    rank r then weighs -log(r + 2).  Characters outside the vocabulary become
    byte pieces.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        scores = {i: model.get_score(i) for i in ids if not special(i)}
        ranks = all(s == int(s) for s in scores.values())
        weight = lambda s: -math.log(2 - s) if ranks else s
        names = {i: model.id_to_piece(i) for i in ids}
        # Spaces stand for themselves here, so the mark for them is an ordinary character of a text.
        self.weights = {names[i].replace(SPACE, " "): (weight(s), i) for i, s in scores.items()}
        self.byte_ids = {int(m[1], 16): i for i in ids if model.is_byte(i) and (m := _BYTE.fullmatch(names[i]))}
        self.unknown = model.unk_id()
        self.bytes_of = [b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in ids]
        for b, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([b])
        self.longest = max(map(len, self.weights))
        self.fallback = min(w for w, _ in self.weights.values()) - 10
        # What begins a longer piece is listed too, so a search can end where no piece goes on.
        self.prefixes = {p[:n]: (-math.inf, -1) for p in self.weights for n in range(1, len(p))} | self.weights
        # If no piece holds a space after another character, every word begins a piece.
        self.words_are_apart = not any(" " in p.lstrip(" ") for p in self.weights)
        # Neighbouring characters that some piece holds together; any other two are always apart.
        self.together = {p[i:i + 2] for p in self.weights for i in range(len(p) - 1)}
        self.words = _WordCache(self)

    def paths(self, text: str, start: int = 0, own: int | None = None) -> tuple[list[float], list[int]]:
        """Best weight from ``start`` to each position, and where its last piece begins.

        Only pieces that begin before ``own`` count.
        """
        n, get = len(text), self.prefixes.get
        best, begin = [-math.inf] * (n + 1), [0] * (n + 1)
        best[start] = 0.0
        for a in range(start, n if own is None else own):
            here, z = best[a], a + 1
            if here == -math.inf:
                continue
            found = get(text[a])
            if (found is None or found[1] < 0) and here + self.fallback > best[z]:
                best[z], begin[z] = here + self.fallback, a
            while found is not None:
                weight = here + found[0]
                if weight > best[z]:
                    best[z] = weight
                    begin[z] = a
                z += 1
                if z > n:
                    break
                found = get(text[a:z])
        return best, begin

    def trace(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``."""
        begin, at, out = self.paths(text)[1], len(text), []
        while at:
            a = begin[at]
            piece = self.weights.get(text[a:at])
            if piece is not None:
                out.append(piece[1])
            else:
                out += [self.byte_ids.get(b, self.unknown) for b in reversed(text[a:at].encode())]
            at = a
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of the best segmentation, word by word where words are apart."""
        if not text:
            return np.zeros(0, np.int32)
        parts = _WORD.findall(text) if self.words_are_apart else [text]
        return np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.int32)

    def transfer(self, text: str, own: int) -> np.ndarray:
        """Matrix of best weights for a chunk of ``own`` characters and what follows it.

        Row s starts s characters into the chunk, column e ends e characters after it.
        """
        size = self.longest
        cuts = [m.start() for m in _WORD.finditer(text) if size <= m.start() < own] if self.words_are_apart else []
        out = np.full((size, size), -math.inf)
        first, last = (cuts[0], cuts[-1]) if cuts else (own, 0)
        ends = lambda scores, at: np.array([scores[own + e - at] if own + e - at < len(scores) else -math.inf for e in range(size)])
        if not cuts:
            for s in range(min(size, own + 1)):
                out[s] = ends(self.paths(text, s, own)[0], 0)
            for s in range(own + 1, size):  # the incoming piece reaches over the whole chunk
                out[s, s - own] = 0.0
            return out
        # All paths meet at the cuts between words, so the matrix is a sum of its ends.
        head = np.array([self.paths(text[:first], s)[0][first] for s in range(size)])
        middle = sum(self.words.weight(w) for w in _WORD.findall(text[first:last]))
        tail = ends(self.paths(text[last:], 0, own - last)[0], last)
        return head[:, None] + middle + tail[None, :]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts that were encoded, with the space put before them."""
        offsets = ids.offsets.to_numpy()
        taken = pa.array(self.bytes_of, pa.large_binary()).take(ids.values[offsets[0]:offsets[-1]])
        _, ends, data = taken.buffers()
        at = np.frombuffer(ends, np.int64)[offsets - offsets[0]].tolist()
        data = memoryview(data or b"")
        return [str(data[a:z], "utf-8", "replace") for a, z in zip(at, at[1:])]


class _WordCache(dict):
    """Ids of words met before, as bytes; emptied when it has grown to CACHE words."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        together = self.pieces.together
        cut = next((i for i in range(len(word) - 1, 0, -1) if word[i - 1:i + 1] not in together), 0)
        ids = self[word[:cut]] + self[word[cut:]] if cut and len(word) <= 64 else array("i", self.pieces.trace(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= CACHE:
                self.clear()
            self[word] = ids
        return ids

    def weight(self, word: str) -> float:
        return self.pieces.paths(word)[0][-1]


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


@frugal
def _encode_short(batches, model_file: str):
    pieces = load_pieces(model_file)
    for batch in batches:
        for a, z in row_slices(batch.column(1), SLICE):
            texts = [" " + t if t else "" for t in batch.column(1).slice(a, z - a).to_pylist()]
            yield _with_ids(batch.column(0).slice(a, z - a), texts, pieces)


def _with_ids(rows: pa.Array, texts: list[str], pieces: Pieces) -> pa.RecordBatch:
    """Rows with the ids of their texts, and whether these ids decode to the text."""
    ids = [pieces.encode(t) for t in texts]
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    decodes = pa.array([d == t for d, t in zip(pieces.decode(ids), texts)], pa.bool_())
    return pa.RecordBatch.from_arrays([rows, ids, decodes], names=["row", "ids", "decodes"])


@frugal
def _transfer_chunks(batches, model_file: str):
    pieces = load_pieces(model_file)
    for batch in batches:
        texts, own = batch.column("chunk").to_pylist(), batch.column("own").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("nth"), pa.array([pieces.transfer(t, n).tobytes() for t, n in zip(texts, own)], pa.binary())],
            names=["doc", "nth", "matrix"])


def _settle_boundaries(table: pa.Table) -> pa.Table:
    """How far the best path of one text reaches over each chunk's start and end."""
    table = table.sort_by("nth")
    matrices = [np.frombuffer(m).reshape(-1, int(math.isqrt(len(m) // 8))) for m in table.column("matrix").to_pylist()]
    score, back = np.full(len(matrices[0]), -math.inf), []
    score[0] = 0.0
    for m in matrices:
        through = score[:, None] + m
        back.append(through.argmax(axis=0))
        score = through.max(axis=0)
    reach = [0]
    for b in reversed(back):
        reach.append(int(b[reach[-1]]))
    reach = np.array(reach[::-1], np.int32)
    return pa.table({"doc": table.column("doc"), "nth": table.column("nth"), "reach_in": reach[:-1], "reach_out": reach[1:]})


@frugal
def _trace_chunks(batches, model_file: str):
    pieces = load_pieces(model_file)
    for batch in batches:
        get = lambda c: batch.column(c).to_pylist()
        texts = [t[i:n + o] for t, n, i, o in zip(get("chunk"), get("own"), get("reach_in"), get("reach_out"))]
        out = _with_ids(batch.column("doc"), texts, pieces)
        yield pa.RecordBatch.from_arrays([out.column(0), batch.column("nth"), *out.columns[1:]], names=["doc", "nth", "ids", "decodes"])


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", chunk: int = CHUNK,
                  keep_text: bool = True) -> DataFrame:
    """Add ``piece_ids``, the ids of each text's best segmentation, and ``decodes``.

    ``decodes`` tells whether decoding the ids gave the text again.  As usual
    for SentencePiece, a space is put before the text.  A null or empty text
    has no ids.  Input columns of these names are replaced, and the text column
    is left out unless ``keep_text``, which saves moving it.  The model file
    must be readable under the same path on every executor.
    """
    kept = [c for c in docs.columns if c not in ("piece_ids", "decodes") and (keep_text or c != text_column)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = rows.where(~is_long).mapInArrow(partial(_encode_short, model_file=model_file), row_schema(rows, "ids array<int>, decodes boolean"))

    long = rows.where(is_long).withColumn("doc", F.xxhash64("text"))
    ahead = load_pieces(model_file).longest
    spaced = F.concat(F.lit(" "), F.col("text"))
    chunks = materialize(
        long.dropDuplicates(["doc"]).select("doc", spaced.alias("text"), F.length(spaced).alias("n"))
        .withColumn("nth", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk).cast("int"))))
        .select("doc", "nth", F.substring("text", F.col("nth") * chunk + 1, F.lit(chunk + ahead)).alias("chunk"),
                F.least(F.lit(chunk), F.col("n") - F.col("nth") * chunk).alias("own"))
        .repartition("doc", "nth"))
    matrices = chunks.mapInArrow(partial(_transfer_chunks, model_file=model_file), "doc long, nth int, matrix binary")
    settled = matrices.groupBy("doc").applyInArrow(_settle_boundaries, "doc long, nth int, reach_in int, reach_out int")
    traced = chunks.join(settled, ["doc", "nth"]).mapInArrow(
        partial(_trace_chunks, model_file=model_file), "doc long, nth int, ids array<int>, decodes boolean")
    joined = traced.groupBy("doc").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("nth", "ids"))), lambda x: x["ids"])).alias("ids"), F.bool_and("decodes").alias("decodes"))
    return short.union(long.join(joined, "doc").select("row", "ids", "decodes")).select("row.*", F.col("ids").alias("piece_ids"), "decodes")


@frugal
def _decode(batches, model_file: str):
    pieces = load_pieces(model_file)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t[1:] for t in pieces.decode(batch.column(1))], pa.string())],
                                         names=["row", "decoded"])


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text behind the ids; null or no ids give an empty text."""
    kept = [c for c in encoded.columns if c != "decoded"]
    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{ids_column}`").alias("ids"))
    return rows.mapInArrow(partial(_decode, model_file=model_file), row_schema(rows, "decoded string")).select("row.*", "decoded")
