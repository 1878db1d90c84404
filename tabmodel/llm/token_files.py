"""Token ids of a corpus in binary blocks, with compact document boundaries.

Documents are written in the order of their ids.  A block holds the ids of
many documents as one array of 16- or 32-bit numbers.  Where each document
ends is stored in Elias-Fano form: of every end, the low bits stand packed in
one array, the high bits as gaps between ones in another, about two bits for
each document beyond the low ones.  A block is a row of a Parquet table, so any
storage that Spark can reach will do and unfinished writes never show.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabmodel.llm.word_hashes import row_slices

BLOCK = 1 << 20      # ids after which a block is closed
CACHE = 1_000_000      # words whose ids a worker remembers
GROUP = 200         # words encoded in one call
SLICE = 4 << 20     # bytes of text split into words at a time
SAMPLE = 256         # ones between two remembered places of the high bits
_BLOCKS = "shard int, block int, n_ids long, wide boolean, doc_ids array<long>, ids binary, low binary, high binary"


class Boundaries:
    """Ends of documents, in ascending order, in Elias-Fano form."""

    def __init__(self, low: bytes, high: bytes, count: int, total: int):
        self.count, self.width = count, self.low_bits(count, total)
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little")
        self.samples = np.flatnonzero(self.high)[::SAMPLE]

    @staticmethod
    def low_bits(count: int, total: int) -> int:
        return max(0, (total // max(1, count)).bit_length() - 1)

    @classmethod
    def pack(cls, ends: np.ndarray) -> tuple[bytes, bytes]:
        """Low and high bits of the ends."""
        width = cls.low_bits(len(ends), int(ends[-1]) if len(ends) else 0)
        low = (ends[:, None] >> np.arange(width)) & 1
        high = np.zeros(len(ends) + (int(ends[-1]) >> width if len(ends) else 0) + 1, np.uint8)
        high[(ends >> width) + np.arange(len(ends))] = 1
        return tuple(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high))

    def end(self, i: int) -> int:
        """End of document ``i``: the place of the i-th one gives its high bits."""
        start = int(self.samples[i // SAMPLE])
        ones = np.flatnonzero(self.high[start:start + 64])
        while len(ones) <= i % SAMPLE:
            ones = np.flatnonzero(self.high[start:start + max(64, 2 * (ones[-1] + 64))])
        bits = np.arange(i * self.width, (i + 1) * self.width)
        low = (self.low[bits // 8] >> (bits % 8)) & 1
        return ((start + int(ones[i % SAMPLE]) - i) << self.width) + int((low.astype(np.int64) << np.arange(self.width)).sum())

    def ends(self) -> np.ndarray:
        """Ends of all documents."""
        low = np.unpackbits(self.low, bitorder="little")[:self.count * self.width].reshape(self.count, self.width)
        high = np.flatnonzero(self.high)[:self.count] - np.arange(self.count)
        return (high << self.width) + (low.astype(np.int64) << np.arange(self.width)).sum(axis=1)


class _WordIds(dict):
    """Ids of words between white space, as bytes.

    For tokenizers that drop white space, read lower case and split words from
    the marks after them.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.kind = np.uint32 if self.wide else np.uint16

    def learn(self, words: set[bytes]) -> None:
        """Encode new words that are all letters many at a time, which takes half as long as one by one."""
        bare = {w.lower().rstrip(b".,") for w in words if w not in self}
        new = [t for w in bare if w not in self and len(w) <= 64 and (t := w.decode()).isalpha()]
        if len(self) + len(new) > CACHE:
            self.clear()
        groups = [new[i:i + GROUP] for i in range(0, len(new), GROUP)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            if len(cuts) == len(group):
                ids = ids.tobytes()
                self.update((w.encode(), ids[a:z]) for w, a, z in zip(group, [0, *cuts.tolist()], cuts.tolist()))

    def __missing__(self, word: bytes) -> bytes:
        small = word.lower()
        if small != word and b"<|" not in word:
            ids = self[small]  # the tokenizer reads lower case
        elif word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]  # a mark after a letter is a token by itself
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.kind).tobytes()
        if len(word) <= 64:
            if len(self) >= CACHE:
                self.clear()
            self[word] = ids
        return ids


_word_ids = lru_cache(maxsize=1)(_WordIds)


def _pack(batches, tokenizer_file: str, end_id: int):
    words = _word_ids(tokenizer_file)
    shard, block = TaskContext.get().partitionId(), 0
    end = np.array([end_id], words.kind).tobytes()
    docs, parts, ends, size = [], [], [], 0

    def close():
        low, high = Boundaries.pack(np.array(ends, np.int64))
        row = {"shard": shard, "block": block, "n_ids": size, "wide": words.wide, "doc_ids": docs, "ids": b"".join(parts), "low": low, "high": high}
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    def documents():
        for batch in batches:
            for a, z in row_slices(batch.column(1), SLICE):
                texts = [(t or "").encode().split() for t in batch.column(1).slice(a, z - a).to_pylist()]
                words.learn(set().union(*texts))
                yield from zip(batch.column(0).slice(a, z - a).to_pylist(), texts)

    for doc, text in documents():
        ids = b"".join([*map(words.__getitem__, text), end])
        docs.append(doc)
        parts.append(ids)
        size += len(ids) // np.dtype(words.kind).itemsize
        ends.append(size)
        if size >= BLOCK:
            yield close()
            block += 1
            docs, parts, ends, size = [], [], [], 0
    if docs:
        yield close()


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                    id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids, ``end_id`` after each document, to a new folder.

    Documents go in ascending order of id, rows without one first, rows with
    equal ids by text.  A null or empty text has just the end id.  The
    tokenizer must drop white space and case, so that words can be encoded one
    by one.
    """
    ordered = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(partial(_pack, tokenizer_file=tokenizer_file, end_id=end_id), _BLOCKS).write.parquet(path)


def block_ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], "<u4" if row["wide"] else "<u2")


def _documents(batches):
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for row in batch.to_pylist():
            ids = block_ids(row).astype("<u4")
            ends = Boundaries(row["low"], row["high"], len(row["doc_ids"]), row["n_ids"]).ends()
            starts = np.r_[0, ends[:-1]]
            sums = [zlib.crc32(ids[a:z]) for a, z in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts),
                                              pa.array(sums, pa.int64())], names=names)


def read_document_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: where it starts, its length and a checksum of its ids.

    ``start`` counts the ids of all documents before it in the whole folder.
    """
    blocks = spark.read.parquet(path)
    # Two running sums: over the shards, of which there are as many as tasks that wrote, and over the blocks within each.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inside = blocks.select("shard", "block", (F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")).alias("block_start"))
    starts = inside.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("before"))
    return blocks.join(F.broadcast(starts), ["shard", "block"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
