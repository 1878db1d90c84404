"""Near-duplicate join of documents on the Jaccard similarity of their word shingles.

The join is a blocked product of the sparse document-by-shingle matrix with its
transpose.  Size-derived bounds discard work early and lose no link:

1. Columns are cut into blocks by hash.  Each block counts, per document, the
   shingles that also occur elsewhere.  Two documents with similarity ``t``
   share at least ``t`` of either one's shingles, so a document that shares
   less than that with the whole corpus has no partner.  Most documents, also
   those that merely quote a common passage, end here.  The rest are reduced to
   one document per distinct set.
2. The blocks then count in how many of these sets each shingle occurs.  Only
   the ``(1 - t) n + 1`` rarest shingles of a set can be needed to meet a
   partner; sets that meet form a cluster.
3. Each cluster is multiplied tile by tile: overlap counts add up over column
   blocks, and pairs whose count stays under the bound given by both sizes are
   discarded.  Large clusters are dealt to many tasks, one per pair of tiles.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.functions.memory import frugal, return_memory
from tabmodel.llm.components import connected_components
from tabmodel.llm.word_hashes import shingle_sets
from tabmodel.session import materialize

BUFFER = 1 << 20    # shingles that a task holds before it sends them on
BLOCK_BYTES = 1 << 23   # text whose shingles make up one column block
TILE = 512          # sets on one side of a tile, about
TILE_SHINGLES = 1 << 20     # and their shingles, fewer long sets then
COLUMNS = 2048      # shingles multiplied at a time
BROADCAST_IDS = 1_000_000

_BLOCKS = "block int, buffer long, runs binary, keys binary, known binary, ids binary, named binary, sizes binary"
_COUNTS = "buffer long, counts binary, ids binary, named binary, sizes binary"
_SIZES = "id long, n_shingles long, n_shared long"


def _array(data, kind) -> np.ndarray:
    return np.frombuffer(data, kind) if data else np.zeros(0, kind)


def _packed(counts: np.ndarray) -> bytes:
    """Counts of documents without the zeros: the steps from one document to the next, then their counts."""
    at = np.flatnonzero(counts)
    return np.concatenate([np.diff(at, prepend=0), counts[at]]).astype(np.uint32).tobytes()


def _unpacked(data) -> tuple[np.ndarray, np.ndarray]:
    """Documents with a count, and the counts."""
    steps, counts = np.split(_array(data, np.uint32), 2)
    return np.cumsum(steps, dtype=np.int64), counts


def _table(rows: list[dict], names: list[str], kinds: list) -> pa.Table:
    return pa.table({n: pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)})


@frugal
def _column_blocks(batches, width: int, bits: int):
    """Send each buffer of documents, cut by shingle hash, to the column blocks."""
    names = ["block", "buffer", "runs", "keys", "known", "ids", "named", "sizes"]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
    base, count = TaskContext.get().partitionId() << 32, 0

    def flush():
        sizes = np.array([len(s) for s in sets], np.int64)
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
        order = np.argsort(every)
        ordered = every[order]
        runs = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        lengths = np.diff(np.r_[runs, len(ordered)])
        twice = np.repeat(lengths > 1, lengths)
        # A shingle that several documents of this buffer share is counted here and sent on once.
        here = np.bincount(owner[order[twice]], minlength=len(sets))
        known, once = ordered[runs[lengths > 1]], order[~twice]
        cuts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        at_known = np.r_[np.searchsorted(known, cuts), len(known)]
        at_once = np.r_[np.searchsorted(every[once], cuts), len(once)]
        short = lambda h: ((h >> np.uint64(32 - bits)) & np.uint64(2**32 - 1)).astype(np.uint32).tobytes()
        rows = [{"block": (base + count) % (1 << bits), "runs": _packed(here),
                 "ids": np.array([i or 0 for i in ids], np.int64).tobytes(),
                 "named": np.array([i is not None for i in ids], bool).tobytes(), "sizes": sizes.tobytes()}]
        for b in np.flatnonzero(np.diff(at_known) + np.diff(at_once)).tolist():
            own = np.sort(once[at_once[b]:at_once[b + 1]])  # by document again
            rows.append({"block": b, "keys": short(every[own]), "known": short(known[at_known[b]:at_known[b + 1]]),
                         "runs": _packed(np.bincount(owner[own], minlength=len(sets)))})
        return _table([r | {"buffer": base + count} for r in rows], names, kinds).to_batches()

    ids, sets, held = [], [], 0
    for batch in batches:
        for i, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
            ids.append(i)
            sets.append(s)
            held += len(s)
            if held >= BUFFER:
                yield from flush()
                ids, sets, held, count = [], [], 0, count + 1
                return_memory()
    if ids:
        yield from flush()


def _count_shared(table: pa.Table) -> pa.Table:
    """Within one column block, per document: how many shingles occur elsewhere too."""
    rows = table.to_pylist()
    parts = [_array(r["keys"], np.uint32) for r in rows]
    known = np.concatenate([_array(r["known"], np.uint32) for r in rows])
    every = np.concatenate([*parts, known, known])
    order = np.argsort(every)
    ordered = every[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(every), bool)
    shared[order] = np.r_[same, False][:len(every)] | np.r_[False, same][:len(every)]
    out, at = [], 0
    for r, keys in zip(rows, parts):
        if r["ids"] is not None:
            out.append(r | {"counts": r["runs"]})
        elif len(keys):
            owner = np.repeat(*_unpacked(r["runs"]))[shared[at:at + len(keys)]]
            if len(owner):
                out.append({"buffer": r["buffer"], "counts": _packed(np.bincount(owner))})
        at += len(keys)
    return_memory()
    return _table(out, ["buffer", "counts", "ids", "named", "sizes"], [pa.int64(), *[pa.binary()] * 4])


def _add_up(table: pa.Table) -> pa.Table:
    """Sum the blocks' counts of one buffer of documents."""
    head = next(r for r in table.to_pylist() if r["ids"] is not None)
    total = np.zeros(len(head["sizes"]) // 8, np.int64)
    for counts in table.column("counts").to_pylist():
        owner, count = _unpacked(counts)
        total[owner] += count
    return pa.table({"id": pa.array(_array(head["ids"], np.int64), mask=~_array(head["named"], bool)),
                     "n_shingles": _array(head["sizes"], np.int64), "n_shared": total})


@frugal
def _key_blocks(batches, width: int, bits: int):
    """Send how often each shingle occurs in a buffer of documents to the column blocks, and the sets along with one of them."""
    names = ["block", "buffer", "from", "keys", "counts", "ids", "sizes"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    base, count, ids, sets, held = TaskContext.get().partitionId() << 32, 0, [], [], 0

    def flush():
        every = np.concatenate(sets)
        distinct, times = np.unique(every, return_counts=True)
        cuts = np.r_[np.searchsorted(distinct, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(distinct)]
        rows = [{"block": (base + count) % (1 << bits), "from": -1, "keys": every.tobytes(), "ids": np.array(ids, np.int64).tobytes(),
                 "sizes": np.array([len(s) for s in sets], np.int64).tobytes()}]
        rows += [{"block": b, "from": b, "keys": distinct[cuts[b]:cuts[b + 1]].tobytes(), "counts": times[cuts[b]:cuts[b + 1]].astype(np.uint32).tobytes()}
                 for b in np.flatnonzero(np.diff(cuts)).tolist()]
        return _table([r | {"buffer": base + count} for r in rows], names, kinds).to_batches()

    for batch in batches:
        for i, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
            ids.append(i)
            sets.append(s)
            held += len(s)
            if held >= BUFFER:
                yield from flush()
                ids, sets, held, count = [], [], 0, count + 1
                return_memory()
    if ids:
        yield from flush()


def _total_counts(table: pa.Table) -> pa.Table:
    """Within one column block: in how many documents each buffer's shingles occur altogether."""
    rows = table.to_pylist()
    counted = [r for r in rows if r["from"] >= 0]
    keys = [_array(r["keys"], np.uint64) for r in counted]
    _, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
    total = np.bincount(which, np.concatenate([np.zeros(0), *[_array(r["counts"], np.uint32) for r in counted]]))
    out, at = [r for r in rows if r["from"] < 0], 0
    for r, own in zip(counted, keys):
        out.append({"buffer": r["buffer"], "from": r["from"], "counts": total[which[at:at + len(own)]].astype(np.uint32).tobytes()})
        at += len(own)
    return _table(out, ["buffer", "from", "keys", "counts", "ids", "sizes"], [pa.int64(), pa.int32(), *[pa.binary()] * 4])


def _rarest_keys(table: pa.Table, percent: int) -> pa.Table:
    """The rarest shingles of each set, as many as a partner may need to meet it, if others have them."""
    head, *blocks = table.sort_by("from").to_pylist()
    every, counts = _array(head["keys"], np.uint64), np.concatenate([_array(b["counts"], np.uint32) for b in blocks])
    counts = counts[np.searchsorted(np.unique(every), every)]
    keys, reps, at = [every[:0]], [], 0
    for i, n in zip(_array(head["ids"], np.int64).tolist(), _array(head["sizes"], np.int64).tolist()):
        own, common = every[at:at + n], counts[at:at + n]
        first = np.lexsort((own, common))[:n - -(-percent * n // 100) + 1]
        keys.append(own[first[common[first] > 1]])
        reps.append(np.full(len(keys[-1]), i))
        at += n
    return pa.table({"key": np.concatenate(keys).view(np.int64), "rep": np.concatenate(reps).astype(np.int64)})


@frugal
def _digested_sets(batches, width: int, with_keys: bool):
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
        digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(sets if with_keys else [None] * len(sets), pa.binary()),
                                          pa.array([len(s) // 8 for s in sets], pa.int64())], names=["id", "digest", "keys", "n"])


def _multiply_tile(table: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of one tile: counts per set and the smallest set reached."""
    table = table.sort_by([("rep", "ascending"), ("digest", "ascending")])
    rows = list(zip(table.column("rep").to_pylist(), table.column("digest").to_pylist()))
    table = table.filter(pa.array([i == 0 or r != rows[i - 1] for i, r in enumerate(rows)]))  # repeated rows
    reps, side, copies = (table.column(c).to_numpy() for c in ("rep", "side", "copies"))
    sets = [_array(k, np.uint64) for k in table.column("keys").to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = seen[column] > 1
    _, column = np.unique(column[keep], return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sets), len(sets)))
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, (a, a + COLUMNS))
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[lo:hi], column[lo:hi] - a] = 1
        overlap += block @ block.T
    if len(owner) > TILE_SHINGLES // 16:
        return_memory()
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, False)
    if side.min() != side.max():  # pairs on one side have a tile of their own
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(sets))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    return pa.table({"rep": reps, "root": reps[root], "links": linked @ copies})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Returns a row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``n_links`` (documents it links with).  A null, empty or blank text has no
    shingles and no links.  A row without an id keeps a null component.  Rows
    that repeat an id count as one document each and share the smaller
    component.  Other columns of the input are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Column blocks grow in number with the texts, not in size.
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length(), (volume // BLOCK_BYTES).bit_length())

    sizes = materialize(
        docs.mapInArrow(partial(_column_blocks, width=width, bits=bits), _BLOCKS)
        .groupBy("block").applyInArrow(_count_shared, _COUNTS)
        .groupBy("buffer").applyInArrow(_add_up, _SIZES))

    def chosen(ids: DataFrame) -> DataFrame:
        """The documents with these ids; texts are shuffled only if the ids can't be broadcast."""
        ids = materialize(ids.distinct())
        return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi").select("id", "text")

    def digested(some: DataFrame, with_keys: bool) -> DataFrame:
        return some.mapInArrow(partial(_digested_sets, width=width, with_keys=with_keys), "id long, digest binary, keys binary, n long")

    enough = f"id is not null and n_shingles > 0 and 100 * n_shared >= {percent} * n_shingles"
    members = materialize(digested(chosen(sizes.where(enough).select("id")), False).select("id", "digest", "n"))
    classes = materialize(members.groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("n").alias("n")))

    def rarest(buffer: pa.Table) -> pa.Table:
        return _rarest_keys(buffer, percent)

    meeting = materialize(
        chosen(classes.select(F.col("rep").alias("id"))).mapInArrow(
            partial(_key_blocks, width=width, bits=bits),
            "block int, buffer long, from int, keys binary, counts binary, ids binary, sizes binary")
        .groupBy("block").applyInArrow(_total_counts, "buffer long, from int, keys binary, counts binary, ids binary, sizes binary")
        .groupBy("buffer").applyInArrow(rarest, "key long, rep long"))
    groups = meeting.groupBy("key").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(
        meeting.join(groups, "key").where("rep <> first").select(F.col("rep").alias("a"), F.col("first").alias("b")).distinct())

    clustered = classes.join(clusters.withColumnRenamed("node", "rep"), "rep")
    tiles = clustered.groupBy("label").agg(
        F.ceil(F.greatest(F.count("*") / TILE, F.sum("n") / TILE_SHINGLES)).cast("int").alias("tiles"))
    placed = (clustered.drop("n").join(tiles, "label")
              .withColumn("side", F.pmod(F.xxhash64("digest"), F.col("tiles")).cast("int")))
    sets = digested(chosen(clusters.select(F.col("node").alias("id"))), True).drop("n").withColumnRenamed("id", "rep")
    dealt = (sets.join(placed, ["rep", "digest"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"),
                     "rep", "digest", "side", "copies", "keys"))

    def multiply(tile: pa.Table) -> pa.Table:
        return _multiply_tile(tile, percent)

    linked = materialize(dealt.groupBy("label", "lo", "hi").applyInArrow(multiply, "rep long, root long, links long"))

    found = connected_components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    by_id = (members.select("id", "digest").join(classes.select("digest", "rep", "copies"), "digest")
             .join(found.withColumnRenamed("node", "rep"), "rep", "left").join(links, "rep", "left")
             .groupBy("id").agg(F.min(F.coalesce("label", "rep")).alias("component"),
                                F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return sizes.join(by_id, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
