"""Detection of text that repeats itself, such as a phrase said over and over.

A run is a stretch of words that equals itself shifted by its period.  Every
word is compared with its earlier occurrences: as long as neighbouring words
repeat at the same distance, the match on that diagonal grows, and when it
ends, a long enough one is a run.

Frequent words have far too many earlier occurrences to follow each.  The
search therefore takes windows of 1, 2, 4, ... words in turn and follows only
the nearest earlier occurrence of each window.  That loses nothing: within a
run of period q, a window of at least q words last occurred exactly q words
earlier, or the run would have a smaller period.  Windows that occur once are
left out from then on, so in ordinary text little remains after two steps.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.rows import row_schema
from tabmodel.llm.word_hashes import BASE, mix, row_slices, text_bytes, words

SLICE = 4 << 20     # bytes of text searched at a time

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(hashes: np.ndarray, first: np.ndarray, periods: int, min_words: int) -> np.ndarray:
    """Maximal runs as rows of (start, length, period), by start and then period.

    ``hashes`` holds the words of many texts, text i beginning at word
    ``first[i]``; starts count through all texts.  A run spans its smallest
    period ``periods`` times or more and has at least ``min_words`` words.
    """
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    window, end, size = mix(hashes + owner * np.uint64(BASE)), np.arange(len(hashes)), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(end):
        order = np.argsort(window, kind="stable")
        again = np.flatnonzero(window[order[1:]] == window[order[:-1]])
        later, earlier = order[again + 1], order[again]
        lag = np.zeros(len(end), np.int64)
        lag[later] = end[later] - end[earlier]
        live = np.flatnonzero((2 * lag > size) & (lag <= size))
        at, period = end[live], lag[live]
        begin = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(period) != 0)][:len(live)])
        matched = np.diff(np.r_[begin, len(live)]) + size - 1
        period = period[begin]
        runs = np.stack([at[begin] - size + 1 - period, matched + period, period], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(min_words, periods * period)])
        # A window of twice the size can repeat only if both of its halves do.
        repeats = np.zeros(len(end), bool)
        repeats[later] = repeats[earlier] = True
        window, end = window[repeats], end[repeats]
        half = np.searchsorted(end, end - size)
        whole = end[half] == end - size if len(end) else repeats[:0]
        window, end = mix(window[whole] * np.uint64(BASE) + window[half[whole]]), end[whole]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _said_again(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words stand in a run after its first period."""
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=n_words + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=n_words + 1)
    return np.cumsum(change[:n_words]) > 0


def _search(batches, periods: int, min_words: int):
    for batch in batches:
        for a, z in row_slices(batch.column(1), SLICE):
            rows, texts = batch.column(0).slice(a, z - a), batch.column(1).slice(a, z - a)
            hashes, first = words(texts, fold_case=False)
            runs = find_runs(hashes, first, periods, min_words)
            offsets = np.searchsorted(runs[:, 0], first)
            again = _said_again(runs, len(hashes))
            data, ends = text_bytes(texts)
            collapsed = []
            for i, (s, e) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                said = data[s:e].tobytes().split()
                if offsets[i] < offsets[i + 1]:
                    said = [w for w, drop in zip(said, again[first[i]:first[i + 1]].tolist()) if not drop]
                collapsed.append(b" ".join(said))
            starts = runs[:, 0] - np.repeat(first[:-1], np.diff(offsets))
            fields = [pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])]
            yield pa.RecordBatch.from_arrays(
                [rows, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(_RUN))),
                 pa.array(collapsed, pa.string())], names=["row", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, text_column: str = "text", periods: int = 4, min_words: int = 6) -> DataFrame:
    """Add the runs of every whole text, and the text said without repetition.

    ``runs`` holds (start, length, period) of every stretch of words that
    equals itself shifted by ``period`` words, spans its smallest period at
    least ``periods`` times (3 or more), has ``min_words`` words or more and can't be
    extended; words count from 0, white space apart.  ``collapsed`` holds the
    words that no run contains after its first period, joined by one space.
    A null, empty or blank text has no runs and an empty ``collapsed``.  Input
    columns of these two names are replaced.
    """
    if periods < 3:
        raise ValueError("periods must be at least 3")
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    schema = row_schema(rows, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(partial(_search, periods=periods, min_words=min_words), schema).select("row.*", "runs", "collapsed")
