"""Quality rules on documents and on the hosts they come from.

Each document is measured and tested against fixed rules.  A host's failure
rate is then shrunk towards that of all hosts with a beta prior fitted to them,
so a host with few documents isn't judged by chance, and the host's verdict is
joined back to its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.word_hashes import SPACES, count_per_row, text_bytes, windows, words
from tabmodel.session import materialize

WIDTH = 5
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of five that occur twice or more."""
    found, which, times = np.unique(windows(hashes, WIDTH), return_inverse=True, return_counts=True)
    if len(found) == len(which):
        return 0
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(hashes), bool)
    for i in range(WIDTH):
        covered[starts + i] = True
    return int(covered.sum())


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def _measure(batches):
    for batch in batches:
        text = batch.column(2)
        data, offsets = text_bytes(text)
        hashes, first = words(text, fold_case=False)
        bounds = list(zip(first[:-1].tolist(), first[1:].tolist()))
        measured = [np.diff(first), count_per_row(_IN_WORD[data] & (data & 0xC0 != 0x80), offsets), count_per_row(_SYMBOL[data], offsets),
                    [_repeated_lines(t) for t in text.to_pylist()], [_repeated_words(hashes[a:z]) for a, z in bounds]]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array(m, pa.int64()) for m in measured]],
                                         names=["id", "host", *MEASURES])


def judge_quality(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text",
                  min_words: int = 10, max_repeated_percent: int = 20, max_host_rate: float = 0.5) -> DataFrame:
    """Measures, rule result and verdict for each document.

    ``base_failed`` marks a document with fewer than ``min_words`` words or
    more than ``max_repeated_percent`` % of its words in repeated five-word
    runs.  ``kept`` is false for those, and for all documents of a host whose
    shrunk failure rate ``host_rate`` exceeds ``max_host_rate``.

    A row comes back for each input row.  A null text has no words.  A
    document without a host is judged by itself; its ``host_rate`` is null.
    """
    columns = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{host_column}`").cast("string").alias("host"),
                          F.col(f"`{text_column}`").alias("text"))
    schema = "id long, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    measured = materialize(columns.mapInArrow(_measure, schema).withColumn("base_failed", failed))

    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("int")).alias("failures"))
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failures") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return measured.join(rates, "host", "left").select(
        F.col("id").alias(id_column), *MEASURES, "base_failed", kept.alias("kept"), F.col("host").alias("host"), "host_rate")


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta distribution of the true failure rates behind the hosts' counts.

    Observed rates of small hosts vary by chance alone.  That part of the
    variance is taken off, and hosts count by their number of documents.  What
    is left is the correlation between documents of a host, 1 / (weight + 1).
    The prior weighs as much as two documents at least and as all at most.
    """
    n, failures = F.col("n").cast("double"), F.col("failures").cast("double")
    count, total, failed, squares, spread = hosts.agg(
        F.count("*"), F.sum(n), F.sum(failures), F.sum(n * n), F.sum(failures * failures / n)).first()
    if not count:
        return 1.0, 1.0
    mean = failed / total
    by_chance, room = count - 1, total - squares / total - (count - 1)
    excess = (spread - mean * mean * total) / (mean * (1 - mean)) - by_chance if 0 < mean < 1 else 0.0
    weight = room / excess - 1 if excess > 0 and room > 0 else total
    weight = min(max(weight, 2.0), max(total, 2.0))
    return mean * weight, (1 - mean) * weight
