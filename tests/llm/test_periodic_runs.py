"""Periodic runs against a search of every period; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tabmodel.llm.jobs import describe_runs
from tabmodel.llm.periodic_runs import find_periodic_runs, find_runs
from tabmodel.llm.word_hashes import mix


def runs_of(words, periods=4, least=6):
    out, n = [], len(words)
    for q in range(1, n // periods + 1):
        i = q
        while i < n:
            z = i
            while z < n and words[z] == words[z - q]:
                z += 1
            start, length = i - q, z - i + q
            smaller = any(all(words[t] == words[t - p] for t in range(start + p, z)) for p in range(1, q))
            if length >= max(least, periods * q) and not smaller:
                out.append((start, length, q))
            i = z + 1
    return sorted(out)


def repetitive(rng, size):
    words, kinds = [], rng.randint(1, 4)
    while len(words) < size:
        words += [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 4, 5, 7])
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(3)
    for _ in range(400):
        texts = [repetitive(rng, rng.randint(0, 90)) for _ in range(rng.randint(1, 4))]
        first = np.cumsum([0, *map(len, texts)])
        hashes = mix(np.array([int(w) + 1 for t in texts for w in t], np.uint64))
        for periods, least in ((4, 6), (3, 3)):
            wanted = [(s + a, n, q) for t, a in zip(texts, first.tolist()) for s, n, q in runs_of(t, periods, least)]
            assert [tuple(r) for r in find_runs(hashes, first, periods, least).tolist()] == wanted


def test_documents_with_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "a " * 6, "a " * 5, "A a " * 4, "no no " * 6, "x" * 9000, "go on\n" * 50_000,
             *("\t".join(repetitive(rng, 200)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, `own row` int")
    found = {r.doc_id: r for r in find_periodic_runs(docs.repartition(3)).collect()}
    described = {r.doc_id: r for r in describe_runs(docs).collect()}
    assert set(found) == set(described) == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = runs_of(words) if len(words) < 1000 else [(0, 100_000, 2)]
        said = {w for s, n, q in runs for w in range(s + q, s + n)}
        collapsed = " ".join(w for j, w in enumerate(words) if j not in said)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed == collapsed
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(described[i])[1:] == (
            len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
    assert find_periodic_runs(docs.limit(0)).isEmpty()
