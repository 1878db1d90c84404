"""Phrase mining against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tabmodel.llm.phrases import mine_phrases


def expected(rows, min_count, keep_share=80, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            for k in range(1, 5):
                counts[lang].update(tuple(said[i:i + k]) for i in range(len(said) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        found = []
        for p, a in frequent.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inside[p] < keep_share * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def prose(rng):
    common = ["of the", "New York City", "as well as", "ça va", "a a a", "Ünder way", "x y z w", "end."]
    return "".join(rng.choice([*common, *"abcdefgh"]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "? "]) for _ in range(rng.randint(0, 80)))


def test_phrases_equal_plain_python(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["en", "en", "fr", None, "und", ""]), prose(rng)) for _ in range(300)]
    rows += [("en", None), (None, ""), ("de", " ,. "), ("en", "w" * 5000), ("en", "again and again " * 70_000)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, `own n` int, phrase string")
    for min_count, top in ((5, 2000), (30, 7)):
        got = mine_phrases(docs.repartition(5), min_count, top=top)
        assert sorted(map(tuple, got.collect())) == expected(rows, min_count, top=top)
    assert mine_phrases(docs.limit(0)).isEmpty()
