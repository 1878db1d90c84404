"""Exact copies against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tabmodel.llm.exact_copies import exact_copies
from tabmodel.llm.jobs import exact_copy_groups

TEXTS = [None, "", " \n\t", "a b", "ab", " a\x0bb\r", "a b", "A b", "x" * 70_000, " ".join("x" * 70_000), "ünï ç", "ünïç", "a b"]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0, i))
    out = []
    for bare, members in groups.items():
        keep = min(members)[3]
        out += [(m[3], keep, len(members), m[3] == keep, hashlib.sha256(bare.encode()).hexdigest()) for m in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("digits", [32, 1])  # one digit makes most texts share a hash
def test_groups_equal_plain_python(spark, digits):
    rows = [*enumerate(TEXTS), *((100 + i, f"text {i % 40}" + " " * (i % 3)) for i in range(300)), (None, "a b c d")]
    docs = spark.createDataFrame([(i, t, 0, "own") for i, t in rows], "doc_id long, text string, hash int, `group size` string")
    got = exact_copies(docs, hash_digits=digits)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a b")] * 5 + [(None, "ab")] * 3 + [(None, None)] * 2, "doc_id long, text string")
    got = exact_copies(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 2, False), (0, 2, True), *[(1, 8, False)] * 7, (1, 8, True)]
    assert exact_copies(docs.limit(0)).isEmpty()


def test_job_covers_every_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, exact_copy_groups(spark, sf0001).collect()), key=str) == expected(map(tuple, docs))
