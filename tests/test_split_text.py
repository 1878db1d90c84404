"""Delimited files split inside quoted values; all rows are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from tabmodel.sources.readers import delimited_schema, read_delimited
from tabmodel.sources.split_text import split_records


@pytest.fixture
def small_blocks(spark):
    """Blocks of 300 bytes, so that values of some lines reach over several."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for name, size in zip(names, ("300", "1")):
        spark.conf.set(name, size)
    yield
    for name in names:
        spark.conf.unset(name)


def _rows(n, seed):
    rng = random.Random(seed)
    notes = ["", "plain", "two\nlines", 'a "quoted" word', "a,b|c", "\n\n", " padded ", 'ends with "', "Ünï\r\ncode", "long\n" * 150]
    return [(i, rng.choice(notes), rng.choice([1.5, None, -2.0]), rng.choice(notes[:5])) for i in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blocks_give_the_rows_of_one_reader(spark, tmp_path, small_blocks, end):
    rows = {name: _rows(150, name) for name in (1, 2)}
    for name, part in rows.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            out = csv.writer(file, lineterminator=end)
            out.writerow(["id", "first note", "amount", "note"])
            out.writerows(part)
    assert split_records(spark, str(tmp_path)).rdd.getNumPartitions() > 20
    read = read_delimited(spark, str(tmp_path))
    assert dict(read.dtypes) == {"id": "int", "first note": "string", "amount": "double", "note": "string"}
    wanted = [(i, a or None, x, b or None) for part in rows.values() for i, a, x, b in part]
    assert sorted(map(tuple, read.collect()), key=str) == sorted(wanted, key=str)
    known = read_delimited(spark, str(tmp_path), schema=delimited_schema(read))
    assert sorted(map(tuple, known.collect()), key=str) == sorted(wanted, key=str)


def test_empty_files_have_no_rows(spark, tmp_path):
    (tmp_path / "none.csv").write_text("a,b\n")
    assert read_delimited(spark, str(tmp_path), schema="a int, b string").isEmpty()
