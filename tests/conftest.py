"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabmodel-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("tabmodel-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duckdb_query(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()
