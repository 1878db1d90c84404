"""Where a job keeps its checkpoints and outputs.

Jobs cut lineage with reliable checkpoints and store models in the shared
folder the cluster names in ``spark.checkpoint.dir``.  On a local master with
no such setting a private temporary folder is used, so that tests and
laptops work; on a cluster the setting is required.
"""

from __future__ import annotations

import logging
import tempfile
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("tabmodel")


CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"


def _own_checkpoints(sc) -> None:
    """Let Spark delete each checkpoint once no DataFrame can read it any more.

    Results are lazy, so only Spark knows when the last reader of a sorted copy
    is gone.  The setting is read at every checkpoint; a value that the cluster
    or the user has chosen stays.
    """
    live = sc._jsc.sc().conf()
    if not live.contains(CLEAN_CHECKPOINTS):
        live.set(CLEAN_CHECKPOINTS, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if needed."""
    sc = spark.sparkContext
    _own_checkpoints(sc)
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabmodel-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs such as models, in the folder ``spark.checkpoint.dir`` names.

    Applications with the same setting find each other's outputs there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = (configured or checkpoint_root(spark)).rstrip("/")
    return "/".join([root, "tabmodel", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the checkpoint folder.

    A reliable checkpoint survives lost executors and fixes results that
    depend on sampling or random tie-breaks, so every later use sees the
    same rows in the same partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def timed(step: str):
    """Log how long a step of a job took, at INFO level of the ``tabmodel`` logger."""
    start = time.perf_counter()
    try:
        yield
    finally:
        log.info("%s took %.2f s", step, time.perf_counter() - start)
