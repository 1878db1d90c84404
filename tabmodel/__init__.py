"""Build, validate and apply binary classifiers on wide tables with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators plus MLlib
models.  Every step runs as Spark work over the whole input: rows never pass
through the Python driver, only dictionaries, model weights and report-sized
results do.

Sub-packages:

* ``functions`` -- column expressions shared by the operators.
* ``sources``   -- readers for tables and delimited files, and the stores for
  models, scoring bundles and reports.
* ``operators`` -- column selection, profiling, encoding, splitting, scaling,
  ranking, metrics, model training and model selection.
* ``plans``     -- end-to-end jobs: the model build, scoring and the reports
  that read the account tables.
* ``streaming`` -- Structured Streaming versions of scoring, label joining and
  metric keeping.
"""

from tabmodel.config import BuildConfig

__all__ = ["BuildConfig"]
