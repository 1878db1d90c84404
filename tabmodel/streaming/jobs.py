"""Structured Streaming jobs over folders where new Parquet files arrive.

Every job writes to a file sink with a checkpoint, so a stopped query
resumes from its last committed batch and no row is lost or written twice.
``trigger="available_now"`` processes everything that has arrived and stops,
which suits scheduled runs; ``"continuous"`` keeps the query running with
micro-batches every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import StreamingQuery

from tabmodel.functions.columns import col
from tabmodel.operators import metrics
from tabmodel.plans import build as B
from tabmodel.operators import models


def read_arrivals(spark: SparkSession, source_dir: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, trigger: str, interval: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "continuous":
        return writer.trigger(processingTime=interval)
    raise ValueError("trigger must be 'available_now' or 'continuous'")


def score_stream(spark: SparkSession, bundle_root: str, source_dir: str, schema: T.StructType,
                 output_dir: str, checkpoint_dir: str, model_type: str | None = None,
                 max_files_per_trigger: int | None = None, trigger: str = "available_now",
                 interval: str = "1 minute") -> StreamingQuery:
    """Score arriving rows with a saved bundle and append them to ``output_dir``.

    Scoring is row by row with no state, so the result does not depend on
    how files are grouped into batches or in which order they arrive.
    """
    manifest, preprocessing = B.load_bundle(spark, bundle_root)
    chosen = model_type or manifest["selected_model"]
    model = B.load_build_model(spark, bundle_root, manifest, chosen)
    key = manifest["key_col"]
    rows = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    scored = models.score(model, preprocessing.transform(rows), keep=[key])
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    return _start(writer, trigger, interval).start()


def attach_target_stream(spark: SparkSession, features: DataFrame, labels_dir: str,
                         schema: T.StructType, output_dir: str, checkpoint_dir: str,
                         key_col: str = "obs_id", target: str = "target",
                         max_files_per_trigger: int | None = None,
                         trigger: str = "available_now",
                         interval: str = "1 minute") -> StreamingQuery:
    """Join arriving labels to known feature rows and append the matches.

    Repeated label rows are dropped with streaming state keyed by the row
    key; there is no watermark, so a label is joined however late it comes.
    The state holds one entry per labelled key.
    """
    labels = read_arrivals(spark, labels_dir, schema, max_files_per_trigger)
    one_label = labels.select(col(key_col), col(target)).dropDuplicates([key_col])
    joined = features.join(one_label, key_col, "inner")
    writer = (joined.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    return _start(writer, trigger, interval).start()


SCORED_COLUMNS = ("model_type", "dataset", "obs_id", "target", "score", "prediction")


def keep_scored_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                       state_dir: str, checkpoint_dir: str, probability_col: str = "probability",
                       max_files_per_trigger: int | None = None,
                       trigger: str = "available_now",
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep the slim scored rows of a stream, for metrics that need them all.

    Exact AUC and decile KS depend on every row's score and key, so the
    state of this job is the scored rows themselves, cut to six columns.
    Each micro-batch is written to its own ``batch=<id>`` folder, replacing
    it, so a replayed batch after a failure leaves one copy.
    """
    from tabmodel.functions.scores import score_expr

    rows = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    score = score_expr(schema[probability_col].dataType, probability_col)
    slim = rows.select(col("model_type"), col("dataset"), col("obs_id"), col("target"),
                       score.alias("score"), col("prediction").cast("double").alias("prediction"))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    writer = slim.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger, interval).start()


def stream_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """AUC, accuracy and decile KS over every row the stream has kept."""
    kept = spark.read.parquet(state_dir).select(*SCORED_COLUMNS)
    return metrics.evaluate_scores(kept, ("model_type", "dataset"), "score", "target",
                                   "obs_id", "prediction")


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


__all__ = [
    "attach_target_stream", "keep_scored_stream", "read_arrivals", "run_until_idle",
    "score_stream", "stream_metrics",
]
