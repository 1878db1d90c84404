"""Row preparation: labels, splits, encoding, filling, scaling and assembly.

Fitting steps (dictionaries, missing rates, deviations) aggregate train rows
only; applying steps are ``select`` expressions and joins with dictionaries,
so a fitted preparation scores any table -- or a stream -- without refitting.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F

from tabmodel.functions.columns import col, resolve_name
from tabmodel.functions.hashing import SPLIT_BUCKETS, split_bucket
from tabmodel.operators.key_filter import build_key_filter
from tabmodel.operators.ranking import rank_rows
from tabmodel.operators.transformers import DictionaryEncoder, FillNumeric, ReplaceEncoded, ScaleBySd, is_frequent
from tabmodel.session import work_path

ENCODED_SUFFIX = "__index"


def drop_unlabelled(df: DataFrame, target: str = "target") -> DataFrame:
    """Rows whose target is not null; the filter reaches the Parquet scan."""
    return df.where(col(target).isNotNull())


def assign_split(df: DataFrame, key_col: str = "obs_id", seed: int = 12345,
                 train_fraction: float = 0.4, valid_fraction: float = 0.3,
                 dataset_col: str = "dataset") -> DataFrame:
    """Add ``bucket`` and the split name (train, valid or test) from the key.

    The bucket is a seeded hash of the key, so repeats of a row share a
    split and the split does not depend on partitioning or row order.
    """
    bucket = split_bucket(key_col, seed)
    train_cut = int(round(train_fraction * SPLIT_BUCKETS))
    valid_cut = int(round((train_fraction + valid_fraction) * SPLIT_BUCKETS))
    name = (F.when(F.col("bucket") < train_cut, F.lit("train"))
            .when(F.col("bucket") < valid_cut, F.lit("valid")).otherwise(F.lit("test")))
    return df.withColumn("bucket", bucket).withColumn(dataset_col, name)


def fit_label_encoder(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dictionary rows ``(column_name, value, frequency, idx)`` from train rows.

    Values are numbered from 0 by descending frequency, ties by ascending
    value in code-point order; null is not a value.  The counting is one
    grouped aggregate over all string columns at once, and the numbering a
    distributed sort, so a column may have any number of values.
    """
    if not columns:
        schema = "column_name string, value string, frequency bigint, idx double"
        return train.sparkSession.createDataFrame([], schema)
    stacked = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
        for c in columns])))
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("frequency"))
    ranked = rank_rows(counts, ["column_name"], [F.col("frequency").desc(), F.col("value").asc()],
                       split_ties=False)
    return ranked.select("column_name", "value", "frequency",
                         (F.col("rank") - F.lit(1)).cast("double").alias("idx"))


def encoder_from_dictionary(dictionary: DataFrame, columns: Sequence[str],
                            path: str | None = None, spread_by: Sequence[str] | None = None) -> DictionaryEncoder:
    """Pipeline stage that encodes ``columns`` by a dictionary.

    ``spread_by`` names columns of the table to encode that tell most of its
    rows apart; by default the encoded ones.

    ``path`` names the folder where the dictionary is stored already; without
    it, it is written to a new shared folder.  Only the number of values of
    each column reaches the driver.
    """
    if path is None:
        path = work_path(dictionary.sparkSession, "dictionaries", uuid.uuid4().hex)
        dictionary.write.parquet(path)
        dictionary = dictionary.sparkSession.read.parquet(path)
    counts = dictionary.groupBy("column_name").agg(F.count(F.lit(1)), F.count_if(~is_frequent()))
    sizes = {name: (size, rare) for name, size, rare in counts.collect()}
    return DictionaryEncoder(inputCols=list(columns), path=path, sizes=[sizes.get(c, (0, 0))[0] for c in columns],
                             rare=[sizes.get(c, (0, 0))[1] for c in columns],
                             spreadCols=list(spread_by or columns), suffix=ENCODED_SUFFIX)


def label_encode(df: DataFrame, encoder: DictionaryEncoder, columns: Sequence[str]) -> DataFrame:
    """Replace string columns by their indices, keeping their names."""
    return replace_encoded(encoder.transform(df), columns)


def impute_constant(df: DataFrame, columns: Sequence[str], fill_value: float = 0.0) -> DataFrame:
    """Numeric and boolean columns as double with null and NaN set to the fill value."""
    return FillNumeric(inputCols=list(columns), fillValue=float(fill_value)).transform(df)


def replace_encoded(df: DataFrame, columns: Sequence[str],
                    suffix: str = ENCODED_SUFFIX) -> DataFrame:
    """Drop raw string columns and give each ``<name><suffix>`` the raw name."""
    return ReplaceEncoded(inputCols=list(columns), suffix=suffix).transform(df)


def fit_deviations(train: DataFrame, columns: Sequence[str]) -> list[float]:
    """Sample standard deviation of each column over train rows (one pass)."""
    if not columns:
        return []
    row = train.agg(*[F.stddev_samp(col(c).cast("double")).alias(f"__sd{i}")
                      for i, c in enumerate(columns)]).collect()[0]
    return [float(row[f"__sd{i}"]) if row[f"__sd{i}"] is not None else 0.0
            for i in range(len(columns))]


def scale_features(df: DataFrame, columns: Sequence[str], deviations: Sequence[float]) -> DataFrame:
    """Divide each column by its deviation, without centring; 0 when it is 0."""
    return ScaleBySd(inputCols=list(columns), sds=[float(s) for s in deviations]).transform(df)


def assemble_features(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
                      out_col: str = "features") -> DataFrame:
    """Pack columns into one array of doubles per row, keeping ``keep`` columns."""
    return df.select(*[col(k) for k in keep],
                     F.array(*[col(c).cast("double") for c in columns]).alias(out_col))


def attach_target(features: DataFrame, labels: DataFrame, key_col: str = "obs_id",
                  target: str = "target") -> DataFrame:
    """Join separately delivered labels to feature rows on the row key.

    Repeated label rows collapse first (a key never has two labels), so the
    inner join is one-to-one on the label side and every feature row with a
    label appears once per copy.  Few keys have labels as a rule, so a bit
    filter of the labelled keys drops most other rows, with all their columns,
    before the join shuffles anything.
    """
    one_label = labels.select(col(key_col), col(target)).dropDuplicates([key_col])
    # Hashes depend on the type, so both sides are hashed as the features' type.
    hashed = F.xxhash64(col(key_col).cast(features.schema[resolve_name(features.columns, key_col)].dataType))
    known = build_key_filter(one_label.where(col(key_col).isNotNull()), hashed)
    return known.may_hold(features, hashed).join(one_label, key_col, "inner")


@dataclass
class Preparation:
    """A fitted preparation: what it keeps, how it encodes, fills and scales."""

    char_vars: list[str]
    num_vars: list[str]
    features: list[str]
    fill_value: float
    encoder: DictionaryEncoder
    deviations: list[float] | None = None

    def unscaled_model(self) -> PipelineModel:
        """Fill, encode and replace: the prepared (unscaled) features."""
        return PipelineModel(stages=[
            FillNumeric(inputCols=self.num_vars, fillValue=self.fill_value),
            self.encoder,
            ReplaceEncoded(inputCols=self.char_vars, suffix=ENCODED_SUFFIX),
        ])

    def model(self) -> PipelineModel:
        """Fill, encode, replace and scale; the stages saved with a build."""
        if self.deviations is None:
            raise ValueError("deviations are not fitted yet")
        stages = list(self.unscaled_model().stages)
        stages.append(ScaleBySd(inputCols=self.features, sds=self.deviations))
        return PipelineModel(stages=stages)
