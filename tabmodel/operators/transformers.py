"""Pipeline stages for the preparation steps that MLlib has no stage for.

Each stage is a plain ``Transformer`` whose ``_transform`` is a single
``select`` of built-in column expressions, so it runs inside whole-stage code
generation, and each saves and loads with the standard ML writers as part of
a ``PipelineModel``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, functions as F

from tabmodel.functions.columns import col, numeric_as_double

# Values of a column that are looked up in a broadcast table: the most frequent
# ones, unless they are long, so that the table never exceeds a few megabytes.
FREQUENT_VALUES = 10_000
FREQUENT_BYTES = 256


def is_frequent() -> Column:
    """Whether a row of a dictionary belongs to the broadcast part."""
    return (F.col("idx") < FREQUENT_VALUES) & (F.octet_length("value") <= FREQUENT_BYTES)


def _replace_columns(df: DataFrame, replacements: dict) -> DataFrame:
    """Replace the named columns in place, keeping every other column."""
    lowered = {k.lower(): v for k, v in replacements.items()}
    out = []
    for name in df.columns:
        expr = lowered.get(name.lower())
        out.append(expr.alias(name) if expr is not None else col(name))
    return df.select(*out)


class FillNumeric(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Cast numeric and boolean columns to double and fill null and NaN.

    The fill value is applied after the cast, so 0.5 stays 0.5 in an integer
    column, and booleans become 1.0 and 0.0.
    """

    fillValue = Param(Params._dummy(), "fillValue", "value for null and NaN",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, fillValue=0.0):
        super().__init__()
        self._setDefault(fillValue=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fields = {f.name.lower(): f for f in dataset.schema.fields}
        fill = self.getOrDefault(self.fillValue)
        missing = [c for c in self.getInputCols() if c.lower() not in fields]
        if missing:
            raise ValueError(f"input lacks feature columns {missing}")
        repl = {c: numeric_as_double(fields[c.lower()].name, fields[c.lower()].dataType, fill)
                for c in self.getInputCols()}
        return _replace_columns(dataset, repl)


class DictionaryEncoder(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Index of each string value, looked up in a stored dictionary.

    ``path`` holds the table ``(column_name, value, idx)``, most frequent
    values first, ``sizes`` the number of values of each input column and
    ``rare`` how many of them :func:`is_frequent` excludes.  Frequent values
    are looked up in a small broadcast table, which settles most rows.  Only a
    column with rare values needs a shuffled join as well; rows that it has
    nothing to tell are spread over its tasks by their values in ``spreadCols``.

    Null and values that the dictionary lacks get the index after the last one.
    Each column ``c`` adds ``c`` + ``suffix``, marked as a category column.
    """

    path = Param(Params._dummy(), "path", "stored dictionary", typeConverter=TypeConverters.toString)
    sizes = Param(Params._dummy(), "sizes", "values per input column", typeConverter=TypeConverters.toListInt)
    rare = Param(Params._dummy(), "rare", "rare values per input column", typeConverter=TypeConverters.toListInt)
    spreadCols = Param(Params._dummy(), "spreadCols", "columns that tell rows apart", typeConverter=TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "suffix of the encoded columns", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, path=None, sizes=None, rare=None, spreadCols=None, suffix="__index"):
        super().__init__()
        self._setDefault(suffix="__index")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stored = dataset.sparkSession.read.schema("column_name string, value string, idx double").parquet(
            self.getOrDefault(self.path))
        out, spread_by = dataset, self.getOrDefault(self.spreadCols)
        for name, size, rare in zip(self.getInputCols(), *(self.getOrDefault(p) for p in (self.sizes, self.rare))):
            own = stored.where(F.col("column_name") == F.lit(name))
            frequent = own.where(is_frequent()).select(F.col("value").alias("__value"), F.col("idx").alias("__idx"))
            kept = [col(c) for c in out.columns]
            value = col(name).cast("string")
            joined = out.join(F.broadcast(frequent), value == F.col("__value"), "left")
            index = F.col("__idx")
            if rare:
                # Rows already settled, and nulls, match nothing; their hash keeps them off one another's task.
                open_value = F.when(F.isnull("__idx"), value)
                spread = F.when(open_value.isNotNull(), 0).otherwise(F.xxhash64(*map(col, spread_by)))
                wanted = F.struct(open_value.alias("value"), spread.alias("spread")).alias("__wanted")
                others = own.where(~is_frequent()).select(
                    F.struct("value", F.lit(0).cast("long").alias("spread")).alias("__rare"), F.col("idx").alias("__rare_idx"))
                joined = joined.select(*kept, "__idx", wanted).join(others, F.col("__wanted") == F.col("__rare"), "left")
                index = F.coalesce(index, F.col("__rare_idx"))
            nominal = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            out = joined.select(*kept, F.coalesce(index, F.lit(float(size))).alias(
                name + self.getOrDefault(self.suffix), metadata=nominal))
        return out


class ReplaceEncoded(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Put each encoded ``<name><suffix>`` column in place of the raw ``<name>``.

    The raw string column is dropped and the index takes its name and its
    place, with the encoder's category metadata.
    """

    suffix = Param(Params._dummy(), "suffix", "suffix of the encoded columns",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, suffix="__index"):
        super().__init__()
        self._setDefault(suffix="__index")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        suffix = self.getOrDefault(self.suffix)
        encoded = {c + suffix for c in self.getInputCols()}
        repl = {c: col(c + suffix) for c in self.getInputCols()}
        replaced = _replace_columns(dataset, repl)
        return replaced.drop(*[c for c in replaced.columns if c in encoded])


class ScaleBySd(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Divide each column by a fixed standard deviation, without centring.

    A column whose deviation is 0 (or unknown) becomes 0.  Deviations are
    learned once on train rows and stored with the stage.
    """

    sds = Param(Params._dummy(), "sds", "standard deviation per input column",
                typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, sds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        repl = {}
        for name, sd in zip(self.getInputCols(), self.getOrDefault(self.sds)):
            c = col(name).cast("double")
            repl[name] = (c / F.lit(float(sd))) if sd and sd > 0 else F.lit(0.0)
        return _replace_columns(dataset, repl)
