"""Classifier training and scoring with MLlib.

Every model is a ``PipelineModel`` of a ``VectorAssembler`` (which fixes the
feature order) and a fitted classifier, so it saves, reloads and scores a
table by column name.  Scores are the class-1 probability and the class is
``score > 0.5``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, functions as F

from tabmodel.functions.columns import col
from tabmodel.operators.dense_training import train_weights
from tabmodel.operators.perceptron import Perceptron

FEATURES = "features"
LABEL = "label"

# Hidden layer widths of the fixed dense network.
DENSE_HIDDEN = (64, 20, 10)

# Rows of a training task: fewer aren't worth a task, more take too much memory.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 10_000, 100_000


def assembler(columns: Sequence[str]) -> VectorAssembler:
    """Vector of the feature columns in the given order; nulls are errors."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES, handleInvalid="error")


def with_label(df: DataFrame, target: str = "target") -> DataFrame:
    """Add the double ``label`` column MLlib classifiers train on."""
    return df.withColumn(LABEL, col(target).cast("double"))


def spread_rows(data: DataFrame) -> DataFrame:
    """The same rows, dealt evenly to enough tasks to keep every core busy.

    Training passes over its rows many times.  A stored table is read in tasks
    of about equal bytes, but the train rows may all lie in some of them, and
    the other cores would wait in every pass.  Small tables stay as they are.
    """
    rows = data.count()
    cores = data.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(3 * cores, rows // LEAST_TASK_ROWS), rows // MOST_TASK_ROWS)
    return data.repartition(tasks) if tasks > 1 else data


def estimator(model_type: str, n_features: int, seed: int = 12345):
    """The MLlib estimator and settings of one model type."""
    common = dict(featuresCol=FEATURES, labelCol=LABEL)
    if model_type == "logistic":
        return LogisticRegression(maxIter=10, regParam=0.0, **common)
    if model_type == "random_forest":
        return RandomForestClassifier(numTrees=10, maxDepth=5, impurity="gini", seed=seed,
                                      **common)
    if model_type == "gradient_boosting":
        return GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, seed=seed, **common)
    if model_type == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, seed=seed, **common)
    if model_type == "neural_network":
        n = n_features
        return Perceptron(layers=[n, 3 * n, 2 * n, 2], maxIter=100, blockSize=512, seed=seed, **common)
    raise ValueError(f"unknown model type {model_type!r}")


def train_model(model_type: str, train: DataFrame, features: Sequence[str],
                seed: int = 12345, target: str = "target") -> PipelineModel:
    """Fit one classifier on ``train`` (feature columns plus target)."""
    if model_type == "dense_network":
        return train_dense_network(train, features, seed=seed, target=target).model
    asm = assembler(features)
    data = asm.transform(with_label(spread_rows(train.select(*map(col, features), col(target))), target)).select(FEATURES, LABEL)
    data = data.persist()
    try:
        fitted = estimator(model_type, len(features), seed).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[asm, fitted])


def train_logistic(train: DataFrame, features: Sequence[str], seed: int = 12345,
                   target: str = "target") -> PipelineModel:
    """Unregularised logistic regression, 10 iterations."""
    return train_model("logistic", train, features, seed, target)


def train_random_forest(train: DataFrame, features: Sequence[str], seed: int = 12345,
                        target: str = "target") -> PipelineModel:
    """Random forest of 10 Gini trees of depth 5."""
    return train_model("random_forest", train, features, seed, target)


def train_gradient_boosting(train: DataFrame, features: Sequence[str], seed: int = 12345,
                            target: str = "target") -> PipelineModel:
    """Gradient-boosted trees: 10 rounds of depth 5, step 0.1."""
    return train_model("gradient_boosting", train, features, seed, target)


def train_decision_tree(train: DataFrame, features: Sequence[str], seed: int = 12345,
                        target: str = "target") -> PipelineModel:
    """One decision tree of depth 5."""
    return train_model("decision_tree", train, features, seed, target)


def train_neural_network(train: DataFrame, features: Sequence[str], seed: int = 12345,
                         target: str = "target") -> PipelineModel:
    """Perceptron with layers n, 3n, 2n, 2 for n features, 100 iterations."""
    return train_model("neural_network", train, features, seed, target)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (),
          threshold: float = 0.5) -> DataFrame:
    """Score rows: ``keep`` columns plus ``score`` (class-1 probability) and
    ``prediction`` (1.0 above the threshold, else 0.0)."""
    out = model.transform(df)
    s = vector_to_array(F.col("probability")).getItem(1)
    return out.select(*[col(k) for k in keep], s.alias("score")).withColumn(
        "prediction", F.when(F.col("score") > F.lit(threshold), 1.0).otherwise(0.0))


def log_loss(model: PipelineModel, df: DataFrame, target: str = "target") -> float:
    """Mean binary cross-entropy of a model on ``df`` (probabilities clipped)."""
    eps = 1e-15
    s = vector_to_array(F.col("probability")).getItem(1)
    p = F.least(F.greatest(s, F.lit(eps)), F.lit(1 - eps))
    y = col(target).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    value = model.transform(df).agg(F.avg(loss)).collect()[0][0]
    return float(value) if value is not None else math.inf


@dataclass
class DenseNetworkFit:
    """The dense network with the best holdout loss and the loss per epoch."""

    model: PipelineModel
    history: list[float] = field(default_factory=list)
    best_round: int = 0


def train_dense_network(train: DataFrame, features: Sequence[str], seed: int = 12345,
                        target: str = "target", key_col: str = "obs_id",
                        holdout_fraction: float = 0.2, max_rounds: int = 20,
                        patience: int = 3) -> DenseNetworkFit:
    """Fit a 64-20-10 network with early stopping on held-out train rows.

    A seeded hash of the key holds out ``holdout_fraction`` of the train rows.
    Training runs for ``max_rounds`` epochs at most and stops after
    ``patience`` epochs without a lower holdout loss; the weights with the
    lowest one are kept.  They are returned as an MLlib perceptron, which has
    sigmoid hidden units.
    """
    trained = train_weights(train, features, DENSE_HIDDEN, seed, target, key_col, holdout_fraction, max_rounds, patience)
    asm = assembler(features)
    # No iteration: the estimator only turns the weights into a model.
    shell = MultilayerPerceptronClassifier(layers=[len(features), *DENSE_HIDDEN, 2], maxIter=0, seed=seed, featuresCol=FEATURES, labelCol=LABEL,
                                           initialWeights=Vectors.dense(trained.weights))
    some = asm.transform(with_label(train, target)).select(FEATURES, LABEL).limit(1)
    return DenseNetworkFit(PipelineModel(stages=[asm, shell.fit(some)]), trained.history, trained.best_epoch)


def model_features(model: PipelineModel) -> list[str]:
    """The saved feature order of a model: its assembler's input columns."""
    first = model.stages[0]
    if not isinstance(first, VectorAssembler):
        raise ValueError("model does not start with a VectorAssembler")
    return list(first.getInputCols())
