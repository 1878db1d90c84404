"""MLlib's perceptron with fast passes over large tables.

Every iteration of training passes over all rows, and on a large table nearly
all of its time is matrix arithmetic.  NumPy does that several times faster
than the JVM.  Each task sums loss and gradient of its rows, and only these sums
reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, functions as F

from tabmodel.functions.memory import frugal

# With fewer rows a pass takes less time than starting its tasks, and MLlib's own loop is faster.
LARGE = 20_000
BLOCK = 512      # rows whose layer outputs fit a core's cache
REMEMBERED = 10  # steps from which L-BFGS estimates the curvature
TRIES = 10       # of a line search, and of each narrowing of its interval


class Perceptron(MultilayerPerceptronClassifier):
    """``MultilayerPerceptronClassifier`` that trains on large tables in NumPy.

    Network, start weights, loss and method (L-BFGS) are the same, and so is
    the fitted model's class.
    """

    def _fit(self, dataset: DataFrame):
        if dataset.count() < LARGE:
            return super()._fit(dataset)
        some, sizes = dataset.limit(1), self.getLayers()
        start = super(Perceptron, self.copy({self.maxIter: 0}))._fit(some).weights.toArray()
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y"))
        packed = rows.mapInArrow(partial(frugal(_pack), features=sizes[0], classes=sizes[-1]), "x binary, y binary")
        # An RDD, as planning a query for each pass takes time too; few tasks, as starting one takes as long as 50,000 rows.
        blocks = packed.rdd.map(lambda block: (np.frombuffer(block.x), np.frombuffer(block.y, np.uint8)))
        tasks = max(dataset.sparkSession.sparkContext.defaultParallelism, blocks.getNumPartitions() // 10)
        blocks = blocks.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights = minimise(partial(_loss_and_gradient, blocks, sizes), start, self.getMaxIter(), self.getTol())
        finally:
            blocks.unpersist()
        # No iteration: the estimator only turns the weights into a model.
        return super(Perceptron, self.copy({self.maxIter: 0, self.initialWeights: Vectors.dense(weights)}))._fit(some)


def _pack(batches, features: int, classes: int):
    """Each batch of rows as one row of binary columns; a last feature of 1 stands for the bias."""
    for batch in batches:
        x, y = batch.column("x").flatten().to_numpy(zero_copy_only=False), batch.column("y").to_numpy(zero_copy_only=False)
        if not np.isfinite(x).all() or not np.isin(y, range(classes)).all():
            raise ValueError(f"features must be finite numbers and labels whole numbers from 0 to {classes - 1}")
        x = np.column_stack([x.reshape(-1, features), np.ones(len(y))])
        yield pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [y.astype(np.uint8).tobytes()]})


def _layers(flat: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Views of flat weights in MLlib's order: for each layer a row for every input and one for the bias."""
    ends = np.cumsum([0, *((n + 1) * m for n, m in zip(sizes, sizes[1:]))])
    return [flat[a:b].reshape(-1, m) for a, b, m in zip(ends, ends[1:], sizes[1:])]


def _sums(blocks, weights: np.ndarray, sizes: Sequence[int]):
    """Gradient, loss and number of the rows of a task, summed."""
    total = np.zeros(len(weights) + 2)
    for x, y in blocks:
        _add_rows(total, weights, sizes, x.reshape(len(y), -1), y)
    yield total


def _add_rows(total: np.ndarray, weights: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray) -> None:
    """Add the rows' gradient, loss and number to ``total``.

    Arrays have a column for each row of the table, and are used again for each
    block, since new ones would take longer than the arithmetic.
    """
    layers, part = _layers(weights, sizes), np.empty_like(weights)
    slopes = _layers(part, sizes)
    outputs, deltas = [np.ones((m + 1, BLOCK)) for m in sizes[1:]], [np.empty((m, BLOCK)) for m in sizes[1:]]
    for i in range(0, len(y), BLOCK):
        labels, inputs = y[i:i + BLOCK], [x[i:i + BLOCK].T]
        rows = np.arange(len(labels))
        for layer, output in zip(layers, outputs):
            inputs.append(output[:, :len(labels)])
            z = np.matmul(layer.T, inputs[-2], out=inputs[-1][:-1])
            if layer is not layers[-1]:
                with np.errstate(over="ignore"):  # far below zero a unit gives 0
                    np.exp(np.negative(z, out=z), out=z)
                z += 1
                np.divide(1, z, out=z)
        z -= z.max(axis=0)
        np.exp(z, out=z)
        z /= z.sum(axis=0)
        total[-2:] += -np.log(np.maximum(z[labels, rows], 1e-300)).sum(), len(labels)
        z[labels, rows] -= 1
        for k in reversed(range(len(layers))):
            np.matmul(inputs[k], z.T, out=slopes[k])
            if k:
                unit = inputs[k][:-1]
                z = np.matmul(layers[k][:-1], z, out=deltas[k - 1][:, :len(labels)])
                z *= unit
                z *= np.subtract(1, unit, out=unit)
        total[:-2] += part


def _loss_and_gradient(blocks: RDD, sizes: Sequence[int], weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of all rows and its gradient.

    The tasks' sums are added in the order of their partitions, so rounding doesn't depend on which task ends first.
    """
    total = sum(blocks.mapPartitions(partial(_sums, weights=weights, sizes=sizes)).collect())
    return total[-2] / total[-1], total[:-2] / total[-1]


def minimise(cost: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, iterations: int, tolerance: float) -> np.ndarray:
    """L-BFGS: the lowest point found of a function that returns its value and gradient.

    It ends early when the value has hardly changed for 20 iterations, or the gradient is near zero.
    """
    value, slope = cost(at)
    first, values, steps = value, deque([value], 20), deque(maxlen=REMEMBERED)
    for i in range(iterations):
        if np.linalg.norm(slope) <= max(tolerance * value, 1e-8):
            break
        way = _direction(slope, steps)
        found = _line_search(cost, at, value, slope, way, 1.0 if i else 1 / np.linalg.norm(way))
        if found is None and steps:  # the estimated curvature misleads: start it anew
            steps.clear()
            way = -slope
            found = _line_search(cost, at, value, slope, way, 1 / np.linalg.norm(way))
        if found is None:
            break
        new, value, new_slope = found
        steps.append((new - at, new_slope - slope))
        at, slope = new, new_slope
        values.append(value)
        if len(values) == values.maxlen and max(values) - value <= tolerance * first:
            break
    return at


def _direction(slope: np.ndarray, steps: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill direction, corrected by the curvature that the last steps met."""
    way, shares = -slope, []
    for step, change in reversed(steps):
        shares.append(step @ way / (step @ change))
        way = way - shares[-1] * change
    if steps:
        step, change = steps[-1]
        way = way * (step @ change / (change @ change))
    for (step, change), share in zip(steps, reversed(shares)):
        way = way + (share - change @ way / (step @ change)) * step
    return way


def _line_search(cost, at: np.ndarray, value: float, slope: np.ndarray, way: np.ndarray, length: float):
    """A point along ``way`` with its value and gradient that meets the strong Wolfe conditions, or None."""
    fall = slope @ way
    if not fall < 0:
        return None

    def look(t):
        point = at + t * way
        v, g = cost(point)
        return t, v, g @ way, (point, v, g)

    low, high = (0.0, value, fall, None), None
    for i in range(TRIES):
        new = look(length)
        if not np.isfinite(new[1]):
            length /= 2
        elif new[1] > value + 1e-4 * length * fall or (i and new[1] >= low[1]):
            high = new
            break
        elif abs(new[2]) <= -0.9 * fall:
            return new[3]
        elif new[2] >= 0:
            low, high = new, low
            break
        else:
            low, length = new, length * 1.5
    if high is None:
        return None
    for _ in range(TRIES):
        new = look(_between(*sorted((low[:3], high[:3]))))
        if new[1] > value + 1e-4 * new[0] * fall or new[1] >= low[1]:
            high = new
            continue
        if abs(new[2]) <= -0.9 * fall:
            return new[3]
        if new[2] * (high[0] - low[0]) >= 0:
            high = low
        low = new
    return None


def _between(left: tuple[float, float, float], right: tuple[float, float, float]) -> float:
    """Lowest point of the cubic through two points with their slopes, away from both ends."""
    (a, va, sa), (b, vb, sb) = left, right
    d = sa + sb - 3 * (va - vb) / (a - b)
    root = np.sqrt(max(d * d - sa * sb, 0.0))
    lowest = b - (b - a) * (sb + root - d) / (sb - sa + 2 * root)
    return float(np.clip(np.nan_to_num(lowest, nan=(a + b) / 2), a + 0.1 * (b - a), a + 0.9 * (b - a)))
