"""Training of a small dense network in one continuous loop of epochs.

Rows are dealt to shards by a hash of their key, and each shard is stored once
as one packed row.  In an epoch every shard goes through its rows in small
batches, starting from the common weights, and the weights and the optimiser's
moments of all shards are averaged afterwards.  So nothing restarts between
epochs, only weights move, and the result doesn't depend on how many tasks the
cluster runs at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tabmodel.functions.columns import col
from tabmodel.functions.hashing import split_bucket
from tabmodel.functions.memory import frugal
from tabmodel.session import materialize

SHARD_ROWS = 50_000
BATCH = 32
STEP = 0.005
MEETING = 64     # groups in which shards are averaged before the driver sees them


def _layers(weights: np.ndarray, sizes: Sequence[int]):
    """Views of the flat weights: matrix (inputs by outputs) and bias of each layer, in MLlib's order."""
    at = 0
    for n, m in zip(sizes, sizes[1:]):
        yield weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]
        at += n * m + m


def start_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Random weights scaled so that signals keep their size through sigmoid layers; no bias."""
    rng = np.random.default_rng(seed)
    return np.concatenate([np.r_[rng.normal(0, 4 * np.sqrt(2 / (n + m)) / 2, n * m), np.zeros(m)] for n, m in zip(sizes, sizes[1:])])


def _forward(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray) -> list[np.ndarray]:
    """Outputs of every layer: sigmoid units, and class probabilities at the end."""
    outputs, layers = [x], list(_layers(weights, sizes))
    for i, (w, b) in enumerate(layers):
        z = outputs[-1] @ w + b
        if i < len(layers) - 1:
            outputs.append(1 / (1 + np.exp(-np.clip(z, -60, 60))))
        else:
            e = np.exp(z - z.max(axis=1, keepdims=True))
            outputs.append(e / e.sum(axis=1, keepdims=True))
    return outputs


def gradient(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross-entropy."""
    outputs, out = _forward(weights, sizes, x), np.empty_like(weights)
    delta = (outputs[-1] - np.eye(sizes[-1])[y]) / len(x)
    for (w, _), (gw, gb), a in reversed(list(zip(_layers(weights, sizes), _layers(out, sizes), outputs))):
        gw[:], gb[:] = a.T @ delta, delta.sum(axis=0)
        delta = delta @ w.T * a * (1 - a)
    return out


def _epoch(batches, state: np.ndarray, sizes: Sequence[int], epoch: int, seed: int):
    """Holdout loss of the incoming weights, and the state after one pass over each shard."""
    for batch in batches:
        for shard, *packed in zip(*batch.select(["shard", "x", "y", "held"]).columns):
            # Views of the batch, not copies.
            x, y, held = (np.frombuffer(value.as_buffer(), kind) for value, kind in zip(packed, (float, np.uint8, bool)))
            x, shard = x.reshape(-1, sizes[0]), shard.as_py()
            weights, m, v = state.copy()
            chance = _forward(weights, sizes, x[held])[-1][np.arange(held.sum()), y[held]]
            known = np.flatnonzero(~held)
            steps = -(-len(known) // BATCH)
            order = known[np.random.default_rng([seed, epoch, shard]).permutation(len(known))]
            for i in range(steps):
                rows, t = order[i * BATCH:(i + 1) * BATCH], epoch * steps + i + 1
                g = gradient(weights, sizes, x[rows], y[rows])
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weights -= STEP * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
            yield _result(shard % MEETING, len(known), -np.log(np.maximum(chance, 1e-15)).sum(), int(held.sum()), np.stack([weights, m, v]))


def _result(meeting: int, rows: int, loss: float, held: int, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"meeting": meeting, "rows": rows, "loss": float(loss), "held": held, "state": state.tobytes()}], schema=pa.schema(
        [("meeting", pa.int32()), ("rows", pa.int64()), ("loss", pa.float64()), ("held", pa.int64()), ("state", pa.binary())]))


_RESULT = "meeting int, rows long, loss double, held long, state binary"


def _average(parts: list[dict]) -> tuple[int, float, int, np.ndarray]:
    """Shards' states weighted by their rows; losses add up.  The order of the parts is fixed, so rounding is too."""
    parts = sorted(parts, key=lambda p: (p["rows"], p["loss"], p["state"]))
    rows = sum(p["rows"] for p in parts)
    state = sum(np.frombuffer(p["state"]) * (p["rows"] / max(rows, 1)) for p in parts)
    return rows, sum(p["loss"] for p in parts), sum(p["held"] for p in parts), state


def _meet(table: pa.Table) -> pa.Table:
    parts = table.to_pylist()
    return pa.Table.from_batches([_result(parts[0]["meeting"], *_average(parts))])


def _pack(table: pa.Table) -> pa.Table:
    """The rows of one shard as one row of binary columns, in the order of their hash."""
    table = table.sort_by([("place", "ascending"), ("label", "ascending")])
    x = np.array(table.column("x").combine_chunks().flatten())
    return pa.table({"shard": table.column("shard")[:1], "x": [x.tobytes()], "y": [table.column("label").to_numpy().astype(np.uint8).tobytes()],
                     "held": [table.column("held").to_numpy().astype(bool).tobytes()]})


@dataclass
class TrainedWeights:
    """Weights with the lowest holdout loss, the loss after each epoch, and which epoch was best."""

    weights: np.ndarray
    history: list[float]
    best_epoch: int


def train_weights(train: DataFrame, features: Sequence[str], hidden: Sequence[int], seed: int, target: str, key_col: str,
                  holdout_fraction: float, max_epochs: int, patience: int) -> TrainedWeights:
    """Train until the holdout loss hasn't fallen for ``patience`` epochs; see the module's description."""
    sizes = [len(features), *hidden, 2]
    shards = max(1, -(-train.count() // SHARD_ROWS))
    place = F.xxhash64(F.lit(seed), col(key_col), *map(col, features))
    rows = train.select(F.pmod(place, F.lit(shards)).cast("int").alias("shard"), place.alias("place"), col(target).cast("int").alias("label"),
                        (split_bucket(key_col, seed + 1) < round(holdout_fraction * 10_000)).alias("held"),
                        F.array(*[col(f).cast("double") for f in features]).alias("x"))
    # One shard to a partition, so that what a task holds doesn't grow with the number of shards.
    packed = materialize(rows.repartitionById(shards, "shard").groupBy("shard").applyInArrow(_pack, "shard int, x binary, y binary, held binary"))

    first = start_weights(sizes, seed)
    state = np.stack([first, np.zeros_like(first), np.zeros_like(first)])
    best, history = first, []
    for epoch in range(max_epochs + 1):
        passed = packed.mapInArrow(partial(frugal(_epoch), state=state, sizes=sizes, epoch=epoch, seed=seed), _RESULT)
        met = passed.groupBy("meeting").applyInArrow(_meet, _RESULT).collect()  # MEETING rows at most
        _, loss, held, after = _average([r.asDict() for r in met])
        # An epoch's job measures the weights that the one before it left.
        if epoch:
            history.append(loss / max(held, 1))
            if history[-1] == min(history):
                best = state[0]
            if len(history) - 1 - int(np.argmin(history)) >= patience:
                break
        state = after.reshape(state.shape)
    return TrainedWeights(best, history, int(np.argmin(history)))
