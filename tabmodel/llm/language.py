"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the embedded bytes of fixed-length
windows; each keeps its largest response, and a softmax layer turns these into
one probability per language and one for everything else.  The network is
trained in numpy on a bounded, stratified sample of labelled passages and
applied to every window of every text.  For "everything else" it sees the same
passages with their letters swapped for others, also of other scripts, so texts
in a language it has not learned get low scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.functions.memory import frugal
from tabmodel.llm.rows import row_schema
from tabmodel.llm.word_hashes import count_per_row, row_slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
BATCH = 64         # windows scored at a time
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class ByteNetwork:
    """Languages and weights: byte embedding, filters of all widths side by side, softmax layer and bias.

    The softmax layer has one output more than there are languages, for texts in none of them.
    """

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], rng, embed: int = 6, filters: int = 8) -> ByteNetwork:
        shapes = [(256, embed), (max(WIDTHS) * embed, filters * len(WIDTHS)), (len(WIDTHS) * filters, len(languages) + 1)]
        weights = [rng.normal(0, n ** -0.5 if i else 0.5, (n, m)).astype(np.float32) for i, (n, m) in enumerate(shapes)]
        weights[1] *= cls.reach(weights[1], embed)
        return cls(languages, [*weights, np.zeros(len(languages) + 1, np.float32)])

    @staticmethod
    def reach(bank: np.ndarray, embed: int) -> np.ndarray:
        """Which bytes of a patch each filter sees: 1 within its width, else 0."""
        width = np.repeat(WIDTHS, bank.shape[1] // len(WIDTHS))
        return (np.arange(len(bank))[:, None] // embed < width).astype(np.float32)

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Embedded bytes at each place of each window, beside those that follow."""
        embedded = self.weights[0][windows]
        n = windows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([embedded[:, i:i + n] for i in range(max(WIDTHS))], axis=2)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        peaks = np.maximum((self.patches(windows) @ self.weights[1]).max(axis=1), 0)
        return _softmax(peaks @ self.weights[2] + self.weights[3])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss; only each filter's best place takes part."""
        embed, bank, layer, bias = self.weights
        patches = self.patches(windows)
        response = patches @ bank
        place, peaks = response.argmax(axis=1), np.maximum(response.max(axis=1), 0)
        error = _softmax(peaks @ layer + bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ layer.T) * (peaks > 0)
        rows = np.arange(len(labels))[:, None]
        d_bank = np.einsum("bf,bfk->kf", back, patches[rows, place]) * self.reach(bank, embed.shape[1])
        spots = windows[rows[:, :, None], place[:, :, None] + np.arange(max(WIDTHS))]
        d_embed = np.zeros_like(embed)
        np.add.at(d_embed, spots, (back[:, :, None] * bank.T).reshape(*spots.shape, -1))
        return [d_embed, d_bank, peaks.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def swap_letters(text: str, rng) -> str:
    """The text with its letters a to z exchanged for each other or for 26 characters of another script."""
    latin = rng.random() < 0.4
    others = [chr((97 if latin else first) + i) for first in [int(rng.integers(0x370, 0xD000))] for i in rng.permutation(26).tolist()]
    lower = "abcdefghijklmnopqrstuvwxyz"
    return text.translate(str.maketrans(lower + lower.upper(), "".join(others) + "".join(others).upper() if latin else "".join(others * 2)))


def fit_network(texts: list[str], labels: list[str], steps: int = 800, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Train on labelled passages with Adam; windows of varied length, cut anywhere in them."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = ByteNetwork.untrained(languages, rng)
    if not languages:
        return network
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    by_language = [[d for d, own in zip(data, labels) if own == x and len(d)] for x in languages]
    by_language.append([np.frombuffer(swap_letters(t, rng).encode(), np.uint8) for t in texts if t])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(by_language), batch)
        windows = np.zeros((batch, WINDOW), np.uint8)
        for row, y in zip(windows, target):
            text = by_language[y][rng.integers(len(by_language[y]))]
            length = min(len(text), WINDOW if rng.random() < 0.5 else int(rng.integers(8, WINDOW)))
            start = rng.integers(0, len(text) - length + 1)
            row[:length] = text[start:start + length]
        for w, (m, v), g in zip(network.weights, moments, network.gradients(windows, target)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def train_on(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
             per_language: int = 400, passage_chars: int = 600) -> ByteNetwork:
    """Fit a network on about ``per_language`` passages of each label.

    This bounds what reaches the driver: passages of ``passage_chars``
    characters from documents chosen by a hash of their id.  Rows without a
    text or a label are not used.
    """
    text, label = F.col(f"`{text_column}`"), F.col(f"`{label_column}`")
    usable = docs.where(text.isNotNull() & label.isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in usable.groupBy(label.alias("label")).count().collect()}
    share = F.lit(0.0)
    for language, n in sorted(counts.items()):
        share = F.when(label == language, F.lit(min(1.0, per_language / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("language sample"), F.col(f"`{id_column}`")), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64(F.lit("passage"), F.col(f"`{id_column}`")), F.greatest(F.length(text) - passage_chars, F.lit(1)))
    rows = (usable.where(draw < share).select(F.substring(text, (start + 1).cast("int"), F.lit(passage_chars)).alias("text"), label.alias("label"))
            .limit(2 * per_language * max(1, len(counts))).collect())
    rows.sort(key=lambda r: (r.label, r.text))
    return fit_network([r.text for r in rows], [r.label for r in rows])


def _score(column: pa.Array, network: ByteNetwork) -> tuple[list, np.ndarray]:
    """Mean probabilities over all windows of each text, as the best language and its score."""
    data, offsets = text_bytes(column)
    lengths = np.diff(offsets)
    has_letter = count_per_row(_ASCII_LETTER[data], offsets) > 0
    for i in np.flatnonzero(~has_letter & (lengths > 0)).tolist():
        has_letter[i] = any(map(str.isalpha, column[i].as_py() or ""))
    per_text = np.where(has_letter, -(-lengths // WINDOW), 0)
    owner = np.repeat(np.arange(len(column)), per_text)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts, ends = offsets[owner] + nth * WINDOW, offsets[owner + 1]
    total = np.zeros((len(column), len(network.languages) + 1))
    for a in range(0, len(owner), BATCH):
        at = starts[a:a + BATCH, None] + np.arange(WINDOW)
        windows = np.where(at < ends[a:a + BATCH, None], data[np.minimum(at, len(data) - 1)], 0)
        weight = np.minimum(WINDOW, ends[a:a + BATCH] - starts[a:a + BATCH])  # a short last window counts less
        np.add.at(total, owner[a:a + BATCH], network.probabilities(windows) * weight[:, None])
    best = total[:, :-1].argmax(axis=1)
    score = np.where(has_letter, total[np.arange(len(column)), best] / np.maximum(lengths, 1), 0.0)
    return [network.languages[b] if ok else "und" for b, ok in zip(best.tolist(), has_letter.tolist())], np.clip(score, 0, 1)


@frugal
def _predict(batches, network: ByteNetwork, text_at: int):
    for batch in batches:
        rows = batch.column(0)
        texts = rows.field(text_at)
        for a, z in row_slices(texts):
            names, scores = _score(texts.slice(a, z - a), network)
            yield pa.RecordBatch.from_arrays([rows.slice(a, z - a), pa.array(names, pa.string()), pa.array(scores)], names=["row", "language", "language_score"])


def identify_language(docs: DataFrame, network: ByteNetwork, text_column: str = "text") -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1) to every row.

    Every window of the text takes part.  The score is low for a text in a
    language that the network has not learned.  A text that is null or has no
    letter gets ``und`` and 0.  If the network knows no language, so do all texts.
    Input columns of the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("language", "language_score")]
    if not network.languages:
        return docs.select(*[F.col(f"`{c}`") for c in kept], F.lit("und").alias("language"), F.lit(0.0).alias("language_score"))
    sent = kept if text_column in kept else [*kept, text_column]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in sent]).alias("row"))  # each text moves to Python once
    scored = rows.mapInArrow(partial(_predict, network=network, text_at=sent.index(text_column)), row_schema(rows, "language string, language_score double"))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in kept], "language", "language_score")


def id_fold(id_column: Column, folds: int = 4) -> Column:
    """Fold of a row, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds
