"""Marked passages of texts: how scans return them, and their removal."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.rows import row_schema

SPAN_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); ``base`` marks matches of a fixed rule."""

    kind: str
    start: int
    end: int
    base: bool


class Occupied:
    """Stretches of a text that are taken, for a quick test whether another one overlaps them."""

    def __init__(self, stretches=()):
        self.starts, self.ends = [], []
        for a, z in sorted(stretches):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], z)
            else:
                self.starts.append(a)
                self.ends.append(z)

    def overlaps(self, start: int, end: int) -> bool:
        return bisect_right(self.ends, start) < bisect_left(self.starts, end)

    def add(self, start: int, end: int) -> None:
        """Take a stretch that overlaps none of the others."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def _scan(batches, find):
    for batch in batches:
        found = [[s._asdict() for s in find(t)] if t else [] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW)], names=["row", "spans"])


def scan_texts(docs: DataFrame, find, text_column: str = "text") -> DataFrame:
    """Add ``spans``: what ``find`` returns for each whole text; none for a null text.

    An input column ``spans`` is replaced.
    """
    kept = [c for c in docs.columns if c != "spans"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(partial(_scan, find=find), row_schema(rows, f"spans {SPAN_TYPE}")).select("row.*", "spans")


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_base(spans: Column, kind: str) -> Column:
    """Number of fixed-rule matches of one kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def redact(text: str | None, spans) -> str | None:
    """The text with every span replaced by its kind in square brackets; overlaps merge."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: s["start"]):
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])
