"""Scan for passwords, access keys and other random strings.

Fixed patterns find assignments, access keys and long hex strings.  Any other
long string of letters and digits is measured with a byte-pair vocabulary:
names and words are covered by few tokens, random characters by many.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache, partial

import tiktoken
from pyspark.sql import DataFrame

from tabmodel.llm.spans import Occupied, Span, in_order, scan_texts

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[A-Za-z0-9+]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
_UUID = re.compile(r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _vocabulary(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_random(value: str, rank_file: str, max_chars_per_token: float) -> bool:
    """Letters and digits mixed, no known digest or identifier, and costly to encode."""
    if not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
        return False
    if _DIGEST.fullmatch(value) or _UUID.fullmatch(value):
        return False
    return len(value) <= max_chars_per_token * len(_vocabulary(rank_file).encode_ordinary(value))


def find_secrets(text: str, rank_file: str, max_chars_per_token: float = 2.0) -> list[Span]:
    """Secrets of one text by start and kind.

    Random strings that overlap a fixed pattern's match aren't listed again.
    Where a readable name or path is joined to a key, the key alone is listed.
    """
    folded = text.lower()
    spans = []
    if any(name in folded for name in NAMES):
        spans += [Span("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [Span("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [Span("hex", *m.span(), True) for m in _HEX.finditer(text)]
    taken = Occupied((s.start, s.end) for s in spans)
    for m in _LONG.finditer(text):
        for found in [m] if _is_random(m[0], rank_file, max_chars_per_token) else _PART.finditer(text, *m.span()):
            if (found is m or _is_random(found[0], rank_file, max_chars_per_token)) and not taken.overlaps(*found.span()):
                spans.append(Span("random", *found.span(), False))
    return in_order(spans, KINDS)


def scan_secrets(docs: DataFrame, rank_file: str, text_column: str = "text", max_chars_per_token: float = 2.0) -> DataFrame:
    """Add ``spans`` with the secrets of every whole text.

    ``rank_file`` is a tiktoken vocabulary that every executor can read under
    that path.  A null or empty text has no spans.
    """
    return scan_texts(docs, partial(find_secrets, rank_file=rank_file, max_chars_per_token=max_chars_per_token), text_column)
