"""Detection of personal data in texts: mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual forms.  Loose generators then propose further
spans, several kinds for the same characters, and boosted trees judge each
proposal by its format and by the words before it.  The trees are trained on
examples written by a rule; a held-back part of those sets the threshold.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabmodel.llm.boosting import BoostedTrees, fit_trees
from tabmodel.llm.spans import Occupied, Span, in_order, scan_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is always taken whole, so each is looked at once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NUMBER = re.compile(r"(?<!\w)[(+]?[0-9](?:[ ().\-/]{0,3}[0-9]){5,}+(?!\w)")
_GROUPS = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}+[0-9A-Fa-f]{0,4}(?![\w:])")
_SPELLED = re.compile(r"(?i)(?<![\w.+-])[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,64}+(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z]{2,12}){1,4}")
_CUES = {"email": ("mail", "contact", "write"), "card": ("card", "visa", "credit"), "phone": ("phone", "tel", "call", "fax", "mobile"),
         "ip": ("address", "host", "server", "ping"), "none": ("version", "page", "isbn", "order", "total", "date", "since", "no.")}
CONTEXT = 24


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, from the left and without overlaps within a kind."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at)
        if domain and start < at:
            spans.append(Span("email", start, done := domain.end(), True))
        at = text.find("@", max(at + 1, done))
    if _DIGIT.search(text):
        spans += [Span("ip", *m.span(), True) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        spans += [Span("card", *m.span(), True) for m in _CARD.finditer(text)
                  if 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        spans += [Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def proposals(text: str):
    """Loose candidates: a number may be a phone or a card, groups between colons an IPv6 address, a spelled-out address is mail."""
    for m in _NUMBER.finditer(text) if _DIGIT.search(text) else ():
        yield from (("phone", *m.span()), ("card", *m.span()))
    if ":" in text:
        yield from (("ip", *m.span()) for m in _GROUPS.finditer(text) if len(m[0]) > 3)
    lower = text.lower()
    if "at)" in lower or "at]" in lower or " dot " in lower:
        yield from (("email", *m.span()) for m in _SPELLED.finditer(text))


def features(text: str, kind: str, start: int, end: int) -> list[int]:
    """Format of a candidate and the cues before it, as small whole numbers."""
    own, before = text[start:end], text[max(0, start - CONTEXT):start].lower()
    digits, groups = _digits(own), re.findall("[0-9]+", own)
    cues = [int(any(c in before for c in words)) for words in _CUES.values()]
    return [KINDS.index(kind), len(digits), len(groups), max(map(len, groups), default=0), len(groups[0]) if groups else 0,
            own.count("-"), own.count("."), own.count(" "), own.count("/"), int(own[0] in "(+"), int(digits[:1] == "0"),
            int(12 <= len(digits) <= 19 and passes_luhn(digits)), int(bool(re.match(r"(19|20)\d\d[-/.]\d\d?[-/.]\d\d?", own))),
            len(re.findall(r"(?i)\bat\b|\bdot\b", own)), own.count(":"), own.count("::"),
            max(map(len, own.split(":"))) if ":" in own else 0, *cues]


def train_detector(examples: int = 6000, seed: int = 11) -> BoostedTrees:
    """Fit the trees on made-up numbers and addresses in made-up contexts."""
    rng = np.random.default_rng(seed)
    number = lambda shape: "".join(str(rng.integers(10)) if c == "#" else "0123456789abcdef"[rng.integers(16)] if c == "~" else c for c in shape)
    pick = lambda options: options[rng.integers(len(options))]
    phones = ("(###) ###-####", "###-###-####", "0## ### ####", "+## ### ### ###", "0###/######", "(0##) #### ####")
    others = ("20##-##-##", "19##/##/##", "##.##.20##", "### ### ###", "####-####", "######", "########", "#.#.#####", "978-#-####-####-#",
              "################", "#### #### #### ####", "##-######",
              "20##-##-## ##", "20##-##-## ##:##:##", "##:##:##", "#:##:##", "~~:~~:~~:~~:~~:~~")
    addresses = ("2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "2001:db8::~~~~:~~~~", "fe80::~~~~:~~~~:~~~~:~~~~", "fd~~:~~~~:~~~~::~", "2001:db8:~~::~~")
    mails = ("jo#(at)mail#.example.org", "info [at] site## [dot] example", "ann.lee at mail# dot example dot org", "jo# (AT) site# (DOT) org")
    rows, labels = [], []
    for _ in range(examples):
        truth = pick(("phone", "email", "ip", "none", "none"))
        own = number(pick({"phone": phones, "email": mails, "ip": addresses, "none": others}[truth]))
        cue = pick(_CUES[truth]) if rng.random() < 0.6 else pick(("the", "and then", "in", "it was"))
        text = f"{cue} {own} and"
        for kind, start, end in proposals(text):
            rows.append(features(text, kind, start, end))
            labels.append(kind == truth or kind == "card" and passes_luhn(_digits(own)) and 12 <= len(_digits(own)) <= 19)
    return fit_trees(np.array(rows), np.array(labels))


def find_personal_data(text: str, model: BoostedTrees) -> list[Span]:
    """Strict matches and the proposals that the model accepts, by start and kind.

    A proposal gives way to any strict match it overlaps and to better ones.
    """
    spans = strict_spans(text)
    taken = Occupied((s.start, s.end) for s in spans)
    free = [c for c in proposals(text) if not taken.overlaps(c[1], c[2])]
    if free:
        scores = model.scores(np.array([features(text, *c) for c in free]))
        for score, (kind, start, end) in sorted(zip(scores, free), key=lambda x: (-x[0], x[1])):
            if score >= model.threshold and not taken.overlaps(start, end):
                taken.add(start, end)
                spans.append(Span(kind, start, end, False))
    return in_order(spans, KINDS)


def scan_personal_data(docs: DataFrame, model: BoostedTrees, text_column: str = "text") -> DataFrame:
    """Add ``spans`` with the personal data of every whole text; a null or empty text has none."""
    return scan_texts(docs, partial(find_personal_data, model=model), text_column)
