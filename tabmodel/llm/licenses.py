"""Scan of texts for licence notices through a positional index of rare words.

Every template lists its words with their positions.  The corpus tells how
rare each licence word is; a template is looked up by its rarest word and must
then show its second rarest at the right distance.  Only where both fit is the
mandatory key phrase compared word by word.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.rows import lower_ascii


class Template(NamedTuple):
    """``phrase`` is mandatory; ``notice`` is the usual wording around it."""

    label: str
    phrase: str
    notice: str
    base: bool = False


TEMPLATES = (
    Template("mit", "under the mit license", "released under the mit license", True),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0", True),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", True),
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Template("gpl-3", "gnu general public license as published by the free software foundation either version 3",
             "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    Template("gpl-3", "gnu general public license as published by the free software foundation version 3",
             "under the terms of the gnu general public license as published by the free software foundation version 3 of the license"),
    Template("gpl-3", "version 3 of the gnu general public license", "under the terms of version 3 of the gnu general public license"),
    Template("gpl-2", "gnu general public license as published by the free software foundation either version 2",
             "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    Template("gpl-2", "gnu general public license as published by the free software foundation version 2",
             "under the terms of the gnu general public license as published by the free software foundation version 2 of the license"),
    Template("gpl-2", "version 2 of the gnu general public license", "under the terms of version 2 of the gnu general public license"),
    Template("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Template("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
)


def license_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters."""
    plain = F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def word_rarity(docs: DataFrame, text_column: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of every licence word, over all documents."""
    known = sorted({w for t in templates for w in t.notice.split()})
    found = docs.select(F.explode(F.array_append(
        F.array_intersect(license_words(F.col(f"`{text_column}`")), F.array(*map(F.lit, known))), "")).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}  # a row per licence word at most
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in known}


def find_licenses(docs: DataFrame, rarity: dict[str, float], text_column: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the places of key phrases, to every row.

    A place has ``label``, ``start`` (word number from 0), ``base`` and
    ``score``, the share of the template's notice that stands around the
    phrase.  A null or empty text has no words and no places.  Input columns
    of the two names are replaced.
    """
    index = []
    for t in templates:
        words = t.phrase.split()
        rarest = sorted(range(len(words)), key=lambda i: (-rarity.get(words[i], 0.0), i))
        lead = t.notice[:t.notice.index(t.phrase)].split()
        index.append(F.struct(
            F.lit(t.label).alias("label"), F.lit(t.base).alias("base"), F.array(*map(F.lit, words)).alias("phrase"),
            F.array(*map(F.lit, t.notice.split())).alias("notice"), F.lit(len(lead)).alias("lead"),
            F.lit(words[rarest[0]]).alias("rare"), F.lit(rarest[0]).alias("rare_at"),
            F.lit(words[rarest[1]]).alias("next"), F.lit(rarest[1]).alias("next_at")))
    rare = sorted({max(t.phrase.split(), key=lambda w: (rarity.get(w, 0.0), -t.phrase.split().index(w))) for t in templates})
    words = F.col("words")

    def at(place: Column) -> Column:
        """Key phrases that have their rarest word at this place."""
        fits = F.filter(F.array(*index), lambda t: (
            (t["rare"] == F.get(words, place)) & (place >= t["rare_at"])
            & (F.get(words, place - t["rare_at"] + t["next_at"]) == t["next"])
            & (F.slice(words, F.greatest(place - t["rare_at"], F.lit(0)) + 1, F.size(t["phrase"])) == t["phrase"])))
        return F.transform(fits, lambda t: F.struct(
            t["label"].alias("label"), (place - t["rare_at"]).cast("long").alias("start"), t["base"].alias("base"),
            (F.size(F.filter(F.sequence(F.lit(0), F.size(t["notice"]) - 1), lambda i: (
                F.when(place - t["rare_at"] - t["lead"] + i >= 0, F.get(words, place - t["rare_at"] - t["lead"] + i)) == F.get(t["notice"], i))))
             / F.size(t["notice"])).alias("score")))

    kept = [c for c in docs.columns if c not in ("n_words", "licenses")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), license_words(F.col(f"`{text_column}`")).alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(rare))
    found = F.when(F.arrays_overlap(words, F.array(*map(F.lit, rare))), F.flatten(F.transform(places, at)))
    nothing = F.array().cast("array<struct<label: string, start: long, base: boolean, score: double>>")
    return rows.select("row", F.size(words).cast("long").alias("n_words"), F.coalesce(found, nothing).alias("licenses")).select(
        "row.*", "n_words", "licenses")
