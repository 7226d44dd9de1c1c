"""License scans with a positional index of rare words, in Spark's own functions only.

Each template is a notice that licenses are commonly given by.  The words that
few templates share are its anchors: an anchor found in a text says where the
notice would have to begin, so votes for a template and a beginning come from
a lookup instead of a search.  A vote counts if the words around agree with
the template and a phrase that the notice can't do without is there.

Three phrases are also reported wherever they stand.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that are reported by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Template:
    label: str
    notice: str
    phrase: str


# Usual notices in lower case without punctuation, and the phrase that each must contain.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Template("cc0", "to the extent possible under law the author has waived all copyright", "waived all copyright"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "unencumbered software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify"),
)


def _text(value: str) -> str:
    return "'" + value + "'"


def _array(words: list[str]) -> str:
    return f"array({', '.join(map(_text, words))})"


def _places(phrase: str, label: str) -> str:
    """Where the phrase's words stand side by side: an array of (start, label)."""
    parts = phrase.split()
    here = " AND ".join(f"words[i{f' + {k}' if k else ''}] = {_text(p)}" for k, p in enumerate(parts))
    return (f"transform(filter(if(size(words) >= {len(parts)}, sequence(0, size(words) - {len(parts)}), "
            f"cast(array() as array<int>)), i -> {here}), i -> struct(i AS start, {_text(label)} AS label))")


def _anchors(templates: tuple[Template, ...], shared_by: int) -> dict[str, list[tuple[int, int]]]:
    """Postings (template, position) of the words with the highest inverse document frequency."""
    spread = Counter(word for t in templates for word in set(t.notice.split()))
    least = math.log(len(templates) / shared_by)
    out: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        for position, word in enumerate(template.notice.split()):
            if math.log(len(templates) / spread[word]) >= least:
                out.setdefault(word, []).append((number, position))
    return out


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES, shared_by: int = 3, least_share: float = 0.6) -> DataFrame:
    """Words, phrases and licenses of every whole text.

    Columns: the key; n_words; n_base, first_word and last_word (how often the phrases stand in the text,
    their first and last start in words from 0, null if none); base_labels and labels (of the phrases; of
    phrases and notices: distinct, sorted, joined by commas, empty if none); score, the share of a notice's
    words that the best match has, 1 where a phrase stands.  Missing and empty texts have no words.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    # Texts without any rare word of a phrase need no further look.
    needed = {max(p.split(), key=len) for p in (*PHRASES, *(t.phrase for t in templates))} - {"by"} | {"cc"}
    lower = F.translate(F.col("_text"), UPPER, LOWER)
    possible = " OR ".join(f"contains(_lower, {_text(word)})" for word in sorted(needed))
    rows = (docs.select(F.col(key), source.alias("_text"))
            .select(key, lower.alias("_lower"))
            .select(key, "_lower", F.regexp_count("_lower", F.lit(WORD)).cast("long").alias("n_words"),
                    F.expr(possible).alias("_possible"))
            .withColumn("words", F.when(F.col("_possible"), F.regexp_extract_all("_lower", F.lit(WORD), F.lit(0)))
                        .otherwise(F.array().cast("array<string>"))))

    anchors = _anchors(templates, shared_by)
    notices = "array(" + ", ".join(_array(t.notice.split()) for t in templates) + ")"
    phrases, labels = _array([t.phrase for t in templates]), _array([t.label for t in templates])
    postings = "map(" + ", ".join(
        f"{_text(word)}, array({', '.join(f'struct({t} AS template, {p} AS position)' for t, p in places)})"
        for word, places in anchors.items()) + ")"
    votes = (f"array_distinct(flatten(transform(filter(transform(words, (w, i) -> struct(w AS word, i AS at)), "
             f"h -> array_contains({_array(list(anchors))}, h.word)), "
             f"h -> transform(element_at({postings}, h.word), p -> struct(p.template AS template, "
             f"h.at - p.position AS start)))))")
    near = "array_join(slice(words, greatest(v.start, 0) + 1, size(n) + least(v.start, 0)), ' ')"
    agreed = ("size(filter(sequence(0, size(n) - 1), k -> v.start + k >= 0 AND v.start + k < size(words) "
              "AND words[greatest(v.start + k, 0)] = n[k])) / size(n)")
    # `n` is the notice that the vote `v` stands for.
    match = (f"transform(votes, v -> transform(array({notices}[v.template]), n -> struct({labels}[v.template] AS label, "
             f"if(contains(concat(' ', {near}, ' '), concat(' ', {phrases}[v.template], ' ')), {agreed}, 0D) "
             f"AS share))[0])")
    places = f"concat({', '.join(_places(p, label) for p, label in PHRASES.items())})"
    found = rows.select(key, "n_words", "words", F.expr(places).alias("places"), F.expr(votes).alias("votes"))
    found = found.select(key, "n_words", "places",
                         F.expr(f"filter({match}, m -> m.share >= {least_share}D)").alias("matches"))
    return found.selectExpr(
        f"`{key}`", "n_words", "cast(size(places) as long) AS n_base",
        "cast(array_min(places.start) as long) AS first_word", "cast(array_max(places.start) as long) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(concat(places.label, matches.label))), ',') AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(matches.share), 0D)) AS score")
