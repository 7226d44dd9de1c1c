"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerloom.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    words = set()
    for _ in range(40):
        word = "".join(rng.choice("aabé") for _ in range(rng.randrange(6, 10)))
        for _ in range(12):
            words.add(word)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bé", "ÿ"]) + word[at + rng.randrange(2):]
    counts = {w: 5 ** rng.randrange(1, 6) + rng.randrange(2) for w in words if w}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    rows = {tuple(r) for r in found.collect()}
    assert rows == plain_variants(counts) and found.count() == len(counts)
    assert sum(r[1] is not None and r[1] != r[2] for r in rows) > 3
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_equal_a_plain_count(spark, odd_documents, no_documents):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Éclairs", "RUNNING", "running1runner", "abcdef", "don't", "naïveté×x", "Ωmega-letters"])
                      for _ in range(60)) for _ in range(30)]
    docs = odd_documents.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = Counter("".join(c.lower() if c < "\x80" else c for c in word)
                       for row in docs.collect() for word in re.findall("[A-Za-zÀ-ÿ]+", row.text or "") if len(word) > 5)
    assert {r.word: r.n for r in count_words(docs).collect()} == expected
    assert count_words(no_documents).count() == 0
