"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerloom.llm.repeats import least_positions, levels, remove_repeats


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_removal_equals_a_plain_one(spark):
    rng = random.Random(6)

    def prose(n: int) -> str:
        return "".join(f"w{rng.randrange(500)}{rng.choice([' ', '  ', chr(10), ' é '])}" for _ in range(n))

    shared = [prose(n) for n in (11, 12, 13, 20, 60)]
    texts: list[str | None] = [None, "", " \n", "few words", "a " * 50, "a b " * 9, "x " * 12, "x " * 11]
    for _ in range(60):
        texts.append(prose(rng.randrange(30)) + "".join(
            rng.choice(shared)[rng.choice([0, 0, 9]):] + prose(rng.randrange(4)) for _ in range(rng.randrange(4))))
    texts += texts[20:24]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for shortest in (1, 6, 12):
        rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, window=12, shortest=shortest).collect()}
        assert rows == dict(enumerate(plain_removal(texts, 12)))
    assert sum(r[1] > 0 for r in rows.values()) > 20 and sum(0 < r[1] < r[0] for r in rows.values()) > 10


def test_odd_rows(odd_documents, no_documents):
    rows = odd_documents.collect()
    expected = sorted(plain_removal([r.text for r in rows], 35))
    assert sorted((r.n_words, r.n_removed, r.kept) for r in remove_repeats(odd_documents).collect()) == expected
    assert remove_repeats(no_documents).count() == 0
    # Repeated rows are copies of each other.
    twice = odd_documents.filter("doc_id = 5").unionByName(odd_documents.filter("doc_id = 5"))
    assert [(r.n_words, r.n_removed, r.kept) for r in remove_repeats(twice).collect()] == [(60_000, 60_000, "")] * 2


def test_smallest_codes():
    codes = np.random.default_rng(1).integers(0, 6, 300).astype(np.uint64)
    for span in (1, 2, 5, 18):
        plain = [i + int(np.argmin(codes[i:i + span])) for i in range(300 - span + 1)]
        assert least_positions(codes, span).tolist() == plain
    assert levels(35, 18) == [18, 35] and levels(35, 9) == [9, 18, 35]
