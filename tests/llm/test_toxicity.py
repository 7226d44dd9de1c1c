"""Toxicity: the kernel against its definition, and accuracy on documents that were not learned from.

The insults and sentences are made up for the test.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.toxicity import (
    BEGIN, CODES, DECAY, END, LETTER, LETTERS, SIZE, SPAN, held_out, keep_clean, kernel, score_texts, spell, train,
)

INSULTS = ["blorgface", "snivelwit", "gronkhead"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    syllables = ["ta", "mi", "ron", "el", "so", "ka", "ven", "li", "do", "pur"]
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(INSULTS)
            words[rng.randrange(40)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


@pytest.fixture(scope="module")
def model(corpus):
    return train(corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic"))


def plain_features(word: str) -> tuple[dict[int, float], float]:
    """Weight of each code, and the length that the word's similarities are divided by."""
    letters = [BEGIN, *[int(LETTER[b]) for b in word.encode() if LETTER[b]], END]
    out: dict[int, float] = {}
    length = 0.0
    for at in combinations(range(len(letters)), SIZE):
        if at[-1] - at[0] < SPAN:
            code = letters[at[0]] * LETTERS + letters[at[-1]]
            for middle in at[1:-1]:
                code = code * LETTERS + letters[middle]
            code = (code * 0x9E3779B1 >> 12) & (CODES - 1)
            weight = DECAY ** (at[-1] - at[0] - SIZE + 1)
            out[code] = out.get(code, 0) + weight
            length += weight**2
    return out, length**0.5


def test_kernel_equals_its_definition():
    words = ["idiot", "idxiot", "i.d.i.o.t", "table", "no"]
    found = kernel(spell([w.encode() for w in words]), spell([w.encode() for w in words]))
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            (x, long_x), (y, long_y) = plain_features(a), plain_features(b)
            expected = sum(v * y.get(k, 0) for k, v in x.items()) / (long_x * long_y)
            assert found[i, j] == pytest.approx(expected, abs=1e-4)
    assert found[0, 2] > 0.99 and found[0, 1] > 5 * found[0, 3]


def test_held_out_documents_are_told_apart(corpus, model):
    rows = (score_texts(corpus, model).join(corpus.select("doc_id", "toxic"), "doc_id")
            .filter(held_out(F.col("doc_id"))).collect())
    assert len(rows) > 200 and sum(r.predicted == r.toxic for r in rows) >= 0.98 * len(rows)


def test_hidden_insults_and_odd_rows(spark, model, odd_documents, no_documents):
    texts = {1: "you b.l.o.r.g.f.a.c.e and s n i v e l w i t", 2: "taron elso kaven lidopur mita ron", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, model).collect()}
    assert found[1].predicted == 1 and found[2].predicted == 0 and 0 <= found[3].score <= found[2].score
    assert score_texts(odd_documents, model).count() == 8 and score_texts(no_documents, model).count() == 0
    assert keep_clean(odd_documents, model).columns == odd_documents.columns


def test_without_both_labels_there_is_no_model(corpus):
    assert train(corpus.select("doc_id", "text"), corpus.filter("toxic = 0").select("doc_id", "toxic")) is None
    assert score_texts(corpus.limit(3), None).filter("score = 0 AND predicted = 0").count() == 3
