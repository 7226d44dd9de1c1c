"""Benchmark leaks: exact, edited and partial copies, and alignment against its definition."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import GAP, MATCH, MISMATCH, align, find_leaks, without_leaks


def plain_alignment(a, b) -> int:
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (MATCH if x == y else MISMATCH), table[i - 1, j] + GAP,
                              table[i, j - 1] + GAP)
    return int(table.max())


def test_alignment_equals_its_definition():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, rng.integers(1, 20))
        assert align(a, b)[0] == plain_alignment(a, b)


@pytest.fixture(scope="module")
def leaks_and_docs(spark):
    rng = random.Random(6)

    def prose(n: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(n)]

    items = [prose(40) for _ in range(5)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(items[1])]
    shorter = items[2][:12] + items[2][15:]
    docs = {0: prose(300), 1: prose(50) + items[0] + prose(80), 2: prose(9) + edited + prose(200), 3: shorter,
            4: prose(100) + items[3][:8] + prose(100), 5: [w.upper() + "," for w in items[4]]}
    # A leak that many documents share is still a leak.
    docs |= {10 + i: prose(20) + items[0] for i in range(60)}
    texts = spark.createDataFrame([(k, " ".join(v)) for k, v in docs.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(v)) for i, v in enumerate(items)), (8, None), (9, "")],
                                      "item_id long, text string")
    return find_leaks(texts, benchmark).cache(), texts, benchmark


def test_copies_are_found_and_clean_texts_left_alone(leaks_and_docs):
    leaks, docs, benchmark = leaks_and_docs
    found = {(r.doc_id, r.item_id): r for r in leaks.collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2), (5, 4), *((10 + i, 0) for i in range(60))}
    assert found[1, 0].score == 1 and (found[1, 0].first_word, found[1, 0].end_word) == (50, 90)
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {0, 4}


def test_edited_copies_are_found_by_common_runs_in_large_corpora(spark):
    rng = random.Random(3)
    common = [f"common{i}" for i in range(40)]
    item = [f"rare{i}" if i % 6 == 5 else rng.choice(common) for i in range(36)]
    edited = ["changed" if w.startswith("rare") else w for w in item]
    docs = [(i, " ".join(rng.choices(common, k=400))) for i in range(100)] + [(100, " ".join(edited))]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [r.doc_id for r in leaks.collect()] == [100]


def test_long_passages_of_longer_items_are_found(spark):
    item = [f"item{i}" for i in range(300)]
    other = [f"other{i}" for i in range(100)]
    docs = [(0, " ".join(other + item[120:180] + other)), (1, " ".join(other + item[120:150] + other))]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.score, r.first_word, r.end_word) for r in leaks.collect()] == [(0, 0.2, 100, 160)]


def test_odd_rows(leaks_and_docs, odd_documents, no_documents):
    benchmark = leaks_and_docs[2]
    assert find_leaks(odd_documents, benchmark).count() == 0 and find_leaks(no_documents, benchmark).count() == 0
    assert find_leaks(odd_documents, benchmark.filter("false")).count() == 0
    itself = odd_documents.selectExpr("coalesce(doc_id, 99) AS item_id", "text")
    assert {(r.doc_id, r.item_id) for r in find_leaks(odd_documents, itself).collect()} >= {(1, 1), (None, 99), (6, 6)}
    # Only a text of its own tells rows without a key apart.
    twins = odd_documents.unionByName(odd_documents.filter("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    kept = without_leaks(twins.withColumn("leak", F.lit(1)), odd_documents.filter("doc_id = 6").selectExpr("1 AS item_id", "text"))
    assert kept.columns == ["doc_id", "text", "n_words", "leak"] and kept.count() == 7
    assert [r.text for r in kept.filter("doc_id IS NULL").collect()] == ["no key here"]
