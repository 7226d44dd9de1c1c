"""Near duplicates against a comparison of all pairs, and the tree against all bounds."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.near_duplicates import CLASSES, close_pairs, keep_one_of_each, near_duplicates
from ledgerloom.sources.sinks import new_job_folder


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def plain_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "Four words are few", 3: "four  WORDS are few", 4: "four words"}
    shared = " ".join(f"common{i}" for i in range(40))
    for base in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy) + (" " + shared if base % 3 == 0 else "")
    # Texts that are mostly one passage: some pairs link, others fall short by a little.
    for size in (3, 5, 6, 8, 11, 14):
        texts[len(texts)] = shared + " " + " ".join(f"tail{size}x{i}" for i in range(size))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = near_duplicates(docs).collect()
    expected = plain_components(texts)
    assert {r.doc_id: r.component_id for r in rows} == expected and len(set(expected.values())) < len(texts) - 15
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows)


def test_odd_rows(spark, odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == 8 and sorted(r.doc_id for r in rows if r.component_id == 1) == [1, 1]
    assert near_duplicates(no_documents).count() == 0
    # One of the two equal rows stays, and so does each text that is like no other.
    kept = keep_one_of_each(odd_documents.withColumn("row", F.lit(0)))
    assert kept.columns == ["doc_id", "text", "n_words", "row"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6]
    # Copies under one key, or under none, are copies, too.
    same = odd_documents.filter("doc_id = 5").select("text").crossJoin(spark.sql("SELECT explode(array(7L, 7L, null, 8L)) AS doc_id"))
    assert keep_one_of_each(same).count() == 1
    assert keep_one_of_each(no_documents).count() == 0


def test_the_tree_finds_every_pair_that_the_bound_allows():
    rng = np.random.default_rng(5)
    base = rng.poisson(2, (40, CLASSES))
    edits = rng.integers(-1, 2, (200, CLASSES)) * (rng.random((200, CLASSES)) < rng.random((200, 1)) / 2)
    points = np.maximum(0, np.repeat(base, 5, axis=0) + edits).astype(np.int32)
    sizes = points.sum(axis=1)
    bound = np.minimum(points[:, None], points[None]).sum(axis=2)
    a, b = np.nonzero(np.triu(175 * bound >= 75 * (sizes[:, None] + sizes[None]), 1))
    assert set(zip(*close_pairs(points, sizes), strict=True)) == set(zip(a, b, strict=True)) and len(a) > 50


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    found = connected_components(edges, new_job_folder(spark, "test-components"))
    assert sorted((r.node, r.component) for r in found.collect()) == [(i, 0) for i in range(61)]
