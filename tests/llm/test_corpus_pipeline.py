"""The corpus pipeline: each stage takes effect, and clean documents come through."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tokenizers, tmp_path):
    rng = random.Random(8)

    def prose(n: int = 90) -> str:
        return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(3000)}" for _ in range(n))

    # Made up for the test: an insult, symbols as junk, a benchmark item and copies.
    texts = {i: prose() for i in range(200)}
    labels = []
    for i in range(200):
        if i % 5 == 1:
            texts[i] += " blorgface snivelwit blorgface"
        if i % 5 == 2:
            texts[i] = texts[i].replace(" ", " ### ", 60)
        labels.append((i, int(i % 5 != 2), int(i % 5 == 1)))
    item = prose(30)
    texts |= {200: texts[0], 201: texts[5] + " more", 202: prose() + " " + item, 203: prose()}
    rows = [(k, t, "en", "made-up", len(t)) for k, t in texts.items()]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": (labels, "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {i for i in range(200) if i % 5 not in (1, 2)} | {203}
    assert all(len(r.ids) > 90 for r in kept)


def test_odd_and_empty_tables(spark, odd_documents, no_documents, tokenizers, tmp_path):
    """Missing keys and texts, repeated rows, no labels, an empty benchmark text, and names that stages use."""
    good, other = (" ".join(f"{name}{i}" for i in range(90)) for name in ("good", "other"))
    more = spark.createDataFrame([(8, good, 1), (8, good, 1), (None, other, 2)], odd_documents.schema)
    clashing = {name: F.lit(name) for name in ("ids", "document", "component_id", "leak", "key", "row")}
    for folder, docs in (("odd", odd_documents.unionByName(more)), ("empty", no_documents)):
        docs.withColumns(clashing).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        spark.createDataFrame([(1, None), (2, "")], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, f"{tmp_path}/odd")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 8]
    assert set(kept.columns) == {"doc_id", "n_words", *clashing}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
