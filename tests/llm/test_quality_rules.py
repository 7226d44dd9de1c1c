"""Quality: counts against a plain version, and rules that find a planted cause."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ledgerloom.llm.quality_rules import COUNTS, apply_rules, fit, keep_good, learn_rules, text_statistics

SPACE = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(SPACE, text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_version(spark, odd_documents, no_documents):
    texts = ["a b c a b c", "é\x85x   y", "#1 & <b>\n#1 & <b>\n\n \n", "a a a a", "a b\x0bc\x0ca b c d"]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    whole = {r.doc_id: r.text for r in docs.collect()}
    rows = text_statistics(docs).collect()
    assert len(rows) == 8 + len(texts)
    for row in rows:
        assert tuple(row[c] for c in COUNTS) == plain_counts(whole[row.doc_id])
    assert text_statistics(no_documents).count() == 0


def test_rules_find_a_conjunction():
    rng = np.random.default_rng(1)
    table = {"symbols_per_word": rng.random(2000), "chars_per_word": rng.random(2000) * 9}
    bad = (table["symbols_per_word"] > 0.5) & (table["chars_per_word"] <= 4)
    rules = learn_rules(table, bad)
    found = np.zeros(2000, bool)
    for rule in rules:
        found |= np.logical_and.reduce([c.holds(table) for c in rule])
    assert (found != bad).mean() < 0.02
    assert learn_rules(table, np.zeros(2000, bool)) == []


def test_learned_rules_reject_and_clean_rows_stay_whole(spark):
    words = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(i, words + (" ###" * 40 if i % 3 == 0 else f" x{i}"), "kept") for i in range(120)],
                                 "doc_id long, text string, rejected_by string")
    labels = spark.range(90).selectExpr("id AS doc_id", "cast(id % 3 > 0 AS int) AS quality")
    counted = text_statistics(docs)
    rules = fit(counted, labels)
    rows = apply_rules(counted, rules).collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in rows)
    kept = keep_good(docs, rules)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(120) if i % 3}
    assert fit(counted, labels.filter("false")) == []
