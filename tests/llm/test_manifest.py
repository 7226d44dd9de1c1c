"""Merkle manifests against a plain tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.manifest import build_manifest


def plain_digest(values: list) -> str:
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top and, for every leaf, its siblings before and behind it at each level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            low = i // 8 * 8
            for leaf in leaves:
                paths[leaf].append(("".join(nodes[low:i]), "".join(nodes[i + 1:low + 8])))
        nodes = [sha256("".join(nodes[i:i + 8]).encode()).hexdigest() for i in range(0, len(nodes), 8)]
        under = [sum(under[i:i + 8], []) for i in range(0, len(under), 8)]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    def low(text):
        return None if text is None else "".join(c.lower() if c < "\x80" else c for c in text)

    groups: dict = {}
    for key, lang, text in rows:
        groups.setdefault(lang, []).append((key is not None, key or 0, plain_digest([key, lang, text]), key, lang, text))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: plain_tree([leaf[2] for leaf in sorted(groups[name])]) for name in names}
    root, upper = plain_tree([trees[n][0] for n in names])
    out = []
    for name, above in zip(names, upper):
        for (_, _, leaf, key, lang, text), path in zip(sorted(groups[name]), trees[name][1]):
            siblings = sha256("".join(a + b for a, b in path + above).encode()).hexdigest()
            folded = plain_digest([key, lang, low(text) if key is not None and key % 2 else text])
            for before, behind in path + above:
                folded = sha256((before + folded + behind).encode()).hexdigest()
            out.append((key, leaf, trees[name][0], root, siblings, folded, folded == root))
    return sorted(out, key=str)


def with_changes(docs):
    """Texts as they arrived, some without capitals, in a column whose name the manifest also uses."""
    return docs.withColumn("digest", F.when(F.col("doc_id") % 2 == 1, F.translate("text", "TB", "tb")).otherwise(docs.text))


@pytest.mark.parametrize("sizes", [{"en": 4200, "de": 513, None: 8, "": 9, "ß": 1, "fr": 64}, {"en": 1}, {"en": 9}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows, key = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            key += 1
            rows.append((key * 7919 % 100_003, lang, f"{'Text' if key % 5 else 'text'} É{key}"))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(6)
    found = build_manifest(with_changes(docs), ["doc_id", "lang", "text"], received={"text": "digest"}).collect()
    assert sorted(map(tuple, found), key=str) == plain_manifest(rows)


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "en", "a"), (1, "en", "a"), (1, "en", "B"), (2, "en", ""), (None, "en", "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = build_manifest(with_changes(docs), ["doc_id", "lang", "text"], received={"text": "digest"})
    assert sorted(map(tuple, found.collect()), key=str) == plain_manifest(rows)
    assert build_manifest(docs.filter("false"), ["doc_id", "text"]).count() == 0
    assert all(r.verified for r in build_manifest(docs, ["doc_id", "text"]).collect())
