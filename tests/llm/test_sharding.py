"""Sharding: gapless slots, and a new shard that takes rows only into itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

from ledgerloom.llm.sharding import Shard, place, regular_layout, shard_documents


def test_slots_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('é', cast(id % 7 AS int)) AS text")
    rows = shard_documents(docs, regular_layout(24)).collect()
    slots = defaultdict(list)
    for r in rows:
        text = ("é" * (r.doc_id % 7)).encode()
        assert (r["size"], r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert len(rows) == 3000 and len(slots) == 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 190


def test_a_changed_weight_moves_rows_only_between_its_subtree_and_the_others(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = [Shard(0, 0, 0), Shard(0, 1, 1), Shard(1, 0, 2), Shard(1, 1, 3)]
    after = [Shard(0, 0, 0), Shard(0, 1, 1), Shard(1, 0, 2, 3.0), Shard(1, 1, 3)]
    moved = place(place(docs, "doc_id", before), "doc_id", after, "new_").filter("shard != new_shard").collect()
    assert moved and all(r.new_region == 1 for r in moved)


def test_odd_rows(odd_documents, no_documents):
    rows = shard_documents(odd_documents, regular_layout(3)).collect()
    assert len(rows) == 8 and len({(r.shard, r.slot) for r in rows}) == 8
    assert [r["size"] for r in rows if r.doc_id == 2] == [8]
    assert shard_documents(no_documents, regular_layout(3)).count() == 0
