"""Token shards: the permutation, an exact round trip and resuming from a slot."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.token_shards import permute, read_token_shards, tokenizer_for, write_token_shards
from ledgerloom.sources.sinks import new_job_folder

END = 50256


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1000, 4097])
def test_permutation(size):
    places = permute(np.arange(size), size, 5)
    assert sorted(places.tolist()) == list(range(size))
    if size > 100:
        assert (places != permute(np.arange(size), size, 6)).any() and (places[:-1] < places[1:]).mean() < 0.6


def test_round_trip_and_resuming(spark, tokenizers, odd_documents, no_documents):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    folder = new_job_folder(spark, "test-tokens")
    write_token_shards(odd_documents, folder, ranks, END, length=100, shards=5, key=3)
    rows = read_token_shards(spark, folder, 100).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and len({r.shard for r in rows}) == 5
    assert sorted(rows, key=lambda r: r.slot) != sorted(rows, key=lambda r: r.number)
    texts, text = [], []
    for row in sorted(rows, key=lambda r: r.number):
        for token in row.tokens[:row.used]:
            if token == END:
                texts.append(tokenizer_for(ranks).decode(text))
                text = []
            else:
                text.append(token)
    assert not text and Counter(texts) == Counter(r.text or "" for r in odd_documents.collect())
    later = read_token_shards(spark, folder, 100, from_slot=len(rows) // 2).collect()
    assert sorted(r.slot for r in later) == list(range(len(rows) // 2, len(rows)))
    empty = new_job_folder(spark, "test-tokens")
    write_token_shards(no_documents, empty, ranks, END)
    assert read_token_shards(spark, empty).count() == 0
