"""Benchmark decontamination: n-gram seeds, then local alignment.

Every run of four words of a benchmark item is a seed, however common its
words, so what is found in a document does not depend on the rest of the
corpus.  Where a document has a seed, the passage around it is aligned with the
item word by word (Smith-Waterman), which scores edited and paraphrased copies
as well as exact ones.  Passages that hold too few of the item's words to reach
the least score are passed over; most hits of common runs end there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.llm.wordcodes import PUNCTUATION, pieces, run_codes

SEED_WORDS = 4
MATCH, MISMATCH, GAP = 2, -1, -1
# The least alignment score of a leak, as a share of the item's score with itself.
LEAST_SCORE = 0.5
# An alignment that scores like so many unbroken words is a leak whatever its share of the item.
LEAST_WORDS = 50
# Benchmark text that one pass over the documents looks for; larger benchmarks take several passes.
BLOCK_BYTES = 1 << 24


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two arrays of word codes, and where it ends in the passage."""
    columns = np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        # A gap in the item's favour: the best earlier cell, less a penalty for each word in between.
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) - GAP * columns) + GAP * columns, 0)
        above = np.concatenate(([0], row))
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) + 1
    return best, end


@dataclass
class Seeds:
    """Seeds of some items in sorted order, with the item and the word position that each comes from."""

    codes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    items: list[np.ndarray]
    ids: list

    def lengths(self) -> list[int]:
        return sorted({min(SEED_WORDS, len(words)) for words in self.items if len(words)})


def _word_codes(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, words in pieces(pa.array(texts, pa.string()), lower=True, separators=PUNCTUATION):
        out += np.split(words.codes, words.first[1:-1])
    return out


def find_seeds(ids: list, texts: list[str | None]) -> Seeds:
    """All runs of words of each item; the whole item if it is shorter."""
    items = _word_codes(texts)
    codes, owner, position = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, words in enumerate(items):
        if len(words):
            runs = run_codes(words, min(SEED_WORDS, len(words)))
            codes.append(runs)
            owner.append(np.full(len(runs), i))
            position.append(np.arange(len(runs)))
    found = np.concatenate(codes)
    order = np.argsort(found, kind="stable")
    return Seeds(found[order], np.concatenate(owner)[order], np.concatenate(position)[order], items, ids)


def _passages(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """First and last supposed start of an item in a document, for hits that lie within one item's length."""
    starts = np.unique(starts)
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    for part in np.split(starts, cuts):
        yield int(part[0]), int(part[-1])


def _leaks(docs: DataFrame, key: str, text: str, seeds: Seeds, least_score: float, least_words: int,
           id_type: T.DataType) -> DataFrame:
    # One bit for each beginning of a code passes over nearly all other words at once.
    possible = np.zeros(1 << 20, bool)
    possible[(seeds.codes >> np.uint64(44)).astype(np.int64)] = True

    def hits(words) -> tuple[np.ndarray, np.ndarray]:
        """Number of the seed and of the word at which it begins."""
        seed, word = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in seeds.lengths():
            codes, at = words.ngrams(size)
            maybe = np.flatnonzero(possible[(codes >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(seeds.codes, codes[maybe], "left")
            count = np.searchsorted(seeds.codes, codes[maybe], "right") - low
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            seed.append(np.repeat(low, count) + within)
            word.append(np.repeat(at[maybe], count))
        return np.concatenate(seed), np.concatenate(word)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for at, words in pieces(batch.column(1), lower=True, separators=PUNCTUATION):
                seed, word = hits(words)
                text_of = np.searchsorted(words.first, word, "right") - 1
                item = seeds.item[seed]
                start = word - seeds.position[seed]
                order = np.lexsort((start, item, text_of))
                pair = text_of[order] * len(seeds.items) + item[order]
                for group in np.split(order, np.flatnonzero(np.diff(pair)) + 1) if len(order) else ():
                    i, t = int(item[group[0]]), int(text_of[group[0]])
                    wanted, first, last = seeds.items[i], int(words.first[t]), int(words.first[t + 1])
                    least = min(least_score, least_words / len(wanted))
                    best = (0, 0, 0)
                    for low, high in _passages(start[group], len(wanted)):
                        margin = len(wanted) // 2 + 1
                        begin = max(first, low - margin)
                        passage = words.codes[begin: min(last, high + len(wanted) + margin)]
                        # No alignment matches more of the item's words than the passage holds.
                        if np.isin(wanted, passage).mean() < least:
                            continue
                        score, end = align(passage, wanted)
                        if score > best[0]:
                            back = align(passage[:end][::-1], wanted[::-1])[1]
                            best = (score, begin - first + end - back, begin - first + end)
                    share = best[0] / (MATCH * len(wanted))
                    if share >= least:
                        rows.append((at + t, seeds.ids[i], share, best[1], best[2]))
            row, *columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())),
                 pa.array(columns[0], to_arrow_type(id_type)),
                 *[pa.array(c, t) for c, t in zip(columns[1:], (pa.float64(), pa.int64(), pa.int64()), strict=True)]],
                names=[key, "item_id", "score", "first_word", "end_word"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, item_id {id_type.simpleString()}, score double, first_word long, end_word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", least_score: float = LEAST_SCORE,
               least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of, exact or edited.

    Part of an item is a copy if it scores at least `least_score`, or as much as `least_words` unbroken
    words.  Columns: the key, item_id, score (share of the item's best possible alignment score), and
    the passage's first word and the word after its last, counted from 0.
    Letter case (A-Z) and punctuation play no part.  Missing and empty texts match nothing; repeated
    documents and items give a row each.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = (benchmark.filter(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block)
                .select(item, item_text).collect())
        seeds = find_seeds([r[0] for r in rows], [r[1] for r in rows])
        found.append(_leaks(docs, key, text, seeds, least_score, least_words,
                            benchmark.schema[item].dataType))
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item.

    Rows are told apart by key and text, so of the rows without a key, or with one key, only those go
    that hold an item themselves.
    """
    def row(name: str) -> Column:
        return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias(name)

    leaks = find_leaks(docs.select(row("leak"), text), benchmark, "leak", text).select("leak").distinct()
    same = docs[key].eqNullSafe(leaks["leak"]["key"]) & (F.xxhash64(docs[text]) == leaks["leak"]["text"])
    return docs.join(leaks, same, "left_anti")
