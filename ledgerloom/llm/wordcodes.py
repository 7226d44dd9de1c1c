"""Words of many texts as 64-bit codes, computed over whole Arrow buffers.

Words are the runs of bytes other than ASCII white space, or than other separators.  A word's code is a
polynomial hash of its bytes with A-Z lower-cased on request, so equal words
have equal codes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII characters other than letters and digits: splitting at them leaves words free of punctuation.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

BASE = 0x9E3779B97F4A7C15
SPAN = 1 << 16
PIECE_BYTES = 1 << 22


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    def up(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return up(BASE), up(pow(BASE, -1, 1 << 64))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # As many words as lie in one span, or a single longer one.
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SPAN, "right")))
        begin, end = int(starts[at]), int(ends[upto - 1])
        power, inverse = _powers(SPAN if end - begin <= SPAN else end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((data[begin:end].astype(np.uint64) + np.uint64(1)) * power[: end - begin], out=sums[1:])
        first = starts[at:upto] - begin
        out[at:upto] = (sums[ends[at:upto] - begin] - sums[first]) * inverse[first]
        at = upto
    return mix(out)


@dataclass
class Words:
    """The words of some texts: `codes` in order, text i having those from first[i] to first[i + 1].

    `starts` and `ends` are byte positions in `data`, in which text i spans edges[i] to edges[i + 1].
    """

    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs of n words within a text, and the number of each run's first word."""
        if len(self.codes) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        text = self.text_of_word()
        at = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1:])
        return run_codes(self.codes, n)[at], at


def run_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of n neighbours in an array of word codes."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    out = codes[: len(codes) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(BASE) + codes[k: len(codes) - n + 1 + k]
    return mix(out)


def words_of(data: np.ndarray, edges: np.ndarray, lower: bool = False, separators: np.ndarray = SPACE) -> Words:
    """The words of the texts that lie side by side in `data`."""
    data = LOWER[data] if lower else data
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    before = np.concatenate(([False], inside))
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | edge[1:])) + 1
    return Words(_codes(data, starts, ends), np.searchsorted(starts, edges), starts, ends, data, edges)


def pieces(texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACE) -> Iterator[tuple[int, Words]]:
    """The words of a column of texts, some megabytes at a time, with the row at which each piece begins.

    A missing text has no words.
    """
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(edges, edges[at] + PIECE_BYTES, "right")) - 1)
        yield at, words_of(data[edges[at]: edges[upto]], edges[at: upto + 1] - edges[at], lower, separators)
        at = upto
