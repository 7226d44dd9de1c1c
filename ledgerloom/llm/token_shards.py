"""Training-order token shards: every sequence gets its place by a keyed permutation.

Texts are encoded and packed, each closed by an end mark, into sequences of one
length.  A sequence's number (the task that packed it, and its place there)
goes through a Feistel network, a permutation that a key decides.  The network
works on a power of two, so numbers that it puts beyond the domain go through
again until they fall inside (cycle-walking).  Equal ranges of the permuted
numbers become shards: files of records of one size, in order, so that a reader
finds any slot by multiplication and resumes where it stopped.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.wordcodes import mix

# How byte-level vocabularies of this kind split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4
# Sequences that one task can pack: its numbers take so many bits.
TASK_BITS = 40


@lru_cache(maxsize=1)
def tokenizer_for(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, once for each Python process."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to size - 1 that `key` decides, applied to some of these numbers."""
    half = np.uint64(max(1, (max(2, size) - 1).bit_length() + 1 >> 1))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = numbers.astype(np.uint64)
    beyond = np.ones(len(out), bool)
    while beyond.any():
        left, right = out[beyond] >> half, out[beyond] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[beyond] = left << half | right
        beyond = out >= np.uint64(size)
    return out


def record_type(length: int) -> np.dtype:
    """A record: the sequence's number, how many of its tokens count, the tokens, and a line end."""
    return np.dtype([("number", "<i8"), ("used", "<i4"), ("tokens", "<u2", length), ("end", "u1")])


def write_token_shards(docs: DataFrame, path: str, ranks: bytes, end_mark: int, length: int = 1024,
                       shards: int | None = None, key: int = 0, text: str = "text") -> None:
    """Write all texts as token shards to the new folder `path`.

    A missing or empty text is an end mark only.  The last sequence of each task is filled up with end
    marks that don't count.  An empty table gives no records.  `shards` defaults to the session's shuffle
    partitions.  Token ids must fit in 16 bits.
    """
    rows = docs.select(text)
    size = max(1, rows.rdd.getNumPartitions()) << TASK_BITS
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    record = record_type(length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(ranks)
        done, task = 0, TaskContext.get().partitionId()
        left = np.zeros(0, np.uint16)

        def finish(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal done
            out = np.zeros(-(-len(tokens) // length), record)
            out["number"] = (task << TASK_BITS) + done + np.arange(len(out))
            out["used"] = np.minimum(length, len(tokens) - length * np.arange(len(out)))
            filled = np.full(len(out) * length, end_mark, np.uint16)
            filled[: len(tokens)] = tokens
            out["tokens"] = filled.reshape(-1, length)
            done += len(out)
            place = permute(out["number"], size, key)
            # Records are written as lines, so their last byte comes from the writer.
            lines = out.view(np.uint8).reshape(len(out), record.itemsize)[:, :-1]
            return pa.RecordBatch.from_arrays(
                [pa.array((place >> np.uint64(TASK_BITS - 20)).astype(np.int64) * shards // (size >> TASK_BITS - 20)
                          ).cast(pa.int32()), pa.array(place.astype(np.int64)),
                 pa.array([line.tobytes() for line in lines], pa.binary())], names=["shard", "place", "record"])

        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                parts = [left]
                for value in batch.column(0).slice(begin, 512):
                    parts.append(np.array(tokenizer.encode_ordinary(value.as_py() or ""), np.uint16))
                    parts.append(np.array([end_mark], np.uint16))
                tokens = np.concatenate(parts)
                whole = len(tokens) - len(tokens) % length
                left = tokens[whole:]
                if whole:
                    yield finish(tokens[:whole])
        if len(left):
            yield finish(left)

    (rows.mapInArrow(pack, "shard int, place long, record binary").repartitionById(shards, F.col("shard"))
     .sortWithinPartitions("place").select(F.col("record").cast("string").alias("value")).write.text(path))


def _shard_of(path: str) -> int:
    return int(re.search(r"part-(\d+)", os.path.basename(path))[1])


def read_token_shards(spark: SparkSession, path: str, length: int = 1024, from_slot: int = 0) -> DataFrame:
    """The sequences from `from_slot` on: slot (from 0, without gaps), shard, number, used, and their tokens.

    Files that lie wholly before `from_slot` are not read.
    """
    record = record_type(length)
    files = spark.read.format("binaryFile").load(path)
    sizes = {_shard_of(r["path"]): r["length"] // record.itemsize for r in files.select("path", "length").collect()}
    starts, total, skipped = {}, 0, []
    for shard in sorted(sizes):
        starts[shard] = total
        total += sizes[shard]
        if total <= from_slot:
            skipped.append(shard)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                shard = _shard_of(name.as_py())
                rows = np.frombuffer(content.as_buffer(), record)
                for begin in range(max(0, from_slot - starts[shard]), len(rows), 4096):
                    part = rows[begin: begin + 4096]
                    flat = pa.array(part["tokens"].astype(np.int32).reshape(-1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(starts[shard] + begin + np.arange(len(part))), pa.array(np.full(len(part), shard, np.int32)),
                         pa.array(part["number"]), pa.array(part["used"]),
                         pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length, dtype=np.int32)), flat)],
                        names=["slot", "shard", "number", "used", "tokens"])

    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    wanted = files.filter(~number.isin(skipped)) if skipped else files
    return wanted.select("path", "content").mapInArrow(
        run, "slot long, shard int, number long, used int, tokens array<int>")
