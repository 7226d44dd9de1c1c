"""Repeated passages: words inside a run of `window` words that also stands elsewhere in the corpus.

Runs are compared level by level.  A run that occurs once can't be part of a
longer one that repeats, so only windows around runs repeated at one length
are looked at again at twice that length, up to the whole window, or until no
candidate is left.  At each level a window is stood for by the run inside it
with the smallest code, which equal windows have in common; neighbouring
windows mostly choose the same run, so the first level sends one code for
about ten words.

Texts are worked on some megabytes at a time.  Such a piece sends each of its
codes once, to the task that the code names, and gets back one bit for each:
whether another piece has it too.  A passage that many documents share is
therefore sent once by each piece and loads no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.wordcodes import Words, pieces, run_codes
from ledgerloom.sources.sinks import new_job_folder

WINDOW = 35
# Levels start at this length or a little below it.
SHORTEST = 18
# Codes are dealt to a task for so many bytes of text, and to so many tasks at least.
BYTES_A_TASK = 1 << 26
LEAST_TASKS = 32


def levels(window: int, shortest: int) -> list[int]:
    """Lengths that double, up to the window."""
    out = [window]
    while out[0] > max(1, shortest):
        out.insert(0, -(-out[0] // 2))
    return out


def ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from first[i] on, lengths[i] of them, for all i in turn."""
    return np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def least_positions(codes: np.ndarray, span: int) -> np.ndarray:
    """For every run of `span` neighbours, the position of the smallest code, the first of equal ones."""
    at, value, width = np.arange(len(codes)), codes, 1
    while width < span:
        step = min(width, span - width)
        later = value[step:] < value[:-step]
        at, value = np.where(later, at[step:], at[:-step]), np.where(later, value[step:], value[:-step])
        width += step
    return at


def _windows(words: Words, spans: pa.Array | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of each span of candidate windows and, in pairs, the spans' ends, relative to the text."""
    if spans is None:
        count = np.maximum(0, np.diff(words.first) - window + 1)
        text = np.flatnonzero(count)
        return text, np.stack((np.zeros(len(text), np.int64), count[text]), axis=1)
    found = [np.frombuffer(s.as_py(), "<i4").reshape(-1, 2) for s in spans]
    text = np.repeat(np.arange(len(found)), list(map(len, found)))
    return text, np.concatenate(found).astype(np.int64) if found else np.zeros((0, 2), np.int64)


def _send(docs: DataFrame, length: int, window: int, tasks: int) -> DataFrame:
    """Rows (task, piece, parts): the codes for each task, and what the piece must keep to read the answers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            spans = batch.column(2) if batch.num_columns > 2 else None
            for at, words in pieces(batch.column(1)):
                text, ends = _windows(words, spans and spans.slice(at, len(words)), window)
                if not len(text):
                    continue
                piece += 1
                starts = ranges(words.first[text] + ends[:, 0], ends[:, 1] - ends[:, 0])
                codes = run_codes(words.codes, length)
                chosen = least_positions(codes, window - length + 1)[starts]
                new = np.flatnonzero(np.diff(chosen, prepend=-1))
                unique, which = np.unique(codes[chosen[new]], return_inverse=True)
                task = (unique % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                dealt, begin = np.unique(task[order], return_index=True)
                parts = [[c.tobytes()] for c in np.split(unique[order], begin[1:])]
                ids = b"".join(batch.column(0).slice(at, len(words)).take(pa.array(text)).to_pylist())
                parts.append([ids, ends.astype("<i4").tobytes(), np.diff(new, append=len(chosen)).astype("<i4").tobytes(),
                              place[which].astype("<i4").tobytes()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*dealt, piece % tasks], pa.int32()), pa.array([piece] * len(parts), pa.int64()),
                     pa.array(parts, pa.list_(pa.binary()))], names=["task", "piece", "parts"])

    return docs.mapInArrow(run, "task int, piece long, parts array<binary>")


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece the bits of its codes, set for codes of several pieces; other rows go on unchanged."""
    asked: list[tuple[int, int, np.ndarray]] = []
    for batch in batches:
        codes = pc.equal(pc.list_value_length(batch.column(2)), 1)
        yield batch.filter(pc.invert(codes))
        mine = batch.filter(codes)
        asked += [(task, piece, np.frombuffer(part[0], np.uint64)) for task, piece, part in zip(
            *(mine.column(c).to_pylist() for c in range(3)), strict=True)]
    if not asked:
        return
    every = np.sort(np.concatenate([codes for _, _, codes in asked]))
    several = np.unique(every[1:][every[1:] == every[:-1]])
    for task, piece, codes in asked:
        bits = np.isin(codes, several, assume_unique=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([task], pa.int32()), pa.array([piece], pa.int64()),
             pa.array([[bits.astype(np.uint8).tobytes()]], pa.list_(pa.binary()))], names=["task", "piece", "parts"])


def _repeated(table: pa.Table) -> pa.Table:
    """(id, spans) of one piece: the windows whose code occurs again, in this piece or another."""
    rows = sorted(zip(table["task"].to_pylist(), table["parts"].to_pylist(), strict=True), key=lambda r: r[0])
    ids, ends, counts, which = next(parts for _, parts in rows if len(parts) > 1)
    ends, counts, which = (np.frombuffer(a, "<i4").astype(np.int64) for a in (ends, counts, which))
    ends = ends.reshape(-1, 2)
    elsewhere = np.concatenate([np.frombuffer(parts[0], np.uint8) for _, parts in rows if len(parts) == 1]) > 0
    again = np.repeat((elsewhere | (np.bincount(which, minlength=len(elsewhere)) > 1))[which], counts)
    # Runs of repeated windows, cut where a span ends.
    lengths = ends[:, 1] - ends[:, 0]
    start, span = ranges(ends[:, 0], lengths)[again], np.repeat(np.arange(len(ends)), lengths)[again]
    breaks = (np.diff(start, prepend=-2) != 1) | (np.diff(span, prepend=-1) != 0)
    first, last = np.flatnonzero(breaks), np.flatnonzero(np.append(breaks[1:], True)[: len(breaks)])
    found: dict[bytes, list[np.ndarray]] = {}
    for s, low, high in zip(span[first].tolist(), start[first].tolist(), start[last].tolist(), strict=True):
        found.setdefault(ids[16 * s: 16 * s + 16], []).append((low, high + 1))
    return pa.table({"id": pa.array(list(found), pa.binary()),
                     "spans": pa.array([np.array(s, "<i4").tobytes() for s in found.values()], pa.binary())})


def repeated_windows(texts: DataFrame, folder: str, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """(id, spans) of the texts with windows that occur more than once, for rows (id binary of 16 bytes, text).

    Rows with equal ids must have equal texts.  `spans` holds 32-bit pairs: the first word of a run of
    such windows, and the word behind the last window's first.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    setting = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(LEAST_TASKS, setting, -(-size // BYTES_A_TASK))
    rows = texts
    for length in levels(window, shortest):
        answers = _send(rows, length, window, tasks).repartitionById(tasks, F.col("task")).mapInArrow(
            _answer, "task int, piece long, parts array<binary>")
        found = answers.groupBy("piece").applyInArrow(_repeated, "id binary, spans binary")
        found.groupBy("id").agg(F.max("spans").alias("spans")).write.parquet(f"{folder}/repeated-{length}")
        spans = texts.sparkSession.read.parquet(f"{folder}/repeated-{length}")
        if spans.isEmpty():
            break
        rows = texts.join(spans, "id").select("id", "text", "spans")
    return spans


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   shortest: int = SHORTEST) -> DataFrame:
    """The key, `n_words`, `n_removed` and `kept`, the words that no repeated window covers, of every row.

    Words are the runs of characters other than ASCII white space; kept ones are joined by one space.  All
    copies of a passage go, the first one included, and repeated rows are copies of each other.  A missing
    or empty text has no words and an empty `kept`; a missing key is kept as it is.
    """
    # Copies of one text under many keys have ids of their own, so that no id stands for many rows.
    name = F.md5(F.concat_ws("\n", F.col(key).cast("string"), F.col(text)).cast("binary"))
    texts = docs.select(F.col(key).alias("key"), F.unhex(name).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_windows(texts.select("id", "text"), new_job_folder(docs.sparkSession, "repeats"), window, shortest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for utf8, found in zip(batch.column(1), batch.column(2), strict=True):
                words = utf8.as_py().split()
                total.append(len(words))
                if found.is_valid:
                    stays = np.ones(len(words), bool)
                    for low, high in np.frombuffer(found.as_py(), "<i4").reshape(-1, 2):
                        stays[low: high + window - 1] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=[key, "n_words", "n_removed", "kept"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return texts.join(spans, "id", "left").select("key", F.col("text").cast("binary"), "spans").mapInArrow(run, schema)
