"""Toxicity: a support vector machine over a gapped subsequence kernel with Nyström landmarks.

Two words are similar when they share subsequences of four letters, where a
word's beginning and end count as letters; letters in between cost a factor
each, so `idxiot` still resembles `idiot`.  Other characters inside a word
(`i.d.i.o.t`) and blanks between single letters (`i d i o t`) are passed over.

The kernel is evaluated against a few landmark words only (Nyström), which
makes the machine linear.  It learns from the most frequent distinct words of
labelled documents: each is an example with its document's label, so words of
clean documents hold down what toxic and clean documents have in common.
Insults made of several harmless words are not learned.  A text is as toxic as
its two most toxic words, and a logistic curve turns their margins into a score.

Because the kernel is a sum over subsequences, landmarks and their weights fold
into one weight for each four letters, and scoring needs no landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.wordcodes import Words, pieces

# Letters: a-z, then the bytes of other alphabets; everything else is no letter.
LETTER = np.zeros(256, np.int64)
LETTER[0x61:0x7B] = np.arange(1, 27)
LETTER[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 0x1F)
LETTER[0xC0:] = 59 + (np.arange(0xC0, 0x100) & 1)
BEGIN, END, LETTERS = 61, 62, 64
# Subsequences share this many weights by a hash of their letters.
SIZE = 4
CODES = 1 << 20
# A gap's cost, and the most letters from a subsequence's first to its last.
DECAY = 0.25
SPAN = 6
# Bounds of the sample that the machine is fitted to: labelled documents, distinct words, landmarks.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_WORDS = 40_000
LANDMARKS = 256
TOXIC_FROM = 0.7
LEAST_MARGIN = -1.0


@dataclass
class Spelled:
    """Distinct spelled words: `letters` side by side, word i having those from first[i] to first[i + 1]."""

    letters: np.ndarray
    first: np.ndarray

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pattern of gaps: numbers of the words, codes of their letters, and the weight."""
        word = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        for last in range(SIZE - 1, SPAN):
            if len(word) <= last:
                return
            at = np.flatnonzero(word[:-last] == word[last:])
            ends = self.letters[at] * LETTERS + self.letters[at + last]
            for middle in combinations(range(1, last), SIZE - 2):
                code = ends
                for step in middle:
                    code = code * LETTERS + self.letters[at + step]
                yield word[at], (code * 0x9E3779B1 >> 12) & (CODES - 1), DECAY ** (last - SIZE + 1)

    def lengths(self) -> np.ndarray:
        """Each word's own weight, by which similarities are divided; 1 for words without subsequences."""
        total = np.zeros(len(self.first) - 1)
        for word, _, weight in self.subsequences():
            total += np.bincount(word, minlength=len(total)) * weight**2
        return np.sqrt(np.where(total > 0, total, 1.0))

    def project(self, weights: np.ndarray) -> np.ndarray:
        """Sum of `weights` (one for each code) over the subsequences of each word."""
        total = np.zeros(len(self.first) - 1)
        for word, code, weight in self.subsequences():
            total += np.bincount(word, weights[code] * weight, minlength=len(total))
        return total / self.lengths()


def spell(words: list[bytes]) -> Spelled:
    """The letters of some lower-cased words, between a mark for the beginning and one for the end."""
    marked = np.frombuffer(b"".join(b"\x01" + w + b"\x02" for w in words), np.uint8)
    letters = LETTER[marked]
    edges = np.concatenate(([0], np.cumsum([len(w) + 2 for w in words]))).astype(np.int64)
    letters[edges[:-1]] = BEGIN
    letters[edges[1:] - 1] = END
    kept = np.concatenate(([0], np.cumsum(letters > 0)))
    return Spelled(letters[letters > 0], kept[edges])


def kernel(words: Spelled, landmarks: Spelled) -> np.ndarray:
    """Similarity of every word to every landmark."""
    count = len(landmarks.first) - 1
    codes = np.unique(np.concatenate([c for _, c, _ in landmarks.subsequences()] or [np.zeros(0, np.int64)]))
    table = np.zeros((len(codes) + 1, count), np.float32)
    for word, code, weight in landmarks.subsequences():
        np.add.at(table, (np.searchsorted(codes, code), word), weight)
    table /= landmarks.lengths()[None].astype(np.float32)
    out = np.zeros((len(words.first) - 1, count), np.float32)
    place = np.full(CODES, len(codes))
    place[codes] = np.arange(len(codes))
    for word, code, weight in words.subsequences():
        known = place[code] < len(codes)
        word, code = word[known], place[code[known]]
        if len(word):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            for at in range(0, len(begins), 4096):
                rows = begins[at: at + 4096]
                end = begins[at + 4096] if at + 4096 < len(begins) else len(word)
                out[word[rows]] += weight * np.add.reduceat(table[code[rows[0]:end]], rows - rows[0], axis=0)
    return out / words.lengths()[:, None].astype(np.float32)


def fit_machine(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, cost: float, passes: int = 40
                ) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss; a row stands for `toxic` examples of one label, `clean` of the other."""
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights = np.zeros(rows.shape[1])
    ridge = np.append(np.ones(features.shape[1]), 1e-3)
    for _ in range(passes):
        margin = rows @ weights
        up, down = toxic * (margin < 1), clean * (margin > -1)
        gradient = ridge * weights + cost * (rows.T @ (up * (margin - 1) + down * (margin + 1)))
        curvature = np.diag(ridge) + cost * (rows.T @ (rows * (up + down)[:, None]))
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class Model:
    """Weight of each code of letters, the machine's offset, and the curve from margins to scores."""

    weights: np.ndarray
    offset: float
    curve: np.ndarray

    def margins(self, words: Words) -> np.ndarray:
        """The two greatest margins among the words of each text; LEAST_MARGIN where there is none."""
        text = words.text_of_word()
        _, one, back = np.unique(words.codes, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        spelled = spell([data[s:e] for s, e in zip(words.starts[one], words.ends[one], strict=True)])
        margin = spelled.project(self.weights)[back]
        # Runs of single letters are words of their own as well.
        single = _letters_in(words) == 1
        follows = np.flatnonzero(single[:-1] & single[1:] & (text[:-1] == text[1:]))
        runs = [r for r in np.split(follows, np.flatnonzero(np.diff(follows) > 1) + 1) if len(r) > 1]
        if runs:
            spaced = spell([data[words.starts[r[0]]: words.ends[r[-1] + 1]] for r in runs]).project(self.weights)
            margin, text = np.append(margin, spaced), np.append(text, text[[r[0] for r in runs]])
        margin = np.maximum(margin + self.offset, LEAST_MARGIN)
        out = np.full((2, len(words)), LEAST_MARGIN)
        np.maximum.at(out[0], text, margin)
        others = margin < out[0][text]
        np.maximum.at(out[1], text[others], margin[others])
        return out

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[:2] @ margins + self.curve[2], -50, 50)))


def _letters_in(words: Words) -> np.ndarray:
    """Characters of each word."""
    chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    return chars[words.ends] - chars[words.starts]


def _landmarks(words: list[bytes], toxic: np.ndarray, clean: np.ndarray, count: int) -> list[int]:
    """Half of the landmarks are the words that tell toxic documents best, half the most frequent ones."""
    share = toxic.sum() / max(1.0, toxic.sum() + clean.sum())
    telling = np.argsort(-(toxic - share * (toxic + clean)) / np.sqrt(toxic + clean + 1), kind="stable")[: count // 2]
    frequent = np.argsort(-(toxic + clean), kind="stable")
    chosen = dict.fromkeys(int(i) for i in telling if len(words[i]) > 2)
    for i in frequent:
        if len(chosen) >= min(count, len(words)):
            break
        if len(words[i]) > 2:
            chosen.setdefault(int(i))
    return list(chosen)


def learn_words(words: list[bytes], toxic: np.ndarray, clean: np.ndarray, landmarks: int = LANDMARKS,
                cost: float = 1.0) -> Model:
    """Fit the machine to distinct words, each in so many toxic and so many clean documents."""
    spelled = spell(words)
    marks = spell([words[i] for i in _landmarks(words, toxic, clean, landmarks)])
    similar = kernel(marks, marks).astype(float)
    values, vectors = np.linalg.eigh((similar + similar.T) / 2)
    good = values > 1e-6 * max(1e-12, values.max(initial=0))
    whiten = vectors[:, good] / np.sqrt(values[good])
    # Classes weigh alike, and words count by how often they were seen, so that rare noise has no say.
    balance = clean.sum() / max(1.0, toxic.sum())
    weights, offset = fit_machine((kernel(spelled, marks) @ whiten).astype(np.float32), toxic * min(balance, 3.0),
                                  clean, cost)
    folded = np.zeros(CODES, np.float32)
    strength = (whiten @ weights) / marks.lengths()
    for word, code, weight in marks.subsequences():
        np.add.at(folded, code, strength[word] * weight)
    return Model(folded, offset, np.array([1.0, 1.0, 0.0]))


def fit_curve(margins: np.ndarray, toxic: np.ndarray, passes: int = 50) -> np.ndarray:
    """Weights of the two margins and the offset of the logistic curve that fits the labels."""
    rows = np.vstack([margins, np.ones(margins.shape[1])])
    curve = np.zeros(3)
    for _ in range(passes):
        score = 1 / (1 + np.exp(-np.clip(curve @ rows, -30, 30)))
        step = np.linalg.solve((rows * (score * (1 - score))) @ rows.T + 1e-2 * np.eye(3),
                               rows @ (score - toxic) + 1e-2 * curve)
        curve -= step
        if np.abs(step).max() < 1e-8:
            break
    return curve


def held_out(key: Column) -> Column:
    """Documents whose labels are never learned from: those whose key has a CRC-32 of remainder 1 by 3."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _word_table(sample: DataFrame, text: str) -> DataFrame:
    """Distinct words of each labelled document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for at, words in pieces(batch.column(0), lower=True):
                text_of = words.text_of_word()
                _, one = np.unique(words.codes + text_of.astype(np.uint64), return_index=True)
                data = words.data.tobytes()
                found = [data[s:e] for s, e in zip(words.starts[one], words.ends[one], strict=True)]
                toxic = labels[at + text_of[one]]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(toxic, pa.int64()),
                                                  pa.array(1 - toxic, pa.int64())], names=["word", "toxic", "clean"])

    return (sample.select(text, "toxic").mapInArrow(run, "word binary, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _margins(docs: DataFrame, model: Model, text: str, other: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.margins(words) for _, words in pieces(batch.column(1), lower=True)]
            margins = np.concatenate([np.zeros((2, 0)), *found], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, margins), pa.array(model.scores(margins))],
                                             names=[other, "first", "second", "score"])

    schema = T.StructType([docs.schema[other], *[T.StructField(c, T.DoubleType()) for c in ("first", "second", "score")]])
    return docs.select(other, text).mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_documents: int = SAMPLE_DOCUMENTS) -> Model | None:
    """Learn from at most `sample_documents` labelled documents that are not held out, chosen by a hash of the key.

    None if the sample lacks one of the two labels.
    """
    chosen = (labels.filter(~held_out(F.col(key)) & F.col(label).isin(0, 1)).dropDuplicates([key])
              .select(key, F.col(label).cast("long").alias("toxic")).orderBy(F.xxhash64(key), key).limit(sample_documents))
    sample = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "toxic")
    words = _word_table(sample, text).orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(SAMPLE_WORDS).toPandas()
    toxic, clean = words["toxic"].to_numpy(float), words["clean"].to_numpy(float)
    if not toxic.sum() or not clean.sum():
        return None
    model = learn_words([bytes(w) for w in words["word"]], toxic, clean)
    rows = _margins(sample, model, text, "toxic").toPandas()
    model.curve = fit_curve(rows[["first", "second"]].to_numpy().T, rows["toxic"].to_numpy())
    return model


def score_texts(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, `score` from 0 to 1 (higher: more likely toxic) and `predicted` (1 from TOXIC_FROM on) of every row.

    Whole texts are scored; missing and empty ones get the least score.  Without a model every score is 0.
    """
    if model is None:
        return docs.select(key, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    return _margins(docs, model, text, key).select(
        key, "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def keep_clean(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text is not predicted to be toxic."""
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"), F.col(text).alias("text"))
    return score_texts(whole, model, "document").filter("predicted = 0").select("document.*")
