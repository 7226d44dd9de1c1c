"""SentencePiece encoding and decoding for byte-pair models with byte fallback.

In such a model the encoding of a text's beginning ends in one certain piece,
and the encoding of a longer beginning extends that of a shorter one.  The
encoder therefore keeps, for every beginning of a word, only its last piece:
an automaton reports each piece that ends there, and the right one is that
which stays apart from the last piece before it when the two are merged on
their own.  Walking back through the last pieces gives the ids.

Pieces never continue over a space, so words are encoded one by one and
remembered while a task runs.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words, or pairs of pieces, that a Python process remembers before it drops older ones.
REMEMBERED = 500_000
PAIR = 1 << 24
# Seconds without a task after which a process gives the memory back to other work.
IDLE_SECONDS = 2.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces that take part in merges, with their ids and scores, and what each id decodes to."""

    pieces: tuple[tuple[str, int, float], ...]
    bytes_from: int
    decoded: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file; the model must be of the byte-pair kind, have byte fallback and keep all spaces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, decoded, first = [], [], None
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                first = i if first is None else first
                decoded.append(bytes([i - first]))
            elif model.is_control(i) or model.is_unused(i):
                decoded.append(b"")
            elif model.is_unknown(i):
                decoded.append(" ⁇ ".encode())
            else:
                pieces.append((piece, i, model.get_score(i)))
                decoded.append(piece.replace(SPACE, " ").encode())
        if first is None or model.decode(model.encode(" a  b ")) != " a  b ":
            raise ValueError("the model has no byte fallback or changes spaces")
        return cls(tuple(pieces), first, tuple(decoded))


class _Remember(dict):
    """A dictionary that computes missing values; when it is full, what is not asked for again goes first."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = {piece: i for piece, i, _ in vocabulary.pieces}
        self.scores = {piece: score for piece, _, score in vocabulary.pieces}
        self.text_of = {i: piece for piece, i, _ in vocabulary.pieces}
        self.ends = ahocorasick.Automaton()
        for piece, i, _ in vocabulary.pieces:
            self.ends.add_word(piece, (i, len(piece)))
        self.ends.make_automaton()
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        unlike = "".join(map(re.escape, self._letters_beside_signs()))
        letters, signs = f"[^\\W\\d_{unlike}]+", f"(?:(?![{SPACE}{alone}])[\\W\\d_{unlike}])+"
        self.words = re.compile(f"{SPACE}*{letters}|{SPACE}*{signs}|{SPACE}+|[{alone}]")
        self.apart = _Remember(self._stay_apart)
        self.known = _Remember(lambda word: np.array(self._encode_word(word), "<i4").tobytes())

    def forget(self) -> None:
        """Drop all remembered words and pairs."""
        for memory in (self.known, self.apart):
            memory.clear()
            memory.older = {}

    def _letters_beside_signs(self) -> set[str]:
        """Letters that pieces join with digits or signs, directly or through one another.

        All other letters end where a sign begins, so words need not be told apart by their punctuation.
        """
        pieces = [p.strip(SPACE) for p in self.ids]
        beside = {frozenset(pair) for piece in pieces for pair in zip(piece, piece[1:]) if pair[0] != pair[1]}
        letters = {c for pair in beside for c in pair if re.fullmatch(r"[^\W\d_]", c)}
        unlike: set[str] = set()
        while found := {c for pair in beside for c in pair & letters if pair - letters} - unlike:
            unlike |= found
            letters -= found
        return unlike

    def merge(self, text: str) -> list[str]:
        """Join neighbours into the best-scored piece, the leftmost first, until no join is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, pair: int) -> bool:
        """Whether two pieces, merged from their characters, come out as they are.

        `pair` holds both ids in one number: (first + 1) * PAIR + second, where a first of -1 is no piece.
        """
        first, second = divmod(pair, PAIR)
        parts = [self.text_of[i] for i in (first - 1, second) if i >= 0]
        return self.merge("".join(parts)) == parts

    def _encode_word(self, word: str) -> list[int]:
        last: list[int] = [-1] + [-2] * len(word)
        apart = self.apart
        for end, (piece, length) in self.ends.iter(word):
            if last[end + 1] == -2:
                before = last[end + 1 - length]
                if before != -2 and apart[(before + 1) * PAIR + piece]:
                    last[end + 1] = piece
        if -2 in last:
            return self._encode_with_bytes(word)
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= len(self.text_of[last[at]])
        return ids[::-1]

    def _encode_with_bytes(self, word: str) -> list[int]:
        """Characters that the model lacks become bytes and part what stands around them."""
        ids: list[int] = []
        for part in re.split("(" + "|".join(re.escape(c) for c in sorted(set(word)) if c not in self.ids) + ")", word):
            if part and (len(part) > 1 or part in self.ids):
                ids += self._encode_word(part)
            elif part:
                ids += [self.vocabulary.bytes_from + b for b in part.encode()]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a missing or empty one."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before it."""
        text = b"".join(map(self.vocabulary.decoded.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _shared_encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


_idle: list[threading.Timer] = []


@contextmanager
def encoder_for(vocabulary: Vocabulary) -> Iterator[Encoder]:
    """One encoder for all tasks of a Python process; it forgets its words once no task follows another."""
    while _idle:
        _idle.pop().cancel()
    encoder = _shared_encoder(vocabulary)
    try:
        yield encoder
    finally:
        timer = threading.Timer(IDLE_SECONDS, encoder.forget)
        timer.daemon = True
        _idle.append(timer)
        timer.start()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its piece ids; a missing or empty text has none.

    Other columns stay, but for one that is called as the new column and gives way to it.
    """
    others = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(vocabulary) as encoder:
            for batch in batches:
                found = [encoder.encode(t.as_py()) for t in batch.column(len(others))]
                edges = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *found])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(edges), pa.array(flat))], names=[*others, ids])

    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(text).alias(ids))
    schema = rows.drop(ids).withColumn(ids, F.array().cast("array<int>")).schema
    return rows.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace a column of piece ids by the text they stand for; no ids give an empty text.

    Other columns stay, but for one that is called as the new column and gives way to it.
    """
    others = [c for c in rows.columns if c not in (ids, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(vocabulary) as encoder:
            for batch in batches:
                texts = [encoder.decode(np.array(i.as_py() or [], np.int32)) for i in batch.column(len(others))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, text])

    rows = rows.select(*[F.col(f"`{c}`") for c in others], F.col(ids).alias(text))
    return rows.mapInArrow(run, rows.drop(text).withColumn(text, F.lit("")).schema)


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text and return checksums of both.

    Columns: the key, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of
    the decoded text in UTF-8), so that two corpora can be compared without storing their ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(vocabulary) as encoder:
            names = [b"%d" % i for i in range(len(vocabulary.decoded))]
            for batch in batches:
                counts, ids_sha, text_sha = [], [], []
                for value in batch.column(1):
                    ids = encoder.encode(value.as_py())
                    counts.append(len(ids))
                    ids_sha.append(hashlib.sha256(b",".join(map(names.__getitem__, ids.tolist()))).hexdigest())
                    text_sha.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                     pa.array(text_sha, pa.string())], names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
