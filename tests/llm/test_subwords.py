"""SentencePiece encoding equals the library's, on invented and on random texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerloom.llm.subwords import Encoder, Vocabulary, decode_ids, encode_texts, round_trip_digests


@pytest.fixture(scope="module")
def model_file(tokenizers) -> str:
    return os.path.join(tokenizers, "piece_bpe_32k.model")


def test_equals_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoder = Encoder(Vocabulary.load(model_file))
    rng = random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    odd = ["\n", "\t", "▁", "  ", "😀", "中", "<s>", "\x00", "́", "<0x0A>", "Ａ", "ß", "", "======"]
    texts = ["", " ", "Hello world"] + ["".join(rng.choices(pieces + odd * 300, k=rng.randint(1, 8))) for _ in range(20000)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert encoder.decode(ids) == library.decode(library.encode(text)), text


def test_tables(model_file, odd_documents, no_documents):
    vocabulary = Vocabulary.load(model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for row in round_trip_digests(odd_documents, vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    encoded = encode_texts(odd_documents, vocabulary)
    assert encoded.columns == ["doc_id", "n_words", "ids"]
    assert {r.doc_id: r.text for r in decode_ids(encoded, vocabulary).collect()} == {k: t or "" for k, t in texts.items()}
    assert encode_texts(no_documents, vocabulary).count() == 0
    # Columns that have the name of a result give way.
    again = encode_texts(odd_documents.withColumn("ids", F.lit("old")), vocabulary)
    assert again.schema == encoded.schema and decode_ids(again.withColumn("text", F.lit(1)), vocabulary).columns[-1] == "text"


def test_a_text_may_start_with_several_spaces(model_file):
    encoder = Encoder(Vocabulary.load(model_file))
    assert encoder.decode(encoder.encode("   a")) == "   a" and encoder.decode(np.zeros(0, np.int32)) == ""
