"""Spelling variants: words that differ by one character, found in sorted rotations of the vocabulary.

Every word gets an end mark and is rotated to begin behind each of its
characters in turn, which puts that character last.  Two words that differ in
one replaced character have rotations that agree in all but this last
character, and a word that lacks the character has a rotation that equals the
rest.  So words with a common beginning, the last character skipped, are
neighbours.  A beginning is shared by one word per letter at most, which keeps
the groups small however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import new_job_folder

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word's usual form is at least so many times as frequent.
MORE_FREQUENT = 5
HELD_WORDS = 1 << 18


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) for the runs of Latin letters in all texts, A-Z lower-cased, of `least_letters` or more.

    A missing text has no words; an empty table gives no rows.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for utf8 in batch.column(0).to_pylist():
                counts.update(runs.findall(utf8.lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    texts = docs.filter(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For every word of (word, n) with near words: `n_near` and `near`, the most frequent of them, as (n, word).

    Near words differ by exactly one inserted, deleted or replaced character.  Of equally frequent ones
    the first in code-point order counts.  `words` holds each word once and no space.
    """
    # `rest` is the word rotated to begin behind the character at `i`, without that character.  Of equal
    # neighbours only the first one counts as left out, so that no pair is found twice.
    dropped = F.expr("""transform(sequence(1, length(word)), i -> struct(
        concat(substring(word, i + 1), ' ', left(word, i - 1)) AS rest,
        false AS whole, i = 1 OR substring(word, i, 1) != substring(word, i - 1, 1) AS first))""")
    whole = F.expr("""transform(sequence(0, length(word)), i -> struct(
        concat(substring(word, i + 1), ' ', left(word, i)) AS rest, true AS whole, true AS first))""")
    rotations = words.select("word", "n", F.explode(F.concat(dropped, whole)).alias("r")).select("r.*", "word", "n")
    groups = (rotations.groupBy("rest").agg(F.collect_list(F.struct("word", "n", "whole", "first")).alias("members"))
              .filter("size(members) > 1"))
    found = groups.select("members", F.explode("members").alias("m")).select(
        F.col("m.word").alias("word"),
        F.expr("""transform(filter(members, o -> o.word != m.word AND (o.whole = m.whole OR (o.first AND m.first))),
                  o -> struct(-o.n AS n, o.word AS word))""").alias("near")).filter("size(near) > 0")
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("near")).select(
        "word", "n_near", F.struct((-F.col("near.n")).alias("n"), "near.word").alias("near"))


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) for every word of (word, form): where following the forms ends.

    Each pass doubles the steps taken, and a form is always more frequent, so few passes are needed.
    """
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{folder}/roots-{turn}")
        roots = forms.sparkSession.read.parquet(f"{folder}/roots-{turn}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        turn += 1


def spelling_variants(words: DataFrame, least_count: int = LEAST_COUNT, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """Lead every word of (word, n) that occurs `least_count` times or more to its usual form.

    `form` is the most frequent near word if it is `more_frequent` times as frequent as the word, and
    `root` the end of the chain of forms, the word itself if it has none.  An empty table gives no rows.
    """
    folder = new_job_folder(words.sparkSession, "spelling")
    words.select("word", "n").filter(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    words = words.sparkSession.read.parquet(f"{folder}/words")
    usual = F.col("near.n") >= more_frequent * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    rows = words.sparkSession.read.parquet(f"{folder}/forms")
    roots = _last_forms(rows.filter("form IS NOT NULL"), folder)
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
