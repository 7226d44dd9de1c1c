"""Quality rules: a decision list learned from labelled documents, applied as one Spark expression.

`text_statistics` counts words, symbols and repeats over whole texts.  From
the statistics of labelled documents, sequential covering learns rules that
each reject documents by a conjunction of thresholds: a rule grows condition
by condition on one part of the sample, is pruned on the other, and covers its
documents before the next rule is learned.  The rules become an ordered
CASE expression, so applying them costs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.wordcodes import mix, pieces

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What the rules look at: shares of the counts, which do not depend on a text's length.
RATIOS = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
}


def _is_symbol() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(SYMBOLS.encode())] = 1
    return table


def _repeated_words(words) -> np.ndarray:
    """Marks the words inside 3-word windows that their text has twice or more."""
    codes, at = words.ngrams(3)
    keys = mix(codes + words.text_of_word()[at].astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    again = np.zeros(len(keys), bool)
    again[1:] |= same
    again[:-1] |= same
    covered = np.zeros(len(words.codes), bool)
    for k in range(3):
        covered[at[order[again]] + k] = True
    return covered


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[edges[1:]] - total[edges[:-1]]


def _count(texts: pa.Array) -> list[np.ndarray]:
    out = []
    symbol = _is_symbol()
    for _, words in pieces(texts):
        length = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        chars = np.concatenate(([0], np.cumsum(length[words.ends] - length[words.starts])))
        data = words.data.tobytes()
        repeats = []
        for begin, end in zip(words.edges[:-1], words.edges[1:], strict=True):
            lines = [line for line in data[begin:end].split(b"\n") if line.strip()]
            repeats.append(len(lines) - len(set(lines)))
        out.append((np.diff(words.first), chars[words.first[1:]] - chars[words.first[:-1]],
                    _sums(symbol[words.data], words.edges), np.array(repeats, np.int64),
                    _sums(_repeated_words(words), words.first)))
    return [np.concatenate(column) for column in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 5


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and, for each whole text, five counts; a missing or empty text has zeros.

    n_words; word_chars, the code points in words; n_symbols, the characters of `#*$%&|<>`; n_dup_lines,
    the lines with a word that equal an earlier line; n_repeat_words, the words in 3-word windows that
    the text has twice or more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [pa.array(c, pa.int64()) for c in _count(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], names=[key, *COUNTS])

    schema = T.StructType([docs.schema[key], *[T.StructField(c, T.LongType()) for c in COUNTS]])
    return docs.select(key, text).mapInArrow(run, schema)


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.name]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{RATIOS[self.name]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def _thresholds(values: np.ndarray, steps: int) -> Iterator[tuple[float, float]]:
    """Middles of the gaps between neighbouring values, with the gaps' widths, at `steps` quantiles at most."""
    values = np.unique(values)
    for at in np.unique(np.linspace(0, len(values) - 2, steps).astype(int)) if len(values) > 1 else ():
        yield float(values[at] + values[at + 1]) / 2, float(values[at + 1] - values[at])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, steps: int) -> Rule:
    """Add the condition with the highest information gain, at the widest gap, until no good document is covered."""
    rule: Rule = ()
    while (rows & ~bad).any() and (rows & bad).any():
        before = np.log2((rows & bad).sum() / rows.sum())
        best, score = None, (0.0, 0.0)
        for name, values in table.items():
            for threshold, gap in _thresholds(values[rows], steps):
                for above in (True, False):
                    condition = Condition(name, above, threshold)
                    covered = rows & condition.holds(table)
                    hits = (covered & bad).sum()
                    gain = round(hits * (np.log2(hits / covered.sum()) - before), 6) if hits else 0.0
                    if gain > 0 and (gain, gap) > score:
                        best, score = condition, (gain, gap)
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, steps: int = 65, least_precision: float = 0.9,
                least_rows: int = 5, seed: int = 7) -> list[Rule]:
    """Ordered rules that reject documents; none if no rule is right in `least_precision` of its cases.

    Two thirds of the rows grow a rule and the others prune it: of its beginnings, the one with the
    best balance of bad over good documents stays.
    """
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while (left & growing & bad).any():
        rule = _grow(table, bad, left & growing, steps)

        def worth(part: Rule) -> float:
            covered = _covered(part, table, left & ~growing)
            hits = (covered & bad).sum()
            return (2 * hits - covered.sum()) / max(1, covered.sum())

        if not rule:
            break
        rule = max((rule[: k + 1] for k in range(len(rule))), key=worth)
        covered = _covered(rule, table, left)
        if covered.sum() < least_rows or (covered & bad).sum() < least_precision * covered.sum() or worth(rule) <= 0:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects the document, from 1; null if none does."""
    cases = " ".join(f"WHEN {' AND '.join(f'({c})' for c in rule)} THEN {i}" for i, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END") if rules else F.lit(None).cast("int")


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def fit(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from at most `sample_rows` labelled documents (label 0: bad), chosen by a hash of the key.

    Documents that fail the base rule teach nothing, as they are rejected anyway.  Without labels there
    are no rules.
    """
    rows = (statistics.filter(~base_failed()).join(labels.select(key, label).dropna().dropDuplicates([key]), key)
            .select(F.xxhash64(key).alias("_order"), F.col(label).cast("int").alias("_label"),
                    *[F.expr(sql).alias(name) for name, sql in RATIOS.items()])
            .orderBy("_order").limit(sample_rows).toPandas())
    return learn_rules({name: rows[name].to_numpy(float) for name in RATIOS}, rows["_label"].to_numpy() == 0)


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `base_failed`, `rejected_by` (the rule's number, if any) and `kept`."""
    return (statistics.withColumn("base_failed", base_failed())
            .withColumn("rejected_by", F.when(F.col("n_words") > 0, verdict(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def keep_good(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The rows, with all their columns, that neither the base rule nor a learned rule rejects."""
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"), F.col(text).alias("text"))
    return apply_rules(text_statistics(whole, "document"), rules).filter("kept").select("document.*")
