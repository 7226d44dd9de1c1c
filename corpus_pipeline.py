"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

`STAGES` are applied in order.  Each stage takes (spark, docs, tables_dir) and
returns what it keeps of `docs`; its result is written as Parquet and read
again as the next stage's documents, so a run that stops loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import decontamination, near_duplicates, quality_rules, subwords, toxicity
from ledgerloom.llm.jobs import piece_vocabulary, stored
from ledgerloom.sources.sinks import new_job_folder
from ledgerloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and drop what is predicted to be toxic."""
    return toxicity.keep_clean(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the rules that quality labels teach."""
    counted = stored(quality_rules.text_statistics(docs), "statistics")
    return quality_rules.keep_good(docs, quality_rules.fit(counted, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return subwords.encode_texts(docs, piece_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    folder = new_job_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
