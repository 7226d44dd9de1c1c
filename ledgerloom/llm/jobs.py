"""Runnable jobs over a folder of corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    archives, decontamination, licenses, main_text, near_duplicates, quality_rules, repeats, sharding, subwords,
    token_shards, toxicity,
)
from ledgerloom.sources.sinks import new_job_folder
from ledgerloom.sources.tables import read_table

SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256
# Most pages are longer than this, so their records are cut into segments and their bodies into chunks.
SEGMENT_BYTES = 2048
CHUNK_BYTES = 1024


def piece_vocabulary() -> subwords.Vocabulary:
    """The SentencePiece model in the folder that TOKENIZER_DIR names, read once on Spark's driver."""
    return subwords.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents over 24 shards by the weighted hash tree."""
    return sharding.shard_documents(read_table(spark, root, "documents"), sharding.regular_layout(SHARDS))


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of `df`, computed once and read from the shared folder from then on."""
    folder = new_job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def rate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Count words, symbols and repeats of all documents and apply the rules that their labels teach."""
    counted = stored(quality_rules.text_statistics(read_table(spark, root, "documents")), "statistics")
    rules = quality_rules.fit(counted, read_table(spark, root, "labels"))
    return quality_rules.apply_rules(counted, rules)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each record."""
    folder = new_job_folder(spark, "archives")
    archives.write_archives(read_table(spark, root, "pages"), folder, segment_bytes=SEGMENT_BYTES,
                            chunk_bytes=CHUNK_BYTES)
    digest = F.coalesce(archives.base32_sha1(F.col("payload")), F.col("payload_digest"))
    return archives.read_archives(spark, folder).select(
        "page_id", F.col("payload_length").alias("payload_bytes"), digest.alias("payload_digest"),
        "record_type", "refers_to")


def join_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Find the component of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """List the documents that hold a benchmark item, exact or edited."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with the SentencePiece model, decode them again and return checksums of both."""
    return subwords.round_trip_digests(read_table(spark, root, "documents"), piece_vocabulary())


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Learn toxicity from the labels that are not held out and score all documents."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Find license phrases and notices in all documents."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = read_table(spark, root, "pages")
    found = main_text.extract_pages(pages.select("page_id", "url", "html"), main_text.fit(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def write_training_order(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token shards in training order and describe each sequence as it is read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS), "rb") as file:
        ranks = file.read()
    folder = new_job_folder(spark, "token-shards")
    token_shards.write_token_shards(read_table(spark, root, "documents"), folder, ranks, END_OF_TEXT)
    return token_shards.read_token_shards(spark, folder).select(
        "slot", "shard", "number", "used", F.xxhash64("tokens").alias("tokens_hash"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Take repeated passages out of all documents and return counts and a checksum of what is kept."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
