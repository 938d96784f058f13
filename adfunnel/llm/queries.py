"""Runnable jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.article import extract_articles
from adfunnel.llm.decontaminate import find_leaks
from adfunnel.llm.decision_list import apply_rules, learn_rules, with_statistics
from adfunnel.llm.grammar import read_token_files, write_token_files
from adfunnel.llm.lines import drop_repeated_lines
from adfunnel.llm.packing import pack_texts
from adfunnel.llm.sharding import place
from adfunnel.llm.passages import drop_repeated_passages
from adfunnel.llm.similar_sets import similar_groups
from adfunnel.llm.site_quality import judge, learn
from adfunnel.llm.storage import table
from adfunnel.llm.warc import read_bundles, write_bundles

SHARDS = [f"shard-{k:03d}" for k in range(128)]


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to grammar-compressed files, read them back and digest each document's ids."""
    index = write_token_files(table(spark, data_dir, "documents"), _tokenizer(), end_id=2)
    return read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item found."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens."""
    packed = pack_texts(table(spark, data_dir, "documents"), _tokenizer(), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the training shard it belongs to."""
    return place(table(spark, data_dir, "documents"), "doc_id", SHARDS)


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in seekable bundles, read the bundles back and list their records."""
    records = read_bundles(write_bundles(table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return extract_articles(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by its text, its source and its source's part in its language."""
    docs = table(spark, data_dir, "documents")
    return judge(docs, learn(docs, table(spark, data_dir, "labels")), ["source", "lang"])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every document and the verdict of rules learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    judged = apply_rules(with_statistics(docs), learn_rules(docs, table(spark, data_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return drop_repeated_passages(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by links between texts that share at least 85% of their four-word shingles."""
    return similar_groups(table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that earlier documents have: line counts, and a digest of the text that is left."""
    left = drop_repeated_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
