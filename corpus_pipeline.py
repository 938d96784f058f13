"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept, and is written
before the next one starts, so a lost executor never repeats finished stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.decontaminate import find_leaks
from adfunnel.llm.packing import pack_texts
from adfunnel.llm.passages import drop_repeated_passages
from adfunnel.llm.similar_sets import similar_groups
from adfunnel.llm.site_quality import judge, learn
from adfunnel.llm.storage import stage, table


def drop_unfit(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that their text and site show to be toxic or of low quality."""
    judged = judge(docs, learn(docs, table(spark, data_dir, "labels")), ["source", "lang"])
    return docs.join(judged.where("NOT fit").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    groups = similar_groups(docs, size=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents without any other text go."""
    cut = drop_repeated_passages(docs).where("words_removed > 0")
    cut = cut.select("doc_id", F.col("text").alias("rest"))
    text = F.coalesce("rest", "text")
    return (
        docs.join(stage(cut, "cut-documents"), "doc_id", "left")
        .where(F.col("rest").isNull() | (F.trim("rest") != ""))
        .withColumns({"text": text, "n_chars": F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest"))})
        .select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stage(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of at most 2048 tokens."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("drop_unfit", drop_unfit),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of a data folder; returns the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
