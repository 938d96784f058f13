"""The stages of the corpus pipeline, on made-up documents with planted faults, odd rows and no rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAK = 700
NEAR_COPY, COPY = 701, 702
PASSAGE = 703
ODD = {800: None, 801: "", 802: " \n", 803: "one", 804: "word " * 20_000}


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder, and its texts by id."""
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    # Made-up insults mark the toxic texts, every fifth one.
    texts = {i: words(rng, 120) + " vile scum" * 3 * (i % 5 == 0) for i in range(400)}
    items = [(k, words(rng, 30)) for k in range(5)]
    texts[LEAK] = f"{words(rng, 60)} {items[3][1]} {words(rng, 60)}"
    texts[NEAR_COPY], texts[COPY] = f"{texts[1]} end", texts[2]
    texts[PASSAGE] = f"{words(rng, 60)} {' '.join(texts[3].split()[20:100])} {words(rng, 60)}"
    texts |= ODD
    rows = [(i, text, "en", None if i % 3 else "site", None if text is None else len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def left(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = stage(spark, docs, corpus[0])
    assert kept.schema.names == docs.schema.names
    return {r.doc_id: r for r in kept.collect()}


def test_unfit_documents_go(spark, corpus):
    kept = left(spark, corpus, pipeline.drop_unfit)
    assert {i for i in range(400) if i % 5} == {i for i in kept if i < 400}


def test_one_of_each_group_of_copies_stays(spark, corpus):
    assert corpus[1].keys() - left(spark, corpus, pipeline.drop_near_copies).keys() == {NEAR_COPY, COPY}


def test_repeated_passages_are_cut(spark, corpus):
    kept = left(spark, corpus, pipeline.cut_repeated_passages)
    text = corpus[1][PASSAGE]
    assert 120 <= len(kept[PASSAGE].text.split()) < 160 and len(text.split()) == 200
    assert kept[PASSAGE].text.startswith(text[:100]) and kept[PASSAGE].n_chars == len(kept[PASSAGE].text)
    # A copy has nothing of its own.  Texts that are not cut stay as they are, missing and empty ones too.
    assert COPY not in kept
    assert all(kept[i].text == corpus[1][i] for i in [*range(400), LEAK, 800, 801, 802, 803])


def test_documents_with_benchmark_items_go(spark, corpus):
    assert corpus[1].keys() - left(spark, corpus, pipeline.drop_benchmark_leaks).keys() == {LEAK}


def test_all_stages_in_order(spark, corpus):
    packed = pipeline.run(spark, corpus[0])
    found = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole")).collect()
    assert all(r.n == r.whole for r in found)
    clean = {i for i in range(400) if i % 5} | {PASSAGE}
    assert {r.doc_id for r in found} - ODD.keys() == clean


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_no_documents_give_none(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    assert stage(spark, docs.limit(0), corpus[0]).count() == 0
