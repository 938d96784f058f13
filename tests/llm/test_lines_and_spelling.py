"""Repeated lines and spelling variants against plain Python."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adfunnel.llm import lines as line_module
from adfunnel.llm import spelling
from adfunnel.llm.lines import drop_repeated_lines
from adfunnel.llm.spelling import group_spellings, text_words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def without_earlier_lines(texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owners, out = {}, {}
    for doc_id, text in sorted((i, t) for i, t in texts if i is not None):
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), doc_id)
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or owners[key(x)] == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_of_earlier_documents_are_dropped(spark):
    rng = random.Random(8)
    phrases = ["All rights reserved.", "  ALL rights reserved.\r", "Ünïcödé lïne", "ünïcödé lïne", "Short one", "", "\xa0 odd blanks \xa0", "line with a separator"]
    texts = [(k, "\n".join(rng.choice([*phrases, f"own line of {k}"]) for _ in range(rng.randint(1, 12)))) for k in range(10, 400)]
    texts += [(1, None), (2, ""), (3, "\n"), (4, "All rights reserved.\nAll rights reserved."), (5, "many lines of text\n" * 30_000), (None, "All rights reserved.")]
    # Extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, copy int, at string")
    want = without_earlier_lines(texts)
    got = drop_repeated_lines(docs.repartition(7)).collect()
    assert len(got) == len(texts) and {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == want
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_in_all_ranges_has_one_first_document(spark):
    # One line in so many documents that its digest fills several ranges.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("The very same line").alias("text"))
    digests = line_module.line_digests(docs.withColumn("copy", F.lit(0)), 10)
    found = line_module.repeated_lines(digests)
    assert found.count() == 19_999 and found.where("doc_id = 0").isEmpty()


def test_rows_with_one_id_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a line of text\nx"), (1, "y\na line of text"), (2, "y\na line of text")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()) == [(1, "a line of text\nx"), (1, "y\na line of text"), (2, "y")]


def plain_groups(counts):
    def near(a, b):
        a, b = sorted((a, b), key=len)
        edits = (b[:k] + b[k + 1 :] for k in range(len(b)))
        return a != b and (a in edits if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1 and len(a) == len(b))

    n = {w: c for w, c in counts.items() if w and len(w) >= 5 and c >= 3}
    others = {w: sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: o[0] if o and n[o[0]] >= 2 * n[w] else None for w, o in others.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(others[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("block", [spelling.BLOCK, 3], ids=["whole", "blocks"])
def test_spellings_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(9)
    # Few letters give many neighbours; long and non-ASCII words and chains of forms are among them.
    counts = Counter({"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))): rng.choice([1, 2, 3, 5, 8, 20]) for _ in range(300)})
    counts |= {"colour": 40, "color": 90, "colouur": 12, "colouurs": 4, "x" * 300: 9, "x" * 299 + "y": 3, "日本語日本語": 8, "日本語日本": 3}
    words = spark.createDataFrame([(w, "odd") for w, c in counts.items() for _ in range(c)] + [(None, "odd")] * 9, "word string, n string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(words).collect()}
    assert got == plain_groups(counts) and got["colouurs"][1] == "color"
    assert group_spellings(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ, Été x2"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in text_words(docs).collect()] == ["it", "s", "ÉtÉ", "Été", "x"]
