"""Statistics of texts, shard placement and packing limits against plain computations, and operators on empty tables."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from adfunnel.llm.article import extract_articles
from adfunnel.llm.decision_list import apply_rules, with_statistics
from adfunnel.llm.decontaminate import find_leaks
from adfunnel.llm.packing import Limits, pack_texts
from adfunnel.llm.passages import drop_repeated_passages
from adfunnel.llm.sharding import place
from adfunnel.llm.similar_sets import similar_groups
from adfunnel.llm.warc import read_bundles, write_bundles

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPACE = " \t\n\x0b\x0c\r"


def plain_statistics(text):
    """Words, their code points, symbols, repeated lines, and words in repeated three-word windows."""
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_computation(spark):
    rng = random.Random(3)
    # Made-up texts from few words, symbols and kinds of white space, so that much repeats.
    parts = ["a", "b", "é#", "$%", "\U0001f600", " ", "x&y|<>*"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t", "\n\n", "\x0b", "\r\n", "\x1c"]) for _ in range(rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " \n \n", "a a a", "a a a a", "a\na\n a\na ", "same line\n" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in apply_rules(with_statistics(rows), []).collect()}
    for i, text in enumerate(texts):
        r, own = got[i], plain_statistics(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, text
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0]) and r.kept == (not r.base_failed)


def test_rows_go_to_the_shard_that_claimed_their_slot(spark):
    shards, slots = [f"s{k}" for k in range(7)], 1009
    rows = spark.range(20_000).selectExpr("IF(id % 4 = 0, NULL, id % 5000) AS key", "id AS n")
    placed = place(rows, "key", shards, slots).collect()
    assert sorted(r.n for r in placed) == list(range(20_000))
    of_key, of_slot, load = defaultdict(set), defaultdict(set), Counter()
    for r in placed:
        of_key[r.key].add(r.shard)
        of_slot[r.slot].add(r.shard)
        load[r.shard] += r.key is not None
    assert all(len(s) == 1 for s in [*of_key.values(), *of_slot.values()])
    assert load.keys() == set(shards) and max(load.values()) < 1.3 * min(load.values())
    # Without the last shard, few rows of the others move.
    now = {r.n: r.shard for r in place(rows, "key", shards[:-1], slots).collect()}
    stayed = [now[r.n] == r.shard for r in placed if r.shard != "s6" and r.key is not None]
    assert np.mean(stayed) > 0.85


def test_loss_bearing_ids_stay_within_their_limit(spark):
    rng = random.Random(9)
    # Made-up exchanges: prompts bear no loss, answers do.
    say = lambda n: " ".join(rng.choice(["tree", "river", "stone"]) for _ in range(n))
    rows = [(i, say(rng.randint(0, 120)), say(rng.randint(0, 60))) for i in range(200)] + [(200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, question string, text string").coalesce(1)
    limits = Limits(tokens=128, segments=5, loss_tokens=40)
    answers = {r.doc_id: r.doc_tokens for r in pack_texts(docs, TOKENIZER, 1).collect()}
    totals, loss, segments, found = Counter(), Counter(), Counter(), Counter()
    for r in pack_texts(docs, TOKENIZER, 1, limits, prompt="question").collect():
        prompt = r.doc_tokens - answers[r.doc_id]
        totals[r.sequence_id] += r.length
        segments[r.sequence_id] += 1
        loss[r.sequence_id] += max(r.start + r.length - max(r.start, prompt), 0)
        found[r.doc_id] += r.length
        assert found[r.doc_id] <= r.doc_tokens
    assert len(found) == 201
    assert max(totals.values()) == 128 and max(segments.values()) <= 5 and max(loss.values()) == 40


@pytest.mark.parametrize("run", [
    lambda docs: find_leaks(docs, docs),
    lambda docs: pack_texts(docs, TOKENIZER, 1),
    drop_repeated_passages,
    lambda docs: similar_groups(docs, 4, 85),
    with_statistics,
    lambda docs: place(docs, "doc_id", ["a", "b"], 11),
    lambda docs: extract_articles(docs),
    lambda docs: read_bundles(write_bundles(docs)),
], ids=["leaks", "packing", "passages", "similar", "statistics", "shards", "articles", "archive"])
def test_empty_tables_give_no_rows(spark, run):
    columns = "doc_id long, item_id long, page_id long, url string, html string, text string"
    assert run(spark.createDataFrame([], columns)).count() == 0
