"""Each corpus operator against a brute-force version or an exact round trip, odd rows included."""

import hashlib
import io
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adfunnel.llm.article import extract_articles, main_text
from adfunnel.llm.decision_list import apply_rules, learn_rules, with_statistics
from adfunnel.llm.decontaminate import find_leaks
from adfunnel.llm.grammar import Shard, compress, read_token_files, write_token_files
from adfunnel.llm.packing import Limits, pack_texts
from adfunnel.llm.passages import drop_repeated_passages
from adfunnel.llm.sharding import lookup_table, place
from adfunnel.llm.similar_sets import similar_groups
from adfunnel.llm.site_quality import judge, learn
from adfunnel.llm.storage import open_input
from adfunnel.llm.tokens import WordTokenizer
from adfunnel.llm.warc import BundleWriter, parse_record, read_bundles, read_frame, write_bundles

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: missing, empty, blank, repeated, very long, with odd characters and a special token's name.
ODD = [None, "", " \n\t", "a", "a", "One, two. THREE'S 4!", "É é́ ß\u000bx", "<|endoftext|> x", "word " * 30_000]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 7) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, slot int")


@pytest.fixture(scope="module")
def ids():
    coder = WordTokenizer(TOKENIZER).tokenizer
    return {i: coder.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(ODD)}


def test_ids_equal_the_tokenizers_own(ids):
    got, first = WordTokenizer(TOKENIZER).encode(pa.array(ODD))
    assert [list(got[a:b]) for a, b in zip(first, first[1:])] == list(ids.values())


def test_token_files_round_trip(docs, ids):
    index = write_token_files(docs, TOKENIZER, end_id=2)
    start = 0
    for row in read_token_files(index).orderBy("doc_id").collect():
        want = [*ids[row.doc_id], 2]
        assert (row.start, row.n_tokens, list(np.frombuffer(row.ids, "<u4"))) == (start, len(want), want)
        start += len(want)
    last = index.orderBy(F.desc("first_doc")).first()
    with open_input(last.file) as file:
        shard = Shard(file, last.offset)
        own = [*ids[int(shard.doc_ids[-1])], 2]
        assert list(shard.span(len(shard.doc_ids) - 1, 17, 40)) == own[17:57]
    assert read_token_files(write_token_files(docs.limit(0), TOKENIZER, 2)).count() == 0


def test_no_frequent_pair_is_left_in_a_shard():
    rng = random.Random(7)
    phrases = [[rng.randrange(500) for _ in range(40)] for _ in range(30)]
    texts = [[5] * 3000] + [[i for _ in range(9) for i in rng.choice(phrases)] + [rng.randrange(500)] for _ in range(60)]
    first = np.cumsum([0, *map(len, texts)])
    shard = Shard(io.BytesIO(compress(np.arange(len(texts)), np.concatenate(texts), first)))
    assert shard.all_ids().tolist() == [i for text in texts for i in text]
    pairs = Counter()
    for a, b in zip(shard.symbol_at, shard.symbol_at[1:]):
        symbols = shard._symbols(int(a), int(b)).tolist()
        pairs.update(zip(symbols, symbols[1:]))
    assert max(n for (a, b), n in pairs.items() if a != b) < 8 and shard.symbol_at[1] < 20


def test_packing_places_every_id_once_within_limits(docs, ids):
    limits = Limits(tokens=64, segments=3, loss_tokens=64)
    rows = pack_texts(docs.coalesce(1), TOKENIZER, 1, limits).orderBy("sequence_id", "offset").collect()
    found, sequences = {}, {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.start, list(np.frombuffer(r.ids, "<u4"))))
        assert r.offset == sum(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r.length)
    for i, own in ids.items():
        assert [x for _, part in sorted(found[i]) for x in part] == [*own, 1]
    for lengths in sequences.values():
        assert len(lengths) <= 3 and (sum(lengths) == 64 or sum(lengths).bit_count() == 1)


def test_leaks_equal_brute_force(spark, docs):
    rng = random.Random(1)
    items = [(k, words(rng, rng.randint(5, 40))) for k in range(30)] + [(90, None), (91, "too short"), (0, "One two three four five")]
    texts = [(100 + k, f"{words(rng, 50)} {item[1].upper()} {words(rng, 900)}") for k, item in enumerate(items[:15])]
    texts += [(200 + k, " ".join(item[1].split()[: rng.randint(3, 40)])) for k, item in enumerate(items[:15])]
    shingles = lambda text: {tuple(w[k : k + 5]) for w in [(text or "").lower().split()] for k in range(len(w) - 4)}
    want = {
        (d, i) for d, text in texts for i, item in items
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    everything = docs.select("doc_id", "text").unionAll(spark.createDataFrame(texts, "doc_id long, text string"))
    found = find_leaks(everything, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) >= 15


def test_passages_of_earlier_documents_are_cut(spark, docs):
    rng = random.Random(2)
    passage = words(rng, 70)
    own = [words(rng, n) for n in (40, 3, 200, 60)]
    texts = [(100, f"{own[0]} {passage}"), (101, f"{own[1]} {passage} {own[2]}"), (102, own[3]), (103, own[3] + " " + own[3])]
    everything = docs.select("doc_id", "text").unionAll(spark.createDataFrame(texts, "doc_id long, text string"))
    rows = {r.doc_id: r for r in drop_repeated_passages(everything).collect()}
    assert rows[100].text == texts[0][1] and rows[102].words_removed == 0
    assert 35 <= rows[101].words_removed <= 70 and own[2] in rows[101].text
    assert rows[0].text is None and rows[8].text == ODD[8]


def test_phrases_of_many_earlier_documents_are_no_passage(spark):
    rng = random.Random(6)
    text = words(rng, 80).split()
    # Every 14 words in a row stand in some earlier document, and 15 in none.
    texts = [(k, f"{words(rng, 5)} {' '.join(text[k : k + 14])} {words(rng, 5)}") for k in range(67)]
    rows = drop_repeated_passages(spark.createDataFrame([*texts, (100, " ".join(text)), (101, " ".join(text))], "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.words_removed) for r in rows.where("doc_id >= 100").collect()} == {100: (" ".join(text), 0), 101: ("", 80)}


def test_cut_words_equal_brute_force(spark):
    rng = random.Random(10)
    passages = [words(rng, n).split() for n in (60, 64, 70, 90, 23, 20)]
    texts = []
    for k in range(120):
        parts = [words(rng, rng.randint(0, 60)).split()]
        for passage in rng.sample(passages, 2):
            parts += [passage, words(rng, rng.randint(1, 60)).split()]
        texts.append((k, [w for part in parts for w in part]))
    # Two texts with one id count as one document.
    texts += [(7, texts[50][1]), (7, texts[3][1][:5])]
    got = drop_repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in texts], "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    found = {(r.doc_id, r.words_removed, len(r.text.split())) for r in got}
    earlier = {}
    for k, text in sorted(texts):
        for at in range(len(text) - 23):
            earlier.setdefault(tuple(text[at : at + 24]), k)
    for k, text in texts:
        # Words in any 24 in a row that an earlier document has: only these may go, and most of long passages do.
        old = {at + i for at in range(len(text) - 23) if earlier[tuple(text[at : at + 24])] < k for i in range(24)}
        removed = next(n for i, n, left in found if i == k and n + left == len(text))
        assert removed <= len(old) and (removed >= 0.45 * len(old) or len(old) < 55)


def test_similar_groups_equal_brute_force(spark, docs):
    rng = random.Random(3)
    texts = [(i, t) for i, t in enumerate(ODD)]
    for group in range(12):
        base = words(rng, rng.choice([6, 30, 120, 400])).split()
        for _ in range(8):
            changed = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                changed[rng.randrange(len(base))] = words(rng, 1)
            texts.append((len(texts) + 10, " ".join(changed)))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(w)} if 0 < len(w) < 4 else {tuple(w[k : k + 4]) for k in range(len(w) - 3)}

    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_statistics_and_rules(spark, docs):
    rng = random.Random(4)
    # Made-up bad texts carry symbols on every word.
    texts = [(100 + k, words(rng, 80) if k % 2 else words(rng, 80).replace(" ", "## ")) for k in range(80)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rules = learn_rules(made, labels)
    assert rules and learn_rules(made, labels.limit(0)) == []
    for r in apply_rules(with_statistics(docs.select("doc_id", "text").unionAll(made)), rules).collect():
        text = dict(texts).get(r.doc_id, ODD[r.doc_id] if r.doc_id < 100 else None) or ""
        w = re.findall(r"[^\x20\x09-\x0d]+", text)
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert r.kept == (r.doc_id >= 100 and r.doc_id % 2 == 1)
    repeated = with_statistics(spark.createDataFrame([(1, "a b c d a b c\nx\nx\n \n ")], "doc_id long, text string")).first()
    assert (repeated.n_repeat_words, repeated.n_dup_lines) == (6, 1)


def test_articles(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy, now</div>"
        "<article><h1>Head</h1><p>Some&nbsp;text,\n with <b>bold</b> &lt;i&gt;<p>More.<script>var t='</p>'</script>"
        "<div class=comments><p>I, for one, disagree.</p></div></article><footer>End</footer>"
    )
    assert main_text(page) == "Head\nSome text, with bold <i>\nMore."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(rows).collect()} == {1: main_text(page), 2: "", 3: ""}


@pytest.mark.parametrize("wrapper", ["div class=content-sidebar-wrap", "div class=no-sidebar", "div id=has-comments", "form action=x"])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_wrappers_around_the_article_are_no_side_parts(wrapper, inner):
    sides = "<div class=sidebar><p>Popular, now</div><div class=comments><p>I, for one, disagree, and so, I think, do you.</div>"
    page = f"<body><{wrapper}><{inner}><p>Some text, and more, of the page.<p>The end.</{inner}>{sides}</{wrapper.split()[0]}>"
    assert main_text(page) == "Some text, and more, of the page.\nThe end."
    assert main_text("<div class=ad>Buy, buy, buy, and buy.</div><article><p>Short.</article>") == "Short."


def test_short_parts_beside_the_longest_are_kept():
    long = "<p>Some text, and more, of the page, and more.</p>" * 9
    links = "<ul><li><a href=x>Home</a><li><a href=y>All posts</a></ul>"
    page = f"<body><div>{links}<h1>Title</h1>By <b>A. Writer</b><div>{long}</div><p>Short.</p><a href=z>Next</a><div><p>The end.</p></div></div>"
    lines = main_text(page).split("\n")
    assert lines == ["Title", "By A. Writer", *["Some text, and more, of the page, and more."] * 9, "Short.", "The end."]


def test_all_parts_of_a_marked_article_are_kept():
    assert main_text("<article><p class=it's>Some text, of the page.</p><p title='a > b'>More.</p></article>") == "Some text, of the page.\nMore."
    links = "<ul><li><a href=x>Home</a><li><a href=y>All posts</a></ul>"
    page = f"<body><h1>Title</h1>{links}<article><p>Some text, and more, of the page.</article><article><p>Short.</article><p>The end."
    assert main_text(page) == "Title\nSome text, and more, of the page.\nShort.\nThe end."


@pytest.mark.parametrize("opening", ["<div>", "<main>", "<li>", "<div><p>x", "<article></p>"])
def test_broken_nesting_takes_no_long_time(opening):
    start = time.process_time()
    assert main_text(opening * 100_000 + "The text, at last.").endswith("The text, at last.")
    assert time.process_time() - start < 30


def test_archive_round_trip(spark):
    same = "<p>é</p>" * 40
    pages = [(5, "http://x/ a\r\nb", same), (3, None, same), (9, "u", "short"), (10, "u", "short"), (11, "u", None), (12, "u", "x" * 3_000_000)]
    index = write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: r for r in read_bundles(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id == 5 else ("response", None))
        assert r.payload == (None if page_id == 5 else payload)
    row = index.where("page_id = 9").first()
    headers, block, _ = parse_record(read_frame(row.bundle, row.frame_offset, row.frame_bytes), row.record_offset)
    assert headers["WARC-Record-ID"] == "<urn:page:9>" and block.endswith(b"short")


def test_archive_shows_damaged_payloads(spark, tmp_path):
    index = write_bundles(spark.createDataFrame([(9, "u", "short")], "page_id long, url string, html string"))
    row = index.first()
    # Made-up damage: one letter of the payload is changed, and the headers are not.
    frame = read_frame(row.bundle, row.frame_offset, row.frame_bytes).replace(b"short", b"shirt")
    bundle = BundleWriter(f"file://{tmp_path}/damaged.warc.zst")
    rows = [*bundle.add(9, frame), *bundle.close()]
    found = read_bundles(spark.createDataFrame(rows, index.schema)).first()
    assert (found.payload, found.payload_digest) == (b"shirt", hashlib.sha256(b"shirt").hexdigest())


def test_shards_are_even_and_stable(docs):
    shards = [f"s{k}" for k in range(10)]
    before, after = lookup_table(shards, 10_007), lookup_table(shards[:-1], 10_007)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    rows = place(docs, "text", shards, 10_007)
    assert rows.count() == len(ODD) and rows.columns == ["doc_id", "text", "sequence_id", "slot", "shard"]


def test_judgement_finds_toxic_texts_on_held_out_documents(spark, docs):
    rng = random.Random(5)
    # Made-up insults mark the toxic texts.
    texts = [(100 + k, words(rng, 60) + (" vile scum " * 3 if k % 5 == 0 else ""), "site") for k in range(400)]
    made = spark.createDataFrame(texts, "doc_id long, text string, source string")
    labels = made.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    everything = made.unionAll(docs.select("doc_id", "text", F.lit(None).cast("string")))
    rows = judge(everything, learn(everything, labels), ["source"]).collect()
    assert len(rows) == 400 + len(ODD)
    assert all(r.fit == (r.doc_id % 5 != 0) for r in rows if r.doc_id >= 300)
    assert judge(everything.limit(0), learn(everything, labels.limit(0)), ["source"]).count() == 0
