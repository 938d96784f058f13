"""Grouping spelling variants: each rare word points to a frequent one that is a single edit away.

Two words are one edit apart when their common prefix and their common suffix
together reach the length of the longer word minus one.  One of the two then
covers half of the longer word, so words are put in buckets by their first and
by their last half.  Within a bucket all words are compared densely: their code
points stand in padded matrices, and tiles of these are compared with each
other.  Large buckets are cut into blocks, and each pair of blocks is a task's
own.  No pair of words is ever written out: tasks return counts and best
matches per word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import stage

# Words of a bucket that one task compares with as many others, about.
BLOCK = 8192
# Small buckets are compared together, up to so many words; large ones in tiles of so many.
TOGETHER, TILE = 128, 512


def text_words(docs: DataFrame, letters: str = "a-zÀ-ÿ") -> DataFrame:
    """``doc_id`` and each ``word`` of the ``text``, repeats kept: runs of ``letters``, A-Z in lower case."""
    text = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of words from the front and from the back, padded with zeros, and their lengths."""
    front = np.array(words).view(np.uint32).reshape(len(words), -1)
    front = front.astype(np.uint8) if front.max() < 256 else front
    lengths = (front != 0).sum(axis=1)
    place = lengths[:, None] - 1 - np.arange(front.shape[1])
    back = np.where(place >= 0, np.take_along_axis(front, np.maximum(place, 0), axis=1), 0).astype(front.dtype)
    return np.ascontiguousarray(front.T), np.ascontiguousarray(back.T), lengths


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points each word of ``a`` starts with in common with each of ``b``."""
    same = np.ones((a.shape[1], b.shape[1]), dtype=bool)
    total = np.zeros(same.shape, dtype=np.uint8 if len(a) < 128 else np.int32)
    for own, other in zip(a, b):
        same &= own[:, None] == other
        if not same.any():
            break
        total += same
    return total


def near_pairs(words: list[str], longer: np.ndarray, bucket: np.ndarray, side: np.ndarray, by_suffix: np.ndarray) -> np.ndarray:
    """Pairs of positions whose words are one edit apart and in one bucket.

    ``longer`` is the length that the longer word of a pair must have.  Words
    of one ``side`` other than 0 are not compared.  Pairs with their first half
    in common are left out where buckets are ``by_suffix``, as others have them.
    """
    front, back, lengths = _code_points(words)
    full = lengths == longer
    found = []
    for low in range(0, len(words), TILE):
        rows = slice(low, low + TILE)
        last = np.searchsorted(bucket, bucket[rows][-1], side="right")
        for first in range(low, last, TILE):
            columns = slice(first, min(first + TILE, last))
            prefix, suffix = _common(front[:, rows], front[:, columns]), _common(back[:, rows], back[:, columns])
            top = longer[rows][:, None]
            i, j = np.nonzero(prefix + suffix >= top - 1)
            p, i, j = prefix[i, j], i + low, j + first
            good = (i < j) & (bucket[i] == bucket[j]) & (full[i] | full[j]) & ((side[i] == 0) | (side[i] != side[j]))
            good &= ~by_suffix[i] | (p < longer[i] // 2)
            found.append(np.stack([i[good], j[good]], axis=1))
    return np.concatenate(found)


def _near_words(words: list[str], n: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    """For each word in a pair: how many others it is paired with, and the most frequent of them."""
    own, other = np.concatenate([pairs, pairs[:, ::-1]]).T
    text = np.array(words)
    order = np.lexsort((text[other], -n[other], own))
    own, other = own[order], other[order]
    found, first, counts = np.unique(own, return_index=True, return_counts=True)
    best = other[first]
    columns = [pa.array([words[k] for k in found], pa.string()), pa.array(counts), pa.array(n[best]), pa.array([words[k] for k in best], pa.string())]
    return pa.record_batch(columns, names=["word", "n_near", "form_n", "form"])


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each bucket; rows come sorted by bucket and blocks."""
    left = None
    for batch in chain(batches, [None]):
        rows = left if batch is None else pa.Table.from_batches([batch] if left is None else [*left.to_batches(), batch])
        if rows is None or not rows.num_rows:
            continue
        keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")], axis=1)
        starts = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)
        # The last bucket may go on in the next batch.
        whole = rows.num_rows if batch is None else int(starts[-1])
        left = rows.slice(whole)
        starts = np.append(starts[starts < whole], whole)
        group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        words = rows.column("word").slice(0, whole).to_pylist()
        n, longer, block, by_suffix = (rows.column(c).slice(0, whole).to_numpy() for c in ("n", "longer", "block", "by_suffix"))
        low, high = keys[:whole, 1], keys[:whole, 2]
        side = np.where(low == high, 0, np.where(block == low, 1, 2))
        at = 0
        while at < whole:
            end = int(starts[np.searchsorted(starts, min(at + TOGETHER, whole))])
            part = slice(at, end)
            pairs = near_pairs(words[part], longer[part], group[part], side[part], by_suffix[part])
            if len(pairs):
                yield _near_words(words[part], n[part], pairs)
            at = end


def near_words(words: DataFrame) -> DataFrame:
    """``word``, the number ``n_near`` of words one edit away, and the most frequent of these: ``form`` and ``form_n``.

    ``words`` has distinct ``word`` and how often each occurs, ``n``.  Words
    without another one near have no row.  Of equally frequent ones, the first
    in code-point order is taken.
    """
    length = F.char_length("word")
    # The longer word of a pair has this length or one more.
    longer = F.explode(F.array(length, length + 1))
    sided = words.withColumn("longer", longer).withColumn("by_suffix", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("longer") / 2).cast("int")
    part = F.when(F.col("by_suffix"), F.right("word", half)).otherwise(F.left("word", half))
    buckets = sided.withColumn("bucket", F.xxhash64("longer", "by_suffix", part))
    large = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (
        buckets.join(large, "bucket", "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "longer", "by_suffix", "word", "n")
    )
    keys = ["bucket", "low", "high"]
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare_buckets, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Group the spellings of words: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence of a ``word``; null ones and other
    columns are ignored.  Words that are shorter or rarer than the least are
    left out.  ``form`` is the most frequent word one edit away, if it is at
    least ``times`` as frequent as the word itself; ``root`` is where forms
    lead to in the end, the word itself without one.
    """
    counted = words.groupBy("word").agg(F.count("word").alias("n"))
    counted = stage(counted.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    found = counted.join(near_words(counted), "word", "left")
    taken = F.col("form_n") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(taken, F.col(c)).alias(c) for c in ("form", "form_n"))
    )
    found = stage(found, "near-words")

    # Each round doubles the steps that a root is away, and forms get more frequent with each step.
    roots = stage(found.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stage(roots.join(onward, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
