"""Judging documents by their text and by the sites they come from.

A classifier learned from labelled documents gives each text its odds of being
unfit.  Sites add what their other documents show, level by level: a site's
share of unfit documents is shrunk toward that of all documents, and the share
of a path in a site toward that of the site.  How strongly is estimated from
how much the groups differ (empirical Bayes), so sparse sites stay near the
prior.  A document's odds are multiplied by what its innermost group adds.

Site shares are sums over all documents, combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import stage
from adfunnel.llm.words import BYTE_VALUES, LOWER, SEPARATORS, mix, pieces, powers, text_bytes, word_starts

# Labelled documents that the classifier learns from, at most.
TRAINING_DOCS = 10_000

# Bytes of text that a worker takes features from at once; it holds about eighty times as much meanwhile.
FEATURE_BYTES = 1 << 20

# Terms are hashed to so many bits.
TERM_BITS = 20
BEGINNING = 6

# ASCII characters that are neither letters nor digits end a term.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>!"))
CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def document_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each row, each row's first one, plus the end, and its shares of odd text.

    Terms are words and their first bytes, in lower case.  The shares are those
    of symbols, capitals and words equal to the one before.
    """
    data, bounds = text_bytes(column)
    n = len(bounds) - 1
    starts = word_starts(data, bounds, PUNCTUATION)
    rows = np.searchsorted(starts, bounds)
    shares = np.zeros((n, 3))
    if not len(starts):
        return np.empty(0, dtype=np.int32), rows, shares
    up, down = powers(len(data))
    values = np.where(PUNCTUATION[data], np.uint64(0), BYTE_VALUES[LOWER[data]]) * up[: len(data)]
    words = mix(np.add.reduceat(values, starts) * down[starts])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    ends = np.minimum(starts + BEGINNING, np.append(starts[1:], len(data)))
    begins = mix((sums[ends] - sums[starts]) * down[starts] + np.uint64(1))
    shift = np.uint64(64 - TERM_BITS)
    both = np.stack([words >> shift, begins >> shift], axis=1).astype(np.int64)
    terms = [np.unique(both[a:b]).astype(np.int32) for a, b in zip(rows, rows[1:])]

    spaced = word_starts(data, bounds)
    at = np.searchsorted(spaced, bounds)
    whole = mix(np.add.reduceat(np.where(SEPARATORS[data], np.uint64(0), BYTE_VALUES[data]) * up[: len(data)], spaced) * down[spaced])
    marks = (SYMBOLS[data], CAPITALS[data], np.concatenate([[False], whole[1:] == whole[:-1]]))
    for k, (mark, ends) in enumerate(zip(marks, (bounds, bounds, at))):
        total = np.concatenate([[0], np.cumsum(mark)])
        shares[:, k] = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(np.diff(ends), 1)
    return np.concatenate(terms), np.concatenate([[0], np.cumsum([len(t) for t in terms])]), shares


@dataclass(frozen=True)
class TextModel:
    """A logistic model of terms and shares; gives the log-odds that a text is unfit."""

    terms: np.ndarray
    shares: np.ndarray
    bias: float

    def log_odds(self, column: pa.Array) -> np.ndarray:
        terms, first, shares = document_features(column)
        total = np.concatenate([[0.0], np.cumsum(self.terms[terms])])
        return total[first[1:]] - total[first[:-1]] + np.minimum(shares * SHARE_SCALE, 1) @ self.shares + self.bias


SHARE_SCALE = np.array([20.0, 4.0, 10.0])


def fit(features: pa.Table, rounds: int = 300) -> TextModel:
    """Fit the model to the ``terms`` and ``shares`` of texts and whether each is ``unfit``.

    Only terms that are clearly more common in unfit texts count, so a long
    text does not add up chance evidence.
    """
    unfit = features.column("unfit").to_numpy().astype(bool)
    terms = pc.list_flatten(features.column("terms")).to_numpy()
    counts = pc.list_value_length(features.column("terms")).to_numpy()
    shares = pc.list_flatten(features.column("shares")).to_numpy().reshape(-1, 3)
    docs = np.repeat(np.arange(len(unfit), dtype=np.int32), counts)
    size = 1 << TERM_BITS
    bad = np.bincount(terms, unfit[docs].astype(float), size)
    good = np.bincount(terms, minlength=size) - bad
    n_bad, n_good = max(unfit.sum(), 1), max((~unfit).sum(), 1)
    telling = (bad >= 3) & (bad / n_bad > 8 * (good + 0.5) / n_good)
    kept = telling[terms]
    terms, docs = terms[kept], docs[kept]
    shares = np.minimum(shares * SHARE_SCALE, 1)
    weights, tilt, bias = np.zeros(size), np.zeros(3), float(np.log(n_bad / n_good))
    # Adagrad steps on the mean log-loss with a small penalty.
    seen_w, seen_t, seen_b = np.full(size, 1e-8), np.full(3, 1e-8), 1e-8
    for _ in range(rounds):
        margin = np.bincount(docs, weights[terms], len(unfit)) + shares @ tilt + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - unfit) / max(len(unfit), 1)
        slope_w = np.bincount(terms, error[docs], size) + 1e-6 * weights
        slope_t, slope_b = error @ shares + 1e-6 * tilt, error.sum()
        seen_w, seen_t, seen_b = seen_w + slope_w**2, seen_t + slope_t**2, seen_b + slope_b**2
        weights -= 0.5 * slope_w / np.sqrt(seen_w)
        tilt -= 0.5 * slope_t / np.sqrt(seen_t)
        bias -= 0.2 * slope_b / np.sqrt(seen_b)
    return TextModel(weights.astype(np.float32), tilt, float(bias))


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> TextModel:
    """Fit the model on ``most`` labelled documents at most, chosen by a hash of their id.

    Executors read the texts; only hashed terms and shares reach the driver.
    ``labels`` has ``doc_id``, ``quality`` (0 is unfit) and ``toxic`` (1 is
    unfit).  Without labelled documents, the model finds every text fit.
    """
    unfit = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    chosen = labels.select("doc_id", unfit.alias("unfit")).orderBy(F.xxhash64("doc_id")).limit(most)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", FEATURE_BYTES):
            terms, first, shares = document_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms, pa.int32()))
            by_text = pa.ListArray.from_arrays(pa.array(range(0, shares.size + 1, 3), pa.int32()), pa.array(shares.ravel()))
            yield pa.record_batch([batch.column("unfit"), lists, by_text], names=["unfit", "terms", "shares"])

    schema = "unfit boolean, terms array<int>, shares array<double>"
    return fit(sample.select("text", "unfit").mapInArrow(features, schema).toArrow())


def score_texts(docs: DataFrame, model: TextModel, levels: list[str]) -> DataFrame:
    """``doc_id``, the columns of ``levels``, and ``text_log_odds`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("doc_id", *levels).schema.add("text_log_odds", "double")
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", FEATURE_BYTES):
            log_odds = pa.array(shared.value.log_odds(batch.column("text")))
            yield pa.record_batch([*batch.columns[:-1], log_odds], names=names)

    texts = docs.select("doc_id", *levels, F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, schema)


def _logit(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(share / (1 - share))


def _prior_weight(groups: DataFrame, prior: str) -> float | None:
    """How many documents the prior counts for: few if groups truly differ, and None if they differ by chance alone.

    The method of moments for beta-binomial shares.
    """
    noise = F.col(prior) * (1 - F.col(prior))
    row = groups.agg(
        F.sum(F.col("n") * (F.col("unfit") / F.col("n") - F.col(prior)) ** 2 - noise).alias("excess"),
        (F.sum("n") - F.sum(F.col("n") ** 2) / F.sum("n")).alias("docs"),
        (F.sum(F.col("n") * noise) / F.sum("n")).alias("noise"),
    ).first()
    if not row.docs or row.excess <= 0 or not row.noise:
        return None
    return max(row.noise * row.docs / row.excess - 1, 1.0)


def judge(docs: DataFrame, model: TextModel, levels: list[str]) -> DataFrame:
    """Judge every document; ``levels`` name its site and then ever narrower parts of it.

    Returns ``doc_id``, ``text_log_odds``, ``site_share`` (the share of unfit
    documents expected from the site's other documents), ``log_odds`` of both
    together, and ``fit``, false where being unfit is the likelier.

    Null and empty texts are judged by the model's bias and their site.  Null
    sites form a site of their own.  Repeated rows are judged alike.  Other
    columns are ignored.
    """
    scored = stage(score_texts(docs, model, levels), "text-scores")
    own = 1 / (1 + F.exp(-F.col("text_log_odds")))
    inner = scored.groupBy(*levels).agg(F.sum(own).alias("unfit"), F.count("*").alias("n"))
    inner = stage(inner, "site-shares")
    total = inner.agg(F.sum("unfit"), F.sum("n")).first()
    overall = (total[0] or 0.0) / (total[1] or 1)
    judged, share = scored, F.lit(overall)
    for depth in range(1, len(levels) + 1):
        names = levels[:depth]
        groups = inner.groupBy(*names).agg(F.sum("unfit").alias("unfit"), F.sum("n").alias("n"))
        if depth == 1:
            shrunk = groups.withColumn("prior", F.lit(overall))
        else:
            same = [groups[c].eqNullSafe(above[c]) for c in names[:-1]]
            shrunk = groups.join(above, same).select(*(groups[c] for c in names), groups.unfit, groups.n, above.share.alias("prior"))
        weight = _prior_weight(shrunk, "prior")
        if weight is None:
            # These groups say nothing that the prior does not.
            above = shrunk.select(*names, F.col("prior").alias("share"))
            continue
        above = shrunk.select(*names, ((F.col("unfit") + weight * F.col("prior")) / (F.col("n") + weight)).alias("share"))
        here = groups.select(*(F.col(c).alias(f"_{c}") for c in names), F.col("unfit").alias(f"_unfit{depth}"), F.col("n").alias(f"_n{depth}"))
        judged = judged.join(here, [judged[c].eqNullSafe(here[f"_{c}"]) for c in names], "left").drop(*(f"_{c}" for c in names))
        share = (F.col(f"_unfit{depth}") - own + weight * share) / (F.col(f"_n{depth}") - 1 + weight)
    log_odds = F.col("text_log_odds") + _logit(F.col("site_share")) - _logit(F.lit(overall))
    judged = judged.withColumn("site_share", share).withColumn("log_odds", log_odds)
    return judged.select("doc_id", "text_log_odds", "site_share", "log_odds", (F.col("log_odds") <= 0).alias("fit"))
