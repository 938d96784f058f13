"""Quality rules learned as a decision list, applied as one Spark expression.

A rule is a conjunction of thresholds on statistics of a text, such as
``symbol_share > 0.04 and words <= 300``.  Rules are learned one at a time by
sequential covering: a rule is grown threshold by threshold on part of the
labelled texts to separate bad from good, pruned on the rest, and then the
texts it covers are set aside.  The first rule that holds decides; texts that
no rule covers are good.

Statistics and verdicts are SQL expressions.  Learning needs only counts of
labelled texts per combination of binned statistics, which Spark aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Labelled documents that rules are learned from, at most.
TRAINING_DOCS = 20_000

# Thresholds tried for each statistic.
CUTS = 24
MOST_THRESHOLDS = 3


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once a row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    The windows' fingerprints are sorted with their positions, so equal ones
    are neighbours.
    """
    windows = lambda w: F.sort_array(
        F.transform(
            F.slice(w, 1, F.size(w) - 2),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )
    )
    shared = lambda s: F.filter(
        s, lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, k + 1)["h"].eqNullSafe(x["h"]))
    )
    covered = lambda s: F.size(
        F.array_distinct(F.flatten(F.transform(shared(s), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    )
    return _let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_let(windows(w), covered)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every ``text``; null reads as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words`` (words in three-word
    windows found twice or more), then shares that the rules use.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    words = F.filter(F.split("text", SEPARATOR), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    count = lambda characters: F.length("text") - F.length(F.translate("text", characters, ""))
    counted = docs.select(
        "doc_id",
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        count(CAPITALS).alias("capitals"),
        count("!").alias("exclamations"),
    )
    counted = counted.select(
        "doc_id", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"), "capitals", "exclamations",
    )
    whole = [F.col(c).cast("long").alias(c) for c in counted.columns[1:6]]
    chars, n_words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.select(
        "doc_id",
        *whole,
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("capitals") / chars).alias("capital_share"),
        (F.col("exclamations") / chars).alias("exclamation_share"),
        (F.col("n_repeat_words") / n_words).alias("repeat_share"),
        (F.col("word_chars") / n_words).alias("word_length"),
    )


STATISTICS = ["n_words", "symbol_share", "capital_share", "exclamation_share", "repeat_share", "word_length"]


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.value if self.above else F.col(self.statistic) <= self.value


Rule = tuple[Threshold, ...]


def is_bad(rules: list[Rule]) -> Column:
    """Whether one of the rules holds, tried in order; false without rules."""
    verdict = F
    for rule in rules:
        held = rule[0].column()
        for threshold in rule[1:]:
            held = held & threshold.column()
        verdict = verdict.when(held, True)
    return verdict.otherwise(False) if rules else F.lit(False)


# A group of labelled texts with equal bins: the bins, and how many are bad and good.
Group = tuple[tuple[int, ...], int, int]


def _covered(groups: list[Group], tests: list[tuple[int, bool, int]]) -> list[Group]:
    return [g for g in groups if all((g[0][s] > cut) == above for s, above, cut in tests)]


def _counts(groups: list[Group]) -> tuple[int, int]:
    return sum(g[1] for g in groups), sum(g[2] for g in groups)


def _grow(groups: list[Group], n_statistics: int) -> list[tuple[int, bool, int]]:
    """Add the threshold that gains most information about bad texts (FOIL), until none are good."""
    tests: list[tuple[int, bool, int]] = []
    while len(tests) < MOST_THRESHOLDS:
        bad, good = _counts(groups)
        if not good or not bad:
            break
        best, gain = None, 0.0
        for s in range(n_statistics):
            per_bin: dict[int, list[int]] = {}
            for bins, b, g in groups:
                entry = per_bin.setdefault(bins[s], [0, 0])
                entry[0] += b
                entry[1] += g
            low_bad = low_good = 0
            for cut in sorted(per_bin)[:-1]:
                low_bad, low_good = low_bad + per_bin[cut][0], low_good + per_bin[cut][1]
                for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    value = b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0
                    if value > gain + 1e-9:
                        best, gain = (s, above, cut), value
        if best is None:
            break
        tests.append(best)
        groups = _covered(groups, [best])
    return tests


def _prune(groups: list[Group], tests: list[tuple[int, bool, int]]) -> list[tuple[int, bool, int]]:
    """The beginning of a rule that is worth most on texts it was not grown on."""

    def worth(n: int) -> float:
        bad, good = _counts(_covered(groups, tests[:n]))
        return (bad - 4 * good) / (bad + good + 1)

    return tests[: max(range(1, len(tests) + 1), key=lambda n: (worth(n), -n))] if tests else []


def _bin(statistic: str, cuts: list[float]) -> Column:
    """How many of the cuts a statistic exceeds."""
    return F.size(F.filter(F.lit([float(c) for c in cuts]), lambda c: c < F.col(statistic))) if cuts else F.lit(0)


def learn_rules(docs: DataFrame, labels: DataFrame, least_bad: int = 3, precision: float = 0.9) -> list[Rule]:
    """Learn rules from texts whose ``quality`` in ``labels`` is 0 (bad) or 1.

    A rule must cover ``least_bad`` bad texts and be right for ``precision`` of
    what it covers.  At most ``TRAINING_DOCS`` labelled documents are used.
    """
    chosen = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")
    known = with_statistics(sample).join(F.broadcast(chosen), "doc_id").select("doc_id", "bad", *STATISTICS).persist()
    levels = [k / CUTS for k in range(1, CUTS)] + [0.98, 0.99, 0.995]
    cuts = known.agg(*(F.percentile_approx(s, levels, 10_000).alias(s) for s in STATISTICS)).first()
    cuts = [sorted(set(cuts[s] or [])) for s in STATISTICS]
    bins = [_bin(s, own) for s, own in zip(STATISTICS, cuts)]
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0
    rows = known.groupBy(part.alias("held"), F.array(*bins).alias("bins")).agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    ).collect()
    known.unpersist()
    growing = [(tuple(r.bins), r.bad, r.good) for r in rows if not r.held]
    pruning = [(tuple(r.bins), r.bad, r.good) for r in rows if r.held]
    rules: list[Rule] = []
    while tests := _prune(pruning, _grow(growing, len(STATISTICS))):
        bad, good = _counts(_covered(growing + pruning, tests))
        if bad < least_bad or bad < precision * (bad + good):
            break
        # Bin k holds values above the k-th cut, so being in a bin above k means exceeding cut k.
        rules.append(tuple(Threshold(STATISTICS[s], above, float(cuts[s][cut])) for s, above, cut in tests))
        outside = lambda groups: [g for g in groups if not _covered([g], tests)]
        growing, pruning = outside(growing), outside(pruning)
    return rules


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every text's statistics with ``base_failed`` and ``kept``.

    Texts of fewer than 50 words, or with over half their words in repeated
    windows, fail before the rules are asked.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~is_bad(rules))
