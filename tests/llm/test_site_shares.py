"""The share of unfit documents expected of a site, against a plain computation."""

import math
import random
from collections import defaultdict

import pytest

from adfunnel.llm.site_quality import judge, learn

SCHEMA = "doc_id long, host string, path string, text string"


def plain_shares(rows, own):
    """Site and path shares without each document's own part, shrunk towards the level above."""
    overall = sum(own.values()) / len(rows)
    expected, above = {r[0]: overall for r in rows}, {(): overall}
    for depth in (1, 2):
        groups = defaultdict(list)
        for r in rows:
            groups[r[1 : 1 + depth]].append(r[0])
        prior = {g: above[g[:-1]] for g in groups}
        n, noise = {g: len(ids) for g, ids in groups.items()}, {g: p * (1 - p) for g, p in prior.items()}
        total = {g: sum(own[i] for i in ids) for g, ids in groups.items()}
        excess = sum(n[g] * (total[g] / n[g] - prior[g]) ** 2 - noise[g] for g in groups)
        if excess <= 0:
            above = prior
            continue
        size = sum(n.values())
        spread = size - sum(k * k for k in n.values()) / size
        weight = max(sum(n[g] * noise[g] for g in groups) / size * spread / excess - 1, 1.0)
        above = {g: (total[g] + weight * prior[g]) / (n[g] + weight) for g in groups}
        for g, ids in groups.items():
            for i in ids:
                expected[i] = (total[g] - own[i] + weight * expected[i]) / (n[g] - 1 + weight)
    return expected


@pytest.mark.parametrize("sites", ["differ", "alike"])
def test_site_shares_equal_a_plain_computation(spark, sites):
    rng = random.Random(5)
    # Made-up documents: in "differ", two hosts and one path hold most of the rude ones.
    rows = []
    for i in range(600):
        # In "alike", a fourth of each path's documents is rude.
        host, path = ["a", "b", "c", None][i // 4 % 4], ["x", "y", ""][i // 16 % 3]
        rude = rng.random() < (0.8 if host in ("a", None) or path == "x" else 0.05) if sites == "differ" else i % 4 == 0
        text = " ".join(rng.choice("tree river stone cloud field house".split()) for _ in range(30)) + " vile scum" * 3 * rude
        rows.append((i, host, path, text))
    rows += [(600, "lone", "x", None), (601, "b", "y", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(r[0], 1, int("vile" in r[3])) for r in rows[:300]], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in judge(docs, learn(docs, labels), ["host", "path"]).collect()}
    own = {i: 1 / (1 + math.exp(-r.text_log_odds)) for i, r in judged.items()}
    expected = plain_shares(rows, own)
    assert judged.keys() == expected.keys()
    assert all(math.isclose(judged[i].site_share, share, rel_tol=1e-9) for i, share in expected.items())
    if sites == "alike":
        assert len({round(r.site_share, 12) for r in judged.values()}) == 1
