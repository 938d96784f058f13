"""The dataset manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from adfunnel.llm.manifest import fold_up, proof_digest, prove_rows, row_digest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree int, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(digests):
    """The root of some digests, and the siblings of each along its way there."""
    paths, nodes = [[] for _ in digests], [(d, [k]) for k, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for at, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
        nodes = [(digest("".join(d for d, _ in run)), [k for _, leaves in run for k in leaves]) for run in runs]
    return nodes[0][0], paths


def plain_manifest(rows):
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        by_source[row[1]].append(leaf_of(row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree(by_source[name]) for name in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for leaf, path in zip(by_source[name], paths):
            out.append((leaf, subroot, root, digest("".join(a + b for a, b in path + top))))
    return sorted(out)


def prove(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "kept") for row in rows], SCHEMA)
    return prove_rows(docs.withColumn("leaf", row_digest([F.col(c) for c in COLUMNS])))


def test_manifest_equals_a_plain_tree(spark):
    # Made-up rows: sources of many sizes, one of them large, with missing values, non-ASCII names and repeated rows.
    sizes = {None: 3, "": 1, "a": 1, "é": 16, "Z": 17, "z": 257, "big": 700}
    rows = [(k, source, f"Text {k}" if k % 7 else None) for source, n in sizes.items() for k in range(n)]
    rows += [(None, "a", "no id"), (5, "z", "Text 5"), (5, "z", "Text 5"), (5, "z", "another"), (1, "long", "x" * 500_000)]
    got = prove(spark, rows)
    assert got.columns == ["doc_id", "source", "text", "tree", "leaf", "subroot", "root", "path"]
    proved = got.select("leaf", "subroot", "root", proof_digest(got["path"]).alias("proof"))
    assert sorted(map(tuple, proved.collect())) == plain_manifest(rows)


def test_changed_rows_lead_to_another_root(spark):
    rows = [(k, "ab"[k % 2], f"Text {k}") for k in range(300)]
    got = prove(spark, rows).drop("tree")
    changed = F.when(F.col("doc_id") % 10 == 0, row_digest([F.col("doc_id"), F.col("source"), F.lower("text")]))
    folded = got.select("doc_id", (fold_up(F.coalesce(changed, "leaf"), F.col("path")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in folded.where("NOT same").collect()} == set(range(0, 300, 10))


def test_one_row_and_no_rows(spark):
    row = prove(spark, [(1, "a", "text")]).first()
    assert row.leaf == row.subroot == row.root == leaf_of((1, "a", "text"))
    assert prove(spark, []).count() == 0
