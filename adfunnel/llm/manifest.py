"""A Merkle manifest of a text dataset: one digest that stands for every row, and a short proof for each.

Rows are the leaves of a tree per source; the roots of these are the leaves of
a tree over all sources.  Every node has a label: the interval of leaf ranks
that it covers.  Labels are nested, so at any level a row's ancestor is the one
node whose interval contains the row's, and the row's siblings are what is left
of the parent's interval without its own.  Levels are joined one at a time, on
buckets as wide as the intervals of the level, so no join meets more nodes than
it attaches.

Ranks come from rows sorted over all tasks, so one source may hold most rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.storage import stage

# So many neighbouring nodes become one node of the next level.
FAN_OUT = 16


def joined_digest(digests: Column) -> Column:
    """SHA-256 (lower-case hex) of an array of digests in a row."""
    return F.sha2(F.concat_ws("", digests), 256)


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of values in a row: ``-`` for null, else UTF-8 length, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def label_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` in place of ``tree`` and ``order``: with the interval ``low`` to ``high`` of each within its tree of ``n``.

    Rows are sorted into ranges by ``tree`` and ``order``.  A row's rank is its
    place in its range, plus what its tree has in ranges before, which is known
    from one small row per range and tree.
    """
    keys = ["tree", *order]
    at = F.monotonically_increasing_id()
    ordered = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({"range": F.spark_partition_id(), "at": at})
    ordered = stage(ordered, "ordered-leaves")
    parts = ordered.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "range", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("held").over(tree).alias("n"))
    low = F.col("before") + F.col("at") - F.col("first")
    labelled = ordered.join(parts, ["tree", "range"]).withColumns({"low": low, "high": low + 1})
    return labelled.drop("range", "at", "first", "before")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, leaves first, each with its label, ``digest`` and ``children``.

    A tree ends at the level where one node covers all its leaves.
    """
    levels, width = [leaves], FAN_OUT
    most = leaves.agg(F.max("n")).first()[0] or 0
    while width < FAN_OUT * most:
        below = levels[-1].where("high - low < n").withColumn("bucket", F.floor(F.col("low") / width))
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        nodes = below.groupBy("tree", "bucket").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.first("n").alias("n"), children.alias("children")
        )
        levels.append(stage(nodes.drop("bucket").withColumn("digest", joined_digest(F.col("children.digest"))), "tree-level"))
        width *= FAN_OUT
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """The ``digest`` of every ``tree``."""
    roots = [nodes.where("high - low = n").select("tree", "digest") for nodes in levels]
    return reduce(DataFrame.unionAll, roots)


def attach_ancestors(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the ``path`` to the root: the digests ``left`` and ``right`` of each ancestor-or-self, lowest first.

    ``tops`` says how every ``tree`` goes on above its own root: with a ``path``, and columns that its leaves get too.
    """
    passed = [c for c in tops.columns if c != "tree"]
    above = None
    for height, nodes in reversed(list(enumerate(levels, start=1))):
        placed = nodes.where("high - low = n").join(tops, "tree")
        if above is not None:
            bucket = F.floor(F.col("low") / FAN_OUT**height).alias("bucket")
            parents = above.select("tree", bucket, F.col("low").alias("from"), F.col("high").alias("to"), F.col("children").alias("family"), *passed)
            inside = nodes.where("high - low < n").withColumn("bucket", bucket).join(parents, ["tree", "bucket"])
            digests = lambda kept: F.concat_ws("", F.transform(F.filter("family", kept), lambda c: c.digest))
            left, right = digests(lambda c: c.high <= F.col("low")), digests(lambda c: c.low >= F.col("high"))
            path = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path")
            inside = inside.where("from <= low AND high <= to").withColumn("path", path)
            placed = placed.unionAll(inside.select(placed.columns))
        above = placed
    return above


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and return them with ``subroot``, ``root`` and the ``path`` that proves each.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``, the digest of the row
    (see ``row_digest``); other columns are kept, unless named like the new
    ones.  In each source, rows ascend by ``doc_id`` (null first), equal ones by
    digest.  Every 16 neighbours become one node, until one is left, the
    ``subroot``.  Subroots, by source (null first), become the ``root`` in the
    same way.
    """
    # A null source has a tree of its own, before all others.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    levels = build_levels(label_leaves(stage(rows, "leaves"), ["doc_id", "digest"]).drop("doc_id"))

    subroots = stage(tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "subroots")
    upper = build_levels(label_leaves(subroots, ["name"]))
    end = F.array().cast("array<struct<left:string,right:string>>")
    tops = attach_ancestors(upper, tree_roots(upper).select("tree", F.col("digest").alias("root"), end.alias("path")))
    tops = stage(tops.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "tree-tops")
    added = ["subroot", "root", "path"]
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in added]
    return attach_ancestors(levels, tops).select(*kept, *added)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path in order."""
    return joined_digest(F.transform(path, lambda step: F.concat(step.left, step.right)))


def fold_up(leaf: Column, path: Column) -> Column:
    """The root that a row of digest ``leaf`` leads to along a path; another than the tree's own if the row was changed."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))
