"""Connected components of an undirected graph, as alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014).

Each round is a ``groupBy`` (minimum neighbour per node, partially
aggregated) and a join back to the edges; it converges in O(log^2 n) rounds
and ends with every node pointing at the least node of its component.
Lineage is cut after every round with a reliable checkpoint, so a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.session import ensure_checkpoint_dir


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_directions(edges)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return adj.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_directions(edges).where(F.col("v") < F.col("u"))
    m = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = adj.join(m, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        linked.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node: the least node reachable from it.

    ``nodes`` has a string column ``node``; ``edges`` has string columns ``u``
    and ``v``.  A node without edges is its own component.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct().checkpoint()
    prev_sig = None
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        # Signature of the edge set: its size and an order-free hash sum.
        sig = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sig == prev_sig:
            break
        prev_sig = sig
    # At convergence every non-root node u has exactly the edge (u, root).
    parent = _both_directions(e).groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(parent, nodes["node"] == parent["u"], "left").select(
        "node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")
    )
