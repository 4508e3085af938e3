"""Graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point, storing the working
tables in the shared checkpoint folder so lineage stays short and a
lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judicata.session import checkpoint_root, stored


def star_edges(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Undirected edges linking every node of a group to the group's smallest node.

    A star keeps the group connected with one edge per member, instead of
    every pair of members.
    """
    hub = memberships.groupBy(group_col).agg(F.min(node_col).alias("__hub"))
    edges = memberships.join(hub, group_col).select(F.col(node_col).alias("a"), F.col("__hub").alias("b"))
    return edges.where(F.col("a") != F.col("b")).distinct()


def _closer(e: DataFrame) -> DataFrame:
    """One large-star and one small-star step on distinct edges (a, b) with a > b."""
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Each node's smallest neighbour (itself included) adopts its larger neighbours.
    hub = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("m", "a").alias("m"))
    large = e.join(hub, "b").select("a", F.col("m").alias("b"))
    # Each node and its smaller neighbours attach to the smallest of them.
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _all_stars(e: DataFrame) -> bool:
    """True when every edge leads from a node with no other edge to its component's smallest node."""
    ends = e.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        e.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node reachable.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node.  Every round
    is stored, so its measured size decides how the next one joins.
    Isolated nodes are components of their own.
    """
    e = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
               "edges")
    while not _all_stars(e):
        e = stored(_closer(e), "edges")
    return (nodes.select("node").distinct().join(e.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, component_size) of every node; see ``components``."""
    out = components(nodes, edges)
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component").select("node", "component", "component_size")


def trace_links(links: DataFrame) -> DataFrame:
    """(node, root, depth, in_circle): where each node's chain of links ends, and after how many.

    ``links`` holds (node, next) once per node, with a NULL next at the end of
    a chain.  A next that is no node itself also ends it.  Nodes in a circle,
    or leading into one, have no root and no depth.  Every round doubles how
    far each node sees, so chains of any length take few rounds.
    """
    at = stored(links.select("node", F.coalesce("next", "node").alias("root"),
                             F.col("next").isNotNull().cast("long").alias("depth"), F.col("next").isNull().alias("ended")), "trace")
    left = at.where("not ended").count()
    while left:
        ahead = at.select(F.col("node").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"),
                          F.col("ended").alias("there"))
        moved = at.where("not ended").join(ahead, "root", "left").select(
            "node", F.coalesce("further", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("there", F.lit(True)).alias("ended"))
        at = stored(at.where("ended").unionByName(moved), "trace")
        before, left = left, at.where("not ended").count()
        if left == before:  # while any chain is open, its next part ends in each round
            break
    return at.select("node", F.when(F.col("ended"), F.col("root")).alias("root"),
                     F.when(F.col("ended"), F.col("depth")).alias("depth"), (~F.col("ended")).alias("in_circle"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             check_every: int = 10) -> DataFrame:
    """(node, rank, degree) of an undirected weighted graph.

    ``edges`` holds (a, b, w) once per undirected edge.  rank is the fixed
    point of rank(i) = (1-d)/N + d * sum_j rank(j) * w(i,j) / W(j).  The
    iteration starts from W(i) / sum W, the fixed point of the walk without
    teleports, and stops when no rank moves by more than ``tol`` relative
    to itself over ``check_every`` iterations; since each iteration shrinks
    the error by at least the factor d, the remaining error is of the same
    order as ``tol``.
    """
    spark = edges.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    und = edges.select("a", "b", "w").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    strength = und.groupBy("a").agg(F.sum("w").alias("total_w"), F.count(F.lit(1)).alias("degree")).checkpoint()
    n = strength.count()
    if n == 0:  # no edges, so no nodes to rank
        return strength.select(F.col("a").alias("node"), F.lit(0.0).alias("rank"), "degree")
    total = strength.agg(F.sum("total_w")).first()[0]
    # Transition weights: share of j's total weight that flows to i.
    trans = und.join(strength.select("a", "total_w"), "a").select(
        F.col("a").alias("src"), F.col("b").alias("dst"), (F.col("w") / F.col("total_w")).alias("p")).checkpoint()
    base = (1.0 - damping) / n
    ranks = strength.select(F.col("a").alias("node"),
                            (F.lit(base) + F.lit(damping) * F.col("total_w") / F.lit(total)).alias("rank")).checkpoint()
    while True:
        prev = ranks
        for _ in range(check_every):
            # Every node has an edge, so every node receives some inflow.
            ranks = (trans.join(ranks.withColumnRenamed("node", "src"), "src")
                     .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
                     .select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank")))
        ranks = ranks.checkpoint()
        delta = (ranks.join(prev.withColumnRenamed("rank", "old"), "node")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d"))
                 .first()["d"])
        if delta is None or delta <= tol:
            break
    return ranks.join(strength.select(F.col("a").alias("node"), "degree"), "node")
