"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both run as a loop of joins and aggregations on Spark until nothing changes
any more; neither has a limit on the number of rounds. The state is
checkpointed to the application's shared checkpoint folder (reliable storage,
so a lost executor cannot lose it), which also keeps query plans short.

Edges are joined by Spark's own shuffles, never by a partitioning fixed in
advance: adaptive execution can then split the partition of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.session import checkpoint_reliably, shared_root

# Largest vertex set shipped whole to every task in one iteration.
BROADCAST_NODE_LIMIT = 2_000_000


def _maybe_broadcast(df: DataFrame, nodes: int) -> DataFrame:
    return F.broadcast(df) if nodes <= BROADCAST_NODE_LIMIT else df


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, block: int = 4) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight) rows.

    Returns (node, pagerank, out_weight, in_weight) for every node that appears
    in an edge. Dangling nodes (no out-weight) spread their rank evenly over all
    nodes, as does the teleport step. With a uniform teleport vector the
    solution is proportional to the fixed point of x = c + x M, with
    c = (1 - d)/N and M = d P over the real edges only; that fixed point is
    found by power iteration over the sparse edge list and normalised to sum to
    one, so no per-iteration scalar (the dangling mass) is needed.

    The state is checkpointed every ``block`` steps and then scaled so that the total
    rank is in balance, which takes out the error that steps alone shrink slowest.
    Each step shrinks the error by the factor d < 1 at least, so the loop always ends;
    it stops when a block changes the ranks by less than ``tol`` in total.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    spark = edges.sparkSession
    shared_root(spark)
    weights = checkpoint_reliably(edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w")))
    out_w = weights.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_weight"))
    in_w = weights.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_weight"))
    nodes = checkpoint_reliably(
        out_w.join(in_w, "node", "full").select(
            "node", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("out_weight", "in_weight"))
        )
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node int, pagerank double, out_weight bigint, in_weight bigint")
    shares = nodes.where(F.col("out_weight") > 0).select(F.col("node").alias("src"), "out_weight")
    matrix = checkpoint_reliably(
        weights.join(_maybe_broadcast(shares, n), "src").select(
            "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("m")
        )
    )
    start = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        """One step; a node that no edge enters keeps the constant part."""
        moved = matrix.join(_maybe_broadcast(x, n), matrix.src == x.node).select(
            F.col("dst").alias("node"), (F.col("x") * F.col("m")).alias("part")
        )
        constant = nodes.select("node", F.lit(start).alias("part"))
        return moved.unionByName(constant).groupBy("node").agg(F.sum("part").alias("x"))

    def balanced(x: DataFrame) -> DataFrame:
        """Scale ``x`` so that a step keeps its total: (1 - d) enters, and what dangling nodes hold leaves."""
        moving = F.sum(F.when(F.col("out_weight") > 0, F.col("x")).otherwise(0.0))
        total, moved = x.join(_maybe_broadcast(nodes, n), "node").agg(F.sum("x"), moving).first()
        return x.select("node", (F.col("x") * F.lit((1.0 - damping) / (total - damping * moved))).alias("x"))

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    change = float("inf")
    while change >= tol:
        before = x
        for _ in range(block):
            x = step(x)
        x = balanced(checkpoint_reliably(x))
        change = (
            x.join(_maybe_broadcast(before.withColumnRenamed("x", "x_before"), n), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("x_before"))))
            .first()[0]
        )
    total = x.agg(F.sum("x")).first()[0]
    return x.join(nodes, "node").select(
        "node",
        (F.col("x") / F.lit(total)).alias("pagerank"),
        F.col("out_weight").cast("long").alias("out_weight"),
        F.col("in_weight").cast("long").alias("in_weight"),
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``edges`` holds undirected (a, b) pairs and ``nodes`` a ``node`` column;
    node values must be orderable (for strings: binary order). Returns
    (node, label).

    Every edge is kept as (high, low). A round links the high end to the
    smallest node that its low end knows, then links all low ends of a node to
    the smallest of them. Edges never multiply, and the number of rounds grows
    with the logarithm of the longest path. At the end each component is a star
    around its smallest node; the loop stops only when a round changes nothing.
    """
    shared_root(edges.sparkSession)

    def tidy(pairs: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b"), F.least("a", "b")
        return pairs.where(F.col("a") != F.col("b")).select(high.alias("high"), low.alias("low")).distinct()

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least_low"))

    def digest(pairs: DataFrame) -> tuple:
        hashes = (F.xxhash64("high", "low"), F.xxhash64("low", "high", F.lit(1)))
        return tuple(
            pairs.agg(F.count(F.lit(1)), *(F.sum(h.cast("decimal(20,0)")) for h in hashes)).first()
        )

    pairs = checkpoint_reliably(tidy(edges.select("a", "b")))
    seen, now = None, digest(pairs)
    while now != seen:
        known = lowest(pairs)
        jumped = tidy(
            pairs.join(known, pairs.low == known.at, "left").select(
                F.col("high").alias("a"), F.coalesce("least_low", "low").alias("b")
            )
        )
        known = lowest(jumped)
        ends = jumped.join(known, jumped.high == known.at).select(
            F.explode(F.array(F.struct(F.col("high").alias("a")), F.struct(F.col("low").alias("a")))).alias("end"),
            F.col("least_low").alias("b"),
        )
        pairs = checkpoint_reliably(tidy(ends.select("end.a", "b")))
        seen, now = now, digest(pairs)
    found = nodes.select("node").distinct()
    return found.join(pairs, found.node == pairs.high, "left").select(
        "node", F.coalesce("low", "node").alias("label")
    )
