"""Graph analyses over an edge table, as iterated DataFrame joins and aggregates.

Each round is a join of the edges with the current node values followed by a
grouped aggregate; lineage is cut with `checkpoint()` into the shared
checkpoint folder every few rounds so long iterations neither re-plan an
ever-growing query nor recompute from the start after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.similarity import owner_combinations
from reviewlens.session import checkpoint_root


def undirected_edges(pairs: DataFrame, a: str = "item_a", b: str = "item_b", weight: str | None = None) -> DataFrame:
    """Both directions of every pair as (src, dst[, w])."""
    extra = [F.col(weight).alias("w")] if weight else []
    fwd = pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    back = pairs.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return fwd.unionByName(back)


def connected_components(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node of its component.

    Min-label propagation with pointer jumping: every round each node takes the
    smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the remaining distance to the minimum. It ends
    when a round changes no label, however long the longest chain is.
    """
    checkpoint_root(pairs.sparkSession)
    edges = undirected_edges(pairs, a, b).checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(
        F.least(F.col("src"), F.min("dst")).alias("label")
    ).checkpoint()
    while True:
        spread = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        merged = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        jump = merged.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        new = (
            merged.join(jump, "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce("label2", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node"), F.col("label").alias("component_id"), "component_size"
    )


def pagerank(pairs: DataFrame, weight: str = "support", damping: float = 0.85, tol: float = 1e-8,
             rounds_per_check: int = 10, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """(node, rank): weighted PageRank over undirected pairs, each pair an edge both ways.

    rank(v) = (1 - d) / N + d * sum_u rank(u) * w(u, v) / W(u), by power
    iteration until the largest change of a rank, relative to it, is below
    `tol` (the distance to the fixed point is then below about tol * d / (1 - d)).

    Every node of an undirected edge list receives rank from its neighbours,
    so a round is one join and one grouped sum. The
    pairs are saved before use, so they are computed once. Damping makes
    the largest change shrink every round, so the iteration ends.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    edges = undirected_edges(pairs.select(a, b, weight).checkpoint(), a, b, weight)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
        .checkpoint()
    )
    n = out_weight.count()
    if n == 0:
        return out_weight.select(F.col("src").alias("node"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    # Start from the teleport share plus the random walk's stationary share
    # W(v) / sum W, the fixed point without teleporting; it is much closer to
    # the answer than uniform ranks, so fewer rounds are needed.
    total = out_weight.agg(F.sum("_W")).first()[0]
    ranks = out_weight.select(
        F.col("src").alias("node"), (F.lit(base) + F.lit(damping) * F.col("_W") / F.lit(total)).alias("rank")
    ).checkpoint()
    while True:
        prev = ranks
        for _ in range(rounds_per_check):
            ranks = (
                transitions.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
            )
        ranks = ranks.checkpoint()
        delta = ranks.join(prev.withColumnRenamed("rank", "_old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("d")
        ).first()["d"]
        if delta is not None and delta < tol:
            break
    return ranks


def triangles(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """(node, n_partners, n_triangles) of every node of the distinct undirected `pairs`.

    Each edge points from its end with fewer partners to the one with more.
    However many partners a hub has, few edges leave it, so all triangles are
    found among the pairs of edges that leave one node.
    """
    checkpoint_root(pairs.sparkSession)
    edges = pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).checkpoint()
    degrees = undirected_edges(edges, "a", "b").groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("n_partners")).checkpoint()
    ends = edges
    for end in ("a", "b"):
        ends = ends.join(degrees.select(F.col("node").alias(end), F.struct("n_partners", "node").alias(f"_{end}")), end)
    directed = ends.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")).checkpoint()
    wedges = owner_combinations(directed, "low", "high", {"mid": "high"}, {"high": "high"}).where(F.col("mid") < F.col("high"))
    closed = wedges.join(directed.withColumnRenamed("low", "mid"), ["mid", "high"])
    counts = closed.select(F.explode(F.array("low.node", "mid.node", "high.node")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("_n"))
    return degrees.join(counts, "node", "left").select(
        "node", "n_partners", F.coalesce("_n", F.lit(0)).cast("long").alias("n_triangles"))
