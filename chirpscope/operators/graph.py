"""Iterative graph algorithms on edge DataFrames.

Both loops run on the cluster: each round is a join and an aggregation;
the driver only reads one number per round (or per block of rounds) to
decide whether to stop.  Lineage is cut with ``DataFrame.checkpoint()``
into the session's checkpoint folder, so a lost executor recomputes at
most one block of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.session import ensure_rdd_checkpoint_dir


def undirected(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Both directions of every edge as (src, dst)."""
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    return fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``v``) with the smallest vertex of its component.

    Min-label propagation with pointer jumping: each round a vertex takes
    the smallest label among itself and its neighbours, then the label of
    that label.  Rounds continue until no label changes.
    """
    spark = vertices.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    links = undirected(edges).persist()
    labels = vertices.select("v", F.col("v").alias("c")).checkpoint()
    while True:
        msgs = links.join(labels, links["src"] == labels["v"]).select(F.col("dst").alias("v"), "c", F.lit(None).cast(labels.schema["c"].dataType).alias("old"))
        step = labels.select("v", "c", F.col("c").alias("old")).unionByName(msgs).groupBy("v").agg(F.min("c").alias("c"), F.min("old").alias("old"))
        hop = step.select(F.col("v").alias("_c"), F.col("c").alias("_cc"))
        jumped = (step.join(hop, step["c"] == hop["_c"], "left")
                      .select("v", F.least("c", F.coalesce("_cc", "c")).alias("c"), "old"))
        new = jumped.checkpoint()
        labels = new.select("v", "c")
        if new.where("c != old").isEmpty():
            break
    links.unpersist()
    return labels


def weighted_pagerank(weighted_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                      rounds_per_check: int = 10) -> DataFrame:
    """PageRank with teleport (1 - damping) / V on an undirected weighted graph.

    ``weighted_edges`` holds each undirected edge once as (a, b, w).  Rank
    flows from b to a in proportion w(b, a) / W(b), W(b) being b's total
    weight.  Starting from a blend of the weight shares and the uniform
    vector, iterates until the L1 change over a round falls below
    ``tolerance``; returns (v, rank, degree).

    Rounds are Chebyshev steps: each goes beyond the plain step by a weight that depends on
    ``damping`` alone, away from the ranks of two rounds ago.  On an undirected graph that
    reaches the same ranks in about a third of the rounds, and so of the shuffles.
    """
    spark = weighted_edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    weighted_edges = weighted_edges.checkpoint()             # flows, totals, start and result all come from it
    both = (weighted_edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w")
            .unionByName(weighted_edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")))
    # numbers travel in every round, names only before the first and after the last
    totals = (both.groupBy("src").agg(F.sum("w").alias("w_total"), F.count(F.lit(1)).alias("degree"))
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    stats = totals.agg(F.count(F.lit(1)).alias("n"), F.sum("w_total").alias("w")).first()
    n = stats["n"]
    if not n:
        return totals.select(F.col("src").alias("v"), F.lit(0.0).alias("rank"), "degree")
    # Each round joins flows to ranks with a shuffle join rather than keeping
    # flows partitioned by source: a hashtag with a huge degree then gets its
    # partition split by adaptive skew handling instead of being one task's work.
    # A flow without a share takes a vertex's own ranks along to the next round.
    own = F.col("p").isNull()
    flows = (both.join(totals.select("src", "w_total", F.col("id").alias("from")), "src")
             .join(totals.select(F.col("src").alias("dst"), F.col("id").alias("to")), "dst")
             .select("from", "to", (F.col("w") / F.col("w_total")).alias("p"))
             .unionByName(totals.select(F.col("id").alias("from"), F.col("id").alias("to"), F.lit(None).cast("double").alias("p")))
             .checkpoint())
    teleport = (1.0 - damping) / n
    # start from the walk's stationary distribution without teleport (weight share),
    # which is much closer to the answer than the uniform vector
    start = F.lit(damping) * F.col("w_total") / F.lit(stats["w"]) + F.lit(teleport)
    ranks = totals.select("id", start.alias("rank"), start.alias("earlier")).checkpoint()
    weight, following = 1.0, 1.0 / (1.0 - damping ** 2 / 2)
    while True:
        previous = ranks
        for _ in range(rounds_per_check):
            received = (flows.join(ranks, flows["from"] == ranks["id"]).groupBy("to")
                        .agg(F.sum(F.col("rank") * F.col("p")).alias("s"), F.max(F.when(own, F.col("rank"))).alias("last"),
                             F.max(F.when(own, F.col("earlier"))).alias("earlier")))
            plain = F.lit(teleport) + F.lit(damping) * F.col("s")
            ranks = received.select(F.col("to").alias("id"), (F.col("earlier") + F.lit(weight) * (plain - F.col("earlier"))).alias("rank"),
                                    F.col("last").alias("earlier"))
            weight, following = following, 1.0 / (1.0 - damping ** 2 * following / 4)
        ranks = ranks.checkpoint()
        delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("earlier")))).first()[0]
        previous.unpersist()
        if delta is None or delta < tolerance:
            break
    return ranks.join(totals, "id").select(F.col("src").alias("v"), "rank", "degree")
