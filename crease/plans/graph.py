"""PageRank over the graph of who dismissed whom, by power iteration on Spark.

The heavy part, turning every credited dismissal into weighted edges, is one
map-side-combined aggregation over the ball table. The graph itself has one
node per player, bounded by the number of people, not by the number of balls;
each iteration is a join of ranks with normalised edges plus an aggregation.
Ranks are checkpointed (reliably, under the session's checkpoint folder)
every few iterations to keep lineage short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import is_credited_wicket

c = F.col


def dismissal_edges(deliveries: DataFrame) -> DataFrame:
    """Weighted edges dismissed batter -> bowler, one per pair, weight = credited dismissals."""
    return deliveries.where(is_credited_wicket()).groupBy(
        c("player_dismissed").alias("src"), c("bowler").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11, max_iterations: int = 400,
             check_every: int = 10) -> DataFrame:
    """Ranks (summing to 1) of ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + dangling mass / N)``.

    Each step reads the previous step's checkpointed ranks (twice: for the
    links and for the dangling mass), so plans stay one step deep. Iterates
    until the L1 change over ``check_every`` steps falls below ``tolerance``;
    raises an error if that takes more than ``max_iterations`` steps.
    """
    nodes = edges.select(c("src").alias("node")).union(edges.select(c("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("r"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out, "src").select("src", "dst", (c("w") / c("out_w")).alias("p")).checkpoint()
    dangling = nodes.join(out.select(c("src").alias("node")), "node", "left_anti").checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("r"))
    previous = ranks.checkpoint()
    ranks = previous
    for step in range(1, max_iterations + 1):
        contrib = links.join(ranks.select(c("node").alias("src"), "r"), "src").groupBy(
            c("dst").alias("node")).agg(F.sum(c("r") * c("p")).alias("c"))
        lost = ranks.join(dangling, "node").agg(F.coalesce(F.sum("r"), F.lit(0.0))).scalar()
        ranks = nodes.join(contrib, "node", "left").select(
            "node", ((1 - damping) / n + damping * (F.coalesce(c("c"), F.lit(0.0)) + lost / n)).alias("r"))
        ranks = ranks.checkpoint()
        if step % check_every == 0:
            change = ranks.join(previous.withColumnRenamed("r", "r0"), "node").agg(
                F.sum(F.abs(c("r") - c("r0")))).first()[0]
            previous = ranks
            if change < tolerance:
                return ranks
    raise RuntimeError(f"ranks still change by more than {tolerance} after {max_iterations} steps")


def dismissal_graph_rank(deliveries: DataFrame, **options) -> DataFrame:
    """PageRank of players over dismissals, with wickets taken and times dismissed."""
    edges = dismissal_edges(deliveries).checkpoint()
    ranks = pagerank(edges, **options)
    taken = edges.groupBy(c("dst").alias("player")).agg(F.sum("w").alias("wickets_taken"))
    lost = edges.groupBy(c("src").alias("player")).agg(F.sum("w").alias("times_dismissed"))
    return (ranks.select(c("node").alias("player"), c("r").alias("rank"))
            .join(taken, "player", "left").join(lost, "player", "left")
            .select("player", "rank", F.coalesce("wickets_taken", F.lit(0)).cast("bigint").alias("wickets_taken"),
                    F.coalesce("times_dismissed", F.lit(0)).cast("bigint").alias("times_dismissed")))
