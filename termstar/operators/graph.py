"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each pass is checkpointed to scratch storage to truncate the lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from termstar.operators.frames import union_all
from termstar.operators.joins import lookup_join
from termstar.sources.scratch import Scratch

DAMPING = 0.85

# PageRank convergence threshold on the L1 distance between successive score vectors.
TOLERANCE = 1e-10

# Number of PageRank iterations that run as a single Spark query between checkpoints.
STEPS_PER_PASS = 8


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum node id it can reach.

    ``edges`` must have two columns; self-loops are ignored. Large-star and small-star steps
    alternate until each component is a star around its minimum node (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, chains halve in length
    on each pass, and a node's neighbours are only aggregated to their minimum, never collected.
    """
    src, dst = edges.columns
    ordered = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    current_edges = scratch.keep(ordered.filter("high > low").distinct())
    while True:
        rewired = _small_star(_large_star(current_edges.select("high", "low")))
        current_edges = scratch.keep(
            rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if current_edges.filter("moved").isEmpty():
            break
    return current_edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def page_rank(nodes: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores sum to 1.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Dangling nodes redistribute their
    score uniformly. Rather than being stored per node, uniformly distributed mass is held by a
    virtual node with a null id, whose transitions are the average over all nodes. This makes each
    iteration a single join and aggregation.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.selectExpr("node", "0D AS score")
    transitions = scratch.keep(_transition_probabilities(nodes, edges, num_nodes))
    scores = nodes.limit(1).selectExpr("nullif(node, node) AS node", "1D AS score")
    residual = 1.0
    while residual > TOLERANCE:
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores, transitions)
        scores = scratch.keep(scores)
        residual = _l1_distance(scores, _propagate_scores(scores, transitions))
    uniform_score = scores.filter("node IS NULL").first().score / num_nodes
    ranked = nodes.join(scores, "node", "left")
    return ranked.select(
        "node", (coalesce("score", lit(0)) + uniform_score).alias("score")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup_join(edges, _lowest_neighbours(edges), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, num_nodes: int
) -> DataFrame:
    """Compute the random walk's transition probabilities (``chance``), summing to 1 per source."""
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = lookup_join(edges, outflow, ["source"]).selectExpr(
        "source", "target", f"{DAMPING}D * weight / outflow AS chance"
    )
    to_virtual = (
        nodes.selectExpr("node AS source")
        .join(outflow, "source", "left")
        .selectExpr("source", f"if(outflow IS NULL, 1D, 1D - {DAMPING}D) AS chance")
    )
    from_nodes = union_all([edge_transitions, to_virtual])
    from_virtual = from_nodes.groupBy("target").agg(
        expr(f"sum(chance) / {num_nodes} AS chance")
    )
    return union_all([from_nodes, from_virtual])


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        transitions.join(scores, expr("source <=> node"))
        .groupBy(expr("target AS node"))
        .agg(expr("sum(score * chance) AS score"))
    )


def _l1_distance(scores: DataFrame, other_scores: DataFrame) -> float:
    signed = scores.union(other_scores.selectExpr("node", "-score"))
    abs_diffs = signed.groupBy("node").agg(expr("abs(sum(score)) AS gap"))
    return abs_diffs.agg(F.sum("gap")).first()[0]
