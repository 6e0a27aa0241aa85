"""Graph algorithms on edge tables with ``source`` and ``target`` columns.

Each pass is materialized to scratch storage to truncate the query plan and tolerate executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.joins import join_per_key
from ledgerflow.runtime import materialize

_STEPS_PER_PASS = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node maps to the lowest-hash node among itself and its neighbours, and the contraction repeats
    until no edges remain. This takes a logarithmic number of shrinking passes, regardless of graph diameter.
    """
    mappings = []
    for seed in count():
        canonical_edges = edges.filter("source <> target").select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        if mappings and edges.isEmpty():
            break
        mappings.append(materialize(_min_hash_neighbours(edges, seed), "components"))
        edges = _relabel(
            _relabel(edges, "source", mappings[-1]), "target", mappings[-1]
        )

    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with transition probabilities proportional to edge ``weight``.

    Teleportation is uniform, including from dangling nodes. Every node therefore receives the same teleport
    mass, so it is enough to iterate visits = 1 + damping * inflow and normalise the result to sum to 1.
    Iteration stops once the relative L1 change in a step is at most ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_probability = (F.col("weight") / F.col("outflow") * damping).alias("share")
    transitions = join_per_key(edges, out_weights, ["source"]).select(
        "source", "target", damped_probability
    )
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0d AS share")
    transitions = materialize(transitions.union(self_loops), "moves")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = transitions.join(
            ranks.selectExpr("node AS source", "visits"), "source"
        )
        return contributions.groupBy(F.col("target").alias("node")).agg(
            (F.sum(F.col("visits") * F.col("share")) + 1).alias("visits"),
            F.max(F.when(F.col("source") == F.col("target"), F.col("visits"))).alias(
                "before"
            ),
        )

    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("visits"))
    while True:
        for _ in range(_STEPS_PER_PASS):
            ranks = update_ranks(ranks)
        ranks = materialize(ranks, "visits")
        residual, total_visits = ranks.agg(
            sum_or_zero(F.expr("abs(visits - before)")), sum_or_zero("visits")
        ).first()
        if residual <= tolerance * total_visits:
            return ranks.select("node", (F.col("visits") / total_visits).alias("score"))


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_nodes = [
        F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("node")
        )
        for column in edges.columns
    ]
    endpoints = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*hashed_nodes).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest").node.alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    relabelled = df.join(labels, column, "left").withColumn(
        column, F.coalesce("label", column)
    )
    return relabelled.select(*df.columns)
