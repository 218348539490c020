"""Iterative join-based graph algorithms. Each pass is materialized, so executor loss costs at most one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize, release

_STEPS_PER_PASS = 4
_MAX_PASSES = 500


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and component ``size`` of each non-isolated ``node`` in a two-column edge list.

    A component's id is its smallest node. Each pass merges every node into a representative within
    two hops, chosen by hash, and continues with the edges between representatives. A star contracts
    in one pass and a chain shrinks to about a third, so passes are few and progressively cheaper.
    """
    remaining_edges = _normalize_edges(edges.toDF("node", "neighbour"))
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(materialize(_select_representatives(remaining_edges)))
        previous_edges = remaining_edges
        remaining_edges = _contract_edges(remaining_edges, mappings[-1])
        release(previous_edges)

    members = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        resolved = join_skewed(mapping, members.toDF("leader", "final"), "leader")
        members = resolved.select("node", F.coalesce("final", "leader").alias("leader"))
    members = materialize(members)
    release(remaining_edges, *mappings)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(members, components, "leader").select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("node", "neighbour").alias("node"),
        F.greatest("node", "neighbour").alias("neighbour"),
    )
    return materialize(
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )


def _select_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower."""

    def hash_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col).alias("draw"), F.col(node_col).alias("node")
        )

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    candidates = symmetric_edges.groupBy("node").agg(
        F.min(hash_key("neighbour"))["node"].alias("pick")
    )
    two_hops = join_skewed(candidates, candidates.toDF("pick", "second_pick"), "pick")
    return two_hops.select(
        "node",
        F.least(hash_key("pick"), hash_key("second_pick"))["node"].alias("leader"),
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for key in ("node", "neighbour"):
        edges = (
            join_skewed(edges, mapping.toDF(key, "leader"), key)
            .drop(key)
            .withColumnRenamed("leader", key)
        )
    return _normalize_edges(edges)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    Edges have a ``source``, ``target`` and ``weight``, with no self-loops. Dangling nodes always
    teleport. The scores solve ``score = teleport + damping * inflow`` up to a common factor. Once
    no score changes by more than ``e * teleport``, each has a relative error of at most ``e``.
    Normalizing to a sum of 1 can double the error, hence the margin in the convergence check.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1.")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = join_skewed(edges, out_weights, "source").select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    # A zero-weight self-loop keeps every node in the result and carries its previous score forward.
    transitions = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )

    teleport = 1 - damping
    next_score = (teleport + F.sum(F.col("score") * F.col("share"))).alias("score")
    previous_score = F.max(
        F.when(F.col("node") == F.col("target"), F.col("score"))
    ).alias("previous")
    delta = F.col("score") - F.col("previous")

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = join_skewed(transitions, scores, "node")
        return (
            contributions.groupBy("target")
            .agg(next_score, previous_score)
            .withColumnRenamed("target", "node")
        )

    scores, to_release = nodes.select("node", F.lit(1.0).alias("score")), []
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            scores = update_scores(scores)
        scores = materialize(scores)
        release(*to_release)
        to_release = [scores]
        total_score, max_delta, mean_delta = scores.agg(
            F.sum("score"), F.max(F.abs(delta)), F.avg(delta)
        ).first()
        if total_score is None or max_delta <= teleport * tolerance / 2.5:
            release(transitions)
            return scores.select(
                "node", (F.col("score") / F.lit(total_score)).alias("score")
            )
        # Speed up convergence by rescaling so that teleportation offsets the mass lost at dangling nodes.
        scores = scores.withColumn(
            "score", F.col("score") * (teleport / (teleport - mean_delta))
        )
    raise RuntimeError(
        f"The scores did not settle in {_MAX_PASSES} passes; are all weights positive and finite?"
    )
