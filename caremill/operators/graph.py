"""Connected components and PageRank as iterative joins, checkpointed to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from caremill.functions.aggregates import total
from caremill.operators.frames import inline_records, union_by_name
from caremill.operators.joins import lookup_join, repeated_lookup, rows_per_slice
from caremill.storage import ScratchSpace, materialize, distribute_package

# Number of PageRank iterations that run as one plan between checkpoints.
CHECKPOINT_INTERVAL = 8


def build_star_edges(df: DataFrame, node_column: str, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` from the minimum node of each non-null key to every other node with that key.

    This gives the same connectivity as all pairs, with at most one edge per row.
    """
    members = df.select(*keys, col(node_column).alias("b")).dropna()
    bounds = members.groupBy(*keys).agg(
        F.min("b").alias("a"), F.max("b").alias("_greatest")
    )
    centres = materialize(bounds.where(col("a") != col("_greatest")).drop("_greatest"))
    return (
        lookup_join(members, centres, keys, "inner")
        .where(col("a") != col("b"))
        .select("a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(a, b)``.

    Returns ``node``, ``component`` (its minimum node) and ``component_size`` for each node that is
    connected to another. Each iteration merges a node into whichever of itself and its neighbours
    has the lowest hash, which shrinks the graph by a constant factor regardless of shape (randomised
    contraction: Bögeholz, Brand and Todor, 2020). Finished components drop out of later iterations.
    Once the remaining edges fit in one slice, a single task merges them with union-find.
    """
    spark = edges.sparkSession
    distribute_package(spark)
    with ScratchSpace(spark) as scratch:
        remaining = scratch.save(_normalize_edges(edges))
        merges = []
        while remaining.count() > rows_per_slice(spark):
            leaders = scratch.save(_choose_leaders(remaining, seed=len(merges)))
            merges.append(leaders)
            contracted = scratch.save(
                _normalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(remaining, "a", leaders), "b", leaders
                    )
                )
            )
            scratch.release(remaining)
            remaining = contracted
        members = scratch.save(
            remaining.coalesce(1).mapInArrow(
                _union_find, remaining.toDF("node", "leader").schema
            )
        )
        for leaders in reversed(merges):
            expanded = scratch.save(_relabel_nodes(leaders, "leader", members))
            scratch.release(leaders, members)
            members = expanded
        components = members.groupBy("leader").agg(
            F.min("node").alias("component"), count("*").alias("component_size")
        )
        return scratch.keep(
            lookup_join(members, components, ["leader"], "inner").drop("leader")
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_rank("a"), hash_rank("b")).alias("lot"),
    )
    return candidates.groupBy("node").agg(F.min("lot")["node"].alias("leader"))


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in the edge batches to its root, using union-find with path halving."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    batches = list(batches)
    for batch in batches:
        for node_a, node_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(node_b)] = find_root(node_a)
    if parents:
        nodes = list(parents)
        node_type = batches[0]["a"].type
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "leader": pa.array(map(find_root, nodes), node_type),
            }
        )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    return (
        lookup_join(df, leader_lookup, [column])
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` in a graph of ``(source, target, weight)`` edges.

    Scores sum to 1, and a dangling node (no outgoing weight) distributes its score uniformly to all
    nodes. A zero-weight edge only adds its endpoints to the graph. The loop stops when the L1 change
    in one iteration is at most ``tolerance`` times the total score.

    The contribution of dangling nodes only rescales the solution, so iterations omit it to avoid a
    global sum, and scores are rescaled at each checkpoint. The loop uses numeric node ids and
    shuffles only the scores, not the edges.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1.")
    with ScratchSpace(edges.sparkSession) as scratch:
        endpoints = inline_records(
            [
                {"source": col("source"), "out": col("weight")},
                {"source": col("target"), "out": 0},
            ]
        )
        out_weights = (
            edges.select(endpoints).groupBy("source").agg(F.sum("out").alias("out"))
        )
        nodes = scratch.save(
            out_weights.withColumn("number", monotonically_increasing_id())
        )
        source_id = col("number").alias("source")
        outgoing = lookup_join(
            edges.select("source", "target", "weight").where("weight > 0"),
            nodes,
            ["source"],
            "inner",
        )
        transitions = outgoing.select(
            source_id,
            col("target").alias("node"),
            (col("weight") / col("out")).alias("share"),
        )
        target_ids = nodes.select(
            col("source").alias("node"), col("number").alias("target")
        )
        indexed_edges = lookup_join(
            transitions, target_ids, ["node"], "inner", nulls_equal=True
        ).drop("node")
        # Zero-weight self-loops carry each node and its previous score into the next iteration.
        self_loops = target_ids.dropna().select(
            col("target").alias("source"), "target", lit(0.0).alias("share")
        )
        with repeated_lookup(
            scratch.save(union_by_name([indexed_edges, self_loops])),
            ["source"],
            "inner",
        ) as join_edges:
            initial_scores = nodes.select(source_id, lit(1.0).alias("score"))
            scores = _iterate_until_converged(
                initial_scores, join_edges, damping, tolerance, scratch
            )
        node_scores = nodes.select(col("source").alias("node"), source_id).join(
            scores, "source"
        )
        return scratch.keep(node_scores.select("node", "score"))


def _iterate_until_converged(
    scores: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Propagate the ``score`` of each ``source`` until convergence, then normalise the scores to sum to 1."""
    score = col("score")
    previous = col("previous")
    previous_checkpoints: list[DataFrame] = []
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _propagate_scores(
                join_edges(scores.select("source", "score")), damping
            )
        checkpoint = scratch.save(scores)
        scratch.release(*previous_checkpoints)
        previous_checkpoints = [checkpoint]
        node_count, mass, previous_mass, l1_delta = checkpoint.agg(
            count("*"), total(score), total(previous), total(F.abs(score - previous))
        ).first()
        if l1_delta <= tolerance * mass:
            return checkpoint.select(
                "source", try_divide(score, lit(mass)).alias("score")
            )
        inflow = (1 - damping) * node_count
        outflow = previous_mass + inflow - mass
        incoming_score = score - (1 - damping)
        scores = checkpoint.withColumn(
            "score", 1 - damping + incoming_score * (inflow / outflow)
        )


def _propagate_scores(scored_edges: DataFrame, damping: float) -> DataFrame:
    score = col("score")
    return (
        scored_edges.groupBy("target")
        .agg(
            (1 - damping + damping * F.sum(score * col("share"))).alias("score"),
            F.max(when(col("source") == col("target"), score)).alias("previous"),
        )
        .withColumnRenamed("target", "source")
    )
