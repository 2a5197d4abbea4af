"""Louvain community detection by parallel modularity optimization (after Blondel et al., 2008).

Nodes repeatedly move to the neighbouring community with the highest modularity gain. Each community
is then contracted into a single node, and the process repeats on the coarsened graph.

Arcs keep their partitioning across all iterations of a level, so only the messages that nodes send
to their neighbours are shuffled. Pages are mapped to numeric IDs to avoid shuffling their titles.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.graph.propagation import to_bidirectional_arcs, inboxes
from footfall.operators import navigation
from footfall.operators.joins import lookup, union_by_name
from footfall.runtime import materialize, materialize_and_measure

# Move only some nodes per iteration; otherwise neighbours would swap communities indefinitely.
_MOVE_PROBABILITY_PERCENT = 70


class _GraphLevel(NamedTuple):
    """One Louvain level. Arcs carry their destination's ``strength``; all nodes have self-loops."""

    arcs: DataFrame
    total_weight: int
    modularity: float


def detect_communities(edges: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return each page's ``community``, with the community's size and ``stay_share``.

    A community is named after its page with the highest weighted degree. ``stay_share`` is the
    fraction of its outgoing link traffic that remains inside it. Links are weighted by the square
    root of their traffic so that a few very heavy ones do not dominate. Iterations and levels
    continue while modularity improves by more than ``tolerance``.
    """
    pages = materialize(
        navigation.pages(edges).withColumn("node", F.monotonically_increasing_id())
    )
    links = materialize(
        _relabel_arcs(navigation.links(edges).toDF("src", "dst", "weight"), pages)
    )
    scaled_links = links.withColumn("weight", (F.sqrt("weight") * 16).cast("bigint"))
    self_loops = pages.select("node", "node", F.lit(0)).toDF("src", "dst", "weight")
    level = _build_level(union_by_name(to_bidirectional_arcs(scaled_links), self_loops))
    page_nodes = materialize(_nodes(level).join(pages, "node"))
    nodes = page_nodes.withColumnRenamed("page", "name")
    assignments = pages.select(F.col("node").alias("number"), "node")

    gain = math.inf
    while level.total_weight and gain > tolerance:
        moves = _move_nodes(level, nodes, tolerance)
        next_level = _build_level(_relabel_arcs(level.arcs, moves))
        gain = next_level.modularity - level.modularity
        if gain > 0:
            assignments = assignments.join(moves, "node").select(
                "number", F.col("community").alias("node")
            )
            level = next_level
            nodes = _nodes(next_level).withColumn("name", F.col("node"))
    return _summarize_communities(page_nodes, materialize(assignments), links)


def _build_level(arcs: DataFrame) -> _GraphLevel:
    arcs = arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    strengths = arcs.groupBy("dst").agg(F.sum("weight").alias("strength"))
    is_self_loop = F.col("src") == F.col("dst")
    arcs, (total, internal, sum_squares) = materialize_and_measure(
        lookup(arcs, strengths, ["dst"], "inner"),
        F.sum("weight"),
        F.sum(F.when(is_self_loop, F.col("weight"))),
        F.sum(F.when(is_self_loop, F.pow("strength", 2))),
    )
    return _GraphLevel(
        arcs, total or 0, internal / total - sum_squares / total**2 if total else 0.0
    )


def _nodes(level: _GraphLevel) -> DataFrame:
    self_loops = level.arcs.filter(F.col("src") == F.col("dst"))
    return self_loops.select(F.col("src").alias("node"), "strength")


def _move_nodes(level: _GraphLevel, nodes: DataFrame, tolerance: float) -> DataFrame:
    """Run the local moving phase until convergence and return each node's ``community``.

    Sampling and tie-breaking use a node's ``name``, so the result does not depend on its ID. The
    ``staying`` gains sum to the modularity before the iteration, up to a constant.
    """
    with inboxes(level.arcs, nodes) as graph:
        assignments = best_assignments = graph.nodes.withColumn(
            "community", F.xxhash64("name")
        )
        best_score = -math.inf
        for iteration in itertools.count():
            volumes = assignments.groupBy("community").agg(
                F.sum("strength").alias("volume")
            )
            senders = assignments.select("node", "community", "readers")
            messages = lookup(senders, volumes, ["community"], "inner")
            candidates = graph.gather(
                messages, lambda df: _select_best_communities(df, level.total_weight)
            )
            can_move = (
                F.pmod(F.xxhash64(F.lit(iteration), "name"), F.lit(100))
                < _MOVE_PROBABILITY_PERCENT
            )
            next_community = F.when(can_move, F.col("favourite")).otherwise(
                F.col("home")
            )
            next_assignments, (score,) = materialize_and_measure(
                candidates.select(
                    "node",
                    "strength",
                    "readers",
                    next_community.alias("community"),
                    "staying",
                ),
                F.sum("staying") / level.total_weight,
            )
            if score > best_score:
                best_assignments = assignments
            if score <= best_score + tolerance:
                return materialize(best_assignments.select("node", "community"))
            assignments, best_score = next_assignments, score


def _select_best_communities(messages: DataFrame, total_weight: int) -> DataFrame:
    """Select the community with the highest modularity gain for each node.

    Returns the best community (``favourite``), the current community (``home``) and the gain from
    not moving (``staying``). A node's self-loop represents the option of not moving.
    """
    is_self_loop = F.col("src") == F.col("node")
    strength = F.col("strength")
    volume_without_node = F.col("volume") - F.when(
        F.col("is_home"), strength
    ).otherwise(0)
    gain = F.col("ties") - volume_without_node / total_weight * strength
    return (
        messages.groupBy("node", "block", strength, "community", "volume")
        .agg(
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("ties"),
            F.bool_or(is_self_loop).alias("is_home"),
        )
        .groupBy("node", "block")
        .agg(
            F.max(F.struct(gain, "is_home", "community"))["community"].alias(
                "favourite"
            ),
            F.max(F.when(F.col("is_home"), F.col("community"))).alias("home"),
            F.max(F.when(F.col("is_home"), gain)).alias("staying"),
        )
    )


def _relabel_arcs(arcs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each arc using the (old, new) column pair in ``mapping``."""
    return (
        arcs.join(mapping.toDF("src", "new_src"), "src")
        .join(mapping.toDF("dst", "new_dst"), "dst")
        .select("new_src", "new_dst", "weight")
        .toDF("src", "dst", "weight")
    )


def _summarize_communities(
    pages: DataFrame, assignments: DataFrame, links: DataFrame
) -> DataFrame:
    members = pages.withColumnRenamed("node", "number").join(assignments, "number")
    community_links = _relabel_arcs(links, assignments).toDF(
        "node", "next_node", "weight"
    )
    internal_weight = F.when(
        F.col("node") == F.col("next_node"), F.col("weight")
    ).otherwise(0)
    page_sort_key = F.when(
        F.col("page").isNotNull(), F.struct(-F.col("strength"), "page")
    )
    summaries = (
        union_by_name(members, community_links)
        .groupBy("node")
        .agg(
            F.min(page_sort_key)["page"].alias("community"),
            F.count("page").alias("community_pages"),
            (F.sum(internal_weight) / F.sum("weight")).alias("stay_share"),
        )
    )
    return lookup(members.select("page", "node"), summaries, ["node"], "inner").drop(
        "node"
    )
