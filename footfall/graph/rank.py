"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.graph.propagation import network
from footfall.operators.joins import union_by_name
from footfall.operators.navigation import EXIT_MARKER
from footfall.runtime import materialize, materialize_and_measure

# Virtual node holding the score to redistribute uniformly. A marker can't collide with a page name.
_TELEPORT_NODE = EXIT_MARKER
_HOPS_PER_CHECKPOINT = 10


def compute_page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each linked page's ``score`` after ``iterations``, with its in- and out-degree.

    Teleportation and dangling pages both redistribute score uniformly across all pages. Summing
    that score separately would take one job per iteration. Instead, a virtual teleport node
    collects it one hop ahead, so every iteration is the same single pass over a fixed set of arcs.
    """
    links = materialize(links)
    endpoints = F.stack(
        F.lit(2),
        F.col("prev"),
        F.col("weight"),
        F.col("curr"),
        F.lit(None).cast("bigint"),
    )
    pages, (page_count, non_dangling_count) = materialize_and_measure(
        links.select(endpoints.alias("page", "outbound"))
        .groupBy("page")
        .agg(
            F.count_if(F.col("outbound").isNull()).alias("in_links"),
            F.count("outbound").alias("out_links"),
            F.sum("outbound").alias("outbound"),
        ),
        F.count("*"),
        F.count("outbound"),
    )
    uniform_share = 1 / max(page_count, 1)
    dangling_fraction = 1 - non_dangling_count * uniform_share

    teleport_node = links.sparkSession.range(1, numPartitions=1).select(
        F.lit(_TELEPORT_NODE).alias("page")
    )
    scores = union_by_name(
        pages.select("page", F.lit(uniform_share).alias("score")),
        teleport_node.withColumn(
            "score", F.lit(1 - damping + damping * dangling_fraction)
        ),
    ).toDF("node", "score")
    incoming_score = F.sum(F.col("score") * F.col("share")).alias("score")
    with network(
        _build_transition_arcs(
            links, pages, teleport_node, uniform_share, dangling_fraction, damping
        )
    ) as graph:
        for iteration in range(1, iterations + 1):
            scores = graph.gather(scores, incoming_score)
            if iteration % _HOPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    ranked = pages.join(scores.withColumnRenamed("node", "page"), "page")
    return ranked.select("page", "score", "in_links", "out_links")


def _build_transition_arcs(
    links: DataFrame,
    pages: DataFrame,
    teleport_node: DataFrame,
    uniform_share: float,
    dangling_fraction: float,
    damping: float,
) -> DataFrame:
    """Build arcs weighted by the ``share`` of the source's score transferred per iteration.

    The teleport node receives ``1 - damping`` of every page's score, plus the damped part of any
    score flowing to a dangling page, whether over a link or from the teleport node itself.
    """
    out_weights = pages.select(F.col("page").alias("prev"), "outbound")
    dangling_pages = pages.filter(F.col("out_links") == 0).select(
        F.col("page").alias("curr")
    )
    dangling_weights = (
        links.join(dangling_pages, "curr")
        .groupBy("prev")
        .agg(F.sum("weight").alias("weight"))
    )
    link_share = F.col("weight") / F.col("outbound") * damping
    teleport_share = 1 - damping + F.zeroifnull(link_share) * damping
    arc_dfs = (
        links.join(out_weights, "prev").select("prev", "curr", link_share),
        out_weights.join(dangling_weights, "prev", "left").select(
            "prev", F.lit(_TELEPORT_NODE), teleport_share
        ),
        pages.select(F.lit(_TELEPORT_NODE), "page", F.lit(uniform_share)),
        teleport_node.select("page", "page", F.lit(damping * dangling_fraction)),
    )
    return union_by_name(*(df.toDF("src", "dst", "share") for df in arc_dfs))
