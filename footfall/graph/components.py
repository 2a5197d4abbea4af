"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.graph.propagation import to_bidirectional_arcs, network, add_self_loops
from footfall.operators import navigation
from footfall.operators.joins import lookup
from footfall.runtime import materialize, materialize_and_measure

_HOPS_PER_CONTRACTION = 6


def components(edges: DataFrame) -> DataFrame:
    """Return each page's ``component``, named after its minimum title, and the component's size.

    Each pass assigns every node the minimum random label within a few hops, then merges nodes that
    share a label. This shrinks even a long chain by a constant factor, so the number of passes is
    logarithmic in its length. Labels are hashes of unique 64-bit IDs. The hash is injective on
    those inputs, so labels never collide across components.
    """
    pages = materialize(
        navigation.pages(edges).withColumn("id", F.monotonically_increasing_id())
    )
    links = navigation.links(edges).select("prev", "curr")
    labels = pages.select("page", F.xxhash64("id")).toDF("node", "label")
    labels_by_pass, edges_remaining = [], True
    while edges_remaining:
        labels, links, edges_remaining = _contract_graph(links, labels)
        labels_by_pass.append(labels)
        nodes = links.select(
            F.explode(F.array(*links.columns)).alias("node")
        ).distinct()
        labels = nodes.withColumn("label", F.xxhash64("node"))

    members = materialize(
        pages.join(
            _resolve_final_labels(labels_by_pass).withColumnRenamed("node", "page"),
            "page",
            "left",
        ).select(
            "page",
            F.zeroifnull("passes").alias("passes"),
            F.coalesce("label", "id").alias("label"),
        )
    )
    summaries = members.groupBy("passes", "label").agg(
        F.min("page").alias("component"), F.count("*").alias("component_pages")
    )
    return lookup(members, summaries, ["passes", "label"], "inner").drop(
        "passes", "label"
    )


def _contract_graph(
    edges: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Run one contraction pass.

    Returns the new label of each non-isolated node, the edges left between labels, and their count.
    """
    min_label = F.min("label").alias("label")
    with network(add_self_loops(to_bidirectional_arcs(edges))) as graph:
        for _ in range(_HOPS_PER_CONTRACTION):
            labels = graph.gather(labels, min_label)
        labels = materialize(labels)
        messages = (
            graph.send(labels)
            .select("node", F.col("label").alias("neighbour"))
            .distinct()
        )
        boundary_edges = messages.join(labels, "node").filter(
            F.col("neighbour") < F.col("label")
        )
        edges, (edge_count,) = materialize_and_measure(
            boundary_edges.drop("node").distinct(), F.count("*")
        )
    return labels, edges, edge_count


def _resolve_final_labels(labels_by_pass: list[DataFrame]) -> DataFrame:
    """Resolve each first-pass node to its final label. Labels are unique only within a pass."""
    resolved = labels_by_pass[-1].withColumn("passes", F.lit(len(labels_by_pass)))
    for pass_number in range(len(labels_by_pass) - 1, 0, -1):
        label_mapping = resolved.toDF("label", "last_label", "passes")
        resolved = lookup(
            labels_by_pass[pass_number - 1], label_mapping, ["label"]
        ).select(
            "node",
            F.coalesce("last_label", "label").alias("label"),
            F.coalesce("passes", F.lit(pass_number)).alias("passes"),
        )
    return resolved
