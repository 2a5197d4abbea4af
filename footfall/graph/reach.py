"""Reachability metrics: click depth, widest funnels and the probability of reaching a goal."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.graph.propagation import compute_shortest_paths, network
from footfall.operators import navigation
from footfall.operators.joins import lookup
from footfall.operators.navigation import EXIT_MARKER, is_page
from footfall.runtime import materialize


def get_top_entry_pages(edges: DataFrame, k: int) -> list[str]:
    """Return the titles of the top ``k`` entry pages, sorted alphabetically."""
    entry_pages = navigation.top_entries(edges.filter(is_page("curr")), k)
    return sorted(row.curr for row in entry_pages.collect())


def get_most_common_goal(funnels: DataFrame) -> str | None:
    """Return the page that most often ends a funnel, or None if no funnel ends on a page."""
    goals = funnels.select(F.try_element_at("steps", F.lit(-1)).alias("page"))
    ranked_goals = (
        goals.filter(is_page("page"))
        .groupBy("page")
        .count()
        .orderBy(F.desc("count"), "page")
    )
    return next((row.page for row in ranked_goals.take(1)), None)


def _build_link_arcs(edges: DataFrame) -> DataFrame:
    return navigation.links(edges).toDF("src", "dst", "weight")


def _to_array_literal(titles: list[str]) -> Column:
    return F.lit(titles).cast("array<string>")


def _nodes(edges: DataFrame, titles: list[str]) -> DataFrame:
    one_row = edges.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        F.posexplode(_to_array_literal(titles)).alias("index", "node")
    )


def click_depth(edges: DataFrame, num_entries: int = 15) -> DataFrame:
    """Return each page's nearest top entry page and click depth from it, or nulls if unreachable.

    A path's cost is encoded as its length times ``num_entries`` plus the alphabetical index of its
    entry page, so a single minimum both finds the depth and breaks ties.
    """
    titles = get_top_entry_pages(edges, num_entries)
    cost = F.col("cost")
    starts = _nodes(edges, titles).select(
        "node", F.col("index").cast("bigint").alias("cost")
    )
    arcs = _build_link_arcs(edges).select(
        "src", "dst", F.lit(num_entries).cast("bigint").alias("length")
    )
    depths = compute_shortest_paths(arcs, starts, operator.add).select(
        F.col("node").alias("page"),
        (cost / num_entries).cast("int").alias("depth"),
        F.get(_to_array_literal(titles), (cost % num_entries).cast("int")).alias(
            "entry_page"
        ),
    )
    return navigation.pages(edges).join(depths, "page", "left")


def widest_funnels(edges: DataFrame) -> DataFrame:
    """Return the maximum completions of any funnel from the top entry page to each page.

    This widest path problem is solved as a shortest path problem, where a path's cost is the
    negated weight of its bottleneck link.
    """
    titles = get_top_entry_pages(edges, 1)
    start_page = F.lit(titles[0] if titles else None).cast("string")
    arcs = _build_link_arcs(edges)
    starts = _nodes(edges, titles).select("node", F.lit(-(2**63) + 1).alias("cost"))
    path_costs = compute_shortest_paths(
        arcs.selectExpr("src", "dst", "-weight AS length"), starts, F.greatest
    )
    direct_links = arcs.filter(F.col("src") == start_page).select(
        F.col("dst").alias("node"), "weight"
    )
    return (
        path_costs.filter(F.col("node") != start_page)
        .join(direct_links, "node", "left")
        .select(
            F.col("node").alias("page"),
            start_page.alias("start_page"),
            (-F.col("cost")).alias("completions"),
            F.zeroifnull("weight").alias("direct_transitions"),
        )
    )


def goal_reach(edges: DataFrame, goal: str | None, max_clicks: int = 10) -> DataFrame:
    """Return each page's probability of reaching ``goal`` within ``max_clicks`` clicks.

    Pages that cannot reach it in that many clicks are omitted. Probabilities propagate backwards
    from the goal, an absorbing state with a zero-length self-loop, so a reader who reaches it is
    counted exactly once.
    """
    goal_page = F.lit(goal).cast("string")
    is_exit = is_page("prev") & (F.col("curr") == EXIT_MARKER)
    transitions = (
        edges.filter(
            (navigation.is_between_pages() | is_exit) & (F.col("prev") != goal_page)
        )
        .groupBy("prev", "curr")
        .agg(F.sum("n").alias("weight"))
        .filter(F.col("weight") > 0)
    )
    out_weights = transitions.groupBy("prev").agg(F.sum("weight").alias("outbound"))
    reversed_arcs = lookup(
        transitions.filter(is_page("curr")), out_weights, ["prev"], "inner"
    ).select("curr", "prev", F.col("weight") / F.col("outbound"), F.lit(1))
    goal_node = _nodes(edges, [] if goal is None else [goal])
    self_loop = goal_node.select("node", "node", F.lit(1.0), F.lit(0))
    arcs = reversed_arcs.union(self_loop).toDF("src", "dst", "share", "length")

    state = goal_node.select(
        "node", F.lit(1.0).alias("probability"), F.lit(0).alias("min_clicks")
    )
    aggregates = [
        F.sum(F.col("probability") * F.col("share")).alias("probability"),
        F.min(F.col("min_clicks") + F.col("length")).alias("min_clicks"),
    ]
    with network(arcs) as graph:
        for _ in range(max_clicks):
            state = graph.gather(state, *aggregates)
        state = materialize(state)
    return state.select(
        F.col("node").alias("page"),
        goal_page.alias("goal_page"),
        "probability",
        "min_clicks",
    )
