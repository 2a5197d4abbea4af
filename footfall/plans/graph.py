"""Queries on the graph of links between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.graph import communities, components, embeddings, rank, reach, similarity
from footfall.operators import navigation
from footfall.plans.sql_terms import LINKS
from footfall.sources.datasets import DataDir, read_table


def _links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return navigation.links(read_table(spark, data_dir, "nav_edges"))


def page_rank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute PageRank with links weighted by observed traffic."""
    return rank.compute_page_rank(_links(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the distance in clicks from the top entry pages to each reachable page."""
    return reach.click_depth(read_table(spark, data_dir, "nav_edges"))


def widest_funnels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the maximum completions of any funnel from the top entry page to each goal page."""
    return reach.widest_funnels(read_table(spark, data_dir, "nav_edges"))


def goal_reach_probability(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each page's probability of reaching the most common funnel goal within ten clicks."""
    goal = reach.get_most_common_goal(read_table(spark, data_dir, "funnel_defs"))
    return reach.goal_reach(read_table(spark, data_dir, "nav_edges"), goal)


def navigation_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the connected components of the navigation graph."""
    return components.components(read_table(spark, data_dir, "nav_edges"))


def navigation_communities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect communities of related pages whose navigation traffic is mostly internal."""
    return communities.detect_communities(read_table(spark, data_dir, "nav_edges"))


def page_embeddings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Embed each linked page so that pages on similar navigation paths have similar vectors."""
    return embeddings.compute_page_embeddings(_links(spark, data_dir))


def similar_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find pairs of pages whose referrer sets have high Jaccard similarity."""
    return similarity.similar_pages(_links(spark, data_dir))


SIMILAR_PAGES_SQL = f"""
WITH {LINKS},
referred AS (SELECT *, count(*) OVER (PARTITION BY curr) AS size FROM links QUALIFY size >= 5)
SELECT a.curr AS page_a, b.curr AS page_b, count(*) AS shared_referrers,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM referred a JOIN referred b ON a.prev = b.prev AND a.curr < b.curr
GROUP BY ALL HAVING similarity >= 0.5
"""
