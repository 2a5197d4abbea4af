"""Queries on navigation dumps, as loaded edges or raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import dumps, navigation
from footfall.operators.dashboards import DEFAULT_FUNNEL_STEPS
from footfall.plans.sql_terms import DUMP_LINES, ENTRY_MARKERS, LINKS, MARKERS, PAGES
from footfall.sources.datasets import DataDir, read_table

ROW_CAPS = (5_000, 50_000, 200_000)
_MONTH = ("dump_month",)


def edge_overview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count edges, distinct pages, distinct referrers and total transitions per monthly dump."""
    return navigation.summarize_edges(read_table(spark, data_dir, "nav_edges"), _MONTH)


EDGE_OVERVIEW_SQL = """
SELECT dump_month, count(*) AS edges, count(DISTINCT curr) AS pages,
       count(DISTINCT prev) AS referrers, sum(n)::BIGINT AS transitions
FROM nav_edges GROUP BY ALL
"""


def edge_row_cap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each dump's summary metrics at the minimum, default and maximum row caps."""
    edges = read_table(spark, data_dir, "nav_edges")
    return navigation.summarize_edges_by_cap(edges, ROW_CAPS, _MONTH)


EDGE_ROW_CAP_SQL = """
SELECT dump_month, row_cap, count(*) AS edges, max(edge_id) AS last_edge_id,
       count(DISTINCT curr) AS pages, count(DISTINCT prev) AS referrers,
       sum(n)::BIGINT AS transitions
FROM (SELECT *, row_number() OVER (PARTITION BY dump_month ORDER BY edge_id) AS place,
             unnest([5000, 50000, 200000]) AS row_cap FROM nav_edges)
WHERE place <= row_cap GROUP BY ALL
"""


def edge_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the first 20 rows of each dump, in file order."""
    return navigation.preview(read_table(spark, data_dir, "nav_edges"), by=_MONTH)


EDGE_PREVIEW_SQL = """
SELECT dump_month, row_number() OVER (PARTITION BY dump_month ORDER BY edge_id)::INT AS position,
       edge_id, prev, curr, type, n
FROM nav_edges QUALIFY position <= 20
"""


def top_entry_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each month's top 15 landing pages by visits from outside the site."""
    return navigation.top_entries(read_table(spark, data_dir, "nav_edges"), by=_MONTH)


TOP_ENTRY_PAGES_SQL = f"""
SELECT dump_month,
       row_number() OVER (PARTITION BY dump_month ORDER BY sum(n) DESC, curr)::INT AS position,
       curr, sum(n)::BIGINT AS visits
FROM nav_edges WHERE prev IN {ENTRY_MARKERS} AND curr IS NOT NULL
GROUP BY dump_month, curr QUALIFY position <= 15
"""


def top_dropoff_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each month's top 15 pages by exit count."""
    return navigation.top_dropoffs(read_table(spark, data_dir, "nav_edges"), by=_MONTH)


TOP_DROPOFF_PAGES_SQL = """
SELECT dump_month,
       row_number() OVER (PARTITION BY dump_month ORDER BY sum(n) DESC, prev)::INT AS position,
       prev, sum(n)::BIGINT AS exits
FROM nav_edges WHERE curr = 'other-other' AND prev IS NOT NULL
GROUP BY dump_month, prev QUALIFY position <= 15
"""


def top_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each month's top 20 edges by transition count."""
    return navigation.top_transitions(
        read_table(spark, data_dir, "nav_edges"), by=_MONTH
    )


TOP_TRANSITIONS_SQL = """
SELECT dump_month, row_number() OVER (
           PARTITION BY dump_month
           ORDER BY n DESC, prev NULLS FIRST, curr NULLS FIRST, type NULLS FIRST)::INT AS position,
       prev, curr, type, n
FROM nav_edges QUALIFY position <= 20
"""


def funnel_candidate_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 1,000 funnel candidates by inbound traffic, flagging the default steps."""
    candidates = navigation.top_inbound_pages(read_table(spark, data_dir, "nav_edges"))
    return candidates.withColumn(
        "default_step", F.col("position") <= DEFAULT_FUNNEL_STEPS
    )


FUNNEL_CANDIDATE_PAGES_SQL = """
SELECT *, position <= 3 AS default_step
FROM (SELECT row_number() OVER (ORDER BY sum(n) DESC, curr)::INT AS position, curr,
             sum(n)::BIGINT AS inbound
      FROM nav_edges WHERE curr IS NOT NULL GROUP BY curr)
WHERE position <= 1000
"""


def top_next_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the three most frequent next pages for each page."""
    return navigation.top_next_pages(read_table(spark, data_dir, "nav_edges"))


TOP_NEXT_PAGES_SQL = f"""
WITH {LINKS}
SELECT prev AS page,
       row_number() OVER (PARTITION BY prev ORDER BY weight DESC, curr)::INT AS position,
       curr AS next_page, weight AS transitions,
       weight / sum(weight) OVER (PARTITION BY prev) AS share
FROM links QUALIFY position <= 3
"""


def page_traffic_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each page's inbound traffic by source, outbound traffic and exit rate."""
    return navigation.compute_traffic_balance(read_table(spark, data_dir, "nav_edges"))


PAGE_TRAFFIC_BALANCE_SQL = f"""
WITH {PAGES},
inbound AS (
    SELECT page,
           sum(if(prev = 'other-search', n, 0))::BIGINT AS from_search,
           sum(if(prev = 'other-empty', n, 0))::BIGINT AS from_empty,
           sum(if(prev = 'other-external', n, 0))::BIGINT AS from_external,
           sum(if(prev = 'other-internal', n, 0))::BIGINT AS from_internal,
           sum(if(prev NOT IN {MARKERS}, n, 0))::BIGINT AS from_pages,
           sum(if(prev <> 'other-other', 0, coalesce(n, 0)))::BIGINT AS from_unknown
    FROM all_pages LEFT JOIN nav_edges ON curr = page GROUP BY page),
outbound AS (
    SELECT page, sum(if(curr NOT IN {MARKERS}, n, 0))::BIGINT AS to_pages,
           sum(if(curr = 'other-other', n, 0))::BIGINT AS exits
    FROM all_pages LEFT JOIN nav_edges ON prev = page GROUP BY page)
SELECT *, exits / nullif(exits + to_pages, 0) AS exit_rate FROM inbound JOIN outbound USING (page)
"""


def edge_month_movers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top new, removed, growing and declining edges by month-over-month change."""
    return navigation.top_monthly_changes(read_table(spark, data_dir, "nav_edges"))


EDGE_MONTH_MOVERS_SQL = """
WITH months AS (
    SELECT dump_month, lag(dump_month) OVER (ORDER BY dump_month) AS earlier
    FROM nav_edges GROUP BY dump_month QUALIFY earlier IS NOT NULL),
sums AS (
    SELECT dump_month AS of_month, prev, curr, sum(n)::BIGINT AS n FROM nav_edges
    WHERE prev IS NOT NULL AND curr IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT dump_month, prev, curr, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
           CASE WHEN b.n IS NULL THEN 'new' WHEN a.n IS NULL THEN 'gone'
                WHEN a.n > b.n THEN 'up' WHEN a.n < b.n THEN 'down' END AS movement
    FROM (SELECT * FROM months JOIN sums ON of_month = earlier) b
    FULL JOIN (SELECT * FROM months JOIN sums ON of_month = dump_month) a
    USING (dump_month, prev, curr))
SELECT dump_month, movement,
       row_number() OVER (PARTITION BY dump_month, movement
                          ORDER BY abs(n_after - n_before) DESC, prev, curr)::INT AS position,
       prev, curr, n_before, n_after,
       count(*) OVER (PARTITION BY dump_month, movement) AS movement_pairs
FROM moves WHERE movement IS NOT NULL QUALIFY position <= 25
"""


def edge_weighted_sample(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a small, deterministic edge sample whose ``scaled_n`` preserves traffic totals."""
    return navigation.weighted_sample(read_table(spark, data_dir, "nav_edges"))


def edge_dump_validation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each dump file before loading, reporting error counts and the first bad line."""
    return dumps.build_validation_report(read_table(spark, data_dir, "edge_lines"))


EDGE_DUMP_VALIDATION_SQL = f"""
WITH {DUMP_LINES}
SELECT source_file, count(n) AS valid_lines, count(*) FILTER (empty) AS empty_lines,
       count(*) FILTER (NOT empty AND field_count <> 4) AS bad_field_count,
       count(*) FILTER (field_count = 4 AND n IS NULL) AS bad_integer,
       count(n) FILTER (prev IS NULL OR curr IS NULL) AS null_endpoints,
       count(n) - count(DISTINCT (prev, curr)) FILTER (n IS NOT NULL) AS repeated_pairs,
       min(line_pos) FILTER (NOT empty AND n IS NULL) AS first_bad_pos,
       valid_lines > 0 AND first_bad_pos IS NULL AS sound
FROM dump_lines GROUP BY source_file
"""
