"""Queries on pageview log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.json_values import FIELD_NAMES
from footfall.jobs.logs import quarantine_rejects
from footfall.operators import logs, profiles, sketches, traffic
from footfall.plans.sql_terms import ENTRY_MARKERS, FILE_HOUR, LOG_LINES, MARKERS
from footfall.runtime import save
from footfall.sources.datasets import DataDir, read_for_parsing, read_table

RECORD_CAPS = (100, 20_000, 50_000)


def _read_parsed_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return logs.parse_lines(read_for_parsing(spark, data_dir, "pageview_lines"))


def _read_numbered_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return logs.parse_lines(
        logs.number_lines(read_table(spark, data_dir, "pageview_lines"))
    )


def _records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return logs.filter_records(read_for_parsing(spark, data_dir, "pageview_lines"))


def log_parse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the line number, parse outcome and typed fields of each non-blank log line."""
    return _read_numbered_lines(spark, data_dir).select(
        "source_file", "line_number", "outcome", *FIELD_NAMES
    )


LOG_PARSE_SQL = f"""
WITH {LOG_LINES}
SELECT source_file, line_number, outcome, project, page, views, bytes FROM log_lines
"""


def log_ingest_counters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count lines read, records accepted and parse errors per log file."""
    return logs.compute_ingest_counters(_read_parsed_lines(spark, data_dir))


LOG_INGEST_COUNTERS_SQL = f"""
WITH {LOG_LINES}
SELECT source_file, count(*) - count(outcome) AS blank_lines, count(outcome) AS lines_read,
       count(*) FILTER (outcome = 'json') AS json_records,
       count(*) FILTER (outcome = 'positional') AS positional_records,
       count(*) FILTER (outcome = 'not_an_object') AS not_an_object,
       count(*) FILTER (outcome = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (outcome = 'bad_integer') AS bad_integer,
       count(*) FILTER (NOT is_record) AS parse_errors
FROM pageview_lines LEFT JOIN log_lines USING (source_file, line_pos) GROUP BY source_file
"""


def log_reject_samples(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Quarantine all unparseable lines in ``output`` and return the first three per file."""
    return quarantine_rejects(_read_numbered_lines(spark, data_dir), output)


LOG_REJECT_SAMPLES_SQL = f"""
WITH {LOG_LINES}
SELECT source_file, line_number, outcome AS reason, line[:100] AS sample_text,
       tokens::INT AS tokens, count(*) OVER (PARTITION BY source_file) AS file_rejects
FROM log_lines WHERE NOT is_record
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_number) <= 3
"""


def log_record_cap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report ingestion progress per log file at each record limit in ``RECORD_CAPS``."""
    return logs.compute_progress_by_cap(
        _read_parsed_lines(spark, data_dir), RECORD_CAPS
    )


LOG_RECORD_CAP_SQL = f"""
WITH {LOG_LINES}
SELECT source_file, record_cap, count(*) FILTER (is_record) AS records,
       count(*) FILTER (NOT is_record) AS parse_errors, count(outcome) AS lines_read,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       last(page ORDER BY line_pos) FILTER (is_record) AS last_page
FROM (SELECT *, unnest([100, 20000, 50000]) AS record_cap,
             count(*) FILTER (is_record) OVER (
                 PARTITION BY source_file ORDER BY line_pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS accepted
      FROM pageview_lines LEFT JOIN log_lines USING (source_file, line_pos))
WHERE accepted < record_cap GROUP BY ALL
"""


def log_field_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile missing, null and mistyped values per log file and field."""
    return profiles.compute_field_quality(_read_parsed_lines(spark, data_dir))


LOG_FIELD_QUALITY_SQL = f"""
WITH {LOG_LINES},
fields AS (
    SELECT *, unnest(['project', 'page', 'views', 'bytes']) AS field_name,
           unnest([project, page, views::VARCHAR, bytes::VARCHAR]) AS field
    FROM pageview_lines LEFT JOIN log_records USING (source_file, line_pos)),
typed AS (
    SELECT *, if(outcome = 'positional', if(field IS NULL, 'NULL', 'VARCHAR'),
                 json_type(doc, '$.' || field_name)) AS found
    FROM fields)
SELECT source_file, field_name, count(outcome) AS records, count(found) AS present,
       count(*) FILTER (found = 'NULL') AS null_values,
       count(*) FILTER (found <> 'NULL' AND
           if(field_name IN ('project', 'page'), found <> 'VARCHAR', field IS NULL)) AS mistyped,
       present * 100 / greatest(records, 1) AS present_pct,
       (present - null_values - mistyped) * 100 / greatest(records, 1) AS usable_pct
FROM typed GROUP BY source_file, field_name
"""


def log_feed_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report hourly coverage per log feed, flagging missing, unusable and low-volume hours."""
    return profiles.compute_feed_coverage(_read_parsed_lines(spark, data_dir))


LOG_FEED_COVERAGE_SQL = f"""
WITH {LOG_LINES},
delivered AS (
    SELECT regexp_replace(source_file, '/?[^/]*$', '') AS feed, {FILE_HOUR} AS hour_start,
           source_file, is_record
    FROM pageview_lines LEFT JOIN log_lines USING (source_file, line_pos)),
hours AS (
    SELECT feed,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM delivered GROUP BY feed)
SELECT *, CASE WHEN files = 0 THEN 'missing' WHEN records = 0 THEN 'unusable'
               WHEN records < median(nullif(records, 0)) OVER (PARTITION BY feed) / 4 THEN 'thin'
               ELSE 'ok' END AS status
FROM (SELECT feed, hour_start, count(DISTINCT source_file) AS files,
             count(*) FILTER (is_record) AS records, count(*) FILTER (NOT is_record) AS rejects
      FROM hours LEFT JOIN delivered USING (feed, hour_start) GROUP BY ALL)
"""


def pageview_rollup(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write hourly, daily and all-time traffic per project, plus a grand total, to ``output``."""
    return save(traffic.rollup_traffic(_records(spark, data_dir)), output)


PAGEVIEW_ROLLUP_SQL = f"""
WITH {LOG_LINES}
SELECT grain, if(grain = 'total', NULL, coalesce(project, 'unknown')) AS project, period_start,
       count(*) AS records, count(DISTINCT page) AS pages,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (SELECT *, unnest(['hour', 'day', 'project', 'total']) AS grain,
             unnest([file_hour, date_trunc('day', file_hour), NULL, NULL]) AS period_start
      FROM log_records)
WHERE file_hour IS NOT NULL OR grain IN ('project', 'total') GROUP BY 1, 2, 3
"""


def top_pages_per_project(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ten most viewed pages per project and day."""
    return traffic.top_pages_per_project(_records(spark, data_dir))


TOP_PAGES_PER_PROJECT_SQL = f"""
WITH {LOG_LINES}
SELECT project, view_day,
       row_number() OVER (PARTITION BY project, view_day ORDER BY total_views DESC, page)::INT
           AS position, page, total_views, hours_seen
FROM (SELECT project, file_hour::DATE AS view_day, page,
             coalesce(sum(views), 0)::BIGINT AS total_views,
             count(DISTINCT file_hour)::INT AS hours_seen
      FROM log_records WHERE file_hour IS NOT NULL AND project IS NOT NULL AND page IS NOT NULL
      GROUP BY ALL)
QUALIFY position <= 10
"""


def trending_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each day's top 50 pages by day-over-day view gain."""
    return traffic.find_trending_pages(_records(spark, data_dir))


TRENDING_PAGES_SQL = f"""
WITH {LOG_LINES},
daily AS (
    SELECT file_hour::DATE AS view_day, page, coalesce(sum(views), 0)::BIGINT AS total_views
    FROM log_records WHERE file_hour IS NOT NULL AND page IS NOT NULL GROUP BY ALL),
gains AS (
    SELECT d.*, coalesce(p.total_views, 0) AS previous_views, d.total_views - previous_views AS gain
    FROM daily d LEFT JOIN daily p ON p.page = d.page AND p.view_day = d.view_day - 1
    WHERE d.view_day - 1 IN (SELECT view_day FROM daily))
SELECT view_day,
       row_number() OVER (PARTITION BY view_day ORDER BY gain DESC, page)::INT AS position,
       page, total_views, previous_views, gain
FROM gains WHERE gain > 0 QUALIFY position <= 50
"""


def views_versus_navigation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare logged views to navigation traffic for every page found in either source."""
    edges = read_table(spark, data_dir, "nav_edges")
    return traffic.compare_views_to_navigation(_records(spark, data_dir), edges)


VIEWS_VERSUS_NAVIGATION_SQL = f"""
WITH {LOG_LINES},
logged AS (
    SELECT replace(page, ' ', '_') AS page, count(*) AS records, sum(views) AS total_views
    FROM log_records WHERE page IS NOT NULL GROUP BY 1),
navigated AS (
    SELECT replace(curr, ' ', '_') AS page, sum(n) AS inbound,
           sum(n) FILTER (prev IN {ENTRY_MARKERS}) AS entries
    FROM nav_edges WHERE curr NOT IN {MARKERS} GROUP BY 1)
SELECT page, CASE WHEN inbound IS NULL THEN 'logs_only'
                  WHEN records IS NULL THEN 'navigation_only' ELSE 'both' END AS presence,
       coalesce(records, 0) AS records, coalesce(total_views, 0)::BIGINT AS total_views,
       coalesce(inbound, 0)::BIGINT AS inbound, coalesce(entries, 0)::BIGINT AS entries
FROM logged FULL JOIN navigated USING (page)
"""


def approx_heavy_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find pages with at least 0.2% of all records, using a sketch instead of exact counts."""
    return sketches.find_heavy_hitter_pages(_records(spark, data_dir))
