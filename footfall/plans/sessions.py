"""Queries that sessionize topic events or report on stored sessions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import sessions as session_jobs
from footfall.operators import session_reports, sessions, sketches
from footfall.plans.sql_terms import MESSAGES, SESSIONS, assign_span_groups
from footfall.plans.topic import topic_typed_events
from footfall.runtime import save
from footfall.sources.datasets import DataDir, read_table
from footfall.sources.tables import temporary_view

REPORT_TIME = datetime(2024, 1, 31, tzinfo=UTC)
"""Fixed as-of time that makes reports on a data directory reproducible."""

GAP_MINUTES = (1, 5, 10, 30, 60)
LOOKBACK_HOURS = (1, 24, 72)
ROW_LIMITS = (100, 500, 2000)

_NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
_NEWEST_FIRST = """ranked AS (
    SELECT row_number() OVER (ORDER BY session_start DESC, project, session_end, events,
                              total_views NULLS FIRST, total_bytes NULLS FIRST)::INT AS position,
           * EXCLUDE (loaded_at)
    FROM session_metrics)"""


def sessions_batch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sessionize the entire retained topic, including late events and open sessions."""
    return sessions.sessionize(topic_typed_events(spark, data_dir))


SESSIONS_BATCH_SQL = f"""
WITH {SESSIONS}
SELECT * FROM sessions
"""


def session_gap_sweep(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare session counts and lengths across inactivity gaps to help tune the threshold."""
    return sessions.compare_session_gaps(
        topic_typed_events(spark, data_dir), GAP_MINUTES
    )


SESSION_GAP_SWEEP_SQL = f"""
WITH {MESSAGES},
tried AS (
    SELECT *, event_ts AS session_start, event_ts + to_minutes(gap_minutes) AS session_end
    FROM (SELECT project, event_ts, unnest([1, 5, 10, 30, 60]) AS gap_minutes FROM typed_events)),
sized AS (
    SELECT gap_minutes, project, count(*) AS size,
           epoch_ms(max(event_ts)) - epoch_ms(min(event_ts)) AS active_ms
    FROM ({assign_span_groups("tried", "gap_minutes, project")}) GROUP BY gap_minutes, project, chain)
SELECT gap_minutes, project, count(*) AS sessions,
       count(*) FILTER (size = 1) AS single_event_sessions, max(size) AS max_events,
       avg(size) AS mean_events, avg(active_ms) / 1000 AS mean_active_seconds
FROM sized GROUP BY ALL
"""


def session_page_detail(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each session's entry page, exit page, most viewed page and distinct page count."""
    return sessions.summarize_session_pages(topic_typed_events(spark, data_dir))


SESSION_PAGE_DETAIL_SQL = f"""
WITH {SESSIONS}
SELECT project, min(event_ts) AS session_start, count(*) AS events,
       first(page ORDER BY event_ts, topic, msg_partition, msg_offset) FILTER (named) AS entry_page,
       last(page ORDER BY event_ts, topic, msg_partition, msg_offset) FILTER (named) AS exit_page,
       count(DISTINCT page) AS pages,
       first(page ORDER BY page_views DESC, page) FILTER (named) AS top_page,
       (max(page_views) FILTER (named))::BIGINT AS top_page_views
FROM (SELECT *, page IS NOT NULL AS named,
             sum(views) OVER (PARTITION BY project, chain, page) AS page_views FROM session_events)
GROUP BY project, chain
"""


def latest_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest 20 stored sessions, regardless of age."""
    return session_reports.get_latest_sessions(
        read_table(spark, data_dir, "session_metrics")
    )


LATEST_SESSIONS_SQL = f"""
WITH {_NEWEST_FIRST}
SELECT * FROM ranked WHERE position <= 20
"""


def recent_sessions(
    spark: SparkSession, data_dir: DataDir, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest 500 stored sessions from the last 24 hours."""
    return session_reports.get_recent_sessions(
        read_table(spark, data_dir, "session_metrics"), now
    )


RECENT_SESSIONS_SQL = f"""
WITH {_NEWEST_FIRST}
SELECT * FROM ranked WHERE position <= 500 AND session_start >= {_NOW} - INTERVAL 24 HOUR
"""


def session_summary(
    spark: SparkSession, data_dir: DataDir, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute dashboard totals for each lookback window and row limit, including no limit."""
    sessions_df = read_table(spark, data_dir, "session_metrics")
    return session_reports.compute_totals_by_setting(
        sessions_df, now, LOOKBACK_HOURS, ROW_LIMITS
    )


SESSION_SUMMARY_SQL = f"""
WITH {_NEWEST_FIRST},
settings AS (
    SELECT lookback_hours, unnest([100, 500, 2000, 0]) AS row_limit
    FROM (SELECT unnest([1, 24, 72]) AS lookback_hours))
SELECT lookback_hours, row_limit, count(position) AS sessions,
       coalesce(sum(events), 0)::BIGINT AS events,
       coalesce(sum(total_views), 0)::BIGINT AS total_views,
       coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes
FROM settings LEFT JOIN ranked
  ON session_start >= {_NOW} - to_hours(lookback_hours) AND (row_limit = 0 OR position <= row_limit)
GROUP BY ALL
"""


def session_dashboard(
    spark: SparkSession, data_dir: DataDir, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the totals, hourly trend and top projects for the latest stored sessions."""
    with temporary_view(read_table(spark, data_dir, "session_metrics")) as view_name:
        return session_jobs.session_dashboard(spark, view_name, now=now)


SESSION_DASHBOARD_SQL = f"""
WITH shown AS (SELECT *, date_trunc('hour', session_start) AS began FROM ({RECENT_SESSIONS_SQL})),
hours AS (
    SELECT unnest(generate_series(min(began), max(began), INTERVAL 1 HOUR)) AS began FROM shown)
SELECT 'summary' AS section, unnest([1, 2, 3, 4]) AS position,
       unnest(['sessions', 'events', 'views', 'bytes']) AS label,
       unnest([count(*), coalesce(sum(events), 0), coalesce(sum(total_views), 0),
               coalesce(sum(total_bytes), 0)])::BIGINT AS amount
FROM shown
UNION ALL
SELECT 'trend', row_number() OVER (ORDER BY began)::INT, strftime(began, '%Y-%m-%d %H:00'),
       coalesce(sum(events), 0)::BIGINT
FROM hours LEFT JOIN shown USING (began) GROUP BY began
UNION ALL
SELECT 'project', row_number() OVER (ORDER BY sum(events) DESC, project)::INT AS place, project,
       sum(events)::BIGINT
FROM shown GROUP BY project QUALIFY place <= 10
"""


def project_hourly_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a gap-filled hourly time series of session events for each project."""
    return session_reports.compute_project_trends(
        read_table(spark, data_dir, "session_metrics")
    )


PROJECT_HOURLY_TREND_SQL = """
WITH began AS (SELECT *, date_trunc('hour', session_start) AS hour_start FROM session_metrics),
hours AS (
    SELECT project,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM began GROUP BY project)
SELECT *, (sum(total_events) OVER (
              PARTITION BY project ORDER BY hour_start ROWS 23 PRECEDING))::BIGINT AS events_24h
FROM (SELECT project, hour_start, count(events) AS sessions,
             coalesce(sum(events), 0)::BIGINT AS total_events
      FROM hours LEFT JOIN began USING (project, hour_start) GROUP BY ALL)
"""


def session_compaction(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Deduplicate retried writes, merge overlapping sessions and write the result to ``output``."""
    return save(
        sessions.compact(read_table(spark, data_dir, "session_metrics")), output
    )


SESSION_COMPACTION_SQL = f"""
WITH stored AS (
    SELECT * REPLACE (greatest(session_start, session_end) AS session_end)
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM session_metrics GROUP BY ALL))
SELECT project, min(session_start) AS session_start, max(session_end) AS session_end,
       sum(events)::BIGINT AS events, sum(total_views)::BIGINT AS total_views,
       sum(total_bytes)::BIGINT AS total_bytes, count(*) AS merged_rows,
       sum(copies - 1)::BIGINT AS retries_dropped
FROM ({assign_span_groups("stored")}) GROUP BY project, chain
"""


def session_concurrency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the number of projects with an active session and their peak concurrency per hour."""
    return session_reports.compute_concurrency(
        read_table(spark, data_dir, "session_metrics")
    )


SESSION_CONCURRENCY_SQL = f"""
WITH lasting AS (SELECT * FROM session_metrics WHERE session_end > session_start),
busy AS (
    SELECT project, min(session_start) AS began, max(session_end) AS ended
    FROM ({assign_span_groups("lasting")}) GROUP BY project, chain),
hours AS (
    SELECT unnest(range(date_trunc('hour', min(began)), max(ended), INTERVAL 1 HOUR)) AS hour_start
    FROM busy),
active AS (
    SELECT hour_start, count(DISTINCT project) AS active_projects
    FROM hours LEFT JOIN busy ON began < hour_start + INTERVAL 1 HOUR AND ended > hour_start
    GROUP BY hour_start),
levels AS (
    SELECT instant, count(project) AS running
    FROM (SELECT began AS instant FROM busy UNION SELECT hour_start FROM hours)
    LEFT JOIN busy ON began <= instant AND ended > instant GROUP BY instant)
SELECT hour_start, active_projects, max(running) AS peak_projects,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM active JOIN levels ON date_trunc('hour', instant) = hour_start GROUP BY ALL
"""


def session_write_delays(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report daily write latency and retry counts for completed sessions."""
    return session_reports.compute_write_latency(
        read_table(spark, data_dir, "session_metrics")
    )


SESSION_WRITE_DELAYS_SQL = """
SELECT session_end::DATE AS end_day, count(*) AS sessions,
       sum(writes - 1)::BIGINT AS retried_writes,
       count(*) FILTER (delay_ms > 20 * 60000) AS overdue, avg(delay_ms) AS mean_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS writes,
             min(epoch_ms(loaded_at) - epoch_ms(session_end)) AS delay_ms
      FROM session_metrics GROUP BY ALL)
GROUP BY end_day
"""


def approx_session_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the median and tail quantiles of session length, events and views per project."""
    return sketches.estimate_session_quantiles(
        read_table(spark, data_dir, "session_metrics")
    )
