"""Queries on the raw staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import logs, raw
from footfall.plans.sql_terms import (
    LOG_LINES,
    MESSAGES,
    RAW_ROWS,
    TOPIC_ROWS,
    integer_member,
    lenient_member,
    value_kind,
)
from footfall.runtime import save
from footfall.sources.datasets import DataDir, read_for_parsing, read_table


def raw_projection(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract typed project, page and views columns from each staged row."""
    return raw.select_pageview_fields(
        read_for_parsing(spark, data_dir, "pageviews_raw")
    )


RAW_PROJECTION_SQL = f"""
WITH {RAW_ROWS}
SELECT source_file, line_number, doc ->> '$.project' AS project, doc ->> '$.page' AS page,
       {lenient_member("doc", "views")} AS views
FROM raw_rows
"""


def load_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the raw table's row counts and maximum offsets, and the session table's row count."""
    return raw.load_audit(
        read_table(spark, data_dir, "pageviews_raw"),
        "pageviews_raw",
        read_table(spark, data_dir, "session_metrics"),
        "session_metrics",
    )


LOAD_AUDIT_SQL = """
SELECT if(source_file IS NULL, 'table', 'raw_source') AS scope,
       coalesce(source_file, 'pageviews_raw') AS name, count(*) AS rows_loaded,
       max(line_number) AS max_offset,
       count(DISTINCT (source_file, source_partition, line_number)) AS positions,
       max(ingested_at) AS last_load
FROM pageviews_raw GROUP BY ROLLUP (source_file)
UNION ALL
SELECT 'table', 'session_metrics', count(*), NULL, NULL, max(loaded_at) FROM session_metrics
"""


def raw_replay_dedupe(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write deduplicated raw rows to ``output``, keeping the latest load per line or offset."""
    return save(
        raw.deduplicate_replays(read_table(spark, data_dir, "pageviews_raw")), output
    )


RAW_REPLAY_DEDUPE_SQL = """
SELECT source_file, source_partition, line_number, raw, ingested_at,
       count(*) OVER copies AS copies
FROM pageviews_raw
WINDOW copies AS (PARTITION BY source_file, source_partition, line_number,
                  if(source_file LIKE 'kafka:%' AND source_partition IS NULL, raw, NULL))
QUALIFY row_number() OVER (copies ORDER BY ingested_at DESC, raw DESC) = 1
"""


def raw_schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the JSON fields and value types staged each day, flagging first occurrences."""
    return raw.detect_schema_drift(read_for_parsing(spark, data_dir, "pageviews_raw"))


RAW_SCHEMA_DRIFT_SQL = f"""
WITH {RAW_ROWS},
objects AS (
    SELECT doc, ingested_at::DATE AS load_day, count(*) OVER (PARTITION BY load_day) AS day_rows
    FROM raw_rows WHERE json_type(doc) = 'OBJECT'),
shapes AS (
    SELECT load_day, m.key AS member_name, {value_kind("m.type")} AS value_kind,
           count(*) AS row_count, count(*) / max(day_rows) AS share
    FROM objects, LATERAL json_each(doc) m GROUP BY ALL)
SELECT *, load_day = min(load_day) OVER (PARTITION BY member_name, value_kind) AS is_new FROM shapes
"""


def raw_offset_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find topic offset ranges that are missing from the raw table and must be replayed."""
    return raw.find_offset_gaps(
        read_for_parsing(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "pageviews_raw"),
    )


RAW_OFFSET_GAPS_SQL = f"""
WITH {MESSAGES}, {TOPIC_ROWS},
marked AS (
    SELECT topic, msg_partition, msg_offset, staged,
           count(staged) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset DESC) AS ahead
    FROM messages
    LEFT JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, true AS staged FROM topic_rows)
    USING (topic, msg_partition, msg_offset)
    WHERE payload IS NOT NULL)
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, if(ahead > 0, 'lost', 'pending') AS kind
FROM marked WHERE staged IS NULL GROUP BY topic, msg_partition, ahead
"""


def raw_log_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each log file's records against the raw table and recommend an action."""
    records = logs.filter_records(
        logs.number_lines(read_table(spark, data_dir, "pageview_lines"))
    )
    return raw.reconcile_logs(
        records, read_for_parsing(spark, data_dir, "pageviews_raw")
    )


RAW_LOG_RECONCILIATION_SQL = f"""
WITH {LOG_LINES}, {RAW_ROWS},
compared AS (
    SELECT source_file, line_number, bool_and(
               (project, page, views, bytes) IS NOT DISTINCT FROM (
                   r.doc ->> '$.project', r.doc ->> '$.page', {integer_member("r.doc", "views")},
                   {integer_member("r.doc", "bytes")})) FILTER (raw IS NOT NULL) AS same
    FROM log_records LEFT JOIN raw_rows r USING (source_file, line_number) GROUP BY ALL),
staged AS (SELECT source_file, count(*) AS size FROM pageviews_raw GROUP BY ALL)
SELECT source_file, count(*) AS records, count(*) FILTER (same) AS matching,
       count(*) FILTER (NOT same) AS differing, count(*) - count(same) AS unstaged,
       coalesce(size, 0) - count(same) AS surplus_rows,
       CASE WHEN size IS NULL THEN 'stage' WHEN size = matching AND size = records THEN 'none'
            ELSE 'restage' END AS advice
FROM compared LEFT JOIN staged USING (source_file) GROUP BY source_file, size
"""
