"""Queries that run a streaming job over the retained topic and return its output table.

Each run reads the entire backlog before a watermark is set, so no message is treated as late. The
output table and checkpoint are temporary; use ``footfall.streaming`` for persistent runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.messages import POSITION_COLUMNS
from footfall.operators.sessions import SESSION_COLUMNS
from footfall.plans.sql_terms import FINAL_WATERMARK, MESSAGES, SESSIONS, TOPIC_ROWS
from footfall.plans.topic import retained_topic
from footfall.runtime import create_scratch_dir
from footfall.sources.datasets import SCHEMAS, DataDir, stream_parquet, table_path
from footfall.sources.tables import read_current, create_scratch_schema
from footfall.streaming import resends, sessions, silences, staging, windows
from footfall.streaming.runs import RunConfig


def _run_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: DataDir,
    **inputs: DataFrame,
) -> DataFrame:
    table_name = f"{create_scratch_schema(spark)}.output"
    run_config = RunConfig(checkpoint=create_scratch_dir(spark, "checkpoint"))
    query = job(
        spark, retained_topic(data_dir), table_name=table_name, run=run_config, **inputs
    )
    query.awaitTermination()
    return read_current(spark, table_name).drop("load_id", "day")


def stream_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run streaming sessionization and return the sessions closed by the final watermark."""
    return _run_to_completion(sessions.sessionize_topic, spark, data_dir).select(
        *SESSION_COLUMNS
    )


STREAM_SESSIONS_SQL = f"""
WITH {SESSIONS}
SELECT * FROM sessions WHERE session_end <= {FINAL_WATERMARK}
"""


def stream_hourly_traffic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate traffic from the topic by project for each closed hourly window."""
    return _run_to_completion(windows.hourly_traffic, spark, data_dir)


STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH {MESSAGES}
SELECT project, date_trunc('hour', event_ts) AS hour_start, count(*) AS events,
       sum(views)::BIGINT AS total_views, sum(bytes)::BIGINT AS total_bytes,
       count(DISTINCT page) AS pages
FROM typed_events WHERE hour_start + INTERVAL 1 HOUR <= {FINAL_WATERMARK} GROUP BY ALL
"""


def stream_sliding_top_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ten most viewed pages per one-hour window, sliding every 15 minutes."""
    return _run_to_completion(windows.sliding_top_pages, spark, data_dir)


STREAM_SLIDING_TOP_PAGES_SQL = f"""
WITH {MESSAGES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM typed_events WHERE page IS NOT NULL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY sum(views) DESC, page)::INT
           AS position, page, count(*) AS events, sum(views)::BIGINT AS total_views
FROM windowed WHERE window_start + INTERVAL 1 HOUR <= {FINAL_WATERMARK}
GROUP BY window_start, page QUALIFY position <= 10
"""


def stream_resend_dedupe(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate producer resends and return the remaining messages."""
    deduplicated_df = _run_to_completion(resends.drop_resends, spark, data_dir)
    return deduplicated_df.select(*POSITION_COLUMNS, "msg_time", "arrived_at")


STREAM_RESEND_DEDUPE_SQL = """
SELECT topic, msg_partition, msg_offset, msg_time, arrived_at FROM topic_messages
QUALIFY coalesce(lag(arrived_at) OVER (PARTITION BY topic, msg_key, msg_value, msg_time
                                       ORDER BY arrived_at, msg_partition, msg_offset)
                 < arrived_at - INTERVAL 60 MINUTE, true)
"""


def stream_silence_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each project's inactivity periods longer than an hour and when events resumed."""
    return _run_to_completion(silences.alert_on_silence, spark, data_dir)


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {MESSAGES}
SELECT *, epoch_ms(resumed_at) - epoch_ms(silent_since) AS silent_ms
FROM (SELECT project, event_ts AS silent_since,
             lead(event_ts) OVER (PARTITION BY project ORDER BY event_ts) AS resumed_at
      FROM typed_events)
WHERE silent_since + INTERVAL 60 MINUTE < coalesce(resumed_at, {FINAL_WATERMARK})
"""


def stream_staging_latency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count messages that reached the raw table within 30 minutes, per partition and hour."""
    raw_df = stream_parquet(
        spark, table_path(data_dir, "pageviews_raw"), SCHEMAS["pageviews_raw"]
    )
    latency_df = _run_to_completion(
        staging.watch_staging, spark, data_dir, raw_stream=raw_df
    )
    return staging.build_latency_report(latency_df)


STREAM_STAGING_LATENCY_SQL = f"""
WITH {MESSAGES}, {TOPIC_ROWS},
waits AS (
    SELECT topic, msg_partition, msg_offset, arrived_at,
           min(epoch_ms(ingested_at) - epoch_ms(arrived_at)) FILTER (
               ingested_at BETWEEN arrived_at AND arrived_at + INTERVAL 30 MINUTE) AS latency_ms
    FROM messages LEFT JOIN topic_rows USING (topic, msg_partition, msg_offset)
    WHERE payload IS NOT NULL GROUP BY ALL)
SELECT topic, msg_partition, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS messages,
       count(latency_ms) AS on_time, count(*) - count(latency_ms) AS missed,
       max(latency_ms) AS max_latency_ms
FROM waits GROUP BY ALL
"""
