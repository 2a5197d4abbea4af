"""Queries on the retained topic and its consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.topic import (
    export_topic,
    read_commits,
    read_export,
    resume_consumer_groups,
)
from footfall.operators import consumers, messages, rewinds, sketches, topic_health
from footfall.plans.sql_terms import MESSAGES, TOPIC_ROWS, integer_member, value_kind
from footfall.runtime import save, create_scratch_dir
from footfall.sources.datasets import DataDir, read_for_parsing, read_table, table_path
from footfall.sources.topics import FolderTopic

DELAY_MINUTES = (1, 5, 15, 60, 360, 1440)


def retained_topic(data_dir: DataDir) -> FolderTopic:
    """Return a topic backed by the data directory's ``topic_messages`` table."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def topic_typed_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse messages into the typed, timestamped pageview events used for sessionization."""
    return messages.parse_events(read_for_parsing(spark, data_dir, "topic_messages"))


TOPIC_TYPED_EVENTS_SQL = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (arrived_at) FROM typed_events
"""


def topic_dead_letters(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be sessionized in ``output`` and return their metadata."""
    dead_letters = messages.get_dead_letters(
        read_for_parsing(spark, data_dir, "topic_messages")
    )
    return save(dead_letters, output).drop("msg_key", "msg_value")


TOPIC_DEAD_LETTERS_SQL = f"""
WITH {MESSAGES}
SELECT topic, msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_value'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) = 'VARCHAR' AND payload IS NOT NULL THEN 'wrapped'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object' ELSE 'no_project' END AS reason,
       reason IN ('wrapped', 'no_project') AS stageable,
       octet_length(msg_value)::INT AS value_bytes
FROM messages ANTI JOIN typed_events USING (topic, msg_partition, msg_offset)
"""


def topic_export_jsonl(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Export the topic to ``output`` as JSON Lines, and read the export back."""
    output = output or create_scratch_dir(spark, "export")
    return read_export(
        spark, export_topic(spark, retained_topic(data_dir), output).path
    )


TOPIC_EXPORT_JSONL_SQL = f"""
WITH {MESSAGES}
SELECT topic, msg_partition, msg_offset, epoch_ms(msg_time) AS timestamp_ms, key_text AS msg_key,
       {value_kind("json_type(doc)")} AS value_kind, doc ->> '$.project' AS project,
       {integer_member("doc", "views")} AS views,
       translate(doc, chr(10) || chr(13), '  ') AS value_json
FROM messages WHERE doc IS NOT NULL
"""


def topic_partition_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the message count, offset range, offset gaps and key skew of each partition."""
    return topic_health.audit_partitions(read_table(spark, data_dir, "topic_messages"))


TOPIC_PARTITION_AUDIT_SQL = """
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, last_offset - first_offset + 1 - messages AS missing_offsets,
       messages - count(key_text) AS missing_keys, count(DISTINCT key_text) AS distinct_keys,
       first(key_text ORDER BY uses DESC, key_text) AS top_key, max(uses) AS top_key_messages
FROM (SELECT *, count(key_text) OVER (PARTITION BY topic, msg_partition, key_text) AS uses
      FROM (SELECT *, nullif(try(decode(msg_key)), '') AS key_text FROM topic_messages))
GROUP BY topic, msg_partition
"""


def topic_key_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count payloads that are not keyed by their page or title, per partition and day."""
    return topic_health.audit_message_keys(
        read_for_parsing(spark, data_dir, "topic_messages")
    )


TOPIC_KEY_AUDIT_SQL = f"""
WITH {MESSAGES}
SELECT topic, msg_partition, arrived_at::DATE AS arrival_day, count(*) AS payloads,
       count(*) FILTER (NOT bad) AS right_keys,
       count(*) FILTER (bad AND key_text IS NULL) AS missing_keys,
       count(key_text) FILTER (bad) AS wrong_keys, min(msg_offset) FILTER (bad) AS first_bad_offset
FROM (SELECT *, key_text IS DISTINCT FROM coalesce(nullif(payload ->> '$.page', ''),
                                                   nullif(payload ->> '$.title', '')) AS bad
      FROM messages WHERE payload IS NOT NULL)
GROUP BY ALL
"""


def topic_outages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect periods when the topic received less than 20% of its median traffic."""
    return topic_health.detect_outages(read_table(spark, data_dir, "topic_messages"))


TOPIC_OUTAGES_SQL = """
WITH arrivals AS (
    SELECT topic, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS began, msg_offset
    FROM topic_messages),
periods AS (
    SELECT topic, [min(began), max(began)] AS edges,
           unnest(generate_series(min(began), max(began), INTERVAL 15 MINUTE)) AS began
    FROM arrivals GROUP BY topic),
quiet AS (
    SELECT topic, began, count(msg_offset) AS arrived,
           median(count(msg_offset)) OVER (PARTITION BY topic) AS usual
    FROM periods LEFT JOIN arrivals USING (topic, began) GROUP BY topic, began, edges
    QUALIFY arrived < usual * 0.2 AND NOT list_contains(edges, began))
SELECT topic, min(began) AS outage_start, max(began) + INTERVAL 15 MINUTE AS outage_end,
       sum(arrived)::BIGINT AS messages, sum(usual) AS usual_messages
FROM (SELECT *, epoch(began) / 900 - rank() OVER (PARTITION BY topic ORDER BY began) AS run
      FROM quiet)
GROUP BY topic, run
"""


def topic_lateness_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how much traffic each candidate watermark delay would treat as late."""
    events = messages.parse_events(
        read_for_parsing(spark, data_dir, "topic_messages"), "arrived_at"
    )
    return topic_health.profile_lateness(events, DELAY_MINUTES)


TOPIC_LATENESS_PROFILE_SQL = f"""
WITH {MESSAGES},
lags AS (
    SELECT *, epoch_ms(max(event_ts) OVER (
                  ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - epoch_ms(event_ts) AS lag_ms
    FROM typed_events)
SELECT delay_minutes, (SELECT count(*) FROM lags) AS events, count(lag_ms) AS late_events,
       coalesce(sum(views), 0)::BIGINT AS late_views, count(DISTINCT project) AS late_projects
FROM (SELECT unnest([1, 5, 15, 60, 360, 1440]) AS delay_minutes)
LEFT JOIN lags ON lag_ms > delay_minutes * 60000 GROUP BY delay_minutes
"""


def topic_group_lag(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the current and peak lag of each consumer group, per partition."""
    commits = read_table(spark, data_dir, "group_offsets")
    return consumers.compute_consumer_lag(
        commits, read_table(spark, data_dir, "topic_messages")
    )


TOPIC_GROUP_LAG_SQL = """
WITH arrivals AS (
    SELECT topic, msg_partition, arrived_at AS committed_at,
           max(max(msg_offset)) OVER (PARTITION BY topic, msg_partition ORDER BY arrived_at) + 1
               AS end_then
    FROM topic_messages GROUP BY topic, msg_partition, arrived_at),
lags AS (
    SELECT *, greatest(end_then - next_offset, 0) AS behind
    FROM (SELECT DISTINCT * FROM group_offsets)
    ASOF LEFT JOIN arrivals USING (topic, msg_partition, committed_at)),
ends AS (SELECT topic, msg_partition, max(end_then) AS end_offset FROM arrivals GROUP BY ALL)
SELECT group_name, topic, msg_partition, count(*) AS commits,
       last(next_offset ORDER BY committed_at, next_offset) AS current_offset, end_offset,
       if(end_offset < current_offset, 0, end_offset - current_offset) AS current_lag,
       max(behind) AS peak_lag, first(committed_at ORDER BY behind DESC, committed_at) AS peak_at
FROM lags LEFT JOIN ends USING (topic, msg_partition)
GROUP BY group_name, topic, msg_partition, end_offset
"""


def group_rewinds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect consumer group offset rewinds and count the reread messages and restaged rows."""
    group_commits, bridge_commits, topic_messages, staged_rows = (
        read_table(spark, data_dir, name)
        for name in (
            "group_offsets",
            "bridge_commits",
            "topic_messages",
            "pageviews_raw",
        )
    )
    return rewinds.detect_rewinds(
        group_commits.union(bridge_commits), topic_messages, staged_rows
    )


GROUP_REWINDS_SQL = f"""
WITH {TOPIC_ROWS},
moves AS (
    SELECT group_name, topic, msg_partition, committed_at,
           lag(next_offset) OVER reader AS from_offset, next_offset AS to_offset,
           max(next_offset) OVER (reader ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
    FROM (FROM group_offsets UNION FROM bridge_commits)
    WINDOW reader AS (PARTITION BY group_name, topic, msg_partition
                      ORDER BY committed_at, next_offset)
    QUALIFY to_offset < from_offset),
loaded AS (
    SELECT topic, msg_partition, msg_offset, list(ingested_at) AS loads
    FROM topic_messages LEFT JOIN topic_rows USING (topic, msg_partition, msg_offset) GROUP BY ALL)
SELECT m.* EXCLUDE (later), count(msg_offset) AS rewound_messages,
       count(*) FILTER (msg_offset < later) AS reread_messages,
       coalesce(sum(len([t FOR t IN loads IF t >= committed_at]))
                FILTER (list_min(loads) < committed_at), 0)::BIGINT AS replayed_rows
FROM moves m LEFT JOIN loaded l ON l.topic = m.topic AND l.msg_partition = m.msg_partition
 AND msg_offset >= to_offset AND msg_offset < from_offset
GROUP BY ALL
"""


def topic_resume_from_offsets(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Resume each consumer group and report what it consumes under each offset reset policy.

    The new offsets are committed to ``output`` and used by later runs with the same directory.
    """
    output = output or create_scratch_dir(spark, "commits")
    commits = read_table(spark, data_dir, "group_offsets").unionByName(
        read_commits(spark, output)
    )
    return resume_consumer_groups(
        commits, read_for_parsing(spark, data_dir, "topic_messages"), output
    )


TOPIC_RESUME_FROM_OFFSETS_SQL = f"""
WITH {MESSAGES},
starts AS (
    SELECT group_name, topic, msg_partition, unnest(['earliest', 'latest']) AS reset_policy,
           last(next_offset ORDER BY committed_at, next_offset) AS stored_offset
    FROM (SELECT DISTINCT group_name, topic FROM group_offsets)
    JOIN (SELECT DISTINCT topic, msg_partition FROM topic_messages) USING (topic)
    LEFT JOIN group_offsets USING (group_name, topic, msg_partition)
    GROUP BY group_name, topic, msg_partition)
SELECT s.*, count(msg_offset) AS consumed, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(payload) AS payloads
FROM starts s LEFT JOIN messages m ON m.topic = s.topic AND m.msg_partition = s.msg_partition
 AND msg_offset >= coalesce(stored_offset, if(reset_policy = 'earliest', 0, NULL))
GROUP BY ALL
"""


def approx_distinct_pages(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write daily page sketches to ``output`` and estimate distinct page counts from them."""
    daily_sketches = sketches.build_daily_page_sketches(
        topic_typed_events(spark, data_dir)
    )
    return sketches.estimate_distinct_pages(save(daily_sketches, output))
