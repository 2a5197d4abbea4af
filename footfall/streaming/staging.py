"""Stream messages from a topic into the raw table and monitor staging latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators import messages, raw
from footfall.operators.messages import PARTITION_COLUMNS, POSITION_COLUMNS
from footfall.sources.tables import RawTable, StreamTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import RunConfig, start_stream

STAGING_DEADLINE = timedelta(minutes=30)


def stage_topic(
    spark: SparkSession, topic: Topic, table_name: str, run: RunConfig
) -> StreamingQuery:
    """Append each message's payload to a raw table exactly once, with its position as lineage.

    Each batch's progress report includes ``staged`` and ``skipped`` message counts under the
    observed metric ``staging``.
    """
    table = RawTable(table_name)
    table.create(spark)
    parsed = messages.parse_payloads(run.messages(spark, topic)).observe(
        "staging",
        F.count_if(messages.has_payload()).alias("staged"),
        F.count_if(~messages.has_payload()).alias("skipped"),
    )
    return start_stream(
        messages.to_raw_rows(parsed),
        run,
        lambda batch: table.replace_load(batch.rows, batch.load_id),
    )


def watch_staging(
    spark: SparkSession,
    topic: Topic,
    raw_stream: DataFrame,
    table_name: str,
    run: RunConfig,
) -> StreamingQuery:
    """Write an audit log of when each stageable message arrived and each offset was staged.

    Both streams are append-only and stateless, so either can lag the other without losing rows.
    :func:`build_latency_report` joins their entries.
    """
    table = StreamTable(
        table_name,
        "topic string, msg_partition bigint, msg_offset bigint, is_arrival boolean, at timestamp",
        dated_by="at",
    )
    table.create(spark)
    stageable = messages.parse_payloads(run.messages(spark, topic)).filter(
        messages.has_payload()
    )
    arrivals = stageable.select(*POSITION_COLUMNS, F.lit(True), "arrived_at")
    loads = raw.get_topic_rows(raw_stream).select(
        *POSITION_COLUMNS, F.lit(False), "ingested_at"
    )
    return start_stream(
        arrivals.union(loads).toDF(*POSITION_COLUMNS, "is_arrival", "at"),
        run,
        lambda batch: table.replace_load(batch.rows, batch.load_id),
    )


def build_latency_report(
    audit_log: DataFrame, deadline: timedelta = STAGING_DEADLINE
) -> DataFrame:
    """Report on-time and missed counts and max on-time latency per partition and arrival hour."""
    arrivals = audit_log.filter("is_arrival").select(
        *POSITION_COLUMNS, F.col("at").alias("arrived_at")
    )
    loads = audit_log.filter("NOT is_arrival").select(
        *POSITION_COLUMNS, F.col("at").alias("ingested_at")
    )
    latency = times.millis_between("arrived_at", "ingested_at")
    is_on_time = latency.between(0, deadline // times.MILLISECOND)
    return (
        arrivals.join(loads.distinct(), list(POSITION_COLUMNS), "left")
        .groupBy(*POSITION_COLUMNS, "arrived_at")
        .agg(F.min(F.when(is_on_time, latency)).alias("latency_ms"))
        .groupBy(
            *PARTITION_COLUMNS,
            times.floor_timestamp("arrived_at", times.HOUR).alias("arrival_hour"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count("latency_ms").alias("on_time"),
            F.count_if(F.col("latency_ms").isNull()).alias("missed"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
