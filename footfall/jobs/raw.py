"""Raw table jobs: append, overwrite redelivered files, backfill, compact and inspect."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.json_values import Json
from footfall.jobs import retention
from footfall.operators import messages, raw
from footfall.operators.messages import PARTITION_COLUMNS, POSITION_COLUMNS
from footfall.runtime import materialize
from footfall.sources.tables import RawTable
from footfall.sources.topics import Topic

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The number of rows a job staged and their shared ``ingested_at`` timestamp."""

    rows: int
    ingested_at: datetime


def append_rows(raw_rows: DataFrame, table_name: str) -> LoadResult:
    """Append rows to a raw table, creating it if needed. Not idempotent: reruns add duplicates."""
    table = RawTable(table_name)
    now = datetime.now(UTC)
    observation = Observation()
    table.create(raw_rows.sparkSession)
    observed_rows = raw_rows.observe(observation, F.count("*").alias("rows"))
    table.append(observed_rows.withColumn("ingested_at", F.lit(now)))
    log.info("Loaded %d rows into %s", observation.get["rows"], table_name)
    return LoadResult(observation.get["rows"], now)


def overwrite_source_partitions(raw_rows: DataFrame, table_name: str) -> DataFrame:
    """Overwrite the rows of each ``source_file`` in the input, and report on every source.

    Only the partitions of those sources are written, so the job is idempotent and other sources
    are unaffected.
    """
    spark = raw_rows.sparkSession
    table = RawTable(table_name)
    now = datetime.now(UTC)
    table.create(spark)
    previous_counts = materialize(table.read(spark).groupBy("source_file").count())
    table.replace_partitions(raw_rows.withColumn("ingested_at", F.lit(now)))

    has_new_rows = F.col("rows_added") > 0
    had_rows = F.col("count").isNotNull()
    action = F.when(~has_new_rows, "kept").when(had_rows, "replaced").otherwise("added")
    load_summary = raw.summarize_load(table.read(spark), now)
    return load_summary.join(previous_counts, "source_file", "left").select(
        "source_file",
        action.alias("action"),
        F.when(has_new_rows & had_rows, F.col("count"))
        .otherwise(0)
        .alias("rows_removed"),
        (F.col("rows_before") + F.col("rows_added")).alias("rows_after"),
        "max_line_number",
        "total_views",
    )


def merge_topic(
    spark: SparkSession, topic: Topic, table_name: str, message_cap: int | None = None
) -> DataFrame:
    """Replay a topic into the raw table, inserting only the missing messages.

    If set, ``message_cap`` stops the replay after that many messages with a payload.
    """
    topic_messages = topic.read(spark)
    if message_cap is not None:
        capped_messages = messages.apply_message_cap(
            messages.parse_payloads(topic_messages), message_cap, messages.has_payload()
        )
        topic_messages = capped_messages.select(*topic_messages.columns)
    return merge_messages(topic_messages, table_name)


def merge_messages(topic_messages: DataFrame, table_name: str) -> DataFrame:
    """Insert payloads whose offsets are not yet staged, and return counts per topic partition."""
    spark = topic_messages.sparkSession
    table = RawTable(table_name)
    table.create(spark)
    outcome = (
        F.when(~messages.has_payload(), "skipped")
        .when(F.col("staged"), "already_staged")
        .otherwise("inserted")
    )
    new_payload = F.when(~F.col("staged"), F.col("payload"))
    classified_messages = materialize(
        raw.mark_staged(
            messages.parse_payloads(topic_messages), table.read(spark)
        ).select(
            *POSITION_COLUMNS, outcome.alias("outcome"), new_payload.alias("payload")
        )
    )
    append_rows(messages.to_raw_rows(classified_messages), table_name)

    report = classified_messages.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("skipped", "already_staged", "inserted")
        ),
        F.sum(Json.parsed("payload")["views"].integer()).alias("inserted_views"),
    )
    topic_rows = raw.get_topic_rows(table.read(spark))
    row_counts = topic_rows.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("rows_after")
    )
    return report.join(row_counts, list(PARTITION_COLUMNS), "left").fillna(
        0, ["inserted_views", "rows_after"]
    )


def compact_batches(
    spark: SparkSession, raw_table: str, age: timedelta = 6 * times.HOUR
) -> int:
    """Compact old micro-batches into one load per day, and drop the batch partitions.

    A batch is eligible once its 15-minute ingestion window ended at least ``age`` before the
    table's latest row. Row contents are unchanged, and file loads stay in their own partitions so
    a redelivery can overwrite them. The job can be interrupted at any point without losing or
    duplicating rows. Returns the number of batches compacted.
    """
    return retention.compact_old_batches(spark, RawTable(raw_table), "ingested_at", age)


def read_with_load_metadata(spark: SparkSession, raw_table: str) -> DataFrame:
    """Read a raw table as typed rows, adding the kind and start time of each row's load."""
    is_daily = F.col("load_id").startswith(retention.DAILY_LOAD_PREFIX)
    day_start, quarter_hour_start = (
        times.floor_timestamp("ingested_at", unit)
        for unit in (times.DAY, retention.QUARTER_HOUR)
    )
    return (
        raw.to_typed_rows(RawTable(raw_table).read(spark), "ingested_at", "load_id")
        .withColumn("partition_kind", F.when(is_daily, "day").otherwise("batch"))
        .withColumn(
            "partition_start", F.when(is_daily, day_start).otherwise(quarter_hour_start)
        )
        .drop("load_id")
    )


class RawTableInspection(NamedTuple):
    """A raw table's per-source audit and its latest rows."""

    audit: DataFrame
    newest_rows: DataFrame


def inspect(spark: SparkSession, raw_table: str, limit: int = 20) -> RawTableInspection:
    """Audit a raw table by source, and select the pageview fields of its latest rows."""
    raw_rows = RawTable(raw_table).read(spark)
    latest_rows = raw_rows.orderBy(F.desc("ingested_at"), *raw.LINEAGE_COLUMNS).limit(
        limit
    )
    return RawTableInspection(
        raw.audit_raw_table(raw_rows, raw_table),
        raw.select_pageview_fields(latest_rows),
    )
