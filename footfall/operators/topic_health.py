"""Topic health checks for partitioning, message keys, late events and outages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.columns import sum_or_zero
from footfall.functions.json_values import Json
from footfall.operators import running, series
from footfall.operators.joins import lookup
from footfall.operators.messages import (
    PARTITION_COLUMNS,
    has_payload,
    message_key,
    key_text,
    parse_payloads,
)
from footfall.runtime import materialize


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's message count, offset range, missing offsets and most common key."""
    per_key_df = messages.groupBy(*PARTITION_COLUMNS, key_text().alias("key")).agg(
        F.count("*").alias("count"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    has_key = F.col("key").isNotNull()
    count = F.col("count")
    return per_key_df.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(count).alias("messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") + 1 - F.sum(count)).alias("missing_offsets"),
        F.sum(F.when(has_key, 0).otherwise(count)).alias("missing_keys"),
        F.count("key").alias("distinct_keys"),
        F.min(F.when(has_key, F.struct(-count, "key")))["key"].alias("top_key"),
        F.max(F.when(has_key, count).otherwise(0)).alias("top_key_messages"),
    )


def profile_lateness(events: DataFrame, delay_minutes: Sequence[int]) -> DataFrame:
    """Count events that lag the maximum event time seen so far by more than each watermark delay.

    Requires ``arrived_at``. Events with the same arrival time do not make each other late.
    """
    arrivals_df = materialize(
        events.select("arrived_at", "event_ts", "project", "views")
    )
    per_arrival_df = arrivals_df.groupBy("arrived_at").agg(
        F.max("event_ts").alias("newest")
    )
    running_max_df = running.with_running_aggregates(
        per_arrival_df,
        [],
        F.unix_millis("arrived_at"),
        {"newest_before": running.running_max("newest")},
    )
    lag_ms = times.millis_between("event_ts", "newest_before")
    late_conditions = {delay: lag_ms > delay * 60_000 for delay in delay_minutes}
    per_project_df = (
        lookup(arrivals_df, running_max_df, ["arrived_at"], "inner")
        .groupBy("project")
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(late_conditions[d]).alias(f"events_{d}")
                for d in late_conditions
            ),
            *(
                F.sum(F.when(late_conditions[d], F.col("views"))).alias(f"views_{d}")
                for d in late_conditions
            ),
        )
    )

    def build_delay_metrics(delay: int) -> Column:
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            sum_or_zero("events").alias("events"),
            sum_or_zero(f"events_{delay}").alias("late_events"),
            sum_or_zero(f"views_{delay}").alias("late_views"),
            F.count_if(F.col(f"events_{delay}") > 0).alias("late_projects"),
        )

    return per_project_df.agg(
        F.array(*map(build_delay_metrics, late_conditions)).alias("delays")
    ).select(F.inline("delays"))


def audit_message_keys(messages: DataFrame) -> DataFrame:
    """Validate message keys against the keys expected from their payloads, per partition and day.

    A wrong or missing key spreads a page's messages across partitions, which breaks their ordering.
    """
    key, expected_key = F.col("key"), F.col("due")
    payload = Json.parsed("payload")
    payloads_df = parse_payloads(messages).filter(has_payload())
    keys_df = payloads_df.select(
        *PARTITION_COLUMNS,
        times.to_utc_date("arrived_at").alias("arrival_day"),
        "msg_offset",
        key_text().alias("key"),
        message_key(payload["page"].text(), payload["title"].text()).alias("due"),
    )
    return keys_df.groupBy(*PARTITION_COLUMNS, "arrival_day").agg(
        F.count("*").alias("payloads"),
        F.count_if(key.eqNullSafe(expected_key)).alias("right_keys"),
        F.count_if(key.isNull() & expected_key.isNotNull()).alias("missing_keys"),
        F.count_if(key.isNotNull() & ~key.eqNullSafe(expected_key)).alias("wrong_keys"),
        F.min(F.when(~key.eqNullSafe(expected_key), F.col("msg_offset"))).alias(
            "first_bad_offset"
        ),
    )


def detect_outages(
    messages: DataFrame,
    period: timedelta = timedelta(minutes=15),
    threshold_ratio: float = 0.2,
) -> DataFrame:
    """Find consecutive periods where a topic's volume is below ``threshold_ratio`` of its median.

    Late messages keep arriving during an outage, so checking for zero traffic would miss it. The
    first and last periods are incomplete and are never flagged.
    """
    counts_df = messages.groupBy(
        "topic", times.floor_timestamp("arrived_at", period).alias("start")
    ).count()
    topic_window = Window.partitionBy("topic")
    start = F.col("start")
    is_full_period = (start > F.min(start).over(topic_window)) & (
        start < F.max(start).over(topic_window)
    )
    return (
        series.fill_gaps(counts_df, ["topic"], "start", period)
        .withColumn("usual", F.median("count").over(topic_window))
        .withColumn(
            "quiet",
            is_full_period & (F.col("count") < F.col("usual") * threshold_ratio),
        )
        .withColumn(
            "run", F.count_if(~F.col("quiet")).over(topic_window.orderBy(start))
        )
        .filter("quiet")
        .groupBy("topic", "run")
        .agg(
            F.min(start).alias("outage_start"),
            times.shift_timestamp(F.max(start), period).alias("outage_end"),
            F.sum("count").alias("messages"),
            F.sum("usual").alias("usual_messages"),
        )
        .drop("run")
    )
