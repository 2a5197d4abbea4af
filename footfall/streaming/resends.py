"""Deduplicate messages that a producer resent under a new offset."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators.joins import union_by_name
from footfall.sources import datasets
from footfall.sources.tables import StreamTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import Batch, RunConfig, start_stream

_DEDUP_KEY = ("topic", "msg_time", "msg_key", "msg_value")
_SEEN_SCHEMA = "topic string, msg_time timestamp, msg_key binary, msg_value binary, last_seen timestamp"


def drop_resends(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    memory: timedelta = times.HOUR,
) -> StreamingQuery:
    """Write messages to a table, dropping recent duplicates by topic, time, key and value.

    ``memory`` is a sliding TTL that dropped duplicates also refresh, which Spark's
    ``dropDuplicatesWithinWatermark`` does not support. Duplicates are pre-aggregated into time
    buckets of that length, in which only the first can be kept, so even a heavily duplicated
    message leaves one row per bucket to compare. Batches must be in arrival order.
    """
    table = StreamTable(table_name, datasets.MESSAGES_SCHEMA, dated_by="arrived_at")
    table.create(spark)

    def deduplicate_batch(batch: Batch) -> None:
        seen = batch.carried_in(_SEEN_SCHEMA)
        expiry_cutoff = seen.agg(
            times.shift_timestamp(F.max("last_seen"), -memory)
        ).scalar()
        arrivals = batch.rows.select(
            *_DEDUP_KEY,
            F.col("arrived_at").alias("last_seen"),
            F.struct("arrived_at", "msg_partition", "msg_offset").alias("first"),
        )
        buckets = (
            union_by_name(arrivals, seen.filter(F.col("last_seen") >= expiry_cutoff))
            .groupBy(
                *_DEDUP_KEY, times.floor_timestamp("last_seen", memory).alias("period")
            )
            .agg(
                F.max("last_seen").alias("last_seen"),
                F.min("first").alias("first"),
                F.every(F.col("first").isNotNull()).alias("all_new"),
            )
        )
        previous_seen_at = F.lag("last_seen").over(
            Window.partitionBy(*_DEDUP_KEY).orderBy("period")
        )
        ttl_expired = F.col("first.arrived_at") > times.shift_timestamp(
            previous_seen_at, memory
        )
        is_original = F.col("all_new") & F.coalesce(ttl_expired, F.lit(True))
        state = batch.carry_on(buckets.withColumn("original", is_original))
        deduplicated = state.filter("original").select(*_DEDUP_KEY, "first.*")
        table.replace_load(deduplicated, batch.load_id)

    return start_stream(
        run.messages(spark, topic).drop("headers"), run, deduplicate_batch
    )
