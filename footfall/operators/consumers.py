"""Consumer group positions and lag in a topic, derived from the log of committed offsets.

No operator here joins groups to individual messages. Commits are unioned with the messages as
marker rows, and a running aggregate over each topic partition covers all groups at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators import running
from footfall.operators.joins import lookup, union_by_name
from footfall.operators.messages import PARTITION_COLUMNS, has_payload, parse_payloads
from footfall.runtime import materialize

RESET_POLICIES = ("earliest", "latest")
_CONSUMER_KEY = ("group_name", *PARTITION_COLUMNS)
_OFFSET_BUCKET_BITS = 8


def _latest_committed_offset() -> Column:
    return F.max(F.struct("committed_at", "next_offset"))["next_offset"]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, even if it rewinds to a lower offset."""
    return commits.groupBy(*_CONSUMER_KEY).agg(
        _latest_committed_offset().alias("stored_offset"),
        F.max("committed_at").alias("committed_at"),
    )


def end_offsets(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each partition's end offset (last offset + 1), along with any extra aggregates."""
    end_offset = (F.max("msg_offset") + 1).alias("end_offset")
    return messages.groupBy(*PARTITION_COLUMNS).agg(end_offset, *extra_aggs)


def get_unread_ranges(
    committed: DataFrame, messages: DataFrame, group: str, policy: str
) -> DataFrame:
    """Return a group's unread offset range per partition, from ``start`` up to ``next_offset``.

    ``committed`` holds the group's rows from :func:`get_committed_offsets`. If ``messages`` starts
    at those offsets, ``unread`` is the number of messages :func:`filter_to_offset_ranges` returns.
    """
    if policy not in RESET_POLICIES:
        raise ValueError(f"A reset policy is one of {RESET_POLICIES}, not {policy!r}")
    reset_offset = F.col("end_offset") if policy == "latest" else F.lit(0)
    offset = F.col("msg_offset")
    counts = F.count(offset).alias("onward"), F.count_if(offset >= 0).alias("from_zero")
    unread_count = (
        F.when(F.col("topic").isNull() | F.col("msg_partition").isNull(), 0)
        .when(F.col("stored_offset").isNotNull(), F.col("onward"))
        .otherwise(0 if policy == "latest" else F.col("from_zero"))
    )
    return (
        end_offsets(messages, *counts)
        .join(committed, list(PARTITION_COLUMNS), "left")
        .select(
            F.lit(group).alias("group_name"),
            *PARTITION_COLUMNS,
            "stored_offset",
            F.coalesce("stored_offset", reset_offset).alias("start"),
            F.greatest("stored_offset", "end_offset").alias("next_offset"),
            unread_count.alias("unread"),
            _next_commit_timestamp().alias("committed_at"),
        )
    )


def filter_to_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter messages to the offset ranges returned by :func:`get_unread_ranges`."""
    in_range = F.col("msg_offset").between(F.col("start"), F.col("next_offset") - 1)
    return (
        messages.join(ranges, list(PARTITION_COLUMNS))
        .filter(in_range)
        .select(*messages.columns)
    )


def _next_commit_timestamp() -> Column:
    return F.greatest(
        F.current_timestamp(), times.shift_timestamp("committed_at", times.MILLISECOND)
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each group's current offset lag per partition and its peak lag at any commit."""
    timeline = materialize(
        union_by_name(
            messages.select(
                *PARTITION_COLUMNS, F.col("arrived_at").alias("at"), "msg_offset"
            ),
            commits.select(
                *PARTITION_COLUMNS, F.col("committed_at").alias("at"), "next_offset"
            ),
        )
        .groupBy(*PARTITION_COLUMNS, "at")
        .agg(
            F.max("msg_offset").alias("arrived"),
            (F.count("next_offset") > 0).alias("asked"),
        )
    )
    end_offsets_at_commit = (
        running.with_running_aggregates(
            timeline,
            PARTITION_COLUMNS,
            F.unix_millis("at"),
            {"earlier": running.running_max("arrived")},
        )
        .filter("asked")
        .select(
            *PARTITION_COLUMNS,
            F.col("at").alias("committed_at"),
            (F.greatest("earlier", "arrived") + 1).alias("end_then"),
        )
    )
    lag = F.greatest(F.col("end_then") - F.col("next_offset"), F.lit(0))
    consumer_stats = (
        lookup(
            commits.distinct(),
            end_offsets_at_commit,
            [*PARTITION_COLUMNS, "committed_at"],
        )
        .groupBy(*_CONSUMER_KEY)
        .agg(
            F.count("*").alias("commits"),
            _latest_committed_offset().alias("current_offset"),
            F.max(lag).alias("peak_lag"),
            F.min(F.struct(-lag, "committed_at"))["committed_at"].alias("peak_at"),
        )
    )
    current_lag = F.col("end_offset") - F.least("current_offset", "end_offset")
    return lookup(consumer_stats, end_offsets(messages), PARTITION_COLUMNS).select(
        *_CONSUMER_KEY,
        "commits",
        "current_offset",
        "end_offset",
        current_lag.alias("current_lag"),
        "peak_lag",
        "peak_at",
    )


def simulate_resume(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute what each group would consume per partition on restart, under each reset policy.

    The policy applies only where the group has no committed offset: ``earliest`` then reads the
    whole partition and ``latest`` reads nothing.
    """
    partitions = messages.groupBy(*PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("oldest")
    )
    start_offsets = materialize(
        commits.select("group_name", "topic")
        .distinct()
        .join(partitions, "topic")
        .join(get_committed_offsets(commits), list(_CONSUMER_KEY), "left")
        .select(
            *_CONSUMER_KEY,
            "stored_offset",
            F.coalesce("stored_offset", "oldest").alias("start"),
        )
    )
    should_read = F.col("stored_offset").isNotNull() | (
        F.col("reset_policy") == "earliest"
    )
    return (
        lookup(
            start_offsets,
            _aggregate_backlog(start_offsets, messages),
            [*PARTITION_COLUMNS, "start"],
        )
        .withColumn("reset_policy", F.explode(F.lit(list(RESET_POLICIES))))
        .select(
            *_CONSUMER_KEY,
            "reset_policy",
            "stored_offset",
            F.when(should_read, F.col("consumed")).otherwise(0).alias("consumed"),
            F.when(should_read, F.col("first_offset")).alias("first_offset"),
            F.when(should_read, F.col("last_offset")).alias("last_offset"),
            F.when(should_read, F.col("payloads")).otherwise(0).alias("payloads"),
        )
    )


def _aggregate_backlog(start_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate the messages at or after each ``start`` offset.

    Offset buckets that contain no group's start offset are pre-aggregated before the shuffle.
    """
    markers = start_offsets.select(
        *PARTITION_COLUMNS, "start", F.lit(True).alias("asked")
    )
    start_buckets = markers.select(
        *PARTITION_COLUMNS,
        F.shiftright("start", _OFFSET_BUCKET_BITS).alias("stretch"),
        "asked",
    ).distinct()
    offset = F.col("msg_offset")
    bucket_key = F.when(F.col("asked"), offset).otherwise(
        F.shiftleft("stretch", _OFFSET_BUCKET_BITS)
    )
    bucketed = (
        parse_payloads(messages)
        .select(*PARTITION_COLUMNS, offset, has_payload().alias("has_payload"))
        .withColumn("stretch", F.shiftright(offset, _OFFSET_BUCKET_BITS))
        .transform(lookup, start_buckets, [*PARTITION_COLUMNS, "stretch"])
        .select(*PARTITION_COLUMNS, bucket_key.alias("start"), offset, "has_payload")
    )
    buckets = materialize(
        union_by_name(bucketed, markers)
        .groupBy(*PARTITION_COLUMNS, "start")
        .agg(
            F.count(offset).alias("count"),
            F.count_if("has_payload").alias("with_payload"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            F.bool_or("asked").alias("asked"),
        )
    )
    aggs = {
        "consumed": running.total("count"),
        "payloads": running.total("with_payload"),
        "first_offset": running.least("first"),
        "last_offset": running.running_max("last"),
    }
    backlog = running.with_running_aggregates(
        buckets, PARTITION_COLUMNS, F.bitwise_not("start"), aggs
    )
    return backlog.filter("asked").select(
        *PARTITION_COLUMNS,
        "start",
        *(
            agg.merge(F.col(name), F.col(agg.value)).alias(name)
            for name, agg in aggs.items()
        ),
    )


def build_resume_commits(commits: DataFrame, resumed: DataFrame) -> DataFrame:
    """Build commits for the result of :func:`simulate_resume`, so a restart does not reprocess it.

    Both policies leave a group at the end of the partition, so the ``earliest`` rows cover both.
    """
    next_offset = F.coalesce(F.col("last_offset") + 1, "stored_offset")
    return (
        resumed.filter(F.col("reset_policy") == "earliest")
        .join(
            get_committed_offsets(commits).drop("stored_offset"),
            list(_CONSUMER_KEY),
            "left",
        )
        .select(
            *_CONSUMER_KEY,
            next_offset.alias("next_offset"),
            _next_commit_timestamp().alias("committed_at"),
        )
    )
