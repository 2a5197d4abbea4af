"""Detection of consumer group offset rewinds and the resulting replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators import raw, running, series
from footfall.operators.joins import lookup, union_by_name
from footfall.operators.messages import PARTITION_COLUMNS, POSITION_COLUMNS
from footfall.runtime import materialize

_CONSUMER_KEY = ("group_name", *PARTITION_COLUMNS)
_REWIND_KEY = (*_CONSUMER_KEY, "committed_at", "from_offset", "to_offset")
_OFFSET_BUCKET_BITS = 8


def detect_rewinds(
    commits: DataFrame, messages: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Find commits with a lower offset than the previous commit and count the affected messages.

    ``rewound_messages`` counts the messages between the two offsets, and ``reread_messages`` those
    that a later commit advanced past again. ``replayed_rows`` counts raw rows staged at or after
    the rewind for messages already staged before it. Duplicate commits are counted once.

    Message counts use running totals to avoid joining messages to commits. Only duplicate loads
    are joined to rewinds, using a bucketed range join.
    """
    rewinds = materialize(_find_backward_commits(commits))
    duplicate_loads = materialize(_count_duplicate_loads(messages, raw_df))
    boundaries = rewinds.unpivot(
        list(_REWIND_KEY), ["low", "high", "reached"], "mark", "msg_offset"
    )
    cumulative_counts = materialize(
        _compute_cumulative_counts(messages, duplicate_loads, boundaries)
    )

    def count_at(boundary: str, count_col: str) -> Column:
        return F.max(F.when(F.col("mark") == boundary, F.col(count_col)))

    rewind_counts = materialize(
        boundaries.join(cumulative_counts, list(POSITION_COLUMNS))
        .groupBy(*_REWIND_KEY)
        .agg(
            (count_at("high", "messages") - count_at("low", "messages")).alias(
                "rewound_messages"
            ),
            (count_at("reached", "messages") - count_at("low", "messages")).alias(
                "reread_messages"
            ),
            count_at("low", "repeated").alias("first"),
            (count_at("high", "repeated") - 1).alias("last"),
        )
    )
    first_bucket, last_bucket, load_bucket = (
        F.shiftright(name, _OFFSET_BUCKET_BITS)
        for name in ("first", "last", "repeated")
    )
    bucketed_rewinds = series.explode_range(
        rewind_counts.filter("first <= last"), first_bucket, last_bucket, "stretch"
    )
    bucketed_loads = duplicate_loads.join(
        cumulative_counts, list(POSITION_COLUMNS)
    ).withColumn("stretch", load_bucket)
    replay_counts = (
        bucketed_rewinds.join(bucketed_loads, [*PARTITION_COLUMNS, "stretch"])
        .filter("repeated BETWEEN first AND last")
        .filter("first_load < committed_at AND committed_at <= ingested_at")
        .groupBy(*_REWIND_KEY)
        .agg(F.sum("rows").alias("replayed_rows"))
    )
    result = rewind_counts.drop("first", "last").join(
        replay_counts, list(_REWIND_KEY), "left"
    )
    return result.fillna(0, ["replayed_rows"])


def _find_backward_commits(commits: DataFrame) -> DataFrame:
    """Return each rewind's ``low`` to ``high`` range and how far later commits ``reached`` in it."""
    offset = F.col("next_offset")
    hour = F.floor(F.unix_seconds("committed_at") / 3600)
    asc_key = F.struct("committed_at", offset)
    desc_key = F.struct(
        F.bitwise_not(F.unix_micros("committed_at")), F.bitwise_not(offset)
    )
    preceding_aggs = {"previous": running.running_max(asc_key)}
    following_aggs = {"most": running.running_max(offset)}
    commits = running.with_running_aggregates(
        commits.distinct(), _CONSUMER_KEY, asc_key, preceding_aggs, hour
    )
    commits = running.with_running_aggregates(
        materialize(commits), _CONSUMER_KEY, desc_key, following_aggs, -hour
    )
    previous_offset = F.col("previous.next_offset")
    return commits.filter(offset < previous_offset).select(
        *_CONSUMER_KEY,
        "committed_at",
        previous_offset.alias("from_offset"),
        offset.alias("to_offset"),
        offset.alias("low"),
        previous_offset.alias("high"),
        F.least(previous_offset, F.greatest("most", offset)).alias("reached"),
    )


def _count_duplicate_loads(messages: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count the ``rows`` in each load of a message after its ``first_load``."""
    loads = raw.get_topic_rows(raw_df).groupBy(*POSITION_COLUMNS, "ingested_at")
    loads = loads.agg(F.count("*").alias("rows"))
    first_loads = loads.groupBy(*POSITION_COLUMNS).agg(
        F.min("ingested_at").alias("first_load"), F.count("*").alias("loads")
    )
    reloaded = lookup(
        loads, first_loads.filter("loads > 1"), POSITION_COLUMNS, "inner"
    ).drop("loads")
    return reloaded.filter("ingested_at > first_load").join(
        messages, list(POSITION_COLUMNS), "left_semi"
    )


def _compute_cumulative_counts(
    messages: DataFrame, duplicate_loads: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count all ``messages`` and ``repeated`` messages before each boundary or reloaded offset."""
    dfs_by_flag = {
        "is_message": messages,
        "is_repeated": duplicate_loads,
        "is_marked": boundaries,
    }
    positions = materialize(
        union_by_name(
            *(
                df.select(*POSITION_COLUMNS, F.lit(1).alias(flag))
                for flag, df in dfs_by_flag.items()
            )
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(*(F.max(flag).alias(flag) for flag in dfs_by_flag))
    )
    aggs = {
        "messages": running.total("is_message"),
        "repeated": running.total("is_repeated"),
    }
    cumulative_counts = running.with_running_aggregates(
        positions, PARTITION_COLUMNS, "msg_offset", aggs
    )
    return cumulative_counts.filter("is_repeated = 1 OR is_marked = 1").select(
        *POSITION_COLUMNS, *aggs
    )
