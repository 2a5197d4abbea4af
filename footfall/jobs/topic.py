"""Batch jobs that export a topic or read it on behalf of consumer groups."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.operators import consumers, messages
from footfall.operators.messages import PARTITION_COLUMNS
from footfall.runtime import (
    WRITE_SETTINGS,
    materialize,
    materialize_and_measure,
    settings,
)
from footfall.sources import datasets, files
from footfall.sources.text_files import partition_value
from footfall.sources.topics import Offsets, StartingOffsets, Topic

log = logging.getLogger(__name__)


class Exported(NamedTuple):
    """An export's output path, its message count, and the topic partitions that were read."""

    path: str
    messages: int
    partitions: list[tuple[str, int]]


def export_topic(
    spark: SparkSession,
    topic: Topic,
    target: str,
    start: StartingOffsets = "earliest",
    message_cap: int | None = None,
) -> Exported:
    """Export a topic as JSON Lines, overwriting its previous export.

    Only the directory ``<name>.jsonl`` under ``target`` is modified. Messages that are not valid
    JSON are skipped. ``message_cap`` limits the export to the messages that arrived first.
    """
    decoded = messages.decode(topic.read(spark, start))
    if message_cap is not None:
        decoded = messages.apply_message_cap(
            decoded, message_cap, F.col("value").isNotNull()
        )
    observation = Observation()
    observed = decoded.observe(
        observation,
        F.count("value").alias("messages"),
        F.collect_set(F.concat_ws(":", *PARTITION_COLUMNS)).alias("partitions"),
    )
    path = f"{target}/{topic.name}.jsonl"
    _write_lines(observed, path)

    parsed_partitions = (
        entry.rpartition(":") for entry in observation.get["partitions"]
    )
    partitions = sorted(
        (topic_name, int(partition_id))
        for topic_name, _, partition_id in parsed_partitions
    )
    log.info(
        "Exported %d messages from the partitions %s",
        observation.get["messages"],
        partitions,
    )
    return Exported(path, observation.get["messages"], partitions)


def export_for_group(
    spark: SparkSession,
    topic: Topic,
    group: str,
    target: str,
    commit_log: str,
    start: str = "earliest",
    no_commit: bool = False,
) -> DataFrame:
    """Export a consumer group's unread messages as JSON Lines, and commit its offsets.

    Each export is a directory under ``target`` named after its starting offsets, so a rerun after
    an interruption or a ``no_commit`` run overwrites its own output. ``start`` applies to partitions
    without a committed offset. Returns one row per partition that had messages, with its offsets,
    the number of messages ``skipped`` as invalid JSON, and totals read back from the export.
    """
    offset_ranges, unread, committed_offsets = _read_unconsumed_messages(
        spark, topic, group, commit_log, start
    )
    offset_sum = sum(sum(offsets.values()) for offsets in committed_offsets.values())
    path = f"{target}/{topic.name}-{quote(group, safe='')}-{offset_sum:020d}.jsonl"
    _write_lines(messages.decode(unread), path)

    export_stats = read_export(spark, path).groupBy(*PARTITION_COLUMNS)
    export_stats = export_stats.agg(
        F.count("*").alias("exported"), sum_or_zero("views").alias("total_views")
    )
    report = materialize(
        offset_ranges.filter(F.col("unread") > 0)
        .join(export_stats, list(PARTITION_COLUMNS), "left")
        .fillna(0, ["exported", "total_views"])
        .select(
            *PARTITION_COLUMNS,
            F.col("stored_offset").alias("start_offset"),
            "next_offset",
            (F.col("unread") - F.col("exported")).alias("skipped"),
            "exported",
            "total_views",
        )
    )
    if not no_commit:
        _commit_offsets(offset_ranges, commit_log)
    return report


def _write_lines(decoded: DataFrame, path: str) -> None:
    writer = messages.to_json_lines(decoded).write.option(
        "partitionOverwriteMode", "static"
    )
    with settings(decoded.sparkSession, WRITE_SETTINGS):
        writer.mode("overwrite").partitionBy("topic").text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported messages into typed columns."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        partition_value("topic"), "value"
    )
    return messages.parse_export(lines.toDF("topic", "line"))


def read_commits(spark: SparkSession, commit_log: str) -> DataFrame:
    """Read the commit log, creating its directory if it does not exist."""
    files.make_dirs(spark, commit_log)
    return spark.read.schema(datasets.COMMITS_SCHEMA).parquet(commit_log)


@contextmanager
def consume(
    spark: SparkSession,
    topic: Topic,
    group: str,
    commit_log: str,
    reset_policy: str = "latest",
) -> Iterator[DataFrame]:
    """Yield a group's unread messages, and commit their offsets if the ``with`` block succeeds.

    ``reset_policy`` sets the starting position in partitions without a committed offset.
    """
    offset_ranges, unread, _ = _read_unconsumed_messages(
        spark, topic, group, commit_log, reset_policy
    )
    yield unread
    _commit_offsets(offset_ranges, commit_log)


def _read_unconsumed_messages(
    spark: SparkSession, topic: Topic, group: str, commit_log: str, reset_policy: str
) -> tuple[DataFrame, DataFrame, Offsets]:
    """Return a group's unread offset ranges, their messages, and the read's starting offsets.

    A single scan of the offsets finds the ranges, their sizes and the segments that contain them.
    Keys and values are then read from those segments only.
    """
    commits = read_commits(spark, commit_log).filter(F.col("group_name") == group)
    committed_offsets = consumers.get_committed_offsets(commits)
    start_offsets = {}
    for row in committed_offsets.collect():
        start_offsets.setdefault(row.topic, {})[row.msg_partition] = row.stored_offset
    messages_df = topic.read(spark, start_offsets or "earliest")
    observation = Observation()
    observed = messages_df.observe(
        observation, F.collect_set(topic.segment()).alias("segments")
    )
    offset_ranges, (partition_count,) = materialize_and_measure(
        consumers.get_unread_ranges(
            committed_offsets,
            observed if start_offsets else messages_df,
            group,
            reset_policy,
        ),
        F.count("*"),
    )
    if start_offsets:
        # Spark drops the observation when it eliminates a stage that produced no rows.
        messages_df = messages_df.filter(
            topic.segment().isin(observation.get["segments"] if partition_count else [])
        )
    return (
        offset_ranges,
        consumers.filter_to_offset_ranges(messages_df, offset_ranges),
        start_offsets,
    )


def _commit_offsets(offset_ranges: DataFrame, commit_log: str) -> None:
    offset_ranges.drop("stored_offset", "start", "unread").write.mode("append").parquet(
        commit_log
    )


def resume_consumer_groups(
    commits: DataFrame, topic_messages: DataFrame, commit_log: str
) -> DataFrame:
    """Resume every group, append the new offsets to the commit log, and report what was consumed."""
    resumed = materialize(consumers.simulate_resume(commits, topic_messages))
    consumers.build_resume_commits(commits, resumed).write.mode("append").parquet(
        commit_log
    )
    return resumed
