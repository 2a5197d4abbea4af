"""Jobs that profile pageview log files, publish them to a topic, or stage them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.raw import LoadResult, append_rows, overwrite_source_partitions
from footfall.operators import logs, messages, profiles
from footfall.operators.joins import union_by_name
from footfall.runtime import save, settings
from footfall.sources import text_files
from footfall.sources.text_files import Source
from footfall.sources.topics import Topic

log = logging.getLogger(__name__)

_REJECT_SAMPLE_SIZE = 3


class PublishStats(NamedTuple):
    """Counters for a single run of :func:`publish_logs`."""

    lines_read: int
    records_sent: int
    parse_errors: int


def read_logs(
    spark: SparkSession, source: Source, record_cap: int | None = None
) -> DataFrame:
    """Read, number and parse a source's lines, stopping after ``record_cap`` records if set."""
    if record_cap is None:
        return logs.parse_lines(
            text_files.read_numbered_lines(spark, source, logs.has_content())
        )
    return _parse_and_stage_lines(spark, source, logs.parse_lines, record_cap)


def _parse_and_stage_lines(
    spark: SparkSession,
    source: Source,
    parse_fn: Callable[[DataFrame], DataFrame],
    record_cap: int | None,
) -> DataFrame:
    """Parse lines once and materialize them in scratch storage.

    With ``record_cap``, files are read in batches, in name order, until the cap is reached. Each
    batch reads the estimated number of files still needed, but no more than all previous batches
    combined.
    """

    def read_files(selected_paths: list[str] | None) -> DataFrame:
        return text_files.read_numbered_lines(
            spark, source, logs.has_content(), parse_fn, selected_paths
        )

    if record_cap is None:
        return read_files(None)
    if record_cap <= 0:
        raise ValueError(
            f"A cap must be positive, not {record_cap}; leave it out to read all"
        )
    pending_files = (
        text_files.group_paths_by_name(spark, source)
        .orderBy("source_file")
        .toLocalIterator()
    )
    batches, records_read, files_read = [], 0, 0
    while records_read < record_cap:
        batch_size = max(
            1,
            min(
                files_read,
                (record_cap - records_read) * files_read // max(records_read, 1),
            ),
        )
        paths = [
            path for file in islice(pending_files, batch_size) for path in file.paths
        ]
        if not paths:
            break
        batches.append(read_files(paths))
        records_read = records_read + batches[-1].filter(logs.is_record()).count()
        files_read = files_read + batch_size
    return (
        logs.apply_record_cap(union_by_name(*batches), record_cap)
        if batches
        else read_files(None)
    )


def profile_logs(
    spark: SparkSession, source: Source, record_cap: int | None = None
) -> DataFrame:
    """Compute a single data profile across all files in a source."""
    if record_cap is None:
        with settings(spark, text_files.EVEN_TASKS):
            return profiles.profile_records(
                logs.parse_lines(text_files.read_lines(spark, source))
            )
    capped_lines = read_logs(spark, source, record_cap)
    return profiles.profile_records(
        capped_lines.withColumnRenamed("line_number", "line_pos")
    )


def publish_logs(
    spark: SparkSession,
    source: Source,
    topic: Topic,
    record_cap: int | None = None,
    sent_at: Column | None = None,
    quarantine: str | None = None,
) -> PublishStats:
    """Publish every record in a source to a topic as a JSON message keyed by page.

    Messages use the current timestamp unless ``sent_at`` derives one from the file name. The first
    few rejects are logged with their reasons. If ``quarantine`` is set, all rejects are written to
    a new directory at that path.
    """
    lines = _parse_and_stage_lines(spark, source, messages.keyed, record_cap)
    rejects = (
        logs.filter_rejects(lines)
        if quarantine is None
        else save(logs.filter_rejects(lines), quarantine)
    )
    count_exprs = (
        F.count("*"),
        F.count_if(logs.is_record()),
        F.count_if(logs.is_reject()),
    )
    stats = PublishStats(*lines.agg(*count_exprs).first())
    encoded_messages = messages.encode(
        lines, F.current_timestamp() if sent_at is None else sent_at
    )
    topic.publish(encoded_messages, stats.records_sent)

    log.info("Read %d lines: %d records sent, %d parse errors", *stats)
    if stats.parse_errors:
        for reject in rejects.orderBy("source_file", "line_number").take(
            _REJECT_SAMPLE_SIZE
        ):
            log.warning("Rejected %s, line %d, as %s: %.100s", *reject)
    return stats


def stage_logs(spark: SparkSession, source: Source, table_name: str) -> LoadResult:
    """Append every record in a source to a raw table, even if its file was already loaded."""
    return append_rows(logs.to_raw_rows(read_logs(spark, source)), table_name)


def restage_logs(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Overwrite the existing rows of redelivered files, skipping files with no records."""
    return overwrite_source_partitions(
        logs.to_raw_rows(read_logs(spark, source)), table_name
    )


def quarantine_rejects(parsed_lines: DataFrame, quarantine: str | None) -> DataFrame:
    """Write all rejects untruncated to a new directory, and return the first few per file."""
    return logs.sample_rejects(save(logs.filter_rejects(parsed_lines), quarantine))
