"""Backfill, rebuild, compaction and reporting jobs for the session table."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import retention
from footfall.operators import dashboards, session_reports, sessions
from footfall.operators.sessions import GAP, WATERMARK_DELAY
from footfall.runtime import materialize
from footfall.sources.tables import RawTable, SessionTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import RunConfig
from footfall.streaming.sessions import sessionize_topic


def backfill(
    spark: SparkSession,
    raw_table: str,
    session_table: str,
    gap: timedelta = GAP,
    before: datetime | None = None,
) -> DataFrame:
    """Append the raw table's minute buckets to the session table, and return them.

    ``before`` excludes rows ingested at or after that time, so that a stream replaying them does
    not double-count them.
    """
    staged = RawTable(raw_table).read(spark)
    if before is not None:
        staged = staged.filter(F.col("ingested_at") < F.lit(before))
    buckets = materialize(sessions.bucket_by_load_minute(staged, gap))
    target = SessionTable(session_table)
    target.create(spark)
    target.append(buckets.withColumn("origin", F.lit("backfill")))
    return buckets


def rebuild(
    spark: SparkSession,
    topic: Topic,
    session_table: str,
    checkpoints: str,
    *,
    empty_first: bool = False,
    seed_from: str | None = None,
    before: datetime | None = None,
    batch_size: int | None = None,
    gap: timedelta = GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> str:
    """Optionally truncate the session table and backfill from a raw table, then replay the topic.

    Reusing an earlier checkpoint would skip messages whose sessions were deleted, so the stream
    gets a new one under ``checkpoints``. Its path is returned so that later runs can resume from it.
    ``before`` is the cutoff passed to :func:`backfill`.
    """
    target = SessionTable(session_table)
    target.create(spark)
    if empty_first:
        target.truncate(spark)
    if seed_from is not None:
        backfill(spark, seed_from, session_table, gap, before)
    run_config = RunConfig(
        f"{checkpoints}/rebuild-{uuid.uuid4().hex}", "earliest", batch_size
    )
    sessionize_topic(
        spark, topic, session_table, run_config, gap, delay
    ).awaitTermination()
    return run_config.checkpoint


def compact_batches(
    spark: SparkSession, session_table: str, age: timedelta = timedelta(hours=6)
) -> int:
    """Compact the sessions of old micro-batches into one load per day, and drop their partitions.

    Session data is unchanged, and an interrupted run neither loses nor duplicates rows. The table's
    journal supports a single writer, so pause any stream that upserts into the table. Returns the
    number of batches compacted.
    """
    return retention.compact_old_batches(
        spark, SessionTable(session_table), "loaded_at", age
    )


def session_dashboard(
    spark: SparkSession,
    session_table: str,
    hours: int = 24,
    limit: int | None = 500,
    now: datetime | None = None,
) -> DataFrame:
    """Build the session dashboard from the lookback window's latest ``limit`` rows (all if None)."""
    return dashboards.build_session_dashboard(
        _get_recent_sessions(spark, session_table, hours, limit, now)
    )


class SessionTableSnapshot(NamedTuple):
    """A point-in-time snapshot of a session table."""

    recent: DataFrame
    """The rows used to build the dashboard."""
    latest: DataFrame
    """The 20 latest sessions, regardless of the lookback window."""
    table_rows: int


def session_detail(
    spark: SparkSession,
    session_table: str,
    hours: int = 24,
    limit: int = 500,
    now: datetime | None = None,
) -> SessionTableSnapshot:
    """Return the dashboard's session rows, the latest sessions and the table's row count."""
    all_sessions = SessionTable(session_table).read(spark)
    return SessionTableSnapshot(
        _get_recent_sessions(spark, session_table, hours, limit, now),
        materialize(session_reports.get_latest_sessions(all_sessions)),
        all_sessions.count(),
    )


def _get_recent_sessions(
    spark: SparkSession,
    session_table: str,
    hours: int,
    limit: int | None,
    now: datetime | None,
) -> DataFrame:
    now = now or datetime.now(UTC)
    sessions_df = SessionTable(session_table).read_days_from(
        spark, now - timedelta(hours=hours)
    )
    if not limit:
        return session_reports.filter_by_lookback(sessions_df, now, hours).select(
            *sessions.SESSION_COLUMNS
        )
    return materialize(
        session_reports.get_recent_sessions(sessions_df, now, hours, limit)
    )
