"""Reports over stored sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.columns import sum_or_zero
from footfall.operators import running, series, spans
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import top_k
from footfall.operators.sessions import GAP, MEASURES, SESSION_COLUMNS
from footfall.runtime import materialize

UNLIMITED = 0


def _started_within(hours: int, now: datetime) -> Column:
    return F.col("session_start") >= F.lit(now - timedelta(hours=hours))


def get_latest_sessions(sessions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest sessions by start time, regardless of age. The other columns break ties."""
    order_by = [F.desc("session_start"), "project", "session_end", *MEASURES]
    return top_k(sessions.select(*SESSION_COLUMNS), limit, order_by)


def filter_by_lookback(sessions: DataFrame, now: datetime, hours: int) -> DataFrame:
    """Return sessions that started within the lookback window or after ``now``."""
    return sessions.filter(_started_within(hours, now))


def get_recent_sessions(
    sessions: DataFrame, now: datetime, hours: int = 24, limit: int = 500
) -> DataFrame:
    """Return the latest ``limit`` sessions selected by :func:`filter_by_lookback`."""
    return get_latest_sessions(filter_by_lookback(sessions, now, hours), limit)


def _total_aggregates(condition: Column) -> list[Column]:
    return [
        F.count_if(condition).alias("sessions"),
        *(sum_or_zero(F.when(condition, F.col(name))).alias(name) for name in MEASURES),
    ]


def compute_totals(sessions: DataFrame) -> DataFrame:
    """Return one row of total sessions, events, views and bytes, with zeros for empty input."""
    return sessions.agg(*_total_aggregates(F.lit(True)))


def compute_totals_by_setting(
    sessions: DataFrame, now: datetime, lookbacks: Sequence[int], limits: Sequence[int]
) -> DataFrame:
    """Compute totals for every lookback and row limit, plus unlimited totals as ``row_limit`` 0.

    Each limited result is a prefix of the result for the largest lookback and limit, so sessions
    only need to be ranked once.
    """

    def summarize(df: DataFrame, row_limits: Sequence[int]) -> DataFrame:
        settings = F.array(
            *(
                build_totals_struct(hours, limit)
                for hours in lookbacks
                for limit in row_limits
            )
        )
        return df.agg(settings.alias("settings")).select(F.inline("settings"))

    def build_totals_struct(hours: int, limit: int) -> Column:
        condition = _started_within(hours, now)
        if limit != UNLIMITED:
            condition &= F.col("position") <= limit
        return F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.lit(limit).alias("row_limit"),
            *_total_aggregates(condition),
        )

    recent_sessions = sessions.filter(_started_within(max(lookbacks), now))
    return union_by_name(
        summarize(get_latest_sessions(recent_sessions, max(limits)), limits),
        summarize(recent_sessions, [UNLIMITED]),
    )


def top_projects(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` projects by event count rather than session count."""
    event_counts = sessions.groupBy("project").agg(F.sum("events").alias("events"))
    return top_k(event_counts, k, [F.desc("events"), "project"])


def aggregate_hourly_events(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count sessions and events by session start hour, omitting hours with no sessions."""
    hour = times.floor_timestamp("session_start", times.HOUR).alias("hour_start")
    return sessions.groupBy(*by, hour).agg(
        F.count("*").alias("sessions"), F.sum("events").alias("total_events")
    )


def compute_hourly_trend(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`aggregate_hourly_events` with gaps between hours filled with zeros."""
    return series.fill_gaps(
        aggregate_hourly_events(sessions, by), by, "hour_start", times.HOUR
    )


def compute_project_trends(sessions: DataFrame) -> DataFrame:
    """Compute each project's hourly trend with a rolling 24-hour event total."""
    window_24h = Window.partitionBy("project").orderBy("hour_start").rowsBetween(-23, 0)
    trend = compute_hourly_trend(sessions, ["project"])
    return trend.withColumn("events_24h", F.sum("total_events").over(window_24h))


def compute_concurrency(sessions: DataFrame) -> DataFrame:
    """Count active projects and peak concurrent projects per hour.

    Each project's sessions are first merged into disjoint spans to avoid double counting.
    Concurrency is a running sum of +1 at starts and -1 at ends, also sampled at each hour boundary.
    """
    nonempty_sessions = sessions.filter(F.col("session_end") > F.col("session_start"))
    active_spans = materialize(
        spans.merge_stored_spans(nonempty_sessions, ["project"], [], GAP)
    )
    first_hour = times.floor_timestamp("session_start", times.HOUR)
    inclusive_end = times.shift_timestamp("session_end", -timedelta(microseconds=1))
    active_counts = (
        series.explode_time_range(
            active_spans, first_hour, inclusive_end, times.HOUR, "hour_start"
        )
        .groupBy("hour_start")
        .agg(F.count_distinct("project").alias("active_projects"))
    )
    hourly_counts = series.fill_gaps(active_counts, [], "hour_start", times.HOUR)
    boundary_deltas = F.stack(
        F.lit(2), F.col("session_start"), F.lit(1), F.col("session_end"), F.lit(-1)
    )
    changes = materialize(
        union_by_name(
            active_spans.select(boundary_deltas.alias("at", "change")),
            hourly_counts.withColumnRenamed("hour_start", "at"),
        )
        .groupBy("at")
        .agg(
            sum_or_zero("change").alias("change"),
            F.max("active_projects").alias("active_projects"),
        )
    )
    running_totals = running.with_running_aggregates(
        changes, [], F.unix_millis("at"), {"before": running.total("change")}
    )
    concurrency = F.col("before") + F.col("change")
    return (
        running_totals.groupBy(
            times.floor_timestamp("at", times.HOUR).alias("hour_start")
        )
        .agg(
            F.max("active_projects").alias("active_projects"),
            F.max(concurrency).alias("peak_projects"),
            F.min(F.struct(-concurrency, "at"))["at"].alias("peak_at"),
        )
        .filter(F.col("active_projects").isNotNull())
    )


def compute_write_latency(
    sessions: DataFrame, max_latency: timedelta = timedelta(minutes=20)
) -> DataFrame:
    """Report latency from session end to first write, and write retries, per session end date.

    The watermark delay is a lower bound on streaming latency. Sessions that exceed ``max_latency``
    are counted as ``overdue`` and indicate a stalled stream or a later backfill.
    """
    delay = F.col("delay_ms")
    return (
        sessions.groupBy(*SESSION_COLUMNS)
        .agg(
            F.count("*").alias("writes"),
            F.min(times.millis_between("session_end", "loaded_at")).alias("delay_ms"),
        )
        .groupBy(times.to_utc_date("session_end").alias("end_day"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum(F.col("writes") - 1).alias("retried_writes"),
            F.count_if(delay > max_latency // times.MILLISECOND).alias("overdue"),
            F.avg(delay).alias("mean_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )
