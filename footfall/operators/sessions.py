"""Sessionization: group a project's consecutive events when they are at most one gap apart.

Pageviews have no user ID, so sessions are keyed by project. A session runs from its first event to
one gap after its last.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators import raw, spans
from footfall.operators.joins import lookup, union_by_name
from footfall.operators.messages import POSITION_COLUMNS
from footfall.operators.traffic import UNKNOWN_PROJECT
from footfall.runtime import materialize, materialize_and_measure

GAP = timedelta(minutes=10)
WATERMARK_DELAY = timedelta(minutes=15)

MEASURES = ("events", "total_views", "total_bytes")
SESSION_COLUMNS = ("project", "session_start", "session_end", *MEASURES)
SESSION_SCHEMA = (
    "project string, session_start timestamp, session_end timestamp, events bigint, "
    "total_views bigint, total_bytes bigint"
)
_PROJECT_KEY = ("project",)


def with_event_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Add session columns that represent each event as a single-event session."""
    return events.withColumns(
        {
            "session_start": F.col("event_ts"),
            "session_end": times.shift_timestamp("event_ts", gap),
            "events": F.lit(1),
            "total_views": F.col("views"),
            "total_bytes": F.col("bytes"),
        }
    )


def sessionize(events: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Group events into sessions, including late events and sessions that are still open."""
    return spans.merge_spans(with_event_spans(events, gap), _PROJECT_KEY, MEASURES, gap)


def bucket_by_load_minute(raw_rows: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Build one fallback session per project and load minute, as staged rows have no event time.

    Each session lasts one gap, so sessions may overlap. Counts are parsed leniently, and a sum is
    null if all its inputs are null.
    """
    parsed_df, payload = raw.parse_raw_json(raw_rows)
    return (
        parsed_df.groupBy(
            F.coalesce(payload["project"].text(), F.lit(UNKNOWN_PROJECT)).alias(
                "project"
            ),
            times.floor_timestamp("ingested_at", times.MINUTE).alias("session_start"),
        )
        .agg(
            F.count("*").alias("events"),
            F.sum(payload["views"].lenient_integer()).alias("total_views"),
            F.sum(payload["bytes"].lenient_integer()).alias("total_bytes"),
        )
        .withColumn("session_end", times.shift_timestamp("session_start", gap))
        .select(*SESSION_COLUMNS)
    )


def _deduplicate_retries(stored_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load time into spans with a ``copies`` count."""
    deduplicated_df = stored_df.groupBy(*SESSION_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return deduplicated_df.withColumn("session_end", spans.span_end())


def compact(stored_df: DataFrame) -> DataFrame:
    """Deduplicate retried writes, then merge each project's overlapping or adjacent sessions."""
    counters = {"merged_rows": F.lit(1), "retries_dropped": F.col("copies") - 1}
    deduplicated_df = _deduplicate_retries(stored_df).withColumns(counters)
    return spans.merge_stored_spans(
        deduplicated_df, _PROJECT_KEY, [*MEASURES, *counters], GAP
    )


class Upsert(NamedTuple):
    """The changes produced by merging new events into stored sessions."""

    written: DataFrame
    """Sessions containing at least one new event, with ``new_events`` and ``replaced_rows``."""
    anchors: DataFrame
    """The (project, anchor) join keys covered by the written sessions."""
    gap: timedelta
    days: Sequence[int | None]
    """The :func:`day_bounds` of the written sessions."""

    def mark_replaced(self, stored_df: DataFrame) -> DataFrame:
        """Add a ``replaced`` flag that is true for stored rows superseded by a written session."""
        replaced_keys_df = self.anchors.withColumn("replaced", F.lit(True))
        return (
            stored_df.withColumn("anchor", spans.anchor(self.gap))
            .join(replaced_keys_df, ["project", "anchor"], "left")
            .drop("anchor")
            .fillna(False, ["replaced"])
        )


def day_bounds() -> list[Column]:
    """Return aggregates for the first and last UTC day the sessions cover, as Unix epoch days."""
    bounds = F.min("session_start"), F.max("session_end")
    return [F.unix_date(times.to_utc_date(bound)) for bound in bounds]


def merge_new_sessions(
    stored_df: DataFrame, incoming_df: DataFrame, gap: timedelta = GAP
) -> Upsert:
    """Merge incoming sessions with only those stored rows that fall in the same span group."""
    sum_cols = [*MEASURES, "new_events", "replaced_rows"]
    existing_df = _deduplicate_retries(stored_df).withColumnRenamed(
        "copies", "replaced_rows"
    )
    new_df = incoming_df.withColumn("new_events", F.col("events"))
    partial_df = spans.pieces(
        union_by_name(existing_df, new_df).fillna(0, sum_cols),
        _PROJECT_KEY,
        sum_cols,
        gap,
    )
    span_groups_df = spans.assign_span_groups_by_hour(partial_df, _PROJECT_KEY)
    group_keys = ["project", "chain_start"]
    affected_keys_df = (
        span_groups_df.filter("new_events > 0").select(*group_keys).distinct()
    )
    affected_df, days = materialize_and_measure(
        lookup(span_groups_df, affected_keys_df, group_keys, "inner"), *day_bounds()
    )
    merged_df = spans.aggregate_span_groups(affected_df, _PROJECT_KEY, sum_cols)
    return Upsert(merged_df, affected_df.select("project", "anchor"), gap, days)


def mark_open(
    sessions: DataFrame, gap: timedelta = GAP, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Add an ``is_open`` flag that is true for sessions ending after the watermark."""
    watermark = sessions.agg(
        times.shift_timestamp(F.max("session_end"), -gap - delay)
    ).scalar()
    return sessions.select(
        *SESSION_COLUMNS, (F.col("session_end") > watermark).alias("is_open")
    )


def compare_session_gaps(events: DataFrame, gap_minutes: Sequence[int]) -> DataFrame:
    """Compute session counts and sizes per project for each candidate gap.

    Events are scanned once and pre-aggregated at the smallest gap, so no candidate can split the
    resulting spans. Only these partial aggregates are sessionized for each gap.
    """
    min_gap = timedelta(minutes=min(gap_minutes))
    gap_micros = F.col("gap_minutes").cast("bigint") * times.to_micros(times.MINUTE)
    last_event_micros = F.unix_micros("session_end") - times.to_micros(min_gap)
    group_keys = ["gap_minutes", "project"]
    per_gap_df = (
        spans.pieces(
            with_event_spans(events, min_gap), _PROJECT_KEY, ["events"], min_gap
        )
        .withColumn("gap_minutes", F.explode(F.lit(list(gap_minutes))))
        .withColumn("session_end", F.timestamp_micros(last_event_micros + gap_micros))
    )
    active_micros = (
        F.unix_micros("session_end") - gap_micros - F.unix_micros("session_start")
    )
    return (
        spans.aggregate_span_groups(
            spans.mark_chains(per_gap_df, group_keys), group_keys, ["events"]
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("single_event_sessions"),
            F.max("events").alias("max_events"),
            F.avg("events").alias("mean_events"),
            (F.avg(active_micros) / 1e6).alias("mean_active_seconds"),
        )
    )


def summarize_session_pages(events: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Return each session's entry page, exit page, distinct page count and most viewed page."""
    sort_key = F.struct("event_ts", *POSITION_COLUMNS)
    visits_df = materialize(
        with_event_spans(events, gap)
        .groupBy("project", spans.anchor(gap).alias("anchor"), "page")
        .agg(
            F.count("*").alias("events"),
            F.sum("views").alias("views"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    partial_df = visits_df.groupBy("project", "anchor").agg(
        F.min("first.event_ts").alias("session_start"),
        times.shift_timestamp(F.max("last.event_ts"), gap).alias("session_end"),
    )
    span_groups_df = spans.mark_chains(partial_df, _PROJECT_KEY).select(
        "project", "anchor", "chain_start"
    )
    per_page_df = (
        lookup(visits_df, span_groups_df, ["project", "anchor"], "inner")
        .groupBy("project", F.col("chain_start").alias("session_start"), "page")
        .agg(
            F.sum("events").alias("events"),
            F.sum("views").alias("views"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    has_page = F.col("page").isNotNull()
    top_page = F.min(
        F.when(has_page, F.struct(F.bitwise_not("views"), "page", "views"))
    )
    return per_page_df.groupBy("project", "session_start").agg(
        F.sum("events").alias("events"),
        F.min_by("page", F.when(has_page, F.col("first"))).alias("entry_page"),
        F.max_by("page", F.when(has_page, F.col("last"))).alias("exit_page"),
        F.count("page").alias("pages"),
        top_page["page"].alias("top_page"),
        top_page["views"].alias("top_page_views"),
    )
