"""Streaming jobs that write closed sessions and capture late events.

Both jobs track their own watermark, using the same rule in every trigger mode: a batch's watermark
is the maximum event time of all earlier batches minus the delay. Given the same batches, every
event is therefore either assigned to a session or captured as late, never both.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators import messages, sessions, spans
from footfall.operators.joins import union_by_name
from footfall.operators.sessions import GAP, MEASURES, SESSION_COLUMNS, WATERMARK_DELAY
from footfall.sources.tables import SessionTable, StreamTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import Batch, RunConfig, start_stream

log = logging.getLogger(__name__)


def _compute_watermark(state: DataFrame, gap: timedelta, delay: timedelta) -> Column:
    """Compute the watermark from the sessions seen so far; null if there are none."""
    return state.agg(times.shift_timestamp(F.max("session_end"), -gap - delay)).scalar()


def _is_session_closed(watermark: Column) -> Column:
    """Check if the watermark has reached the session end. For an event's span, this means late."""
    return F.coalesce(F.col("session_end") <= watermark, F.lit(False))


class _LateEvents(StreamTable):
    """Table of late events, with the watermark at arrival and the original message for replay."""

    def __init__(self, name: str) -> None:
        super().__init__(
            name,
            "topic string, msg_partition bigint, msg_offset bigint, project string, "
            "event_ts timestamp, views bigint, watermark timestamp, behind_ms bigint, "
            "msg_key binary, msg_value binary",
            dated_by="watermark",
        )

    def keep(self, events: DataFrame, watermark: Column, load_id: str) -> None:
        late_events = events.withColumn("watermark", watermark).filter(
            _is_session_closed(F.col("watermark"))
        )
        lateness_ms = times.millis_between("event_ts", "watermark")
        self.replace_load(late_events.withColumn("behind_ms", lateness_ms), load_id)


def _read_event_spans(
    spark: SparkSession, topic: Topic, run: RunConfig, gap: timedelta
) -> DataFrame:
    events = messages.parse_events(run.messages(spark, topic), "msg_key", "msg_value")
    return sessions.with_event_spans(events.drop("page"), gap)


def sessionize_topic(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    gap: timedelta = GAP,
    delay: timedelta = WATERMARK_DELAY,
    late_table: str | None = None,
) -> StreamingQuery:
    """Append each closed session to the session table once. Open sessions stay in the checkpoint.

    Spark's ``session_window`` would send all events of a hot project to one task. Instead, each
    task pre-aggregates its events into one partial session per project and gap interval, regardless
    of batch size, and only those are merged with the open sessions. Late events are counted, and
    also written to ``late_table`` if it is set, at the cost of reading each batch twice.
    """
    table = SessionTable(table_name)
    events = _read_event_spans(spark, topic, run, gap)
    table.create(spark)
    if late_table is None:
        events = events.select(*SESSION_COLUMNS)
    else:
        _LateEvents(late_table).create(spark)

    def sessionize_batch(batch: Batch) -> None:
        previous_state = batch.carried_in(sessions.SESSION_SCHEMA)
        observation = Observation()
        watermark = _compute_watermark(previous_state, gap, delay)
        if late_table is not None:
            _LateEvents(late_table).keep(batch.rows, watermark, batch.load_id)
        already_closed = _is_session_closed(watermark)
        pending = union_by_name(
            batch.rows, previous_state.filter(~already_closed)
        ).withColumn("late", already_closed)
        merged_sessions = spans.merge_spans(
            pending, ["project", "late"], MEASURES, gap
        ).observe(
            observation, F.sum(F.when(F.col("late"), F.col("events"))).alias("late")
        )
        state = batch.carry_on(merged_sessions.filter("NOT late").drop("late"))
        closed_sessions = state.filter(
            _is_session_closed(_compute_watermark(state, gap, delay))
        )
        table.replace_load(
            closed_sessions.withColumn("origin", F.lit("stream")), batch.load_id
        )
        log.info(
            "Batch %d dropped %d late events",
            batch.number,
            observation.get["late"] or 0,
        )

    return start_stream(events, run, sessionize_batch)


def capture_late_events(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    gap: timedelta = GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Store for replay the late events that a session stream with the same batches would drop."""
    table = _LateEvents(table_name)
    table.create(spark)

    def write_late_events(batch: Batch) -> None:
        previous_state = batch.carried_in("session_end timestamp")
        observation = Observation()
        events = batch.rows.observe(
            observation, F.max(F.unix_micros("session_end")).alias("end")
        )
        table.keep(
            events, _compute_watermark(previous_state, gap, delay), batch.load_id
        )
        batch_max_end = F.timestamp_micros(F.lit(observation.get["end"]).cast("bigint"))
        batch.carry_on(
            previous_state.agg(
                F.greatest(F.max("session_end"), batch_max_end).alias("session_end")
            )
        )

    return start_stream(
        _read_event_spans(spark, topic, run, gap), run, write_late_events
    )
