"""Inactivity alerts for projects that have stopped sending events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators import messages, sessions, spans
from footfall.operators.joins import union_by_name
from footfall.operators.sessions import WATERMARK_DELAY
from footfall.sources.tables import StreamTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import Batch, RunConfig, start_stream

ONGOING = "ongoing"
"""The ``load_id`` of open alerts, whose project has not resumed sending yet."""

_ACTIVITY_SCHEMA = "project string, session_start timestamp, session_end timestamp, resumed_at timestamp"


def alert_on_silence(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    patience: timedelta = times.HOUR,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Maintain a table of periods when a project was inactive for longer than ``patience``.

    Activity is sessionized with ``patience`` as the gap, and inactive periods lie between sessions.
    Only each project's latest session is used as state by the next batch. An alert opens as soon
    as other projects advance the watermark far enough, and is resolved when the project resumes.
    Late events from before the latest session do not change any alerts.
    """
    table = StreamTable(
        table_name,
        "project string, silent_since timestamp, resumed_at timestamp, silent_ms bigint",
        dated_by="silent_since",
    )
    table.create(spark)
    asc_window = Window.partitionBy("project").orderBy("session_start")
    desc_window = Window.partitionBy("project").orderBy(F.desc("session_start"))
    later_sessions_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_ongoing = F.col("resumed_at").isNull()

    def update_alerts(batch: Batch) -> None:
        latest_sessions = (
            batch.carried_in(_ACTIVITY_SCHEMA)
            .filter(is_ongoing)
            .withColumn("known", F.lit(1))
        )
        activity_sessions = batch.carry_on(
            spans.merge_spans(
                union_by_name(batch.rows, latest_sessions),
                ["project"],
                ["known"],
                patience,
            )
            .withColumn("outdated", F.count("known").over(later_sessions_window) > 0)
            .filter(~F.col("outdated"))
            .withColumn("resumed_at", F.lead("session_start").over(asc_window))
            .withColumn("silent_since", times.shift_timestamp("session_end", -patience))
        )
        watermark = activity_sessions.agg(
            times.shift_timestamp(F.max("silent_since"), -delay)
        ).scalar()
        alerts = activity_sessions.withColumn(
            "silent_ms", times.millis_between("silent_since", "resumed_at")
        )
        table.replace_load(alerts.filter(~is_ongoing), batch.load_id)
        table.replace_load(
            alerts.filter(is_ongoing & (F.col("session_end") < watermark)), ONGOING
        )

    activity = sessions.with_event_spans(
        messages.parse_events(run.messages(spark, topic)), patience
    )
    return start_stream(
        activity.select("project", "session_start", "session_end"), run, update_alerts
    )
