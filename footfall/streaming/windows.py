"""Windowed traffic aggregates, each written once when the watermark closes its window."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators import messages
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import top_k
from footfall.operators.sessions import MEASURES, WATERMARK_DELAY
from footfall.runtime import materialize_and_measure
from footfall.sources.tables import StreamTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import Batch, RunConfig, start_stream

_PANE_SCHEMA = "pane_ms bigint, page string, events bigint, total_views bigint"
# Events are a subset of messages, so the minimum of the two watermarks is always the event watermark.
_MIN_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}


def hourly_traffic(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each project's event, view, byte and distinct page counts for every closed hourly window.

    State is keyed by page, which reduces skew from busy projects and makes the page count exact.
    All pages for an hour are emitted in the same micro-batch, where they are rolled up by project.
    """
    table = StreamTable(
        table_name,
        "project string, hour_start timestamp, events bigint, total_views bigint, "
        "total_bytes bigint, pages bigint",
        dated_by="hour_start",
    )
    table.create(spark)
    page_totals = (
        messages.parse_events(run.messages(spark, topic))
        .withWatermark("event_ts", times.format_duration(delay))
        .groupBy("project", F.window("event_ts", "1 hour"), "page")
        .agg(
            F.count("*").alias("events"),
            F.sum("views").alias("total_views"),
            F.sum("bytes").alias("total_bytes"),
        )
    )

    def write_batch(batch: Batch) -> None:
        hourly_totals = batch.rows.groupBy(
            "project", F.col("window.start").alias("hour_start")
        ).agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.count("page").alias("pages"),
        )
        table.replace_load(hourly_totals, batch.load_id)

    return start_stream(page_totals, run, write_batch)


def sliding_top_pages(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    k: int = 10,
    length: timedelta = times.HOUR,
    slide: timedelta = timedelta(minutes=15),
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append the top ``k`` pages by views for every closed sliding window.

    Windows overlap, so state keyed by window and page would hold each event several times. Events
    are instead pre-aggregated by page and *pane*, an interval of ``gcd(length, slide)``, and buffered
    in the checkpoint. Spark's state store holds one row per window, used to detect when it closes.

    Events with a null page still advance the watermark, so they are filtered out downstream of it.
    """
    table = StreamTable(
        table_name,
        "window_start timestamp, position int, page string, events bigint, total_views bigint",
        dated_by="window_start",
    )
    table.create(spark)
    stream = run.messages(spark, topic)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length_ms = length // times.MILLISECOND
    slide_ms = slide // times.MILLISECOND
    pane_start = times.floor_timestamp(
        "event_ts", math.gcd(length_ms, slide_ms) * times.MILLISECOND
    )
    events = (
        messages.parse_events(stream)
        .withWatermark("event_ts", times.format_duration(delay))
        .select(F.unix_millis(pane_start).alias("pane_ms"), "page", "views")
    )
    closed_windows = (
        stream.withWatermark("msg_time", times.format_duration(delay))
        .groupBy(
            F.window(
                "msg_time", times.format_duration(length), times.format_duration(slide)
            )
        )
        .count()
        .select(F.unix_millis("window.start").alias("closed_ms"))
    )

    def write_batch(batch: Batch) -> None:
        batch_totals = batch.rows.groupBy("closed_ms", "pane_ms", "page").agg(
            F.count("*").alias("events"), F.sum("views").alias("total_views")
        )
        batch_totals, closed_bounds = materialize_and_measure(
            batch_totals, F.min("closed_ms"), F.max("closed_ms")
        )
        min_start, max_start = (F.lit(start).cast("bigint") for start in closed_bounds)
        new_panes = batch_totals.filter(F.col("page").isNotNull()).drop("closed_ms")
        buffered_panes = batch.carried_in(_PANE_SCHEMA)
        pane = F.col("pane_ms")

        ready_panes = (
            union_by_name(new_panes, buffered_panes)
            .filter(pane < max_start + length_ms)
            .repartition(num_partitions, "page")
        )
        exploded_df = _explode_into_windows(ready_panes, length_ms, slide_ms).filter(
            F.col("start_ms").between(min_start, max_start)
        )
        page_totals = _sum_counts(
            exploded_df, F.timestamp_millis("start_ms").alias("window_start")
        )
        top_pages = top_k(
            page_totals, k, [F.desc("total_views"), "page"], ["window_start"]
        )
        table.replace_load(top_pages, batch.load_id)

        is_open = max_start.isNull() | (pane >= max_start + slide_ms)
        batch.carry_on(
            union_by_name(new_panes, _sum_counts(buffered_panes, "pane_ms")).filter(
                is_open
            )
        )

    return start_stream(
        union_by_name(events, closed_windows), run, write_batch, _MIN_WATERMARK_CONF
    )


def _explode_into_windows(panes: DataFrame, length_ms: int, slide_ms: int) -> DataFrame:
    """Explode each row into one row per window containing its pane, adding the window's ``start_ms``.

    Unlike ``F.window``, this preserves partitioning, so the exploded rows are never shuffled.
    """
    pane = F.col("pane_ms")
    window_starts = F.sequence(
        pane - F.pmod(pane, slide_ms), pane - length_ms + 1, F.lit(-slide_ms)
    )
    return panes.withColumn("start_ms", F.explode(window_starts))


def _sum_counts(counts: DataFrame, period_col: Column | str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("events", "total_views"))
    return counts.groupBy(period_col, "page").agg(*sum_exprs)
