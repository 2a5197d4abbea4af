"""Merge overlapping or adjacent time spans (gaps and islands), the basis of all sessionization.

Spans that share a timestamp always belong to the same *span group*. Each span is therefore assigned
an *anchor*, a timestamp within it on a fixed grid, and spans with the same anchor are
pre-aggregated before the shuffle. This leaves one partial aggregate per grid interval to sort for
each project, so the sort size depends on the length of the history rather than on event volume.

The grid interval is one session gap, so every session contains a grid point. Stored spans may be
shorter and then cannot be pre-aggregated, so they are sorted within each hour, and only one summary
row per hour is sorted per project.

A span is a row with ``session_start`` and ``session_end``, where ``session_end >= session_start``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators.joins import lookup
from footfall.runtime import materialize


def anchor(grid_interval: timedelta) -> Column:
    """Return the first grid timestamp after a span's start, capped at the span's end."""
    if grid_interval <= timedelta(0):
        raise ValueError(f"A session gap must be positive, not {grid_interval}")
    return F.least(
        times.shift_timestamp(
            times.floor_timestamp("session_start", grid_interval), grid_interval
        ),
        span_end(),
    )


def span_end() -> Column:
    """Return ``session_end``, clamped to be no earlier than ``session_start``."""
    return F.greatest("session_start", "session_end")


def pieces(
    spans: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    grid_interval: timedelta,
) -> DataFrame:
    """Pre-aggregate spans by the grouping keys and ``anchor``."""
    return spans.groupBy(*by, anchor(grid_interval).alias("anchor")).agg(
        *_merged(sum_cols)
    )


def mark_chains(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Label each pre-aggregated span with ``chain_start``, the start time of its span group."""
    ordered_window = Window.partitionBy(*by).orderBy("session_start", "anchor")
    prev_max_end = F.max("session_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("session_start")
    new_group_start = F.when(F.coalesce(start > prev_max_end, F.lit(True)), start)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return parts.withColumn("chain_start", new_group_start).withColumn(
        "chain_start", F.max("chain_start").over(running_window)
    )


def assign_span_groups_by_hour(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign span groups like :func:`mark_chains`, for keys with too many rows for one task.

    Spans are first grouped within each hour. An hourly group that starts at or before the latest
    end time of the preceding hours is then merged into the last group that began in those hours.
    """
    hour_key = F.struct(
        *by, times.floor_timestamp("session_start", times.HOUR).alias("hour_start")
    )
    hourly_groups_df = materialize(
        mark_chains(parts.withColumn("hour", hour_key), ["hour"])
    )
    ordered_window = Window.partitionBy(*(F.col("hour")[name] for name in by)).orderBy(
        "hour.hour_start"
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("chain_start")
    new_group_start = F.when(F.coalesce(start > F.col("reach"), F.lit(True)), start)
    carryover_df = (
        hourly_groups_df.groupBy("hour")
        .agg(
            F.max("session_end").alias("session_end"), F.max(start).alias("chain_start")
        )
        .withColumn("reach", F.max("session_end").over(preceding_window))
        .select(
            "hour",
            "reach",
            F.max(new_group_start).over(preceding_window).alias("open_since"),
        )
    )
    span_groups_df = lookup(hourly_groups_df, carryover_df, ["hour"], "inner")
    span_groups_df = span_groups_df.withColumn(
        "chain_start", F.coalesce(new_group_start, "open_since")
    )
    return span_groups_df.drop(*carryover_df.columns)


def aggregate_span_groups(
    span_groups_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate spans labeled with ``chain_start`` into one row per span group."""
    return (
        span_groups_df.groupBy(*by, "chain_start")
        .agg(*_merged(sum_cols))
        .drop("chain_start")
    )


def merge_spans(
    spans: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    grid_interval: timedelta,
) -> DataFrame:
    """Merge each span group into one row with its earliest start, latest end and column sums.

    ``grid_interval`` only affects performance; the typical minimum span length is fastest.
    """
    return aggregate_span_groups(
        mark_chains(pieces(spans, by, sum_cols, grid_interval), by), by, sum_cols
    )


def merge_stored_spans(
    spans: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    grid_interval: timedelta,
) -> DataFrame:
    """Merge like :func:`merge_spans`, for spans that may be much shorter than ``grid_interval``."""
    return aggregate_span_groups(
        assign_span_groups_by_hour(pieces(spans, by, sum_cols, grid_interval), by),
        by,
        sum_cols,
    )


def _merged(sum_cols: Sequence[str]) -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
