"""Integer and timestamp range expansion, and time series gap filling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times

_STEPS_PER_CHUNK = 10_000


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, stride: int = 1
) -> DataFrame:
    """Repeat each row for every ``stride``-th integer from ``start`` to ``end``, inclusive.

    Long ranges are exploded in chunks so that an outlier never builds a huge array.
    """
    chunk_span = stride * _STEPS_PER_CHUNK
    chunk_start = F.col(output_col)
    chunk_starts = F.sequence(start.cast("bigint"), F.col("_last"), F.lit(chunk_span))
    chunk_values = F.sequence(
        chunk_start, F.least(chunk_start + (chunk_span - 1), "_last"), F.lit(stride)
    )
    return (
        df.withColumn("_last", end)
        .withColumn(output_col, F.explode(chunk_starts))
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_last")
    )


def explode_time_range(
    df: DataFrame, start: Column, end: Column, step: timedelta, output_col: str
) -> DataFrame:
    """Repeat each row for timestamps from ``start`` to ``end``, inclusive, at ``step`` intervals."""
    exploded = explode_range(
        df, F.unix_micros(start), F.unix_micros(end), output_col, times.to_micros(step)
    )
    return exploded.withColumn(output_col, F.timestamp_micros(output_col))


def fill_gaps(
    df: DataFrame, by: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Add zero-filled rows for missing periods between each group's first and last period.

    The input must have at most one row per group and period, and all other columns must be numeric.
    """
    next_time = F.lead(time_col).over(Window.partitionBy(*by).orderBy(time_col))
    fill_end = F.coalesce(times.shift_timestamp(next_time, -step), F.col(time_col))
    measures = [name for name in df.columns if name not in (*by, time_col)]
    is_observed = F.col("_period") == F.col(time_col)
    return explode_time_range(df, F.col(time_col), fill_end, step, "_period").select(
        *by,
        F.col("_period").alias(time_col),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
