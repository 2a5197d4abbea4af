"""Approximate aggregations that use bounded-size, mergeable sketches to avoid a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import times

# 2 ** 14 registers: at most about 8 KB per sketch, and a standard error under 1%.
_HLL_PRECISION = 14
# A rank error of about 0.15%.
_QUANTILE_ACCURACY = 2000
_MERGE_TASKS = 256


def build_daily_page_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of pages and an exact event count per project and day."""
    # Hash titles first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("page"), _HLL_PRECISION)
    return (
        events.filter(F.col("page").isNotNull())
        .groupBy("project", times.to_utc_date("event_ts").alias("view_day"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )


def estimate_distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate distinct page counts per project and day, per project, per day and overall."""
    grains = F.lit(["project_day", "project", "day", "total"])
    return (
        sketches.cube("project", "view_day")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_pages"),
        )
        .select("grain", "project", "view_day", "events", "approx_pages")
    )


def find_heavy_hitter_pages(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all pages with at least ``min_share`` of the records, and none below half that share.

    Each task builds a frequent-items sketch, and only sketches are shuffled. With ``m`` counters
    the error is under ``3.5 / m`` of the record count. ``m`` is chosen to keep that below
    ``0.25 * min_share``, and the reporting threshold is ``0.75 * min_share``.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    partial_df = (
        records.filter(F.col("page").isNotNull())
        .select("page", (F.spark_partition_id() % _MERGE_TASKS).alias("merge_task"))
        .groupBy("merge_task")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("page"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("records"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("records").alias("total_records"),
    )
    max_results = F.lit(math.ceil(2 / min_share))
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return merged_df.select(
        F.inline(estimates).alias("page", "approx_records"), "total_records"
    ).filter(F.col("approx_records") >= F.col("total_records") * (0.75 * min_share))


def estimate_session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of session duration, events and views per project.

    The KLL sketch stores exact 64-bit values, so every estimate is a value observed in the group.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = F.kll_sketch_agg_bigint("value", _QUANTILE_ACCURACY)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(quantiles.values()))
    )
    return (
        sessions.withColumn(
            "duration_ms", times.millis_between("session_start", "session_end")
        )
        .unpivot(
            "project", ["duration_ms", "events", "total_views"], "measure", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("project", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
