"""Per-project traffic forecasting and daily anomaly detection.

Both use medians, since session history has spikes and outages that would skew a mean. They operate
on hourly or daily totals, so they scale with a project's history length, not its traffic volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators import series, session_reports
from footfall.runtime import materialize_and_measure

_HOUR_OFFSETS = (-1, 0, 1)


def forecast_hourly_events(sessions: DataFrame, day: datetime) -> DataFrame:
    """Forecast each project's events for the 24 hours from midnight ``day``, using earlier rows only.

    Each forecast is the median of that hour and the two adjacent hours over all days since the
    project first appeared, counting missing hours as 0. The output also includes the actual events,
    where available, and the project's hourly mean as a baseline.
    """
    is_past = F.col("hour_start") < F.lit(day)
    sessions_in_range = sessions.filter(F.col("session_start") < F.lit(day + times.DAY))
    hourly, (hours_of_history,) = materialize_and_measure(
        session_reports.aggregate_hourly_events(sessions_in_range, ["project"]),
        times.millis_between(F.min("hour_start"), F.lit(day)) / 3_600_000,
    )
    history = hourly.filter(is_past)
    projects = history.groupBy("project").agg(
        (F.sum("total_events") / F.lit(hours_of_history)).alias("baseline_events"),
        F.datediff(
            times.to_utc_date(F.lit(day)), times.to_utc_date(F.min("hour_start"))
        ).alias("days"),
    )
    hour = F.pmod(times.hour_of_day("hour_start") + F.col("apart"), F.lit(24)).alias(
        "hour"
    )
    hourly_samples = (
        history.withColumn("apart", F.explode(F.lit(list(_HOUR_OFFSETS))))
        .groupBy("project", hour)
        .agg(
            F.sort_array(F.collect_list("total_events"), asc=False).alias(
                "largest_first"
            )
        )
    )
    median_index = (F.col("days") * len(_HOUR_OFFSETS) / 2).cast("int")
    median = F.greatest(F.get("largest_first", median_index), F.lit(0))
    return (
        series.explode_time_range(
            projects, F.lit(day), F.lit(day + 23 * times.HOUR), times.HOUR, "hour_start"
        )
        .withColumn("hour", times.hour_of_day("hour_start"))
        .join(hourly_samples, ["project", "hour"], "left")
        .join(hourly.filter(~is_past), ["project", "hour_start"], "left")
        .select(
            "project",
            "hour_start",
            F.zeroifnull("total_events").alias("actual_events"),
            "baseline_events",
            median.cast("double").alias("predicted_events"),
        )
    )


def detect_daily_anomalies(
    sessions: DataFrame, threshold: float = 5.0, min_days: int = 7
) -> DataFrame:
    """Return days with event totals over ``threshold`` median absolute deviations from the median."""
    daily = sessions.groupBy(
        "project", times.floor_timestamp("session_start", times.DAY).alias("midnight")
    ).agg(F.sum("events").alias("total_events"))
    project_window = Window.partitionBy("project")
    deviation = F.col("total_events") - F.col("median_events")
    score = deviation / F.col("spread")
    return (
        series.fill_gaps(daily, ["project"], "midnight", times.DAY)
        .withColumns(
            {
                "days": F.count("*").over(project_window),
                "median_events": F.median("total_events").over(project_window),
            }
        )
        .withColumn(
            "spread",
            F.greatest(F.median(F.abs(deviation)).over(project_window), F.lit(1.0)),
        )
        .filter((F.col("days") >= min_days) & (F.abs(score) > threshold))
        .select(
            "project",
            times.to_utc_date("midnight").alias("traffic_day"),
            "total_events",
            "median_events",
            "spread",
            score.alias("score"),
            F.when(score > 0, "spike").otherwise("drop").alias("direction"),
        )
    )
