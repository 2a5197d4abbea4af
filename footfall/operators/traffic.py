"""Traffic reports over log records, timestamped by the hour in their source file name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.columns import prevent_filter_pushdown, sum_or_zero
from footfall.operators import navigation
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import top_k
from footfall.runtime import materialize

UNKNOWN_PROJECT = "unknown"


def _with_file_hour(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "file_hour", prevent_filter_pushdown(times.parse_file_hour("source_file"))
    )


def _sum(name: str, alias: str) -> Column:
    return sum_or_zero(name).alias(alias)


def rollup_traffic(records: DataFrame) -> DataFrame:
    """Roll up records, distinct pages, views and bytes per project by hour, day and all time.

    Also includes a grand total. Records without a file hour count only toward the ``project`` and
    ``total`` grains.
    """
    grains = {
        "hour": ["project", "day", "hour"],
        "day": ["project", "day"],
        "project": ["project"],
        "total": [],
    }
    grain = F.get(F.lit(list(grains)), F.bit_count(F.grouping_id()))
    return (
        _with_file_hour(records)
        .withColumns(
            {
                "project": F.coalesce("project", F.lit(UNKNOWN_PROJECT)),
                "day": times.floor_timestamp("file_hour", times.DAY),
                "hour": F.col("file_hour"),
            }
        )
        .groupingSets(list(grains.values()), *grains["hour"])
        .agg(
            grain.alias("grain"),
            F.count("*").alias("records"),
            F.count_distinct("page").alias("pages"),
            _sum("views", "total_views"),
            _sum("bytes", "total_bytes"),
        )
        .filter(F.col("day").isNotNull() | F.col("grain").isin("project", "total"))
        .select(
            "grain",
            "project",
            F.coalesce("hour", "day").alias("period_start"),
            "records",
            "pages",
            "total_views",
            "total_bytes",
        )
    )


def top_pages_per_project(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages by views per project and day, with their distinct hour counts."""
    hour_bit = F.call_function("shiftleft", F.lit(1), times.hour_of_day("file_hour"))
    daily_df = (
        _with_file_hour(records)
        .dropna(subset=["file_hour", "project", "page"])
        .groupBy("project", times.to_utc_date("file_hour").alias("view_day"), "page")
        .agg(
            _sum("views", "total_views"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_seen"),
        )
    )
    return top_k(daily_df, k, [F.desc("total_views"), "page"], ["project", "view_day"])


def find_trending_pages(records: DataFrame, k: int = 50) -> DataFrame:
    """Return each day's top ``k`` pages by day-over-day view gain, if the previous day has logs."""
    daily_df = materialize(
        _with_file_hour(records)
        .dropna(subset=["file_hour", "page"])
        .groupBy(times.to_utc_date("file_hour").alias("view_day"), "page")
        .agg(_sum("views", "total_views"))
    )
    prev_day_window = (
        Window.partitionBy("page").orderBy(F.unix_date("view_day")).rangeBetween(-1, -1)
    )
    gains_df = (
        daily_df.withColumn(
            "previous_views", F.sum("total_views").over(prev_day_window)
        )
        .fillna(0, ["previous_views"])
        .withColumn("gain", F.col("total_views") - F.col("previous_views"))
        .filter(F.col("gain") > 0)
    )
    comparable_days_df = daily_df.select(
        F.date_add("view_day", 1).alias("view_day")
    ).distinct()
    top_gains_df = top_k(gains_df, k, [F.desc("gain"), "page"], ["view_day"])
    return top_gains_df.join(comparable_days_df, "view_day")


def compute_project_totals(records: DataFrame) -> DataFrame:
    """Compute each project's file count, record count, views, bytes and latest file hour."""
    per_file_df = records.groupBy("project", "source_file").agg(
        F.lit(1).cast("bigint").alias("files"),
        F.count("*").alias("records"),
        _sum("views", "total_views"),
        _sum("bytes", "total_bytes"),
    )
    return merge_project_totals(
        per_file_df.withColumn("last_file_hour", times.parse_file_hour("source_file"))
    )


def merge_project_totals(*partial_totals: DataFrame) -> DataFrame:
    """Merge partial project totals computed from different files."""
    return (
        union_by_name(*partial_totals)
        .groupBy("project")
        .agg(
            *(
                _sum(name, name)
                for name in ("files", "records", "total_views", "total_bytes")
            ),
            F.max("last_file_hour").alias("last_file_hour"),
        )
    )


def compare_views_to_navigation(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Compare each page's logged views to its inbound navigation and flag which sources contain it.

    Spaces in titles are normalized to underscores. Uses a union and one aggregation, not a join.
    """
    views_df = records.select("page", "views", F.lit(1).alias("logged"))
    inbound_df = edges.filter(navigation.is_page("curr")).select(
        F.col("curr").alias("page"),
        "n",
        F.when(F.col("prev").isin(*navigation.ENTRY_MARKERS), F.col("n")).alias(
            "entries"
        ),
    )
    presence = (
        F.when(F.count("n") == 0, "logs_only")
        .when(F.count("logged") == 0, "navigation_only")
        .otherwise("both")
    )
    return (
        union_by_name(views_df, inbound_df)
        .filter(F.col("page").isNotNull())
        .groupBy(F.replace("page", F.lit(" "), F.lit("_")).alias("page"))
        .agg(
            presence.alias("presence"),
            F.count("logged").alias("records"),
            _sum("views", "total_views"),
            _sum("n", "inbound"),
            _sum("entries", "entries"),
        )
    )
