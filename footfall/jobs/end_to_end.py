"""End-to-end pipelines that load log files into tables via a topic and reconcile the results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.columns import sum_or_zero
from footfall.jobs.logs import publish_logs, stage_logs
from footfall.operators import raw
from footfall.operators.joins import union_by_name
from footfall.operators.sessions import MEASURES, SESSION_COLUMNS
from footfall.sources import text_files
from footfall.sources.tables import DIRECT_LOAD, RawTable, SessionTable
from footfall.sources.text_files import Source
from footfall.sources.topics import Topic
from footfall.streaming.runs import RunConfig, await_all
from footfall.streaming.sessions import sessionize_topic
from footfall.streaming.staging import stage_topic

UNDATED_FILE_HOUR = datetime(2024, 1, 1, tzinfo=UTC)


def logs_to_sessions(
    spark: SparkSession,
    source: Source,
    topic: Topic,
    raw_table: str,
    session_table: str,
    checkpoints: str,
    undated: datetime = UNDATED_FILE_HOUR,
    batch_size: int | None = None,
) -> DataFrame:
    """Publish logs, consume the topic into both tables concurrently, and reconcile the tables.

    Each message's timestamp is the hour parsed from its file name, falling back to ``undated``.
    """
    sent_at = F.coalesce(times.parse_file_hour("source_file"), F.lit(undated))
    publish_logs(spark, source, topic, sent_at=sent_at)
    staging_config = RunConfig(f"{checkpoints}/staging", batch_size=batch_size)
    session_config = RunConfig(f"{checkpoints}/sessions", batch_size=batch_size)
    await_all(
        stage_topic(spark, topic, raw_table, staging_config),
        sessionize_topic(spark, topic, session_table, session_config),
    )
    return reconcile_sessions(
        RawTable(raw_table).read(spark), SessionTable(session_table).read(spark)
    )


def reconcile_sessions(raw_rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the staged row count and the stored session totals for each project."""
    staged_rows = raw.to_typed_rows(raw_rows).select("project", "line_number")
    return (
        union_by_name(staged_rows, sessions.select(*SESSION_COLUMNS))
        .groupBy("project")
        .agg(
            F.count("line_number").alias("raw_rows"),
            F.count("session_start").alias("sessions"),
            *(sum_or_zero(name).alias(name) for name in MEASURES),
            F.max("session_end").alias("last_session_end"),
        )
    )


def load_both_ways(
    spark: SparkSession,
    source: Source,
    topic: Topic,
    raw_table: str,
    checkpoints: str,
    quarantine: str,
) -> DataFrame:
    """Load logs into one raw table directly and via a topic, and compare the ingestion paths."""
    stage_logs(spark, source, raw_table)
    publish_logs(spark, source, topic, quarantine=quarantine)
    await_all(stage_topic(spark, topic, raw_table, RunConfig(f"{checkpoints}/staging")))
    source_files = text_files.list_files(spark, source)
    rejects = spark.read.parquet(quarantine)
    return compare_ingestion_paths(
        source_files, RawTable(raw_table).read(spark), rejects
    )


def compare_ingestion_paths(
    source_files: DataFrame, raw_rows: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Summarize raw rows and rejects for each directly loaded file and for all topics combined.

    View counts are parsed leniently. Every file and the topic route get a row, even if they have
    no records.
    """
    parsed_rows, payload = raw.parse_raw_json(raw_rows)
    is_direct = F.col("load_id") == DIRECT_LOAD
    source_file = F.col("source_file")
    staged_rows = parsed_rows.select(
        F.when(is_direct, source_file).alias("source_file"),
        F.when(is_direct, F.col("line_number")).alias("line_number"),
        payload["project"].text().alias("project"),
        payload["page"].text().alias("page"),
        payload["views"].lenient_integer().alias("views"),
    )
    load_stats = staged_rows.groupBy(source_file).agg(
        F.count("*").alias("rows_loaded"),
        F.count_distinct("project").alias("projects"),
        F.count_distinct("page").alias("pages"),
        F.sum("views").alias("total_views"),
        F.max("line_number").alias("max_line_number"),
    )
    # Aggregate rejects separately: a string in the aggregation buffer makes Spark sort all input.
    null_source_file = F.lit(None).cast("string").alias("source_file")
    reject = F.struct(
        "line_number", F.substring("line_text", 1, 100).alias("text")
    ).alias("reject")
    reject_stats = (
        rejects.select(
            F.explode(F.array(source_file, null_source_file)).alias("source_file"),
            reject,
        )
        .groupBy(source_file)
        .agg(
            F.count("*").alias("rejects"), F.min("reject")["text"].alias("first_reject")
        )
    )
    routes = source_files.select(source_file).union(
        raw_rows.sparkSession.range(1).select(null_source_file)
    )
    count_columns = ("rows_loaded", "projects", "pages", "total_views", "rejects")
    return (
        union_by_name(load_stats, reject_stats, routes)
        .groupBy(
            F.when(source_file.isNull(), "topic").otherwise("file").alias("route"),
            source_file,
        )
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_columns),
            F.max("max_line_number").alias("max_line_number"),
            F.when(source_file.isNotNull(), F.max("first_reject")).alias(
                "first_reject"
            ),
        )
    )
