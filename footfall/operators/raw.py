"""Auditing, deduplication and reconciliation of the semi-structured raw table.

Each row has a ``raw`` value, stored as a variant or JSON text, and lineage columns:
``source_file``, ``source_partition`` and ``line_number`` (the offset for topic rows).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from footfall.functions import times
from footfall.functions.columns import prevent_filter_pushdown, sum_or_zero
from footfall.functions.json_values import FIELD_NAMES, Json, parse_json_strict
from footfall.operators import messages, running
from footfall.operators.joins import lookup, union_by_name
from footfall.operators.messages import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    TOPIC_SOURCE_PREFIX,
)
from footfall.runtime import materialize

LINEAGE_COLUMNS = ("source_file", "source_partition", "line_number")


def _has_variant_column(raw_df: DataFrame) -> bool:
    return isinstance(raw_df.schema["raw"].dataType, VariantType)


def parse_raw_json(raw_df: DataFrame) -> tuple[DataFrame, Json]:
    """Parse ``raw`` if it is JSON text, and return the DataFrame and an accessor for the value."""
    if _has_variant_column(raw_df):
        return raw_df, Json(F.col("raw"))
    return parse_json_strict(raw_df, F.col("raw"), "raw"), Json.parsed("raw")


def select_pageview_fields(raw_df: DataFrame) -> DataFrame:
    """Extract project, page and leniently parsed views; all null if ``raw`` is not an object."""
    parsed, raw = parse_raw_json(raw_df)
    return parsed.select(
        "source_file",
        "line_number",
        raw["project"].text().alias("project"),
        raw["page"].text().alias("page"),
        raw["views"].lenient_integer().alias("views"),
    )


def to_typed_rows(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the lineage columns, ``extra_cols``, JSON member count and four pageview fields."""
    parsed, raw = parse_raw_json(raw_df)
    fields = (field.alias(name) for name, field in raw.fields().items())
    return parsed.select(
        *LINEAGE_COLUMNS, *extra_cols, raw.member_count().alias("members"), *fields
    )


def summarize_load(raw_df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Summarize the rows added at ``ingested_at`` and the current totals for each source."""
    parsed, raw = parse_raw_json(raw_df)
    is_current_load = F.col("ingested_at") == F.lit(ingested_at)
    return parsed.groupBy("source_file").agg(
        F.count_if(~is_current_load).alias("rows_before"),
        F.count_if(is_current_load).alias("rows_added"),
        F.max("line_number").alias("max_line_number"),
        sum_or_zero(raw["views"].integer()).alias("total_views"),
        sum_or_zero(F.when(is_current_load, raw.member_count())).alias("members_added"),
    )


def load_audit(
    raw_df: DataFrame, raw_table: str, sessions: DataFrame, sessions_table: str
) -> DataFrame:
    """Combine :func:`audit_raw_table` with a session table's row count and latest load time."""
    load_metrics = F.count("*").alias("rows_loaded"), F.max("loaded_at").alias(
        "last_load"
    )
    return union_by_name(
        audit_raw_table(raw_df, raw_table),
        sessions.agg(*_table_scope_columns(sessions_table), *load_metrics),
    )


def _table_scope_columns(table_name: str) -> list[Column]:
    return [F.lit("table").alias("scope"), F.lit(table_name).alias("name")]


def audit_raw_table(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Report row count, max offset, distinct positions and latest load, per source and overall."""

    def build_audit_metrics(position_count: Column) -> list[Column]:
        return [
            sum_or_zero("rows_loaded").alias("rows_loaded"),
            F.max("max_offset").alias("max_offset"),
            F.zeroifnull(position_count).alias("positions"),
            F.max("last_load").alias("last_load"),
        ]

    source_stats = (
        raw_df.groupBy(*LINEAGE_COLUMNS)
        .agg(F.count("*").alias("rows_loaded"), F.max("ingested_at").alias("last_load"))
        .withColumnsRenamed({"source_file": "name", "line_number": "max_offset"})
        .groupBy(F.lit("raw_source").alias("scope"), "name")
        .agg(*build_audit_metrics(F.count("*")))
    )
    return union_by_name(
        source_stats,
        source_stats.agg(
            *_table_scope_columns(table_name), *build_audit_metrics(F.sum("positions"))
        ),
    )


def raw_json_text(raw_df: DataFrame) -> Column:
    """Return the ``raw`` column as JSON text."""
    return F.to_json("raw") if _has_variant_column(raw_df) else F.col("raw")


def dedup_key(content: Column) -> Column:
    """Return the deduplication key to use alongside the lineage columns.

    Offsets are only unique within a partition, so topic rows with a null partition are duplicates
    only if their content also matches.
    """
    is_topic_row = F.col("source_file").startswith(TOPIC_SOURCE_PREFIX)
    return F.when(is_topic_row & F.col("source_partition").isNull(), content).alias(
        "identity"
    )


def deduplicate_replays(raw_df: DataFrame) -> DataFrame:
    """Keep the latest row for each line or offset, with the original row count in ``copies``."""
    is_variant = _has_variant_column(raw_df)
    content = raw_json_text(raw_df)
    sort_key = F.struct("ingested_at", content.alias("content"))
    latest_raw = F.max_by("raw", sort_key) if is_variant else F.max(sort_key)["content"]
    return (
        raw_df.groupBy(*LINEAGE_COLUMNS, dedup_key(content))
        .agg(
            latest_raw.alias("raw"),
            F.max("ingested_at").alias("ingested_at"),
            F.count("*").alias("copies"),
        )
        .drop("identity")
    )


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Report the share of each JSON field name and type per load day, flagging new combinations."""
    parsed, raw = parse_raw_json(raw_df)
    objects = parsed.select(
        times.to_utc_date("ingested_at").alias("load_day"),
        prevent_filter_pushdown(raw.members()).alias("members"),
    ).filter(F.col("members").isNotNull())
    field_counts = materialize(
        objects.select(
            "load_day",
            F.posexplode_outer("members").alias("index", "member_name", "member"),
        )
        .groupBy(
            "load_day", "member_name", Json(F.col("member")).kind().alias("value_kind")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.zeroifnull("index") == 0).alias("objects_begun"),
        )
    )
    daily_totals = field_counts.groupBy("load_day").agg(
        F.sum("objects_begun").alias("objects")
    )
    first_day = F.min("load_day").over(Window.partitionBy("member_name", "value_kind"))
    return lookup(
        field_counts.filter(F.col("member_name").isNotNull()),
        daily_totals,
        ["load_day"],
    ).select(
        "load_day",
        "member_name",
        "value_kind",
        "row_count",
        (F.col("row_count") / F.col("objects")).alias("share"),
        (F.col("load_day") == first_day).alias("is_new"),
    )


def get_topic_rows(raw_df: DataFrame) -> DataFrame:
    """Return topic, partition, offset and ``ingested_at`` for topic rows with a known partition."""
    source = F.col("source_file")
    return raw_df.filter(
        source.startswith(TOPIC_SOURCE_PREFIX) & F.col("source_partition").isNotNull()
    ).select(
        F.substr(source, F.lit(len(TOPIC_SOURCE_PREFIX) + 1)).alias("topic"),
        F.col("source_partition").alias("msg_partition"),
        F.col("line_number").alias("msg_offset"),
        "ingested_at",
    )


def mark_staged(topic_messages: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add a ``staged`` flag indicating whether the raw table has a row at a message's position."""
    staged = (
        get_topic_rows(raw_df)
        .select(*POSITION_COLUMNS)
        .distinct()
        .withColumn("staged", F.lit(True))
    )
    return topic_messages.join(staged, list(POSITION_COLUMNS), "left").fillna(
        False, ["staged"]
    )


def find_offset_gaps(topic_messages: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Find offset ranges of messages that have a payload but are missing from the raw table.

    Missing messages are grouped by the next staged offset. A gap is ``lost`` if that offset
    exists, and ``pending`` if the gap extends to the end of its partition.
    """
    stageable = (
        messages.parse_payloads(topic_messages)
        .filter(messages.has_payload())
        .select(*POSITION_COLUMNS)
    )
    offset = F.col("msg_offset")
    is_staged = F.col("staged")
    return (
        running.with_running_aggregates(
            materialize(mark_staged(stageable, raw_df)),
            PARTITION_COLUMNS,
            F.bitwise_not(offset),
            {"next_staged": running.least(F.when(is_staged, offset))},
        )
        .filter(~is_staged)
        .groupBy(*PARTITION_COLUMNS, "next_staged")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("messages"),
        )
        .withColumn(
            "kind", F.when(F.col("next_staged").isNull(), "pending").otherwise("lost")
        )
        .drop("next_staged")
    )


def reconcile_logs(records: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile each log file's records with its staged rows by line number.

    A record is ``matching`` if all rows staged for its line have the same field values as it does,
    ``differing`` if any differ, and ``unstaged`` if there are none. ``surplus_rows`` counts
    duplicates and rows with no source record. ``advice`` is ``stage``, ``restage`` or ``none``.
    """
    content_hash = F.xxhash64(F.to_json(F.struct(*FIELD_NAMES)))
    file_rows = raw_df.filter(~F.col("source_file").startswith(TOPIC_SOURCE_PREFIX))
    line_key = ["source_file", "line_number"]
    line_stats = (
        union_by_name(
            records.select(*line_key, content_hash.alias("delivered")),
            to_typed_rows(file_rows).select(*line_key, content_hash.alias("staged")),
        )
        .groupBy(*line_key)
        .agg(
            F.count("delivered").alias("records"),
            F.count("staged").alias("rows"),
            F.max("delivered").between(F.max("staged"), F.min("staged")).alias("same"),
        )
    )
    is_reconciled = (F.col("matching") == F.col("records")) & (
        F.col("surplus_rows") == 0
    )
    is_unstaged = (F.col("unstaged") == F.col("records")) & (F.col("surplus_rows") == 0)
    recommended_action = (
        F.when(is_reconciled, "none").when(is_unstaged, "stage").otherwise("restage")
    )
    return (
        line_stats.groupBy("source_file")
        .agg(
            F.sum("records").alias("records"),
            F.count_if("same").alias("matching"),
            F.count_if(~F.col("same")).alias("differing"),
            F.count_if(F.col("rows") == 0).alias("unstaged"),
            F.sum(F.greatest(F.col("rows") - F.col("records"), F.lit(0))).alias(
                "surplus_rows"
            ),
        )
        .filter(F.col("records") > 0)
        .withColumn("advice", recommended_action)
    )
