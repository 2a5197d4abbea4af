"""Encoding and decoding of topic messages, for both batch and streaming DataFrames.

A message's *payload* is its value if that is a JSON object, or the object encoded in a JSON string.
An *event* is a message whose value is itself a JSON object with a project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import text, times
from footfall.functions.columns import prevent_filter_pushdown
from footfall.functions.json_values import (
    FIELD_NAMES,
    Json,
    infer_json_type,
    parse_json_strict,
)
from footfall.operators import logs, running

PARTITION_COLUMNS = ("topic", "msg_partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "msg_offset")
TOPIC_SOURCE_PREFIX = "kafka:"


def message_key(page: Column, title: Column) -> Column:
    """Return a record's message key: the first non-empty value of ``page`` and ``title``."""
    return F.coalesce(text.non_empty(page), text.non_empty(title))


def keyed(lines: DataFrame) -> DataFrame:
    """Parse log lines into ``outcome``, ``msg_key`` and ``msg_value``. Rejects keep their text."""
    key = message_key(F.col("page"), logs.json_document()["title"].text())
    message_columns = {
        "msg_key": key.cast("binary"),
        "msg_value": F.when(logs.is_record(), logs.record_json()).cast("binary"),
        "line_text": F.when(logs.is_reject(), F.col("line_text")),
    }
    return (
        logs.parse_lines(lines)
        .withColumns(message_columns)
        .drop("document", *FIELD_NAMES)
    )


def encode(lines: DataFrame, sent_at: Column) -> DataFrame:
    """Build one message per record from numbered log lines parsed by :func:`keyed`.

    The headers contain the source file and line number.
    """
    return lines.filter(logs.is_record()).select(
        "msg_key",
        "msg_value",
        sent_at.alias("msg_time"),
        lineage_headers().alias("headers"),
        "source_file",
        "line_number",
    )


def lineage_headers() -> Column:
    """Build message headers from a row's ``source_file`` and ``line_number``."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("source_file", "line_number")
    )
    return F.array(*headers)


def decode_published_records(messages: DataFrame) -> DataFrame:
    """Decode messages produced by :func:`encode` into lineage, key, value and record fields."""
    headers = F.map_from_entries("headers")
    value = Json.parsed("value")
    return decode(messages).select(
        headers["source_file"].cast("string").alias("source_file"),
        headers["line_number"].cast("string").cast("bigint").alias("line_number"),
        key_text().alias("msg_key"),
        F.col("value_text").alias("msg_value"),
        value.member_count().alias("members"),
        *(field.alias(name) for name, field in value.fields().items()),
    )


def key_text() -> Column:
    """Return the message key as a string, or null if it is missing, empty or invalid UTF-8."""
    return text.non_empty(text.try_decode_utf8(F.col("msg_key")))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``value_text`` and, for valid JSON, the parsed ``value`` and its ``value_kind``."""
    value_text = F.col("value_text")
    decoded = messages.withColumn(
        "value_text", text.try_decode_utf8(F.col("msg_value"))
    )
    return parse_json_strict(decoded, value_text, "value").withColumn(
        "value_kind", F.when(F.col("value").isNotNull(), infer_json_type(value_text))
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Decode messages and add the parsed ``payload``, or null if there is none."""
    kind, inner = F.col("value_kind"), F.col("_inner")
    decoded = decode(messages).withColumn(
        "_inner", F.when(kind == "string", Json.parsed("value").text())
    )
    return (
        parse_json_strict(
            decoded, F.when(infer_json_type(inner) == "object", inner), "_inner"
        )
        .withColumn(
            "payload", F.when(kind == "object", F.col("value")).otherwise(inner)
        )
        .drop("_inner")
    )


def has_payload() -> Column:
    """Return whether a message from :func:`parse_payloads` has a payload and can be staged."""
    return F.col("payload").isNotNull()


def apply_message_cap(messages: DataFrame, cap: int, is_accepted: Column) -> DataFrame:
    """Truncate a batch after ``cap`` accepted messages, by arrival minute, partition and offset."""
    minute = times.floor_timestamp("arrived_at", times.MINUTE)
    block = F.struct(minute, *PARTITION_COLUMNS, running.block_id("msg_offset"))
    capped = running.limit_per_group(
        messages, [], "msg_offset", cap, is_accepted, block
    )
    return capped.drop("counted_before")


def lineage_columns() -> list[Column]:
    """Map a message's topic, partition and offset to raw table lineage columns."""
    return [
        F.concat(F.lit(TOPIC_SOURCE_PREFIX), "topic").alias("source_file"),
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("line_number"),
    ]


def to_raw_rows(parsed: DataFrame) -> DataFrame:
    """Convert the payloads from :func:`parse_payloads` to raw table rows."""
    raw = Json.parsed("payload").value().alias("raw")
    return parsed.filter(has_payload()).select(raw, *lineage_columns())


def parse_events(messages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract typed pageview events from messages, keeping any ``passthrough_columns``.

    The event time is the message timestamp. Missing or non-integer counts default to 0.
    """
    fields = Json.parsed("value").fields()
    return (
        parse_json_strict(messages, text.try_decode_utf8(F.col("msg_value")), "value")
        .withColumn("project", prevent_filter_pushdown(fields["project"]))
        .filter(F.col("project").isNotNull())
        .select(
            *POSITION_COLUMNS,
            F.col("msg_time").alias("event_ts"),
            "project",
            fields["page"].alias("page"),
            F.zeroifnull(fields["views"]).alias("views"),
            F.zeroifnull(fields["bytes"]).alias("bytes"),
            *passthrough_columns,
        )
    )


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that are not valid events, with the reason and the original key and value."""
    kind = F.col("value_kind")
    size = F.octet_length("msg_value")
    reason = (
        F.when(F.zeroifnull(size) == 0, "empty_value")
        .when(kind.isNull(), "not_json")
        .when(kind == "object", "no_project")
        .when(has_payload(), "wrapped")
        .otherwise("not_an_object")
    )
    return (
        parse_payloads(messages)
        .filter(Json.parsed("value")["project"].text().isNull())
        .select(
            *POSITION_COLUMNS,
            reason.alias("reason"),
            has_payload().alias("stageable"),
            size.alias("value_bytes"),
            "msg_key",
            "msg_value",
        )
    )


_VALUE_MEMBER = ',"value":'


def to_json_lines(decoded: DataFrame) -> DataFrame:
    """Serialize each JSON message as one JSON ``line`` with its partition, offset, timestamp and key.

    The value is embedded without re-serializing, which preserves number formatting. Line breaks in
    valid JSON can only be whitespace, so replacing them with spaces is safe.
    """
    envelope = F.to_json(
        F.struct(
            F.col("msg_partition").alias("partition"),
            F.col("msg_offset").alias("offset"),
            F.unix_millis("msg_time").alias("timestamp"),
            key_text().alias("key"),
        ),
        {"ignoreNullFields": "false"},
    )
    value = F.replace(
        F.replace("value_text", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    line = F.concat(
        F.rtrim(envelope, F.lit("}")), F.lit(_VALUE_MEMBER), value, F.lit("}")
    )
    return decoded.filter(F.col("value").isNotNull()).select(
        "topic", line.alias("line")
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse the output of :func:`to_json_lines` back into typed columns."""
    line, entry = F.col("line"), Json.parsed("entry")
    value_start = F.instr(line, _VALUE_MEMBER) + len(_VALUE_MEMBER)
    return (
        parse_json_strict(lines, line, "entry")
        .withColumn(
            "value_json", line.substr(value_start, F.length(line) - value_start)
        )
        .select(
            "topic",
            entry["partition"].integer().alias("msg_partition"),
            entry["offset"].integer().alias("msg_offset"),
            entry["timestamp"].integer().alias("timestamp_ms"),
            entry["key"].text().alias("msg_key"),
            infer_json_type(F.col("value_json")).alias("value_kind"),
            entry["value"]["project"].text().alias("project"),
            entry["value"]["views"].integer().alias("views"),
            "value_json",
        )
    )
