"""Parsing of pageview logs, whose lines are JSON objects or ``project title views bytes``.

Lines are rows with a ``source_file`` and a ``line_text``. A line that parses to a pageview is a
*record*; any other non-blank line is a *reject*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import text
from footfall.functions.columns import prevent_filter_pushdown, sum_or_zero
from footfall.functions.json_values import FIELD_NAMES, Json, parse_json_strict
from footfall.operators import running
from footfall.operators.ranking import top_k
from footfall.runtime import materialize

RECORD_FORMS = ("json", "positional")
REJECT_REASONS = ("not_an_object", "too_few_fields", "bad_integer")

# Matches every JSON value. Non-matching lines skip the parser, which is slow on invalid input.
_JSON_CANDIDATE_PATTERN = (
    r'(?s)\A(?:\{.*\}|\[.*\]|".*"|true|false|null|[-0-9][-+.0-9eE]*+)\z'
)


def has_content() -> Column:
    """Return whether a log line contains non-whitespace characters."""
    return text.strip(F.col("line_text")) != ""


def is_record() -> Column:
    """Return whether a parsed line is a valid pageview record."""
    return F.col("outcome").isin(*RECORD_FORMS)


def is_reject() -> Column:
    """Return whether a parsed line is non-blank but not a valid pageview record."""
    return F.col("outcome").isin(*REJECT_REASONS)


def json_document() -> Json:
    """Return the JSON value of a parsed line, or null for a positional line."""
    return Json.parsed("document")


def number_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a 1-based ``line_number`` per file, ordered by ``line_pos``."""
    numbered_lines = running.with_running_aggregates(
        lines.filter(has_content()),
        ["source_file"],
        "line_pos",
        {"line_number": running.total(F.lit(1))},
    )
    return numbered_lines.withColumn("line_number", F.col("line_number") + 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Strip each line and add its ``outcome``, its ``document`` and the four pageview fields.

    The outcome is ``blank``, one of ``RECORD_FORMS`` or one of ``REJECT_REASONS``. A line is treated
    as JSON only if the entire line is valid JSON; otherwise it is split on whitespace.
    """
    line = F.col("line_text")
    tokens = F.col("_tokens")
    is_json = F.col("document").isNotNull()
    stripped = lines.withColumn("line_text", text.strip(line))
    tokenized = (
        parse_json_strict(
            stripped, F.when(line.rlike(_JSON_CANDIDATE_PATTERN), line), "document"
        )
        .withColumn("_tokens", F.when(~is_json, text.split_on_whitespace(line)))
        .withColumns(
            {
                "views": text.whole_number(F.try_element_at(tokens, F.lit(-2))),
                "bytes": text.whole_number(F.try_element_at(tokens, F.lit(-1))),
            }
        )
    )
    outcome = (
        F.when(line == "", "blank")
        .when(is_json & line.startswith("{"), "json")
        .when(is_json, "not_an_object")
        .when(F.size(tokens) < 4, "too_few_fields")
        .when(F.col("views").isNull() | F.col("bytes").isNull(), "bad_integer")
        .otherwise("positional")
    )
    positional_fields = _positional_fields(tokens)
    is_positional = F.col("outcome") == "positional"
    fields = {
        name: F.when(is_positional, positional_fields[name]).otherwise(json_field)
        for name, json_field in json_document().fields().items()
    }
    classified = tokenized.withColumn("outcome", prevent_filter_pushdown(outcome))
    return classified.withColumns(fields).drop("_tokens")


def _positional_fields(tokens: Column) -> dict[str, Column]:
    first_token = F.get(tokens, 0)
    unquoted = text.non_empty(F.btrim(first_token, F.lit('"')))
    return {
        "project": F.when(first_token.startswith('"'), unquoted).otherwise(first_token),
        "page": F.array_join(
            F.slice(tokens, 2, F.greatest(F.size(tokens) - 3, F.lit(0))), " "
        ),
        "views": F.col("views"),
        "bytes": F.col("bytes"),
    }


def filter_records(lines: DataFrame) -> DataFrame:
    """Parse lines and keep only valid pageview records."""
    return parse_lines(lines).filter(is_record())


def record_json() -> Column:
    """Serialize a record as a JSON object. JSON lines are passed through unchanged."""
    positional_json = F.to_json(F.struct(*FIELD_NAMES), {"ignoreNullFields": "false"})
    return F.when(F.col("outcome") == "json", F.col("line_text")).otherwise(
        positional_json
    )


def to_raw_rows(parsed: DataFrame) -> DataFrame:
    """Convert the valid records in numbered, parsed lines to raw table rows."""
    raw = F.coalesce(
        json_document().value(), F.to_variant_object(F.struct(*FIELD_NAMES))
    )
    return parsed.filter(is_record()).select(
        raw.alias("raw"), "source_file", "line_number"
    )


def apply_record_cap(parsed: DataFrame, record_cap: int) -> DataFrame:
    """Truncate numbered, parsed lines after ``record_cap`` records, in file name and line order."""
    block = F.struct("source_file", running.block_id("line_number").alias("block"))
    capped = running.limit_per_group(
        parsed, [], "line_number", record_cap, is_record(), block
    )
    return capped.drop("counted_before")


def compute_ingest_counters(parsed: DataFrame) -> DataFrame:
    """Count lines read, records by format and rejects by reason for each file."""
    outcome = F.col("outcome")
    return parsed.groupBy("source_file").agg(
        F.count_if(outcome == "blank").alias("blank_lines"),
        F.count_if(outcome != "blank").alias("lines_read"),
        *(
            F.count_if(outcome == form).alias(f"{form}_records")
            for form in RECORD_FORMS
        ),
        *(F.count_if(outcome == reason).alias(reason) for reason in REJECT_REASONS),
        F.count_if(is_reject()).alias("parse_errors"),
    )


def compute_progress_by_cap(parsed: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Compute ingest progress per file and cap, as if reading stopped after ``record_cap`` records."""
    outcomes = materialize(
        parsed.select("source_file", "line_pos", "outcome", "page", "views")
    )
    return (
        running.limit_per_group(
            outcomes, ["source_file"], "line_pos", max(caps), is_record()
        )
        .withColumn("record_cap", F.explode(F.lit(list(caps))))
        .filter(F.col("counted_before") < F.col("record_cap"))
        .groupBy("source_file", "record_cap")
        .agg(
            F.count_if(is_record()).alias("records"),
            F.count_if(is_reject()).alias("parse_errors"),
            F.count_if(F.col("outcome") != "blank").alias("lines_read"),
            sum_or_zero("views").alias("total_views"),
            F.max_by("page", F.when(is_record(), F.col("line_pos"))).alias("last_page"),
        )
    )


def filter_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejects from numbered, parsed lines, with their full text and ``reason``."""
    return parsed.filter(is_reject()).select(
        "source_file", "line_number", F.col("outcome").alias("reason"), "line_text"
    )


def sample_rejects(rejects: DataFrame, k: int = 3, max_length: int = 100) -> DataFrame:
    """Return each file's first ``k`` rejects, truncated for display, with its total reject count."""
    samples = rejects.select(
        "source_file",
        "line_number",
        "reason",
        F.substring("line_text", 1, max_length).alias("sample_text"),
        F.size(text.split_on_whitespace(F.col("line_text"))).alias("tokens"),
    )
    counts = rejects.groupBy("source_file").agg(F.count("*").alias("file_rejects"))
    first_samples = top_k(samples, k, ["line_number"], ["source_file"]).drop("position")
    return first_samples.join(counts, "source_file")
