"""Parsing and validation of navigation dumps: headerless TSV with literal, unquoted text.

Lines are split on tabs rather than parsed with the CSV reader, which skips lines of only spaces,
validates only the columns a query uses, and cannot reject one file while loading the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from footfall.functions import text
from footfall.functions.columns import prevent_filter_pushdown
from footfall.functions.json_values import Json

EDGE_SCHEMA = StructType(
    [
        StructField("prev", StringType()),
        StructField("curr", StringType()),
        StructField("type", StringType()),
        StructField("n", LongType()),
    ]
)
_FIELD_PARSERS = {StringType(): text.non_empty, LongType(): text.whole_number}
_DATED_FILE_SUFFIX = "-YYYY-MM.tsv.gz"
_LINE_NUMBER_BITS = 44


def has_content() -> Column:
    """Return whether a dump line is non-empty. A line of only spaces is non-empty and invalid."""
    return F.col("line_text") != ""


def is_valid() -> Column:
    """Return whether a parsed line is a valid edge."""
    return F.col("n").isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the ``EDGE_SCHEMA`` columns. Empty fields become null."""
    fields = F.col("_fields")
    field_count_matches = F.size(fields) == len(EDGE_SCHEMA)
    typed_columns = {
        field.name: F.when(
            field_count_matches, _FIELD_PARSERS[field.dataType](F.get(fields, index))
        )
        for index, field in enumerate(EDGE_SCHEMA)
    }
    return (
        lines.withColumn("_fields", prevent_filter_pushdown(F.split("line_text", "\t")))
        .withColumns({"field_count": F.size(fields), **typed_columns})
        .drop("_fields")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the ``EDGE_SCHEMA`` columns. ``n`` is null for invalid lines."""
    return parse_lines(lines).drop("line_text", "field_count")


def validate_files(parsed: DataFrame, dated_only: bool = False) -> DataFrame:
    """Return each file's ``invalid_lines`` count and ``passed`` flag from typed, non-empty lines."""
    invalid_counts = parsed.groupBy("source_file").agg(
        F.count_if(~is_valid()).alias("invalid_lines")
    )
    has_valid_name = dump_month().isNotNull() | (not dated_only)
    return invalid_counts.withColumn(
        "passed", (F.col("invalid_lines") == 0) & has_valid_name
    )


def dump_month() -> Column:
    """Parse a file suffix like ``-2023-11.tsv.gz`` into the first day of that month, or null."""
    suffix = F.right("source_file", F.lit(len(_DATED_FILE_SUFFIX)))
    is_dated = suffix.rlike(r"\A-(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\.tsv\.gz\z")
    return F.when(
        is_dated, F.concat(suffix.substr(2, 7), F.lit("-01")).try_cast("date")
    )


def assign_edge_ids(numbered_lines: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return the selected files' lines with ``site``, ``dump_month`` and ``edge_id`` added.

    IDs follow line order within a file and are unique within a site.
    """
    month = dump_month()
    site = F.left("source_file", F.length("source_file") - len(_DATED_FILE_SUFFIX))
    month_number = F.zeroifnull(F.year(month) * 12 + F.month(month)).cast("bigint")
    dumps = selected_files.select(
        "source_file",
        F.when(month.isNotNull(), site).alias("site"),
        month.alias("dump_month"),
        F.shiftleft(month_number, _LINE_NUMBER_BITS).alias("edge_id"),
    )
    edge_id = F.col("edge_id") + F.col("line_number")
    return (
        numbered_lines.join(dumps, "source_file")
        .withColumn("edge_id", edge_id)
        .drop("line_number")
    )


def build_validation_report(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by outcome, duplicate pairs and first invalid line position."""
    is_invalid = has_content() & ~is_valid()
    field_count_matches = F.col("field_count") == len(EDGE_SCHEMA)
    counters = {
        "valid_lines": is_valid(),
        "empty_lines": ~has_content(),
        "bad_field_count": is_invalid & ~field_count_matches,
        "bad_integer": is_invalid & field_count_matches,
        "null_endpoints": is_valid()
        & (F.col("prev").isNull() | F.col("curr").isNull()),
    }
    pair_counts = (
        parse_lines(lines)
        .groupBy("source_file", "prev", "curr")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in counters.items()
            ),
            F.min(F.when(is_invalid, F.col("line_pos"))).alias("first_bad_pos"),
        )
    )
    return (
        pair_counts.groupBy("source_file")
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            F.sum(F.greatest(F.col("valid_lines") - 1, F.lit(0))).alias(
                "repeated_pairs"
            ),
            F.min("first_bad_pos").alias("first_bad_pos"),
        )
        .withColumn(
            "sound", (F.col("valid_lines") > 0) & F.col("first_bad_pos").isNull()
        )
    )


def to_raw_rows(numbered_lines: DataFrame) -> DataFrame:
    """Convert valid lines to raw table rows. Invalid lines leave gaps in the line numbers."""
    edge = F.to_variant_object(F.struct(*EDGE_SCHEMA.names))
    valid_lines = parse_lines(numbered_lines).filter(is_valid())
    return valid_lines.select(edge.alias("raw"), "source_file", "line_number")


def from_raw_rows(raw_rows: DataFrame) -> DataFrame:
    """Convert staged edges back to typed columns, preserving their lineage."""
    edges = raw_rows.withColumns(Json(F.col("raw")).fields(EDGE_SCHEMA))
    return edges.select("source_file", "line_number", *EDGE_SCHEMA.names)
