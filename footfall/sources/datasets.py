"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files

LINES_SCHEMA = "source_file string, line_pos bigint, line_text string"
MESSAGES_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition bigint, msg_offset bigint, "
    "msg_time timestamp, arrived_at timestamp"
)
COMMITS_SCHEMA = (
    "group_name string, topic string, msg_partition bigint, next_offset bigint, "
    "committed_at timestamp"
)
SCHEMAS = {
    "pageview_lines": LINES_SCHEMA,
    "edge_lines": LINES_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "group_offsets": COMMITS_SCHEMA,
    "bridge_commits": COMMITS_SCHEMA,
    "pageviews_raw": (
        "raw string, source_file string, line_number bigint, source_partition bigint, "
        "ingested_at timestamp"
    ),
    "session_metrics": (
        "project string, session_start timestamp, session_end timestamp, events bigint, "
        "total_views bigint, total_bytes bigint, loaded_at timestamp"
    ),
    "nav_edges": "edge_id bigint, dump_month date, prev string, curr string, type string, n bigint",
    "funnel_defs": "funnel_id bigint, steps array<string>",
}

# By default, a file stream silently skips files more than a week older than the newest one seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Repartition in runs of 128 rows, which avoids a sort and keeps adjacent rows together.
_RUN_BITS = 7


class TableOverrides(NamedTuple):
    """Table sources, such as job outputs, that take precedence over a data directory."""

    given: Mapping[str, DataFrame | str]
    """Maps each table name to a DataFrame or a Parquet path."""
    folder: str | None = None


DataDir = str | TableOverrides


def _resolve_table(data_dir: DataDir, name: str) -> DataFrame | str:
    overrides, base_dir = (
        data_dir if isinstance(data_dir, TableOverrides) else ({}, data_dir)
    )
    if name in overrides:
        return overrides[name]
    if base_dir is None:
        raise ValueError(f"The table {name} is needed, but was not given")
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def table_path(data_dir: DataDir, name: str) -> str:
    """Return the Parquet path of the named table."""
    source = _resolve_table(data_dir, name)
    if isinstance(source, DataFrame):
        raise ValueError(
            f"The table {name} is needed as Parquet files, to be read as a stream"
        )
    return source


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table with its declared schema, raising an error if a column is missing."""
    source = _resolve_table(data_dir, name)
    if isinstance(source, DataFrame):
        return source.select(*column_names(SCHEMAS[name]))
    return read_parquet(spark, source, SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a schema, raising on missing columns that Spark would fill with nulls.

    The ``raw`` column may be a string or, as written by the staging jobs, a variant.
    """
    columns = column_names(schema)
    footer = require_columns(spark, path, columns)
    if footer is not None and footer.is_nested.get("raw"):
        schema = schema.replace("raw string", "raw variant")
    return spark.read.schema(schema).parquet(path).select(*columns)


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Its types must not contain commas."""
    return [column.split()[0] for column in schema.split(", ")]


def require_columns(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> files.ParquetFooter | None:
    """Validate that the first file under a path has the required columns and return its footer."""
    first_file = next(files.iter_data_files(spark, path), None)
    if first_file is None:
        return None
    footer = files.read_parquet_footer(spark, first_file)
    missing = [
        name
        for name in columns
        if name not in footer.is_nested and f"/{name}=" not in first_file
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return footer


def read_for_parsing(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning it for parallelism if needed."""
    df = read_table(spark, data_dir, name)
    source = _resolve_table(data_dir, name)
    return df if isinstance(source, DataFrame) else repartition_if_needed(df, source)


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if scanning ``path`` would leave at least half of them idle.

    Parquet splits only on row group boundaries. Tables with enough row groups are not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sample_files = list(islice(files.iter_data_files(spark, path), cores // 2 + 1))
    if (
        sample_files
        and len(sample_files)
        * files.read_parquet_footer(spark, sample_files[0]).row_groups
        <= cores / 2
    ):
        return df.repartition(cores, F.shiftright("_metadata.row_index", _RUN_BITS))
    return df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a single Parquet file, or all files arriving in a directory, as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
