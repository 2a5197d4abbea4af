"""Read lines from plain or compressed text files, tagged with their source file name.

A *source* is a file, directory or glob pattern; a missing source is an error. In every case, a file
is identified by its full path, or by its path relative to the root of a :class:`RootedSource`.

Gzip files are not splittable, so a very large one may be delivered in parts: all files under a
``source_file=NAME`` directory are treated as the single file ``NAME``, ordered by path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.running import block_id
from footfall.runtime import materialize, materialize_and_measure, settings
from footfall.sources import files
from footfall.sources.datasets import FILE_STREAM_OPTIONS

EVEN_TASKS = {"spark.sql.files.openCostInBytes": "128k"}
"""Spark settings that balance text scans across tasks.

Parsing costs far more than opening a file, so tasks should be balanced by bytes. Spark's default
balances small files by count, and assigns all the largest of them to the same task.
"""

_FILE_URI = "_metadata.file_path"
_TOLERATED_BYTES = 4 * 1024 * 1024
_TOLERATED_LINES = 200_000
# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_SERIALS_PER_TASK = 2**33


class RootedSource(NamedTuple):
    """A source whose file names are relative to ``root``, so they stay stable if it is moved."""

    location: str
    root: str


Source = str | RootedSource


def read_lines(
    spark: SparkSession, source: Source, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of a source, optionally restricted to the paths in ``only``.

    ``line_pos`` is a sort key for the lines of a file. It is not numeric and is valid only within
    one scan; use :func:`read_numbered_lines` for stable line numbers. If file sizes are skewed,
    the lines are repartitioned so that the task reading the largest file only decompresses it.
    """
    lines = _scan(spark, source, only).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    line_pos = F.struct("_path", "_split", "_serial").alias("line_pos")
    file_name = _file_name(spark, source, "_path")
    return _repartition_if_skewed(lines, source, only).select(
        file_name, line_pos, "line_text"
    )


def read_numbered_lines(
    spark: SparkSession,
    source: Source,
    counts: Column,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read the lines matching the ``counts`` predicate, with a 1-based ``line_number`` per file.

    Each task numbers the lines of a split consecutively, so only one offset per split is needed.
    The lines are decompressed once and materialized in a scratch table. ``prepare`` may add columns
    and drop ``line_text`` before that write, for jobs that read their parsed lines more than once.
    Lines are shuffled only if the tasks are heavily skewed.
    """
    split_keys = ["_path", "_split"]
    lines = _scan(spark, source, only).filter(counts)
    lines = lines.withColumn("_serial", F.monotonically_increasing_id())
    with settings(spark, EVEN_TASKS):
        lines, size_stats = materialize_and_measure(
            prepare(_repartition_if_skewed(lines, source, only)) if prepare else lines,
            F.max(F.col("_serial") % _SERIALS_PER_TASK),
            F.count("*"),
        )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("source_file").orderBy(*split_keys)
    )
    split_offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("_lines"), F.max("_serial").alias("_last"))
        .withColumn("source_file", _file_name(spark, source, "_path"))
        .select(
            *split_keys,
            "source_file",
            (cumulative_lines - F.col("_last")).alias("_correction"),
        )
    )
    line_number = (F.col("_serial") + F.col("_correction")).alias("line_number")
    data_columns = lines.drop(*split_keys, "_serial").columns
    numbered = lines.join(split_offsets, split_keys).select(
        "source_file", line_number, *data_columns
    )
    if not prepare and _is_skewed(spark, *size_stats, tolerated=_TOLERATED_LINES):
        return numbered.repartition("source_file", block_id("line_number"))
    return numbered


def stream_lines(
    spark: SparkSession, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a directory. Files must be moved in atomically.

    A micro-batch is often a single gzip file, so its lines are always repartitioned.
    """
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if batch_files is not None:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    lines = reader.text(folder).select(
        _file_name(spark, folder), F.col("value").alias("line_text")
    )
    return lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def list_files(
    spark: SparkSession, source: Source, only: Sequence[str] | None = None
) -> DataFrame:
    """List the ``source_file``, ``path`` and ``length`` of a source's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(_resolve_paths(source, only)).select(
        _file_name(spark, source), "path", "length"
    )


def group_paths_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ``source_file`` with its ``paths``. A multipart file has several paths."""
    grouped_files = list_files(spark, source).groupBy("source_file")
    return grouped_files.agg(F.collect_list("path").alias("paths"))


def _resolve_paths(source: Source, only: Sequence[str] | None) -> list[str]:
    if only is not None:
        return list(map(files.exact_pattern, only))
    return [source.location if isinstance(source, RootedSource) else source]


def _repartition_if_skewed(
    lines: DataFrame, source: Source, only: Sequence[str] | None
) -> DataFrame:
    spark = lines.sparkSession
    size_stats = (
        list_files(spark, source, only).agg(F.max("length"), F.sum("length")).first()
    )
    if _is_skewed(spark, *size_stats, tolerated=_TOLERATED_BYTES):
        return lines.repartition("_path", block_id("_serial"))
    return lines


def _is_skewed(
    spark: SparkSession, largest: int | None, total: int, tolerated: int
) -> bool:
    """Return whether ``largest`` exceeds both ``tolerated`` and twice the average size per core."""
    cores = spark.sparkContext.defaultParallelism
    return largest is not None and largest > max(tolerated, 2 * total / cores)


def partition_value(key: str, uri: str = _FILE_URI) -> Column:
    """Extract ``VALUE`` from the ``key=VALUE`` partition directory in a file's URI.

    The value is decoded twice: it was escaped once for the directory name and again for the URI.
    """
    encoded_value = F.substring_index(F.substring_index(uri, f"/{key}=", -1), "/", 1)
    return _url_decode(_url_decode(encoded_value))


def _scan(spark: SparkSession, source: Source, only: Sequence[str] | None) -> DataFrame:
    return spark.read.text(
        _resolve_paths(source, only), recursiveFileLookup=True
    ).select(
        F.col(_FILE_URI).alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line_text"),
    )


def _file_name(spark: SparkSession, source: Source, uri: str = _FILE_URI) -> Column:
    encoded_uri = F.col(uri)
    path = F.when(encoded_uri.contains("%"), _url_decode(encoded_uri)).otherwise(
        encoded_uri
    )
    name = F.when(
        encoded_uri.contains("/source_file="), partition_value("source_file", uri)
    )
    if isinstance(source, RootedSource):
        root = f"{files.qualify_path(spark, source.root).rstrip('/')}/"
        name = name.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
    return name.otherwise(path).alias("source_file")


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
