"""Jobs that load, cache, stage and report on navigation dumps.

Each dump is decompressed and parsed once into scratch storage, with a validity flag on every line.
Only rows from files that pass validation continue downstream.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.raw import LoadResult, append_rows
from footfall.operators import dashboards, dumps, navigation
from footfall.runtime import (
    WRITE_SETTINGS,
    materialize,
    materialize_and_measure,
    settings,
)
from footfall.sources import datasets, files, text_files
from footfall.sources.text_files import RootedSource, Source

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "source_file string, prev string, curr string, type string, n bigint"
_STORED_EDGE_SCHEMA = f"{_EDGE_SCHEMA}, site string, dump_month date, edge_id bigint"
_FILES_PER_LOAD = 10_000


class DumpLoadResult(NamedTuple):
    """The result of loading dumps from a source."""

    edges: DataFrame
    """Edges from the files that passed validation in this run, with their ``source_file``."""
    failed: DataFrame
    """Files that failed validation, with their ``invalid_lines`` count."""


def load_dumps(
    spark: SparkSession, source: Source, target: str, dated_only: bool = False
) -> DumpLoadResult:
    """Validate a source's dumps and write each as Parquet, overwriting its previous version.

    Site and month are parsed from file names such as ``en-2023-11.tsv.gz``; ``dated_only`` rejects
    files that do not match this pattern. A file that fails validation is skipped without affecting
    its previous version or blocking the other files.
    """
    lines = _read_with_line_numbers(spark, source)
    valid_files, failed_files = _split_files_by_validity(lines, dated_only)
    _write_edges(dumps.assign_edge_ids(lines, valid_files), target)
    stored_edges = datasets.read_parquet(spark, target, _EDGE_SCHEMA)
    return DumpLoadResult(
        stored_edges.join(valid_files, "source_file", "left_semi"), failed_files
    )


def read_stored_edges(spark: SparkSession, target: str) -> DataFrame:
    """Read the edges of all dumps loaded into ``target``, with site, month and file order."""
    return datasets.read_parquet(spark, target, _STORED_EDGE_SCHEMA)


def read_site_edges(
    spark: SparkSession, target: str, site: str | None = None, month: date | None = None
) -> DataFrame:
    """Read one site's stored edges, optionally filtered to a single month.

    ``site`` may be omitted if ``target`` contains only one site.
    """
    stored_edges = read_stored_edges(spark, target)
    if site is None:
        sites = [row.site for row in stored_edges.select("site").distinct().take(2)]
        if len(sites) != 1 or sites == [None]:
            raise ValueError(
                f"Name a site whose dumps are dated; {target} holds {sites}"
            )
        (site,) = sites
    # The file name is the partition key, so partition pruning skips the other dumps.
    file_prefix = site if month is None else f"{site}-{month:%Y-%m}"
    site_edges = stored_edges.filter(
        F.col("source_file").startswith(file_prefix) & (F.col("site") == site)
    )
    if site_edges.isEmpty():
        raise ValueError(f"{target} holds no dump of {file_prefix}")
    return site_edges


def monthly_reports(spark: SparkSession, target: str) -> DataFrame:
    """Summarize stored dumps by site and month, with a month-over-month comparison."""
    return navigation.summarize_by_month(
        read_stored_edges(spark, target).dropna(subset=["dump_month"])
    )


def read_dumps(
    spark: SparkSession, source: Source, row_cap: int | None = None
) -> DumpLoadResult:
    """Read and validate dumps without storing them.

    ``row_cap`` limits each dump to its first rows, after the whole file has been validated.
    """
    if row_cap is None:
        return _validate_dumps(_read_without_line_numbers(spark, source))
    if row_cap <= 0:
        raise ValueError(
            f"A cap must be positive, not {row_cap}; leave it out to read everything"
        )
    edges, failed_files = _validate_dumps(_read_with_line_numbers(spark, source))
    return DumpLoadResult(
        edges.filter(F.col("line_number") <= row_cap).drop("line_number"), failed_files
    )


def load_cached(
    spark: SparkSession, source: Source, cache: str, row_cap: int | None = None
) -> DataFrame:
    """Load a source's edges through a read-through cache, flagging hits in ``from_cache``.

    The cache is a plain directory, so it survives restarts. It has one subdirectory per source
    location or root, with one partition per file. Setting ``row_cap`` bypasses the cache for both
    reads and writes.
    """
    if row_cap is not None:
        return read_dumps(spark, source, row_cap).edges.withColumn(
            "from_cache", F.lit(False)
        )

    source_uri = files.qualify_path(
        spark, source.root if isinstance(source, RootedSource) else source
    )
    cache_dir = f"{cache}/{hashlib.sha256(source_uri.encode()).hexdigest()}"
    files.make_dirs(spark, cache_dir)
    cached_files = (
        text_files.list_files(spark, cache_dir).select("source_file").distinct()
    )
    requested_files = materialize(
        text_files.group_paths_by_name(spark, source)
        .join(cached_files.withColumn("from_cache", F.lit(True)), "source_file", "left")
        .fillna(False, ["from_cache"])
    )
    cache_misses = requested_files.filter(~F.col("from_cache")).toLocalIterator()
    while paths := [
        path for row in islice(cache_misses, _FILES_PER_LOAD) for path in row.paths
    ]:
        _write_edges(
            _validate_dumps(_read_without_line_numbers(spark, source, paths)).edges,
            cache_dir,
        )
    return datasets.read_parquet(spark, cache_dir, _EDGE_SCHEMA).join(
        requested_files.drop("paths"), "source_file"
    )


def stage_dumps(spark: SparkSession, source: Source, table_name: str) -> LoadResult:
    """Append the valid lines of a source to a raw table. Invalid lines are skipped."""
    lines = text_files.read_numbered_lines(spark, source, dumps.has_content())
    return append_rows(dumps.to_raw_rows(lines), table_name)


def navigation_dashboard(
    spark: SparkSession,
    source: Source,
    row_cap: int | None = None,
    steps: list[str] | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Build the navigation dashboard for every dump in a source that passes validation."""
    if cache is None:
        return dashboards.build_navigation_dashboard(
            read_dumps(spark, source, row_cap).edges, steps
        )
    return dashboards.build_navigation_dashboard(
        load_cached(spark, source, cache, row_cap), steps
    )


def _read_with_line_numbers(spark: SparkSession, source: Source) -> DataFrame:
    return text_files.read_numbered_lines(
        spark, source, dumps.has_content(), dumps.typed_lines
    )


def _read_without_line_numbers(
    spark: SparkSession, source: Source, paths: list[str] | None = None
) -> DataFrame:
    lines = text_files.read_lines(spark, source, paths).filter(dumps.has_content())
    with settings(spark, text_files.EVEN_TASKS):
        return materialize(dumps.typed_lines(lines.drop("line_pos")))


def _split_files_by_validity(
    typed_lines: DataFrame, dated_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    failed_file_name = F.when(~F.col("passed"), F.col("source_file"))
    results, (failed_count, first_failed_file) = materialize_and_measure(
        dumps.validate_files(typed_lines, dated_only),
        F.count(failed_file_name),
        F.min(failed_file_name),
    )
    if failed_count:
        log.warning(
            "%d dumps failed validation and were left out, among them %s",
            failed_count,
            first_failed_file,
        )
    return results.filter("passed"), results.filter("NOT passed").drop("passed")


def _validate_dumps(typed_lines: DataFrame) -> DumpLoadResult:
    _, failed_files = _split_files_by_validity(typed_lines)
    return DumpLoadResult(
        typed_lines.join(failed_files, "source_file", "left_anti"), failed_files
    )


def _write_edges(edges: DataFrame, target: str) -> None:
    files.make_dirs(edges.sparkSession, target)
    writer = edges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with settings(edges.sparkSession, WRITE_SETTINGS):
        writer.partitionBy("source_file").parquet(target)
