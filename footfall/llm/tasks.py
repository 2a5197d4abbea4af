"""Shared Spark helpers for corpus operators: input columns, Arrow UDFs and checkpointing."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import runtime
from footfall.sources import files

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_supplied_applications: set[str] = set()


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def explode_range(count: str) -> Column:
    """Generate one row per integer in ``[0, count)``. The ``count`` column must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage and immediately clean up upstream shuffle files."""
    with runtime.settings(rows.sparkSession, _FREE_SHUFFLES):
        return runtime.materialize(rows)


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`checkpoint`, but also compute aggregate ``metrics`` in the same pass."""
    with runtime.settings(rows.sparkSession, _FREE_SHUFFLES):
        return runtime.materialize_and_measure(rows, *metrics)


def run_with_scratch_cleanup(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``work``, then delete the scratch files it created."""
    path = f"{runtime.create_scratch_dir(spark, 'outcome')}/rows"
    with runtime.short_lived_scratch():
        rows = work()
        with runtime.settings(spark, _FREE_SHUFFLES):
            return runtime.save(rows, path)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows that share an id."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty()).alias("row_key")


def deduplicate_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate only the rows matching ``keys``. Duplicates are first reduced map-side."""
    deduped = rows.join(keys, keys.columns, "left_semi").dropDuplicates(keys.columns)
    return (
        rows.join(keys, keys.columns, "left_anti")
        .unionByName(deduped)
        .select(*rows.columns)
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id`` and ``row_key`` in ``keys``, dropping duplicates."""
    key = F.struct(F.col("doc_id").cast("bigint"), row_key())
    rows = docs.select(key, F.struct("*")).toDF("key", "row")
    duplicate_keys = checkpoint(
        rows.groupBy("key").count().filter("count > 1").select("key")
    )
    if not duplicate_keys.isEmpty():
        rows = deduplicate_keys(rows, duplicate_keys)
    selected_keys = keys.select(F.struct("doc_id", "row_key").alias("key"))
    return rows.join(selected_keys, "key", "left_semi").select("row.*")


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in Python workers, whether or not it is installed there.

    Also lowers the session's Arrow batch size limit unless it is already set. With Spark's 64 MB
    default, both the JVM and the Python worker hold several copies outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6m")
    context = spark.sparkContext
    if context.applicationId in _supplied_applications:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        # Keep the archive: an executor fetches it on its first task, which may run much later.
        folder = runtime.create_scratch_dir(spark, "code", lasting=True)
        path = files.qualify_path(spark, f"{folder}/footfall-code.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
    _supplied_applications.add(context.applicationId)


def release_memory() -> None:
    """Release unused Arrow memory, so idle workers do not stay at peak usage between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str, *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches, *args)
        release_memory()

    prepare_workers(rows.sparkSession)
    return _realias_columns(rows.mapInArrow(apply, schema))


def map_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable[..., pa.Table], schema, *args
) -> DataFrame:
    """Apply ``func(group, *args)`` to each group. The caller must limit group sizes."""
    prepare_workers(rows.sparkSession)
    groups = rows.groupBy(*keys)
    return _realias_columns(
        groups.applyInArrow(lambda group: func(group, *args), schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[..., pa.Table],
    schema,
    *args,
) -> DataFrame:
    """Apply ``func(left_group, right_group, *args)`` to each cogroup. Either side may be empty."""
    prepare_workers(left.sparkSession)
    cogroups = (
        _realias_columns(left)
        .groupBy(*keys)
        .cogroup(_realias_columns(right).groupBy(*keys))
    )
    return _realias_columns(
        cogroups.applyInArrow(
            lambda left_group, right_group: func(left_group, right_group, *args), schema
        )
    )


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Assign new expression ids to avoid ambiguous columns when a DataFrame is used twice."""
    return rows.toDF(*rows.columns)
