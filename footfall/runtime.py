"""Spark session setup, configuration, and scratch space in the cluster's shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WRITE_SETTINGS = {
    # Variant shredding uses one numeric type per field in each file, which would turn 7 into 7.0.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort in tasks that write only a few table partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Parquet splits on row groups, so small ones let many tasks read a single file in parallel.
_ROW_GROUP_BYTES = 16 * 1024 * 1024

_scoped_temp_dirs: ContextVar[list[files.TemporaryDir]] = ContextVar("short_lived")


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    options = {"spark.app.name": "footfall", **SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    The settings are session-wide, so jobs running in concurrent threads each need their own
    session from ``spark.newSession()``.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share and that survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Create an empty directory under the shared directory, to be deleted on application exit.

    Inside :func:`short_lived_scratch` it is deleted when the block ends, unless ``lasting`` is set.
    """
    path = f"{get_shared_dir(spark).rstrip('/')}/footfall-{label}-{uuid.uuid4().hex}"
    temp_dir = files.TemporaryDir(spark, path)
    if not lasting:
        _scoped_temp_dirs.get([]).append(temp_dir)
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not leak them."""
    temp_dirs: list[files.TemporaryDir] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python worker."""
    return spark.range(0).select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))


def save(rows: DataFrame, path: str | None) -> DataFrame:
    """Write rows to a new Parquet directory (scratch if no path is given) and read them back."""
    path = path or f"{create_scratch_dir(rows.sparkSession, 'step')}/rows"
    with settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table to avoid recomputation or to truncate lineage.

    The table survives executor loss. It also gives Spark accurate size statistics, so the rows
    are broadcast only if they are under the session's broadcast threshold.
    """
    return save(rows, None)


def materialize_and_measure(
    rows: DataFrame, *measures: Column
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    aliased_measures = (
        measure.alias(f"measure_{index}") for index, measure in enumerate(measures)
    )
    return materialize(rows.observe(observation, *aliased_measures)), list(
        observation.get.values()
    )
