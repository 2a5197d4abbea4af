"""Task-side file I/O for formats that Spark has no writer for.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits those
rows as the folder's *manifest*, so readers never see files from uncommitted attempts.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from footfall import runtime
from footfall.sources import files


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a shared output folder and return its qualified path; fail if it has a manifest."""
    if files.exists(spark, _get_manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds an output")
    files.make_dirs(spark, folder)
    return files.qualify_path(spark, folder)


def publish(manifest: DataFrame, folder: str) -> DataFrame:
    """Write a folder's manifest and return the persisted DataFrame."""
    return runtime.save(manifest, _get_manifest_path(folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed output folder."""
    return spark.read.parquet(_get_manifest_path(folder))


def _get_manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def repartition_file_listing(listing: DataFrame) -> DataFrame:
    """Repartition a listing with one row per file, so that each task gets at most a few files."""
    num_files = listing.count()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(max(1, min(num_files, 2 * parallelism), num_files // 4))


def make_attempt_filename(part_number: int, suffix: str) -> str:
    """Return a file name that sorts by ``part_number`` and is unique to this task attempt."""
    return f"part-{part_number:06d}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, given its fully qualified path."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given its fully qualified path."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)
