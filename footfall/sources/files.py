"""Directory listings and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exact_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the data files that a scan of the path would read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        entry_path = entry.getPath().toString()
        if not entry_path.rpartition("/")[2].startswith(("_", ".")):
            yield from (
                iter_data_files(spark, entry_path)
                if entry.isDirectory()
                else [entry_path]
            )


class ParquetFooter(NamedTuple):
    """Metadata from a Parquet file's footer."""

    row_groups: int
    is_nested: dict[str, bool]
    """Whether each column has a nested type, such as a list or a variant."""


def read_parquet_footer(spark: SparkSession, path: str) -> ParquetFooter:
    """Read one file's footer. Unlike schema inference, this does not trigger a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        schema = reader.getFileMetaData().getSchema()
        columns = map(schema.getType, range(schema.getFieldCount()))
        is_nested = {column.getName(): not column.isPrimitive() for column in columns}
        return ParquetFooter(reader.getRowGroups().size(), is_nested)
    finally:
        reader.close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryDir:
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, so that readers never see a partially written target."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, so it is either complete or absent after a crash."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, so it is either complete or absent after a crash."""
    move(spark, _write_temp_file(spark, path, content), path)


def _write_temp_file(spark: SparkSession, path: str, content: bytes) -> str:
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return f"{path}.draft"


class AtomicJsonFile:
    """A small, atomically updated JSON file. A crash leaves either the old or the new value."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = qualify_path(spark, path)

    def read(self) -> object:
        """Return the stored value, or ``None`` if nothing has been written."""
        if exists(self._spark, self._path):
            return json.loads(read_text(self._spark, self._path))
        # Some file systems overwrite in two steps, between which only the temp file exists.
        temp_path = f"{self._path}.draft"
        text = (
            read_text(self._spark, temp_path) if exists(self._spark, temp_path) else ""
        )
        return json.loads(text) if text.endswith("\n") else None

    def write(self, value: object) -> None:
        """Overwrite the stored value."""
        temp_path = _write_temp_file(
            self._spark, self._path, f"{json.dumps(value)}\n".encode()
        )
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        target = _resolve_hadoop_path(self._spark, self._path)[1]
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        file_context = hadoop.FileContext.getFileContext(target.toUri(), hadoop_conf)
        file_context.rename(
            _resolve_hadoop_path(self._spark, temp_path)[1], target, options
        )
