"""Parquet tables in Spark's catalog.

Plain Parquet has no transactions, so the tables are partitioned by the unit of work a job may
retry: a source file, or a streaming micro-batch identified by its ``load_id``. Retries are
idempotent because they overwrite the unit's partitions instead of duplicating its rows.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from itertools import islice

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.runtime import (
    WRITE_SETTINGS,
    empty_dataframe,
    create_scratch_dir,
    settings,
)
from footfall.sources import datasets, files

DIRECT_LOAD = "direct"
"""The ``load_id`` of rows written outside a stream."""

WRITE, DELETE = "write", "delete"
"""The values of the ``action`` column in a :class:`Journal`."""

_DROPS_PER_STATEMENT = 1000


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, picking up writes from streams and other sessions."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


class Table:
    """A table identified by name, optionally qualified with a schema and a catalog."""

    def __init__(
        self, name: str, columns: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.name = name
        self.columns = columns
        self.partition_by = tuple(partition_by)

    def defaults(self) -> dict[str, Column]:
        """Return default values for the columns that may be omitted on write."""
        return {"load_id": F.lit(DIRECT_LOAD)}

    def create(self, spark: SparkSession) -> None:
        """Create the table and its schema if they do not exist."""
        schema = self.name.rpartition(".")[0]
        if schema:
            spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])
        statement = (
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({self.columns}) USING parquet"
        )
        if self.partition_by:
            statement += f" PARTITIONED BY ({', '.join(self.partition_by)})"

        orphaned_dir = self._forgotten_folder(spark)
        if orphaned_dir is None:
            spark.sql(statement, [self.name])
            return
        datasets.require_columns(
            spark, orphaned_dir, datasets.column_names(self.columns)
        )
        spark.sql(f"{statement} LOCATION ?", [self.name, orphaned_dir])
        if self.partition_by:
            spark.catalog.recoverPartitions(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents."""
        if self._forgotten_folder(spark):
            self.create(spark)
        return read_current(spark, self.name)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        with settings(rows.sparkSession, WRITE_SETTINGS):
            self._conformed(rows).write.insertInto(self.name)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        with _partition_overwrite_mode(rows.sparkSession, "static"):
            self._conformed(rows).write.insertInto(self.name, overwrite=True)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. Empty input is a no-op."""
        with _partition_overwrite_mode(rows.sparkSession, "dynamic"):
            self._conformed(rows).write.insertInto(self.name, overwrite=True)

    def replace_load(self, rows: DataFrame, load_id: str) -> None:
        """Overwrite all partitions of a ``load_id``. Empty input leaves no files for that load.

        Only that load's partitions are fetched from the catalog, however many the table has.
        """
        self._replace_where(rows, {"load_id": load_id})

    def drop_partitions(
        self, spark: SparkSession, partitions: Sequence[Mapping[str, object]]
    ) -> None:
        """Drop partitions in bulk. External ones are emptied first, as ``DROP`` keeps the files."""
        if self.details(spark)["Type"] == "EXTERNAL":
            for partition_values in partitions:
                self._replace_where(
                    empty_dataframe(spark, self.columns), partition_values
                )
        sql_args = {"table": self.name}
        specs = ", ".join(
            self._spec(partition_values, sql_args) for partition_values in partitions
        )
        spark.sql(f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {specs}", sql_args)

    def details(self, spark: SparkSession) -> dict[str, str]:
        """Return the table's catalog metadata, such as its ``Type`` and ``Location``."""
        metadata_rows = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [self.name]
        ).collect()
        return {name: value for name, value, _ in metadata_rows}

    def truncate(self, spark: SparkSession) -> None:
        """Delete all rows. Unlike ``TRUNCATE TABLE``, this also works on external tables."""
        self.replace_all(empty_dataframe(spark, self.columns))

    def _replace_where(
        self, rows: DataFrame, partition_values: Mapping[str, object]
    ) -> None:
        sql_args = {"table": self.name}
        target = f"IDENTIFIER(:table) {self._spec(partition_values, sql_args)}"
        with _partition_overwrite_mode(rows.sparkSession, "static"):
            rows.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}",
                sql_args,
                rows=self._conformed(rows).drop(*partition_values),
            )

    def _spec(
        self, partition_values: Mapping[str, object], sql_args: dict[str, str]
    ) -> str:
        """Build a parameterized ``PARTITION`` clause, adding its values to ``sql_args``."""
        spec_parts = []
        for name in self.partition_by:
            param_name = f"value_{len(sql_args)}"
            spec_parts.append(
                f"{name} = :{param_name}" if name in partition_values else name
            )
            if name in partition_values:
                sql_args[param_name] = str(partition_values[name])
        return f"PARTITION ({', '.join(spec_parts)})"

    def _forgotten_folder(self, spark: SparkSession) -> str | None:
        """Return the table's directory from an earlier run if the in-memory catalog lacks it."""
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            return None
        schema, table = f"default.{self.name}".lower().split(".")[-2:]
        relative_path = table if schema == "default" else f"{schema}.db/{table}"
        table_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/{relative_path}"
        is_orphaned = files.exists(spark, table_dir) and not spark.catalog.tableExists(
            self.name
        )
        return table_dir if is_orphaned else None

    def _conformed(self, rows: DataFrame) -> DataFrame:
        missing = {
            name: default
            for name, default in self.defaults().items()
            if name not in rows.columns
        }
        return rows.withColumns(missing).select(
            *rows.sparkSession.table(self.name).columns
        )


class Journal:
    """A single-writer write-ahead log for multi-partition changes that must be applied together.

    A change is first staged in full in the table's directory, then marked as pending along with
    the writer's new state. Applying it is idempotent, so the next writer, in any process, can
    complete it. Truncating the table also clears its journal.
    """

    def __init__(self, spark: SparkSession, table: Table) -> None:
        journal_dir = f"{table.details(spark)['Location']}/_journal"
        self._spark = spark
        self._table = table
        self._rows = f"{journal_dir}/rows"
        self._note = files.AtomicJsonFile(spark, f"{journal_dir}/state.json")

    def recover(self) -> dict:
        """Complete any interrupted commit and return the last committed state."""
        entry = self._note.read() or {"pending": False, "state": {}}
        if entry["pending"]:
            self._apply(entry["state"])
        return entry["state"]

    def commit(self, changes: DataFrame, state: dict) -> None:
        """Overwrite partitions with the rows whose ``action`` is ``WRITE``.

        A partition with only ``DELETE`` rows is dropped. Rows without an action and any extra
        columns are retained only for :meth:`last_change`.
        """
        with settings(self._spark, WRITE_SETTINGS):
            changes.write.mode("overwrite").parquet(self._rows)
        self._note.write({"pending": True, "state": state})
        self._apply(state)

    def last_change(self, *extra_columns: str) -> DataFrame:
        """Read the staged rows of the latest commit."""
        schema = ", ".join([self._table.columns, "action string", *extra_columns])
        return self._spark.read.schema(schema).parquet(self._rows)

    def release(self) -> None:
        """Clear the latest commit's staged rows to free storage."""
        empty_dataframe(self._spark, "action string").write.mode("overwrite").parquet(
            self._rows
        )

    def _apply(self, state: dict) -> None:
        changes = self.last_change()
        partition_columns = self._table.partition_by
        self._table.replace_partitions(changes.filter(F.col("action") == WRITE))
        delete_flags = changes.groupBy(*partition_columns).agg(
            F.every(F.col("action") == DELETE).alias("emptied")
        )
        partitions_to_drop = (
            delete_flags.filter("emptied").drop("emptied").toLocalIterator()
        )
        while batch := [
            row.asDict() for row in islice(partitions_to_drop, _DROPS_PER_STATEMENT)
        ]:
            self._table.drop_partitions(self._spark, batch)
        self._note.write({"pending": False, "state": state})


def _partition_overwrite_mode(
    spark: SparkSession, mode: str
) -> AbstractContextManager[None]:
    return settings(
        spark, {**WRITE_SETTINGS, "spark.sql.sources.partitionOverwriteMode": mode}
    )


class StreamTable(Table):
    """A streaming sink table, partitioned by load and by the ``day`` of a timestamp column."""

    def __init__(self, name: str, columns: str, dated_by: str) -> None:
        super().__init__(
            name, f"{columns}, load_id string, day date", ["load_id", "day"]
        )
        self.dated_by = dated_by

    def defaults(self) -> dict[str, Column]:
        return {**super().defaults(), "day": times.to_utc_date(self.dated_by)}


class RawTable(Table):
    """The staging table: one semi-structured value per row, with its lineage and load time."""

    def __init__(self, name: str) -> None:
        super().__init__(
            name,
            "raw variant, source_partition bigint, line_number bigint, ingested_at timestamp, "
            "load_id string, source_file string",
            ["load_id", "source_file"],
        )

    def defaults(self) -> dict[str, Column]:
        return {
            **super().defaults(),
            "source_partition": F.lit(None).cast("bigint"),
            "ingested_at": F.current_timestamp(),
        }


class SessionTable(Table):
    """The session table. It has no primary key; ``origin`` is the type of job that wrote a row.

    It is partitioned by session start and end day, so that a lookup of the sessions around a
    timestamp can prune the other partitions, regardless of session length.
    """

    def __init__(self, name: str) -> None:
        super().__init__(
            name,
            "project string, session_start timestamp, session_end timestamp, events bigint, "
            "total_views bigint, total_bytes bigint, loaded_at timestamp, origin string, "
            "load_id string, session_day date, last_day date",
            ["load_id", "session_day", "last_day"],
        )

    def defaults(self) -> dict[str, Column]:
        return {
            **super().defaults(),
            "loaded_at": F.current_timestamp(),
            "session_day": times.to_utc_date("session_start"),
            "last_day": times.to_utc_date(F.greatest("session_start", "session_end")),
        }

    def read_days_from(self, spark: SparkSession, start_time: datetime) -> DataFrame:
        """Read the table or view, pruning days before ``start_time`` if it has ``session_day``."""
        sessions = self.read(spark)
        if "session_day" not in sessions.columns:
            return sessions
        return sessions.filter(
            F.col("session_day") >= start_time.astimezone(UTC).date()
        )


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register a temp view for the duration of a block, for jobs that read their input by name."""
    name = f"footfall_{uuid.uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def create_scratch_schema(spark: SparkSession) -> str:
    """Create a schema for scratch tables in the shared directory, dropped on application exit."""
    name = f"footfall_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE SCHEMA IDENTIFIER(?) LOCATION ?",
        [name, create_scratch_dir(spark, "tables")],
    )
    atexit.register(_drop_schema, spark, name)
    return name


def _drop_schema(spark: SparkSession, name: str) -> None:
    if SparkContext._active_spark_context is spark.sparkContext:
        spark.sql("DROP SCHEMA IF EXISTS IDENTIFIER(?) CASCADE", [name])
