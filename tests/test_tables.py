"""Catalog tables: partition overwrites and table recovery without a metastore."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from footfall.jobs import raw
from footfall.sources.datasets import read_table
from footfall.sources.tables import RawTable, StreamTable, Table
from tests.comparison import assert_rows
from tests.odd_tables import at_minute

TABLE_SCHEMA = "page string, seen timestamp"


@pytest.fixture
def table(new_table):
    return StreamTable(new_table(), TABLE_SCHEMA, dated_by="seen")


def test_replace_load_overwrites_entire_load_and_preserves_others(spark, table):
    table.create(spark)
    for load_id, rows in [
        ("one", [("old", at_minute(-1)), ("old", at_minute(0))]),
        ("it's two", [("kept", at_minute(0))]),
        ("one", [("new", at_minute(0))]),
    ]:
        table.replace_load(spark.createDataFrame(rows, TABLE_SCHEMA), load_id)
    partition_date = date(2024, 1, 31)
    expected = [("new", "one", partition_date), ("kept", "it's two", partition_date)]
    assert_rows(table.read(spark).drop("seen"), expected)


def test_table_is_recovered_from_existing_files_and_can_be_modified(spark, table):
    database, table_name = table.name.split(".")
    table_dir = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db/{table_name}"
    )
    rows = [(page, at_minute(0), page, date(2024, 1, 31)) for page in "ab"]
    existing_df = spark.createDataFrame(rows, table.columns)
    existing_df.write.partitionBy(*table.partition_by).parquet(table_dir)
    assert_rows(table.read(spark), rows)

    table.drop_partitions(spark, [{"day": date(2024, 1, 31), "load_id": "a"}])
    assert_rows(table.read(spark), rows[1:])
    assert_rows(spark.read.schema(table.columns).parquet(table_dir), rows[1:])
    table.truncate(spark)
    assert_rows(spark.read.schema(table.columns).parquet(table_dir), [])


def test_read_raises_on_nonexistent_table(spark, table):
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        table.read(spark)


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.sql("SELECT 'a' AS prev, 'b' AS curr, 'link' AS type, 1L AS n").write.parquet(
        str(tmp_path / "nav_edges.parquet")
    )
    with pytest.raises(ValueError, match="lacks the columns edge_id, dump_month"):
        read_table(spark, str(tmp_path), "nav_edges")


@pytest.mark.parametrize("stopped_before", ["replace_partitions", "drop_partitions"])
def test_compaction_recovers_from_crash_and_merges_into_daily_partition(
    spark, new_table, stopped_before
):
    table = RawTable(new_table())
    table.create(spark)

    def stage_loads(*loads):
        df = spark.createDataFrame(
            [(load_id, minute, at_minute(minute)) for load_id, minute in loads]
        )
        df = df.toDF("load_id", "line_number", "ingested_at")
        table.append(
            df.selectExpr("*", "parse_json('[1]') AS raw", "'kafka:t' AS source_file")
        )

    stage_loads(("direct", -9), ("a", -1), ("b", 0), ("b", 0), ("c", 15), ("d", 375))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, stopped_before, lambda *_: 1 / 0)
        raw.compact_batches(spark, table.name)
    assert raw.compact_batches(spark, table.name) == 0

    stage_loads(("e", 390))
    assert raw.compact_batches(spark, table.name) == 1
    compacted_rows = [
        ("day-2024-01-30", -1),
        *(("day-2024-01-31", minute) for minute in (0, 0, 15)),
    ]
    expected = [("direct", -9), *compacted_rows, ("d", 375), ("e", 390)]
    assert_rows(table.read(spark).select("load_id", "line_number"), expected)
    table_dir = Path(table.details(spark)["Location"].removeprefix("file:"))
    partition_dirs = {
        file.parents[1].name for file in table_dir.glob("load_id=*/*/*.parquet")
    }
    assert partition_dirs == {f"load_id={load_id}" for load_id, _ in expected}
