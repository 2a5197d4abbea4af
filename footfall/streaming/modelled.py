"""Incrementally maintain a typed pageview table and its daily totals from a stream of raw rows.

Rows with the same lineage are versions of one pageview. Each batch upserts its versions into only
the affected partitions of the typed table, and the totals are adjusted by the delta between the
old and new contents of those partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.functions.columns import sum_or_zero
from footfall.functions.json_values import FIELD_NAMES
from footfall.operators import raw
from footfall.operators.joins import union_by_name
from footfall.operators.raw import LINEAGE_COLUMNS
from footfall.runtime import materialize_and_measure
from footfall.sources.tables import DELETE, WRITE, Journal, RawTable, Table
from footfall.streaming.runs import Batch, RunConfig, start_stream

_TYPED_SCHEMA = (
    "source_partition bigint, line_number bigint, load_day date, ingested_at timestamp, "
    "raw_text string, project string, page string, views bigint, bytes bigint, "
    "source_file string, line_block bigint"
)
_MEASURES_SCHEMA = "pageviews bigint, total_views bigint, total_bytes bigint"
_MEASURE_COLUMNS = ("pageviews", "total_views", "total_bytes")
_PARTITION_COLUMNS = ["source_file", "line_block"]
_VERSION_COLUMNS = ("ingested_at", "raw_text", "is_object", *FIELD_NAMES)
_LINES_PER_BLOCK_BITS = 22


def model_raw_table(
    spark: SparkSession,
    raw_table: str,
    table_name: str,
    totals_table: str,
    run: RunConfig,
) -> StreamingQuery:
    """Stream a raw table into a typed pageview table and its daily totals.

    ``run.batch_size`` is the maximum number of raw table files per micro-batch.
    """
    RawTable(raw_table).create(spark)
    reader = spark.readStream
    if run.batch_size is not None:
        reader = reader.option("maxFilesPerTrigger", run.batch_size)
    return model_pageviews(reader.table(raw_table), table_name, totals_table, run)


def model_pageviews(
    raw_stream: DataFrame, table_name: str, totals_table: str, run: RunConfig
) -> StreamingQuery:
    """Upsert each pageview's latest version and maintain totals by project and first load day.

    Ties are broken by the greatest raw text. A pageview whose latest version is not a JSON object
    is excluded from both tables; that version stays in the checkpoint as a tombstone, so that an
    older version cannot replace it.
    """
    typed_table = Table(table_name, _TYPED_SCHEMA, _PARTITION_COLUMNS)
    totals = Table(totals_table, f"project string, load_day date, {_MEASURES_SCHEMA}")
    for table in (typed_table, totals):
        table.create(raw_stream.sparkSession)

    def upsert_batch(batch: Batch) -> None:
        journal = Journal(batch.spark, typed_table)
        previous_state = batch.carried_in(f"{_TYPED_SCHEMA}, {_MEASURES_SCHEMA}")
        has_measures = F.col("pageviews").isNotNull()
        if journal.recover().get("load_id") != batch.load_id:
            changeset = _build_changeset(
                batch.rows,
                typed_table.read(batch.spark),
                previous_state.filter(~has_measures),
            )
            journal.commit(changeset, {"load_id": batch.load_id})

        changeset = journal.last_change(_MEASURES_SCHEMA)
        new_totals = _sum_measures(
            union_by_name(changeset, previous_state).filter(has_measures)
        ).filter("pageviews > 0")
        totals.replace_all(
            batch.carry_on(
                union_by_name(new_totals, changeset.filter(~has_measures))
            ).filter(has_measures)
        )

    return start_stream(_parse_versions(raw_stream), run, upsert_batch)


def _parse_versions(raw_rows: DataFrame) -> DataFrame:
    parsed, json_value = raw.parse_raw_json(
        raw_rows.withColumn("raw_text", raw.raw_json_text(raw_rows))
    )
    return parsed.select(
        *LINEAGE_COLUMNS,
        F.shiftright("line_number", _LINES_PER_BLOCK_BITS).alias("line_block"),
        times.to_utc_date("ingested_at").alias("load_day"),
        "ingested_at",
        "raw_text",
        json_value.members().isNotNull().alias("is_object"),
        *(field.alias(name) for name, field in json_value.fields().items()),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(
            *LINEAGE_COLUMNS, "line_block", raw.dedup_key(F.col("raw_text"))
        )
        .agg(
            F.min("load_day").alias("load_day"),
            F.max(F.struct(*_VERSION_COLUMNS)).alias("newest"),
        )
        .select(*LINEAGE_COLUMNS, "line_block", "load_day", "newest.*")
    )


def _signed_measures(sign: int) -> dict[str, Column]:
    measures = zip(
        _MEASURE_COLUMNS, (F.lit(1).cast("bigint"), F.col("views"), F.col("bytes"))
    )
    return {name: F.when(F.col("is_object"), sign * value) for name, value in measures}


def _sum_measures(df: DataFrame, *group_columns: str) -> DataFrame:
    sums = (sum_or_zero(name).alias(name) for name in _MEASURE_COLUMNS)
    return df.groupBy(*group_columns, "project", "load_day").agg(*sums)


def _build_changeset(
    versions: DataFrame, existing: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Build the changes that rewrite the affected partitions, with each row's delta to the totals."""
    bounds = (agg_fn(name) for name in _PARTITION_COLUMNS for agg_fn in (F.min, F.max))
    versions, (*file_bounds, min_block, max_block) = materialize_and_measure(
        versions, *bounds
    )
    affected_rows = (
        existing.filter(
            F.col("source_file").between(*file_bounds)
            & F.col("line_block").between(min_block, max_block)
        )
        .join(
            versions.select(*_PARTITION_COLUMNS).distinct(),
            _PARTITION_COLUMNS,
            "left_semi",
        )
        .withColumn("is_object", F.lit(True))
    )
    merged = _get_latest_versions(
        union_by_name(
            versions, affected_rows, tombstones.withColumn("is_object", F.lit(False))
        )
    )
    return union_by_name(
        merged.withColumns(
            {**_signed_measures(1), "action": F.when(F.col("is_object"), WRITE)}
        ),
        _sum_measures(
            affected_rows.withColumns(_signed_measures(-1)), *_PARTITION_COLUMNS
        ).withColumn("action", F.lit(DELETE)),
    )
