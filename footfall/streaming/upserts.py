"""Streaming session upserts: late events are never dropped, and open sessions are visible immediately.

An upsert rewrites several partitions, which Parquet cannot do atomically. Each micro-batch is
therefore committed through the table's journal, together with the offsets it consumed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators import messages, sessions, spans
from footfall.operators.joins import union_by_name
from footfall.operators.sessions import GAP, SESSION_COLUMNS, SESSION_SCHEMA, Upsert
from footfall.runtime import materialize_and_measure
from footfall.sources import files, topics
from footfall.sources.tables import DELETE, WRITE, Journal, SessionTable
from footfall.sources.topics import Topic
from footfall.streaming.runs import Batch, RunConfig, start_stream

_WRITTEN_SCHEMA = (
    f"{SESSION_SCHEMA}, new_events bigint, replaced_rows bigint, batch bigint"
)


def upsert_sessions(
    spark: SparkSession,
    topic: Topic,
    table_name: str,
    run: RunConfig,
    gap: timedelta = GAP,
) -> StreamingQuery:
    """Upsert each event into the session table exactly once, extending or merging matching sessions.

    Consumed offsets are stored in the table's own directory, so replaying messages is idempotent,
    even from another process with a new checkpoint. Each micro-batch reads only the days spanned
    by the sessions it affects.
    """
    table = SessionTable(table_name)
    table.create(spark)

    def upsert_batch(batch: Batch) -> None:
        journal = Journal(batch.spark, table)
        stream_states = journal.recover()
        current_state = stream_states.pop(
            batch.stream_id, {"batch": None, "offsets": {}}
        )
        if current_state["batch"] == batch.number:
            return
        committed_offsets = topics.merge_max_offsets(
            *(state["offsets"] for state in stream_states.values())
        )
        events = messages.parse_events(
            topics.filter_from_offsets(batch.rows, committed_offsets)
        )
        upsert, existing_df = _merge_with_stored_sessions(
            table, sessions.sessionize(events, gap), gap
        )
        log_path = f"{batch.checkpoint}/written/batch={batch.number}"
        upsert.written.write.mode("overwrite").parquet(log_path)

        offsets = topics.merge_max_offsets(
            current_state["offsets"], topics.end_offsets(batch.rows)
        )
        stream_states[batch.stream_id] = {"batch": batch.number, "offsets": offsets}
        journal.commit(
            _build_changeset(table, upsert, existing_df, batch.load_id), stream_states
        )

    return start_stream(
        run.messages(spark, topic).drop("msg_key", "arrived_at", "headers"),
        run,
        upsert_batch,
    )


def read_written_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the latest version of each session written by a checkpoint's micro-batches.

    ``new_events`` is summed across batches; ``replaced_rows`` counts only rows from other writers.
    """
    files.make_dirs(spark, f"{checkpoint}/written")
    versions = spark.read.schema(_WRITTEN_SCHEMA).parquet(f"{checkpoint}/written")
    return (
        spans.mark_chains(versions.withColumn("anchor", F.col("batch")), ["project"])
        .groupBy("project", "chain_start")
        .agg(
            F.max_by(F.struct(*SESSION_COLUMNS), "batch").alias("latest"),
            F.sum("new_events").alias("new_events"),
            (F.sum("replaced_rows") - F.count("*") + 1).alias("replaced_rows"),
        )
        .select("latest.*", "new_events", "replaced_rows")
    )


def _merge_with_stored_sessions(
    table: SessionTable, new_df: DataFrame, gap: timedelta
) -> tuple[Upsert, DataFrame]:
    """Merge new sessions with stored ones, widening the date range until it covers the merged sessions.

    Return the upsert and all stored rows in the final date range.
    """
    new_df, (first_day, last_day) = materialize_and_measure(
        new_df, *sessions.day_bounds()
    )
    stored_df = table.read(new_df.sparkSession)
    while True:
        start_date, end_date = (
            F.date_from_unix_date(F.lit(day).cast("int"))
            for day in (first_day, last_day)
        )
        existing_df = stored_df.filter(
            (F.col("last_day") >= start_date) & (F.col("session_day") <= end_date)
        )
        upsert = sessions.merge_new_sessions(
            existing_df.join(new_df, "project", "left_semi"), new_df, gap
        )
        earliest, latest = upsert.days
        if first_day is None or first_day <= earliest <= latest <= last_day:
            return upsert, existing_df
        span_days = last_day - first_day
        first_day = first_day if first_day <= earliest else earliest - span_days
        last_day = last_day if latest <= last_day else latest + span_days


def _build_changeset(
    table: SessionTable, upsert: Upsert, existing_df: DataFrame, load_id: str
) -> DataFrame:
    """Return the rows to insert, plus the rows to keep or delete in partitions with replaced rows."""
    marked_df = upsert.mark_replaced(existing_df)
    partition_cols = list(table.partition_by)
    affected_partitions = (
        marked_df.filter("replaced").select(*partition_cols).distinct()
    )
    rewritten_df = marked_df.join(
        affected_partitions, partition_cols, "left_semi"
    ).withColumn("action", F.when(F.col("replaced"), DELETE).otherwise(WRITE))
    metadata_cols = {
        "load_id": F.lit(load_id),
        "origin": F.lit("upsert"),
        "action": F.lit(WRITE),
    }
    return union_by_name(
        upsert.written.withColumns({**table.defaults(), **metadata_cols}), rewritten_df
    )
