"""Tables of running totals, updated after every micro-batch.

Each batch is aggregated and merged with the state saved by the previous batch, so retries are
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators import funnels, logs, traffic
from footfall.operators.joins import union_by_name
from footfall.sources import text_files
from footfall.sources.tables import Table
from footfall.streaming.runs import Batch, RunConfig, start_stream


def watch_log_folder(
    spark: SparkSession, folder: str, table_name: str, run: RunConfig
) -> StreamingQuery:
    """Maintain per-project totals over the log files in a directory, however late they arrive.

    ``run.batch_size`` counts files. A directory has no offsets, so ``run.start`` must be
    ``earliest``.
    """
    if run.start != "earliest":
        raise ValueError(f"A watched folder cannot start at {run.start!r}")
    table = Table(
        table_name,
        "project string, files bigint, records bigint, total_views bigint, total_bytes bigint, "
        "last_file_hour timestamp",
    )
    table.create(spark)

    def update_project_totals(batch: Batch) -> None:
        previous_totals = batch.carried_in(table.columns)
        totals = traffic.merge_project_totals(
            previous_totals, traffic.compute_project_totals(batch.rows)
        )
        table.replace_all(batch.carry_on(totals))

    records = logs.filter_records(
        text_files.stream_lines(spark, folder, run.batch_size)
    )
    counts = records.select("source_file", "project", "views", "bytes")
    return start_stream(counts, run, update_project_totals, text_files.EVEN_TASKS)


def refresh_funnels(
    edge_stream: DataFrame, saved_funnels: DataFrame, table_name: str, run: RunConfig
) -> StreamingQuery:
    """Maintain the metrics of every saved funnel from a stream of navigation edges.

    State holds totals only for step pairs used by a funnel, so the funnel definitions must not
    change for the lifetime of a checkpoint.
    """
    table = Table(
        table_name,
        "funnel_id bigint, first_transitions bigint, last_transitions bigint, "
        "completions bigint, empty_pairs int",
    )
    table.create(edge_stream.sparkSession)
    tracked_pairs = funnels.explode_step_pairs(saved_funnels).select(
        "prev", "curr", F.lit(True).alias("wanted")
    )

    def update_funnel_totals(batch: Batch) -> None:
        totals = batch.carry_on(
            union_by_name(
                batch.rows,
                batch.carried_in("prev string, curr string, n bigint"),
                tracked_pairs,
            )
            .groupBy("prev", "curr")
            .agg(F.sum("n").alias("n"), F.bool_or("wanted").alias("wanted"))
            .filter("wanted")
        )
        table.replace_all(funnels.summarize_step_counts(saved_funnels, totals))

    return start_stream(
        edge_stream.select("prev", "curr", "n"), run, update_funnel_totals
    )
