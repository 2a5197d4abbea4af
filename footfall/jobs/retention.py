"""Partition compaction for tables that gain new partitions with every micro-batch."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators.joins import union_by_name
from footfall.runtime import materialize, materialize_and_measure
from footfall.sources.tables import DELETE, DIRECT_LOAD, WRITE, Journal, Table

log = logging.getLogger(__name__)

QUARTER_HOUR = timedelta(minutes=15)
DAILY_LOAD_PREFIX = "day-"
"""Prefix of the ``load_id`` assigned to a day's compacted batches."""


def compact_old_batches(
    spark: SparkSession, table: Table, loaded_at_col: str, min_age: timedelta
) -> int:
    """Compact old batches into one load per day of ``loaded_at_col`` and return the batch count.

    A batch is eligible once its 15-minute load window ended at least ``min_age`` before the
    table's latest row. Any state that another job stores in the table's journal is preserved.
    """
    load_id = F.col("load_id")
    is_batch = (load_id != DIRECT_LOAD) & ~load_id.startswith(DAILY_LOAD_PREFIX)
    table.create(spark)
    journal = Journal(spark, table)
    state = journal.recover()

    table_df = table.read(spark)
    partitions = materialize(
        table_df.groupBy(*table.partition_by).agg(F.max(loaded_at_col).alias("last"))
    )
    cutoff = partitions.agg(times.shift_timestamp(F.max("last"), -min_age)).scalar()
    old_batches, (batch_count,) = materialize_and_measure(
        partitions.filter(is_batch)
        .groupBy(load_id)
        .agg(
            times.shift_timestamp(
                times.floor_timestamp(F.max("last"), QUARTER_HOUR), QUARTER_HOUR
            ).alias("ended")
        )
        .filter(F.col("ended") <= cutoff),
        F.count("*"),
    )
    if batch_count:
        daily_load_id = F.concat(
            F.lit(DAILY_LOAD_PREFIX), times.to_utc_date(loaded_at_col).cast("string")
        )
        compacted = table_df.filter(is_batch).join(old_batches, "load_id", "left_semi")
        compacted = compacted.withColumn("load_id", daily_load_id)
        daily_partitions, bounds = materialize_and_measure(
            compacted.select(*table.partition_by).distinct(),
            F.min(load_id),
            F.max(load_id),
        )
        existing = table_df.filter(load_id.between(*bounds)).join(
            daily_partitions, daily_partitions.columns, "left_semi"
        )
        writes = union_by_name(compacted, existing).withColumn("action", F.lit(WRITE))
        deletes = partitions.join(old_batches, "load_id", "left_semi").withColumn(
            "action", F.lit(DELETE)
        )
        journal.commit(
            union_by_name(writes.hint("rebalance", *daily_partitions.columns), deletes),
            state,
        )
        journal.release()
    log.info("Compacted %d batches of %s", batch_count, table.name)
    return batch_count
