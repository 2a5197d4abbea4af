"""Shared streaming utilities: run configuration, micro-batch identity and state."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.runtime import (
    is_single_machine,
    empty_dataframe,
    settings,
    short_lived_scratch,
)
from footfall.sources import files
from footfall.sources.topics import StartingOffsets, Topic

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class RunConfig:
    """Run configuration for a streaming job."""

    checkpoint: str
    """Directory on shared storage for progress and state. Reuse it to resume a run."""
    start: StartingOffsets = "earliest"
    """Starting offsets in the topic for a new checkpoint."""
    batch_size: int | None = None
    """Maximum messages (or files, for a file source) per micro-batch; unlimited by default."""
    interval: timedelta | None = None
    """Trigger interval. If unset, the run stops after processing all available data."""

    def messages(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Read the topic as this run's input stream."""
        return topic.stream(spark, self.checkpoint, self.start, self.batch_size)


@dataclass(frozen=True)
class Batch:
    """One micro-batch. A retry has the same rows, number and ``load_id``."""

    rows: DataFrame
    number: int
    checkpoint: str

    @property
    def spark(self) -> SparkSession:
        """The streaming query's own Spark session."""
        return self.rows.sparkSession

    @property
    def stream_id(self) -> str:
        """The checkpoint's unique query ID, which changes if it is recreated at the same path."""
        return json.loads(files.read_text(self.spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]

    @property
    def load_id(self) -> str:
        """A globally unique ID for this batch."""
        return f"{self.stream_id}-{self.number}"

    def carried_in(self, schema: str) -> DataFrame:
        """Load the state the previous batch saved with :meth:`carry_on`; empty for batch 0."""
        if self.number == 0:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._carried(self.number - 1))

    def carry_on(self, state: DataFrame) -> DataFrame:
        """Save state for the next batch and return it, read back from storage.

        Use this where Spark's state store would delay results until the watermark passes, or
        would send a hot key to a single task. Writes alternate between two directories, so that a
        retry reads the same input state as its first attempt.
        """
        path = self._carried(self.number)
        state.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(state.schema).parquet(path)

    def _carried(self, batch_id: int) -> str:
        return f"{self.checkpoint}/carried/{batch_id % 2}"


def start_stream(
    stream: DataFrame,
    run: RunConfig,
    batch_handler: Callable[[Batch], None],
    options: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start an append-mode ``foreachBatch`` query with additional session ``options``."""
    spark = stream.sparkSession
    aqe_settings = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the batch handler needs it.
        with settings(batch_df.sparkSession, aqe_settings), short_lived_scratch():
            batch_handler(Batch(batch_df, batch_id, run.checkpoint))

    writer = stream.writeStream.outputMode("append").option(
        "checkpointLocation", run.checkpoint
    )
    if run.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=times.format_duration(run.interval))
    with settings(spark, {**_state_settings(spark), **(options or {})}):
        return writer.foreachBatch(process_batch).start()


def _state_settings(spark: SparkSession) -> dict[str, object]:
    """Return state store settings for a single machine or a cluster.

    On one machine, more state partitions than cores only add checkpoint files. On a cluster, use
    RocksDB unless the session sets a provider, because the default one keeps state in memory.
    """
    if is_single_machine(spark):
        partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        return {
            _SHUFFLE_PARTITIONS_KEY: min(
                partitions, spark.sparkContext.defaultParallelism
            )
        }
    return (
        {}
        if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None)
        else _ROCKSDB_SETTINGS
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate and log their recent progress. Stop all on failure."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        for progress in query.recentProgress:
            metrics = {"read": progress.numInputRows}
            for operator in progress.stateOperators:
                metrics[f"late for {operator.operatorName}"] = (
                    operator.numRowsDroppedByWatermark
                )
            for observed in progress.observedMetrics.values():
                metrics |= observed.asDict()
            log.info("Batch %d: %s", progress.batchId, metrics)
