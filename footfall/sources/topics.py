"""Pageview message topics, backed by a Kafka cluster or a directory of Parquet files.

Both backends return messages in ``datasets.MESSAGES_SCHEMA``, so every job runs on either.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators import consumers, running
from footfall.operators.messages import lineage_headers
from footfall.sources import datasets, files

log = logging.getLogger(__name__)

Offsets = Mapping[str, Mapping[int, int]]
"""The first offset to read, by topic and partition."""

StartingOffsets = Literal["earliest", "latest"] | Offsets

_STORED_MESSAGES_SCHEMA = (
    f"{datasets.MESSAGES_SCHEMA}, headers array<struct<key: string, value: binary>>"
)
_TIME_HEADER = "msg_time_ms"


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    name: str

    def read(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the messages from ``start`` up to the current end offsets."""

    def segment(self) -> Column:
        """Return the storage segment column for :meth:`read`. Filters on it prune other segments."""

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffsets,
        batch_size: int | None,
    ) -> DataFrame:
        """Read the messages as a stream. ``start`` applies only to a new checkpoint."""

    def publish(self, messages: DataFrame, row_count: int = 0) -> None:
        """Append the output of ``messages.encode``, routing equal keys to the same partition.

        The input may be evaluated twice, so it should come directly from materialized rows. The
        optional ``row_count`` is only a hint for choosing the number of tasks.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    bootstrap_servers: str
    name: str
    client_options: Mapping[str, str] = field(default_factory=dict)
    """Additional Kafka client settings, such as ``security.protocol``."""

    def source_options(
        self, start: StartingOffsets, tasks: int, batch_size: int | None = None
    ) -> dict[str, str]:
        """Build Kafka source options that split even a few partitions across ``tasks`` tasks."""
        options = {
            **self._client(),
            "subscribe": self.name,
            "includeHeaders": "true",
            "minPartitions": str(tasks),
            "startingOffsets": start if isinstance(start, str) else json.dumps(start),
        }
        if batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options

    def sink_options(self) -> dict[str, str]:
        """Build Kafka sink options, defaulting to ``acks=all`` and a 50 ms linger."""
        return {
            "kafka.acks": "all",
            "kafka.linger.ms": "50",
            **self._client(),
            "topic": self.name,
        }

    def read(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        if start == "latest":
            return self.read(spark).limit(0)
        options = self.source_options(start, spark.sparkContext.defaultParallelism)
        return from_kafka(spark.read.load(format="kafka", **options))

    def segment(self) -> Column:
        """Treat the whole topic as one segment, since the broker seeks directly to an offset."""
        return F.lit(self.name)

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffsets,
        batch_size: int | None,
    ) -> DataFrame:
        options = self.source_options(
            start, spark.sparkContext.defaultParallelism, batch_size
        )
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, row_count: int = 0) -> None:
        to_kafka(messages).write.save(format="kafka", **self.sink_options())

    def _client(self) -> dict[str, str]:
        client_config = {
            "bootstrap.servers": self.bootstrap_servers,
            **self.client_options,
        }
        return {f"kafka.{key}": value for key, value in client_config.items()}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preferring the time header to the record timestamp."""
    time_header = F.get(
        F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
    )
    sent_at = F.timestamp_millis(time_header["value"].cast("string").try_cast("bigint"))
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.coalesce(sent_at, "timestamp").alias("msg_time"),
        F.col("timestamp").alias("arrived_at"),
        "headers",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka rows, with a time header as the sink cannot set timestamps."""
    millis = F.unix_millis("msg_time").cast("string").cast("binary")
    time_header = F.struct(F.lit(_TIME_HEADER).alias("key"), millis.alias("value"))
    headers = F.array_append("headers", time_header)
    return messages.select("msg_key", "msg_value", headers).toDF(
        "key", "value", "headers"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used for archives or when no broker is available.

    Reads return every message under ``path``; ``name`` is the topic assigned to published messages.
    Concurrent publishers are not supported.
    """

    path: str
    name: str = "pageviews"
    partitions: int = 3
    messages_per_file: int = 250_000
    """Maximum messages per file written by :meth:`publish`. A batch reads at least one file."""

    def read(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        messages = self._scan(spark)
        if start == "latest":
            return messages.limit(0)
        return datasets.repartition_if_needed(
            filter_from_offsets(messages, start), self.path
        )

    def segment(self) -> Column:
        return F.col("_metadata.file_path")

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffsets,
        batch_size: int | None,
    ) -> DataFrame:
        """Stream as many whole files per batch as are guaranteed to fit in ``batch_size``."""
        if start == "latest":
            start = self._end_at_first_start(spark, checkpoint)
        batch_files = (
            None if batch_size is None else self._files_within(spark, batch_size)
        )
        messages = datasets.stream_parquet(
            spark, self.path, _STORED_MESSAGES_SCHEMA, batch_files
        )
        return datasets.repartition_if_needed(
            filter_from_offsets(messages, start), self.path
        )

    def publish(self, messages: DataFrame, row_count: int = 0) -> None:
        """Append messages, assigning offsets in time, file and line order.

        Messages with a null key may go to any partition. End offsets are saved in a sidecar file;
        a scan recomputes them only after a publisher crash or for externally written files.
        """
        spark = messages.sparkSession
        files.make_dirs(spark, self.path)
        offsets_file = files.AtomicJsonFile(spark, f"{self.path}/_end_offsets.json")
        base_offsets = offsets_file.read()
        if base_offsets is None:
            base_offsets = (
                end_offsets(self._scan(spark))
                if any(files.iter_data_files(spark, self.path))
                else {}
            )
        offsets_file.write(None)

        observation = Observation()
        partition = F.col("msg_partition")
        end_offset_metrics = [
            F.max(F.when(partition == partition_id, F.col("msg_offset") + 1)).alias(
                str(partition_id)
            )
            for partition_id in range(self.partitions)
        ]
        with_offsets = self._placed(messages, base_offsets, row_count).observe(
            observation, *end_offset_metrics
        )
        writer = with_offsets.write.option("maxRecordsPerFile", self.messages_per_file)
        writer.mode("append").parquet(self.path)
        new_offsets = {
            partition_id: end
            for partition_id, end in observation.get.items()
            if end is not None
        }
        offsets_file.write(merge_max_offsets(base_offsets, {self.name: new_offsets}))

    def _placed(
        self, messages: DataFrame, base_offsets: Offsets, row_count: int
    ) -> DataFrame:
        null_key_hash = F.when(
            F.col("msg_key").isNull(), F.hash("source_file", "line_number")
        )
        partition = F.pmod(
            null_key_hash.otherwise(F.hash("msg_key")), F.lit(self.partitions)
        )
        # Drop headers that only duplicate the file and line before the sort; restore them after.
        stripped = messages.withColumn(
            "headers", F.nullif("headers", lineage_headers())
        )
        numbered = running.with_running_aggregates(
            stripped.withColumn("msg_partition", partition.cast("bigint")),
            ["msg_partition"],
            "line_number",
            {"sent_before": running.total(F.lit(1))},
            block=F.struct("msg_time", "source_file", running.block_id("line_number")),
            row_count=row_count,
        )
        return numbered.withColumn("topic", F.lit(self.name)).select(
            "msg_key",
            "msg_value",
            "topic",
            "msg_partition",
            (_lookup_offset(base_offsets) + F.col("sent_before")).alias("msg_offset"),
            "msg_time",
            F.current_timestamp().alias("arrived_at"),
            F.coalesce("headers", lineage_headers()).alias("headers"),
        )

    def _files_within(self, spark: SparkSession, batch_size: int) -> int:
        max_row_index = (
            self._scan(spark)
            .select("_metadata.row_index")
            .agg(F.max("row_index"))
            .first()
        )
        max_file_rows = 0 if max_row_index[0] is None else max_row_index[0] + 1
        if max_file_rows > batch_size:
            log.warning(
                "A file in %s holds %d messages, more than a batch",
                self.path,
                max_file_rows,
            )
        return max(1, batch_size // max(max_file_rows, self.messages_per_file))

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_STORED_MESSAGES_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _end_at_first_start(self, spark: SparkSession, checkpoint: str) -> Offsets:
        offsets_path = f"{checkpoint}/start_offsets.json"
        if not files.exists(spark, offsets_path):
            files.write_text(
                spark, offsets_path, json.dumps(end_offsets(self._scan(spark)))
            )
        return json.loads(files.read_text(spark, offsets_path))


def end_offsets(messages: DataFrame) -> Offsets:
    """Return the exclusive end offset of each topic partition."""
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, end in consumers.end_offsets(messages).collect():
        offsets.setdefault(topic, {})[partition] = end
    return offsets


def merge_max_offsets(*offset_maps: Offsets) -> Offsets:
    """Merge offset mappings, keeping the maximum offset for each partition."""
    merged: dict[str, dict[int, int]] = {}
    for offsets in offset_maps:
        for topic, partitions in offsets.items():
            topic_offsets = merged.setdefault(topic, {})
            for partition, offset in partitions.items():
                topic_offsets[int(partition)] = max(
                    offset, topic_offsets.get(int(partition), 0)
                )
    return merged


def filter_from_offsets(messages: DataFrame, start: StartingOffsets) -> DataFrame:
    """Return the messages at or after the given offsets, or all messages for ``earliest``."""
    if start == "earliest":
        return messages
    if isinstance(start, str):
        raise ValueError(
            f"A start is 'earliest', 'latest' or a mapping of offsets, not {start!r}"
        )
    return messages.filter(F.col("msg_offset") >= _lookup_offset(start))


def _lookup_offset(offsets: Offsets) -> Column:
    """Look up the offset for a message's partition, defaulting to 0 if it is not listed."""
    offset_map = F.from_json(
        F.lit(json.dumps(offsets)), "map<string, map<string, bigint>>"
    )
    topic_offsets = F.try_element_at(offset_map, "topic")
    return F.zeroifnull(
        F.try_element_at(topic_offsets, F.col("msg_partition").cast("string"))
    )
