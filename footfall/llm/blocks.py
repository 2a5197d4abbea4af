"""Hash-partition a corpus into blocks of a few megabytes, for jobs that make multiple passes.

These jobs shuffle small summaries of each block and receive results keyed by block ID. The texts
are shuffled once, compressed, and every pass reuses that shuffle output. A block's content and
order depend only on the input rows, so a retried task sees the same positions.

Rows with the same ID and text go to the same block. Hot keys with enough duplicates to skew a
block are deduplicated first, and their results are joined back to all the duplicates afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, tasks

BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 128 << 10
_BYTES_PER_ROW = 64


class Blocks(NamedTuple):
    """Rows of ``block`` ID and ``parcel`` (a serialized Arrow batch), and the number of blocks."""

    parcels: DataFrame
    count: int
    repeats: DataFrame | None
    """All input rows of the deduplicated hot keys, without their text."""

    def for_all_rows(self, results: DataFrame) -> DataFrame:
        """Expand results to one per input row by joining duplicates back on ``row_key``."""
        if self.repeats is None:
            return results.drop("row_key")
        results = tasks.checkpoint(results)
        hot_keys = tasks.checkpoint(self.repeats.select("row_key").distinct())
        hot_results = results.join(hot_keys, "row_key", "left_semi")
        hot_results = tasks.checkpoint(
            hot_results.drop(*self.repeats.drop("row_key").columns)
        )
        other_results = results.join(hot_keys, "row_key", "left_anti")
        return other_results.unionByName(
            self.repeats.join(hot_results, "row_key")
        ).drop("row_key")


def get_block_id(row_key: Column, block_count: int) -> Column:
    """Return the block ID for a given ``tasks.row_key``."""
    return F.pmod(row_key, F.lit(block_count)).cast("int").alias("block")


def partition_into_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Add ``row_key`` and partition the rows into blocks of about ``block_bytes`` of text."""
    df = df.withColumn("row_key", tasks.row_key())
    row_bytes = F.octet_length("text") + _BYTES_PER_ROW
    is_hot = F.sum(row_bytes) - F.max(row_bytes) > block_bytes // 4
    key_stats = df.groupBy("row_key").agg(
        is_hot.alias("is_hot"),
        F.when(is_hot, F.max(row_bytes)).otherwise(F.sum(row_bytes)).alias("size"),
    )
    total_bytes, has_hot_keys = key_stats.agg(
        F.zeroifnull(F.sum("size")), F.some("is_hot")
    ).first()
    duplicates = None
    if has_hot_keys:
        hot_keys = tasks.checkpoint(key_stats.filter("is_hot").select("row_key"))
        duplicates = df.join(hot_keys, "row_key", "left_semi").drop("text")
        df = tasks.deduplicate_keys(df, hot_keys)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    block_count = max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(4 * parallelism, total_bytes // _MIN_BLOCK_BYTES),
    )
    with_block_id = df.select("*", get_block_id(F.col("row_key"), block_count))
    serialized = tasks.map_batches(
        with_block_id, _serialize_blocks, "block int, parcel binary"
    )
    return Blocks(serialized.repartition("block"), block_count, duplicates)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        order = arrays.stable_argsort(block_ids)
        offsets = arrays.run_offsets(block_ids[order])
        rows, payloads = batch.drop_columns("block"), []
        for start, stop in zip(offsets, offsets[1:]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows.take(order[start:stop]))
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {
                "block": block_ids[order[offsets[:-1]]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def unpack(serialized: pa.Table) -> tuple[int, pa.Table]:
    """Deserialize one block, returning its ID and its rows in deterministic order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in serialized["parcel"]
    )
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    return serialized["block"][0].as_py(), rows.combine_chunks().sort_by(sort_keys)
