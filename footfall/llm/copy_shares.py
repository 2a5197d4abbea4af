"""Weight examples so that each group of exact or near duplicates has a total weight of about one.

MinHash fingerprints are computed over each text's byte shingles, so similar texts share them. If
over a third of a text's fingerprints each occur in ``n`` rows, it counts as one of ``n`` duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, char_models, tasks

_PASSAGE_BYTES = 24
_PICKS = 16
_BATCH_BYTES = 1 << 18
_BITMAP_WORDS = 1 << 19


def count_duplicates(examples: DataFrame) -> DataFrame:
    """Return the materialized ``copies`` count for each ``key`` that has duplicates.

    Only rows with the same ``label`` count as duplicates. Case and formatting differences in
    ``text`` are ignored.
    """
    return tasks.run_with_scratch_cleanup(
        examples.sparkSession, lambda: _find_duplicate_keys(examples)
    )


def key() -> Column:
    """Build an example's ``key`` column by hashing its ``label`` and ``text``."""
    return F.xxhash64("label", "text").alias("key")


def join_duplicate_weights(keyed: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Replace each row's ``key`` with a ``share`` weight, the inverse of its duplicate count."""
    weight = 1 / F.coalesce("copies", F.lit(1))
    return (
        keyed.join(duplicate_counts, "key", "left")
        .withColumn("share", weight)
        .drop("key", "copies")
    )


def with_duplicate_weights(
    examples: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Return each row's ``label``, ``text`` and ``share``, avoiding a shuffle of unique texts.

    A bounded-size bitmap of duplicate keys acts as a Bloom filter. Rows that do not match are
    unique and skip the shuffle; only candidates are joined, which also resolves false positives.
    """
    word_index = F.pmod(F.shiftright("key", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    bitmap = duplicate_counts.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("marks")
    )
    keyed = examples.select(key(), "label", "text").withColumn("word", word_index)
    keyed = keyed.join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.coalesce("marks", F.lit(0)).bitwiseAND(bit_mask) != 0
    unique_rows = keyed.filter(~is_candidate).select(
        "label", "text", F.lit(1.0).alias("share")
    )
    candidates = keyed.filter(is_candidate).select("key", "label", "text")
    return unique_rows.unionByName(join_duplicate_weights(candidates, duplicate_counts))


def _find_duplicate_keys(examples: DataFrame) -> DataFrame:
    schema = "key bigint, label string, picks array<bigint>"
    signatures = tasks.map_batches(
        examples.select(key(), "label", "text"), _select_fingerprints, schema
    )
    fingerprints = tasks.checkpoint(signatures).select(
        "key", "label", F.explode("picks").alias("pick")
    )
    fingerprints = fingerprints.select("key", F.xxhash64("label", "pick").alias("pick"))
    shared_fingerprints = tasks.checkpoint(
        fingerprints.groupBy("pick").count().filter("count > 1")
    )
    counts = F.sort_array(F.collect_set(F.struct("count", "pick")), asc=False)["count"]
    duplicate_count = F.get(counts, _PICKS // 3).alias("copies")
    return (
        fingerprints.join(shared_fingerprints, "pick")
        .groupBy("key")
        .agg(duplicate_count)
        .dropna()
    )


def _select_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_by_text_size(batches, _BATCH_BYTES):
        texts = [
            text.encode().ljust(_PASSAGE_BYTES)
            for text in char_models.normalize_texts(batch["text"])
        ]
        data, offsets = arrays.flatten_bytes(pa.array(texts, pa.large_binary()))
        hashes = arrays.mix64(arrays.rolling_hashes(data, _PASSAGE_BYTES))
        # Every second range holds shingles that span two texts and is discarded below.
        bounds = np.column_stack(
            [offsets[:-1], offsets[1:] - _PASSAGE_BYTES + 1]
        ).ravel()[:-1]
        fingerprints = np.empty((len(texts), _PICKS), np.uint64)
        for column in fingerprints.T:
            hashes *= arrays.GOLDEN_RATIO_64
            column[:] = np.minimum.reduceat(hashes, bounds)[::2]
        signatures = arrays.to_list_array(
            fingerprints.ravel().view(np.int64), np.arange(len(texts) + 1) * _PICKS
        )
        yield batch.drop_columns("text").append_column("picks", signatures)
