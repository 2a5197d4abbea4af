"""Byte-pair encoding (BPE) with chunk-level deduplication.

Texts are split by content-defined chunking with a rolling hash, so a repeated passage produces the
same chunks at any position. Spark groups the chunks by digest; each duplicate chunk is encoded in
one block and its token IDs are joined back to the others. A chunk boundary may split a word, so the
text around each boundary is re-encoded, expanding outwards until it matches the chunks' token IDs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, blocks, tasks, tokenizer
from footfall.operators.joins import lookup

_ENCODED_SCHEMA = "doc_id bigint, row_key bigint, ids array<int>, n_shared bigint"
_HASH_WINDOW_BYTES = 16
_MIN_CHUNK_BYTES = 32
_POSITIONS_PER_BATCH = 1 << 16


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    chunk_bytes: int = 1024,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to tokenizing the whole text.

    ``n_shared`` counts the document's chunks that occur more than once and share an encoding.
    ``with_decoded`` adds a ``decoded`` text column in the same pass. ``chunk_bytes`` is the mean
    chunk length. The tokenizer must be a lossless byte-level BPE.

    Null text is treated as empty and produces no tokens. Null and duplicate document IDs are
    preserved, with one output row per input row. Other columns are ignored, and empty input
    returns an empty result.
    """
    definition = tokenizer.broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    if not tokenizer.load(definition.value).is_lossless:
        raise ValueError(f"{tokenizer_path} is not a lossless byte-level BPE tokenizer")
    rows = tasks.select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    partitioned = blocks.partition_into_blocks(rows, block_bytes)
    texts = partitioned.parcels

    chunk_schema = "digest binary, copies bigint, block int"
    chunks = tasks.map_groups(texts, ["block"], _list_chunks, chunk_schema, chunk_bytes)
    # Assign each chunk to its containing block with the lowest hash to spread hot chunks out.
    assignments = (
        chunks.groupBy("digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min_by("block", F.xxhash64("digest", "block")).alias("block"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    task_args = (definition, chunk_bytes)
    encoded = tasks.map_cogroups(
        texts,
        assignments,
        ["block"],
        _encode_assigned_chunks,
        "digest binary, ids binary",
        *task_args,
    )
    shared_chunks = lookup(chunks.drop("copies"), encoded, ["digest"], "inner")
    schema = _ENCODED_SCHEMA + ", decoded string" * with_decoded
    return partitioned.for_all_rows(
        tasks.map_cogroups(
            texts,
            shared_chunks,
            ["block"],
            _assemble_documents,
            schema,
            *task_args,
            with_decoded,
        )
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Special tokens are included in the text. Null lists are treated as empty, null and unknown
    token IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = tokenizer.broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    rows = encoded.select(F.col("doc_id").cast("bigint"), ids)
    return tasks.map_batches(
        rows, _decode_batches, "doc_id bigint, text string", definition
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.load(definition.value)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": encoder.decode(batch["ids"])}
        )


class _Chunks(NamedTuple):
    """The chunks of a block's texts, in order."""

    offsets: np.ndarray
    contents: pa.Array
    digests: pa.Array


def _split_into_chunks(texts: arrays.ArrowColumn, chunk_bytes: int) -> _Chunks:
    data, offsets = arrays.flatten_bytes(texts)
    hash_threshold = np.uint64(np.iinfo(np.uint64).max // chunk_bytes)
    boundaries = [offsets]
    for start in range(0, len(data) - _HASH_WINDOW_BYTES, _POSITIONS_PER_BATCH):
        segment = data[start : start + _POSITIONS_PER_BATCH + _HASH_WINDOW_BYTES]
        candidates = np.flatnonzero(
            arrays.rolling_hashes(segment[:-1], _HASH_WINDOW_BYTES) <= hash_threshold
        )
        candidates += start + _HASH_WINDOW_BYTES
        boundaries.append(candidates[(data[candidates] & 0xC0) != 0x80])
    boundaries = np.unique(np.concatenate(boundaries))
    boundaries = np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= _MIN_CHUNK_BYTES], offsets
    )
    contents = arrays.to_binary_array(data, boundaries)
    digests = [
        hashlib.sha256(content).digest()[:16] for content in contents.to_pylist()
    ]
    return _Chunks(boundaries, contents, pa.array(digests, pa.binary()))


def _list_chunks(parcels: pa.Table, chunk_bytes: int) -> pa.Table:
    block_id, rows = blocks.unpack(parcels)
    digests, counts = (
        _split_into_chunks(rows["text"], chunk_bytes).digests.value_counts().flatten()
    )
    block_ids = np.full(len(digests), block_id, np.int32)
    return pa.table({"digest": digests, "copies": counts, "block": block_ids})


def _get_token_dtype(encoder: tokenizer.Encoder) -> str:
    return "<u2" if encoder.size <= 1 << 16 else "<u4"


def _encode_assigned_chunks(
    parcels: pa.Table, owned: pa.Table, definition: Broadcast, chunk_bytes: int
) -> pa.Table:
    encoder = tokenizer.load(definition.value)
    chunks = _split_into_chunks(blocks.unpack(parcels)[1]["text"], chunk_bytes)
    contents = chunks.contents.take(
        pc.index_in(arrays.to_contiguous(owned["digest"]), chunks.digests)
    )
    ids, offsets = arrays.flatten_lists(encoder.encode(contents))
    packed_ids = arrays.to_binary_array(ids.astype(_get_token_dtype(encoder)), offsets)
    return pa.table({"digest": owned["digest"], "ids": packed_ids})


def _assemble_documents(
    parcels: pa.Table,
    shared: pa.Table,
    definition: Broadcast,
    chunk_bytes: int,
    with_decoded: bool,
) -> pa.Table:
    encoder = tokenizer.load(definition.value)
    _, rows = blocks.unpack(parcels)
    chunks = _split_into_chunks(rows["text"], chunk_bytes)
    chunk_indices = pc.index_in(
        chunks.digests, arrays.to_contiguous(shared["digest"])
    ).fill_null(-1)
    chunk_indices = chunk_indices.to_numpy().copy()
    is_unique = chunk_indices < 0
    chunk_indices[is_unique] = len(shared) + np.arange(is_unique.sum())
    packed_ids, packed_offsets = arrays.flatten_bytes(shared["ids"])
    shared_ids = packed_ids.view(_get_token_dtype(encoder))
    ids_by_chunk = pa.concat_arrays(
        [
            arrays.to_list_array(
                shared_ids.astype(np.int32), packed_offsets // shared_ids.itemsize
            ),
            encoder.encode(chunks.contents.filter(is_unique)),
        ]
    )

    data, offsets = arrays.flatten_bytes(rows["text"])
    ids = _repair_chunk_boundaries(
        encoder,
        data,
        offsets,
        arrays.flatten_lists(ids_by_chunk.take(chunk_indices))[0],
        chunks.offsets,
    )
    cumulative_shared = arrays.lengths_to_offsets(~is_unique)[
        np.searchsorted(chunks.offsets, offsets)
    ]
    keys = {name: rows[name] for name in ("doc_id", "row_key")}
    result = pa.table({**keys, "ids": ids, "n_shared": np.diff(cumulative_shared)})
    return (
        result.append_column("decoded", encoder.decode(ids)) if with_decoded else result
    )


def _repair_chunk_boundaries(
    encoder: tokenizer.Encoder,
    data: np.ndarray,
    offsets: np.ndarray,
    ids: np.ndarray,
    chunk_offsets: np.ndarray,
) -> pa.Array:
    """Correct the token ``ids`` at chunk boundaries and return one list per text.

    The word at each boundary is re-encoded. If its tokens change, its neighbours are re-encoded
    too, until a word on each side is unchanged. BPE merges never cross word boundaries, so tokens
    beyond that point cannot differ.
    """
    word_offsets = encoder.word_offsets(data, offsets)
    words = arrays.to_binary_array(data, word_offsets)
    token_starts = arrays.lengths_to_offsets(
        pc.binary_length(encoder.token_bytes).to_numpy()[ids]
    )
    word_token_offsets = np.searchsorted(token_starts, word_offsets)
    encodings = [arrays.to_list_array(ids, word_token_offsets)]
    original_ids = arrays.to_binary_array(ids, word_token_offsets)
    encoding_indices = np.arange(len(words))

    pending = np.unique(
        np.searchsorted(word_offsets, np.setdiff1d(chunk_offsets, offsets), "right") - 1
    )
    while len(pending):
        encoding_indices[pending] = sum(map(len, encodings)) + np.arange(len(pending))
        encodings.append(encoder.encode(words.take(pending)))
        differs = pc.not_equal(
            arrays.to_binary_array(*arrays.flatten_lists(encodings[-1])),
            original_ids.take(pending),
        )
        changed = pending[differs.to_numpy(zero_copy_only=False)]
        neighbours = np.union1d(changed - 1, changed + 1).clip(0, len(words) - 1)
        pending = np.unique(neighbours[encoding_indices[neighbours] == neighbours])

    ids, starts = arrays.flatten_lists(
        pa.concat_arrays(encodings).take(encoding_indices)
    )
    return arrays.to_list_array(ids, starts[np.searchsorted(word_offsets, offsets)])
