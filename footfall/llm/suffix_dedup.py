"""Remove substrings that already appear in an earlier document, using suffix sorting.

A *window* is the ``span`` bytes starting at a position. Equal windows are adjacent in the suffix
array, but a single array would be many times the size of the corpus, so the work is partitioned:

1. Each window is assigned to the bucket of its *anchor* (minimizer), its q-gram with the lowest
   hash. Equal windows share an anchor. Consecutive windows with the same anchor form a *segment*.
2. Each block counts its anchors. Buckets with only one segment in the whole corpus are skipped.
3. The remaining segments are shuffled by bucket, and their suffixes are sorted by bucket-pointer
   refinement (Schürmann and Stoye, 2007). Hashes are only used for partitioning; equality is
   checked on the bytes.
4. In each final bucket, windows outside the earliest document are sent back to their source blocks
   as spans to remove.

Segments are deduplicated within each block first, so a frequent passage is shuffled once per block.
Windows with a hot anchor are repartitioned individually, so no bucket is too large for one task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm import arrays, blocks, tasks

_ANCHOR_SCHEMA = "shard int, tags array<int>, counts array<int>, block int"
_SHARED_BUCKET_SCHEMA = "block int, buckets array<bigint>, crowded array<boolean>"
_SEGMENT_SCHEMA = (
    "shard int, tags array<int>, ranks array<bigint>, starts array<int>, sizes array<int>, "
    "block int, packed binary"
)
_REMOVAL_SCHEMA = "block int, starts array<int>, sizes array<int>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# Sized so that the working set of a batch fits in the CPU cache.
_POSITIONS_PER_BATCH = 1 << 16
_INITIAL_NGRAM_SIZE = 5
_HOT_BUCKET_THRESHOLD = 8192
_MAX_RANK = np.iinfo(np.int64).max


def find_duplicate_spans(
    docs: DataFrame,
    span: int = 50,
    crowd: int = _HOT_BUCKET_THRESHOLD,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Find and remove every ``span``-byte substring that also occurs in a document with a lower id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges, and the ``kept`` bytes. Substrings are matched against the original input
    and never cross document boundaries. ``crowd`` (the hot bucket threshold) and ``block_bytes``
    limit memory use and do not affect the result.

    Null text is treated as empty, and text shorter than ``span`` is unchanged. Repeats within a
    document, or between rows with the same id, do not count as duplicates. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    return _deduplicate_substrings(
        tasks.select_id_and_text(docs), span, crowd, block_bytes, whole_characters=False
    )


def remove_duplicate_spans(
    docs: DataFrame, span: int = 50, length_column: str | None = None
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_duplicate_spans` removed from ``text``.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Documents
    whose text is entirely removed are dropped, and those with nothing removed are unchanged. For
    the rest, ``length_column`` is set to the new character count. No other column changes.
    """
    passthrough = (
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("rest")
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), tasks.text_or_empty(), passthrough
    )
    deduped = _deduplicate_substrings(
        rows, span, _HOT_BUCKET_THRESHOLD, blocks.BLOCK_BYTES, whole_characters=True
    )

    text = F.when(F.col("rest.text"), F.col("kept").cast("string"))
    remaining_bytes = F.length("kept")
    row = F.col("rest").withField("text", text)
    is_unchanged = remaining_bytes == F.col("n_bytes")
    if length_column is not None:
        length = F.when(is_unchanged, F.col("rest")[length_column]).otherwise(
            F.length(text)
        )
        row = row.withField(length_column, length)
    return (
        deduped.filter(is_unchanged | (remaining_bytes > 0))
        .select(row.alias("row"))
        .select("row.*")
    )


def _deduplicate_substrings(
    rows: DataFrame, span: int, crowd: int, block_bytes: int, whole_characters: bool
) -> DataFrame:
    if span < 1:
        raise ValueError(f"A span must be positive, not {span}")
    partitioned = blocks.partition_into_blocks(rows, block_bytes)
    texts = partitioned.parcels
    shards = partitioned.count
    anchors = tasks.map_groups(
        texts, ["block"], _count_anchors, _ANCHOR_SCHEMA, span, shards
    )
    shared = tasks.map_groups(
        anchors, ["shard"], _find_shared_buckets, _SHARED_BUCKET_SCHEMA, crowd
    )
    segments = tasks.map_cogroups(
        texts, shared, ["block"], _emit_shared_segments, _SEGMENT_SCHEMA, span, shards
    )
    removals = tasks.map_groups(
        segments, ["shard"], _find_spans_to_remove, _REMOVAL_SCHEMA, span
    )
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *rows.drop("doc_id", "text").schema]
    )
    schema.add("row_key", "long")
    deduped = tasks.map_cogroups(
        texts, removals, ["block"], _remove_spans, schema, whole_characters
    )
    return partitioned.for_all_rows(deduped)


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Positions are 1-based. Suffixes of at least ``depth`` bytes share a pointer if and only if their
    first ``depth`` bytes are equal.
    """
    pointers = np.zeros(len(data) + depth, np.int64)
    pointers[: len(data)] = 1
    ngram_size = min(depth, _INITIAL_NGRAM_SIZE)
    ngrams = arrays.sliding_uint64(data) >> (64 - 8 * ngram_size)
    _refine_buckets(pointers, np.arange(len(data)), ngrams, ngram_size, depth)
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    keys: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Split buckets by ``keys``, then recursively break ties by the pointers of later suffixes."""
    order = arrays.stable_argsort(keys)
    suffixes = suffixes[order]
    positions = np.arange(len(order))
    is_run_start = arrays.run_start_mask(keys[order])
    buckets = pointers[suffixes]
    sub_bucket_starts = np.maximum.accumulate(positions * is_run_start)
    bucket_starts = np.maximum.accumulate(positions * arrays.run_start_mask(buckets))
    pointers[suffixes] = buckets + sub_bucket_starts - bucket_starts

    tied = suffixes[~(is_run_start & np.roll(is_run_start, -1))]
    if sorted_depth < depth and len(tied):
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[tied] * len(pointers) + pointers[tied + offset]
        _refine_buckets(pointers, tied, keys, sorted_depth + offset, depth)


class _Segments(NamedTuple):
    """Byte ranges in a block. Bucket ids pack the shard (high 32 bits) and a tag (low 32 bits)."""

    starts: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray
    buckets: np.ndarray

    def pick(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(column[selector] for column in self))

    def content(self, data: np.ndarray) -> pa.Array:
        gathered = data[arrays.concat_ranges(self.starts, self.sizes)]
        return arrays.to_binary_array(gathered, arrays.lengths_to_offsets(self.sizes))

    def split(self, span: int, max_windows: int) -> _Segments:
        """Split into segments of at most ``max_windows`` windows, preserving every window."""
        part_counts = (self.sizes - span) // max_windows + 1
        part_offsets = arrays.concat_ranges(0, part_counts) * max_windows
        parents = self.pick(arrays.parent_indices(part_counts))
        sizes = np.minimum(parents.sizes - part_offsets, span + max_windows - 1)
        return parents._replace(starts=parents.starts + part_offsets, sizes=sizes)

    def in_batches(self, costs: np.ndarray, budget: int) -> list[_Segments]:
        bounds = arrays.iter_slices(arrays.lengths_to_offsets(costs), budget)
        return [self.pick(slice(start, stop)) for start, stop in bounds]


def _hash_to_bucket(hashes: np.ndarray, shards: int) -> np.ndarray:
    hashes = arrays.mix64(hashes)
    return (((hashes % np.uint64(shards)) << 32) | (hashes >> 33)).astype(np.int64)


def _segment_block(
    rows: pa.Table, span: int, shards: int
) -> tuple[np.ndarray, _Segments]:
    """Return a block's bytes and the segments covering all windows within a single document."""
    data, offsets = arrays.flatten_bytes(rows["text"])
    ngram_size = max(1, 2 * span // 5)
    ngrams_per_window = span - ngram_size + 1
    lengths = np.diff(offsets)
    # Also force a segment boundary at each document's start and after its last window.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[1:][lengths >= span] - span + 1] = True

    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - span + 1, _POSITIONS_PER_BATCH):
        min_hashes = arrays.rolling_hashes(
            data[start : start + _POSITIONS_PER_BATCH + span - 1], ngram_size
        )
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = np.flatnonzero(
            arrays.run_start_mask(min_hashes)
            | is_boundary[start : start + len(min_hashes)]
        )
        starts.append(start + run_starts)
        anchors.append(min_hashes[run_starts])

    starts = np.concatenate(starts)
    sizes = np.diff(starts, append=len(data) - span + 1) + span - 1
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    ranks = rows["doc_id"].fill_null(_MAX_RANK).to_numpy()[doc_indices]
    segments = _Segments(
        starts, sizes, ranks, _hash_to_bucket(np.concatenate(anchors), shards)
    )
    return data, segments.pick(starts + sizes <= offsets[doc_indices + 1]).split(
        span, ngrams_per_window
    )


def _count_anchors(parcels: pa.Table, span: int, shards: int) -> pa.Table:
    block, rows = blocks.unpack(parcels)
    buckets = np.sort(_segment_block(rows, span, shards)[1].buckets)
    offsets = arrays.run_offsets(buckets)
    buckets = buckets[offsets[:-1]]
    counts = np.diff(offsets).astype(np.int32)
    anchor_counts = arrays.group_by_key(
        "shard", buckets >> 32, tags=_get_bucket_tags(buckets), counts=counts
    )
    return _with_block_id(anchor_counts, block)


def _get_bucket_tags(buckets: np.ndarray) -> np.ndarray:
    return buckets.astype(np.int32)


def _with_block_id(rows: pa.Table, block: int) -> pa.Table:
    return rows.append_column("block", pa.array(np.full(len(rows), block, np.int32)))


def _find_shared_buckets(reports: pa.Table, crowd: int) -> pa.Table:
    """Return each block's buckets that have multiple segments corpus-wide, flagging hot ones."""
    tags, offsets = arrays.flatten_lists(reports["tags"])
    order = arrays.stable_argsort(tags)
    runs = arrays.run_offsets(tags[order])
    counts = arrays.flatten_lists(reports["counts"])[0][order]
    totals = np.repeat(
        np.add.reduceat(counts, runs[:-1], dtype=np.int64), np.diff(runs)
    )
    shared = order[totals > 1]
    return arrays.group_by_key(
        "block",
        np.repeat(reports["block"].to_numpy(), np.diff(offsets))[shared],
        buckets=(reports["shard"][0].as_py() << 32) | tags[shared].astype(np.int64),
        crowded=totals[totals > 1] > crowd,
    )


def _emit_shared_segments(
    parcels: pa.Table, shared: pa.Table, span: int, shards: int
) -> pa.Table:
    """Emit the segments in shared buckets. Rows with a null ``packed`` are known duplicates."""
    block, rows = blocks.unpack(parcels)
    data, segments = _segment_block(rows, span, shards)
    buckets, is_hot = (
        arrays.flatten_lists(shared[name])[0] for name in ("buckets", "crowded")
    )
    candidates = segments.pick(np.isin(segments.buckets, buckets))
    candidates = candidates.pick(arrays.stable_argsort(candidates.buckets))
    to_shuffle = [candidates.pick(slice(0))]
    duplicate_parts = [candidates.pick(slice(0))]

    def deduplicate_locally(subset: _Segments) -> _Segments:
        codes, _, min_ranks = _deduplicate_segments(subset.content(data), subset.ranks)
        is_duplicate = subset.ranks > min_ranks[codes]
        duplicate_parts.append(subset.pick(is_duplicate))
        return subset.pick(~is_duplicate)

    for batch in candidates.in_batches(candidates.sizes, blocks.BLOCK_BYTES):
        batch = deduplicate_locally(batch)
        in_hot_bucket = np.isin(batch.buckets, buckets[is_hot])
        to_shuffle.append(batch.pick(~in_hot_bucket))
        batch = batch.pick(in_hot_bucket)
        for part in batch.in_batches(
            (batch.sizes - span + 1) * span, blocks.BLOCK_BYTES
        ):
            windows = deduplicate_locally(part.split(span, 1))
            hashes = arrays.rolling_hashes(
                arrays.flatten_bytes(windows.content(data))[0], span
            )[::span]
            to_shuffle.append(windows._replace(buckets=_hash_to_bucket(hashes, shards)))

    duplicates = _concat_segments(duplicate_parts)
    starts, ends = _merge(duplicates.starts, duplicates.starts + duplicates.sizes)
    removals = _Segments(
        starts, ends - starts, np.zeros_like(ends), np.full_like(ends, block << 32)
    )
    return pa.concat_tables(
        [
            _group_by_shard(_concat_segments(to_shuffle), block, data),
            _group_by_shard(removals, block, None),
        ]
    )


def _concat_segments(parts: list[_Segments]) -> _Segments:
    return _Segments(*map(np.concatenate, zip(*parts)))


def _group_by_shard(
    segments: _Segments, block: int, data: np.ndarray | None
) -> pa.Table:
    rows = arrays.group_by_key(
        "shard",
        segments.buckets >> 32,
        tags=_get_bucket_tags(segments.buckets),
        ranks=segments.ranks,
        starts=segments.starts.astype(np.int32),
        sizes=segments.sizes.astype(np.int32),
    )
    compressed = [None] * len(rows)
    if data is not None:
        compress = zstandard.ZstdCompressor(level=1).compress
        (starts, offsets), (sizes, _) = arrays.flatten_lists(
            rows["starts"]
        ), arrays.flatten_lists(rows["sizes"])
        compressed = [
            compress(data[arrays.concat_ranges(starts[start:stop], sizes[start:stop])])
            for start, stop in zip(offsets, offsets[1:])
        ]
    return _with_block_id(rows, block).append_column(
        "packed", pa.array(compressed, pa.binary())
    )


def _deduplicate_segments(
    contents: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Dictionary-encode segments. Return the codes, dictionary and minimum rank per code."""
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        codes,
        encoded.dictionary,
        _min_rank_by_group(codes, ranks, len(encoded.dictionary)),
    )


def _min_rank_by_group(
    groups: np.ndarray, ranks: np.ndarray, n_groups: int
) -> np.ndarray:
    min_ranks = np.full(n_groups, _MAX_RANK)
    np.minimum.at(min_ranks, groups, ranks)
    return min_ranks


def _find_spans_to_remove(rows: pa.Table, span: int) -> pa.Table:
    """Find the duplicate spans in one shard. Locations are packed as ``(block << 32) | offset``."""
    locations, sizes = _get_segment_locations(rows.filter(rows["packed"].is_null()))
    starts, ends = [locations], [locations + sizes]

    rows = rows.filter(rows["packed"].is_valid())
    locations, sizes = _get_segment_locations(rows)
    ranks = arrays.flatten_lists(rows["ranks"])[0]
    tags = arrays.flatten_lists(rows["tags"])[0]
    decompress = zstandard.ZstdDecompressor().decompress
    data = np.frombuffer(
        b"".join(map(decompress, rows["packed"].to_pylist())), np.uint8
    )
    codes, contents, min_ranks = _deduplicate_segments(
        arrays.to_binary_array(data, arrays.lengths_to_offsets(sizes)), ranks
    )
    is_duplicate = ranks > min_ranks[codes]
    starts.append(locations[is_duplicate])
    ends.append(locations[is_duplicate] + sizes[is_duplicate])

    originals = np.flatnonzero(~is_duplicate)
    originals = originals[arrays.stable_argsort(tags[originals])]
    bucket_offsets = arrays.run_offsets(tags[originals])
    bucket_byte_offsets = arrays.lengths_to_offsets(sizes[originals])[bucket_offsets]
    for start, stop in arrays.iter_slices(
        bucket_byte_offsets, _POSITIONS_PER_BATCH // 4
    ):
        batch = originals[bucket_offsets[start] : bucket_offsets[stop]]
        data, offsets = arrays.flatten_bytes(contents.take(codes[batch]))
        window_counts = sizes[batch] - span + 1
        pointers = compute_bucket_pointers(data, span)[
            arrays.concat_ranges(offsets[:-1], window_counts)
        ]
        window_ranks = np.repeat(ranks[batch], window_counts)
        is_duplicate_window = (
            window_ranks
            > _min_rank_by_group(pointers, window_ranks, len(data) + 1)[pointers]
        )
        starts.append(
            arrays.concat_ranges(locations[batch], window_counts)[is_duplicate_window]
        )
        ends.append(starts[-1] + span)

    starts, ends = _merge(np.concatenate(starts), np.concatenate(ends))
    sizes = (ends - starts).astype(np.int32)
    return arrays.group_by_key(
        "block", starts >> 32, starts=starts.astype(np.int32), sizes=sizes
    )


def _get_segment_locations(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    starts, offsets = arrays.flatten_lists(rows["starts"])
    source_blocks = np.repeat(
        rows["block"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    return (source_blocks << 32) | starts, arrays.flatten_lists(rows["sizes"])[0]


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open ranges. Ranges from different documents never overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _remove_spans(
    parcels: pa.Table, cuts: pa.Table, whole_characters: bool
) -> pa.Table:
    _, rows = blocks.unpack(parcels)
    data, offsets = arrays.flatten_bytes(rows["text"])
    starts = arrays.flatten_lists(cuts["starts"])[0]
    sizes = arrays.flatten_lists(cuts["sizes"])[0]
    # Merge adjacent spans too. The document index in the high 32 bits keeps documents separate.
    starts = ((np.searchsorted(offsets, starts, "right") - 1) << 32) | starts
    starts, ends = _merge(starts, starts + sizes + 1)
    doc_indices = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = (ends - 1) & 0xFFFFFFFF
    if whole_characters:
        is_continuation_byte = np.append((data & 0xC0) == 0x80, False)
        for _ in range(3):
            starts += is_continuation_byte[starts] & (starts < ends)
            ends -= is_continuation_byte[ends] & (starts < ends)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    passthrough = rows.drop_columns(["doc_id", "text"])
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(
                data[keep_mask],
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
            **dict(zip(passthrough.column_names, passthrough.columns)),
        }
    )
