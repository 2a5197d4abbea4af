"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are hashed into partitions of bounded size, and each partition is bin-packed with best-fit
decreasing; leftover pieces from its underfilled last sequence spill over into new partitions. A
partition is certified optimal if its sequence count equals a lower bound from dual feasible
functions (Fekete and Schepers, 2001). The other partitions are shuffled into small random groups,
whose unfilled sequences are pooled and repacked until the gain becomes negligible. Packing uses
only the lengths; the token ids are joined to the placements at the end.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, tasks, tokenizer
from footfall.operators.joins import union_by_name

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACES = (
    "key bigint, length bigint, part bigint, bin bigint, offset bigint, "
    "n_sequences bigint, lower_bound bigint"
)
_STAIRCASES = 20


class PackingResult(NamedTuple):
    """The placement of each piece, and a bound on each partition's optimality gap."""

    placements: DataFrame
    """The input columns, plus ``sequence_id`` and the ``offset`` within that sequence."""
    certificates: DataFrame
    """One row per ``part``, with its ``n_sequences`` and the ``lower_bound`` for its pieces."""


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` in the document, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. Null text is treated as empty and
    yields one piece of length 1. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    definition = tokenizer.broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return tasks.map_batches(
        tasks.select_id_and_text(docs),
        _tokenize_and_split_batches,
        _PIECES,
        definition,
        capacity,
        end_id,
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_by_text_size(batches, tokenizer.BATCH_BYTES):
        token_ids, offsets = tokenizer.load(definition.value).encode_with_end(
            batch["text"], end_id
        )
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = arrays.parent_indices(piece_counts)
        piece_indices = arrays.concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": arrays.to_binary_array(token_ids, piece_offsets),
            }
        )


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    partition_pieces: int = 8192,
    min_gain: float = 1e-4,
) -> PackingResult:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity`` tokens.

    Pieces in a sequence are contiguous from offset 0. Repacking stops when fewer than two
    partitions are uncertified, or when a pass saves at most the fraction ``min_gain`` of all
    sequences.

    Duplicate rows are placed independently, and ties are broken arbitrarily. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. Empty input produces empty output.
    """
    length = F.col("length").cast("bigint")
    keyed = pieces.select(
        F.monotonically_increasing_id().alias("key"), length, F.struct("*").alias("row")
    )
    keyed, (count, valid_count) = tasks.checkpoint_with_metrics(
        keyed, F.count("*"), F.count_if(length.between(1, capacity))
    )
    if valid_count < count:
        raise ValueError(
            f"{count - valid_count} pieces have no length between 1 and {capacity}"
        )

    packed = _pack_partitions(
        keyed.select("key", "length"), count, partition_pieces, capacity
    )
    assignments = _exchange_until_settled(packed, capacity, min_gain)

    sequence_id = F.shiftleft("part", 32) + F.col("bin")
    row = (
        F.col("row")
        .withField("sequence_id", sequence_id)
        .withField("offset", F.col("offset"))
    )
    placements = (
        keyed.select("key", "row").join(assignments, "key").select(row.alias("row"))
    )
    certificates = assignments.filter("bin = 0 AND offset = 0")
    return PackingResult(
        placements.select("row.*"),
        certificates.select("part", "n_sequences", "lower_bound"),
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence: ordered ``doc_ids`` and ``offsets``, and concatenated ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = placements.groupBy("sequence_id").agg(pieces)
    sequences = grouped.select(
        "sequence_id", "pieces.doc_id", "pieces.offset", token_ids
    )
    return sequences.toDF("sequence_id", "doc_ids", "offsets", "ids")


def _pack_partitions(
    pending: DataFrame, count: int, size: int, capacity: int
) -> DataFrame:
    """Pack each partition, then repartition and pack the leftovers until they fit in just one."""
    packed = []
    part_offset = 0
    is_leftover = F.col("bin").isNull()
    while True:
        num_parts = max(1, math.ceil(count / size))
        partitioned = pending.withColumn(
            "part", part_offset + F.pmod(F.xxhash64("key"), F.lit(num_parts))
        )
        assignments = tasks.map_groups(
            partitioned, ["part"], _pack_partition, _PLACES, capacity, num_parts > 1
        )
        if num_parts == 1:
            return union_by_name(assignments, *packed)
        assignments, (count,) = tasks.checkpoint_with_metrics(
            assignments, F.count_if(is_leftover)
        )
        packed.append(assignments.filter(~is_leftover))
        pending = assignments.filter(is_leftover).select("key", "length")
        part_offset = part_offset + num_parts


def _exchange_until_settled(
    places: DataFrame, capacity: int, min_gain: float
) -> DataFrame:
    is_uncertified = F.col("n_sequences") > F.col("lower_bound")
    is_sequence_start = F.col("offset") == 0
    metrics = (
        F.count_if(is_sequence_start),
        F.count_if(is_sequence_start & is_uncertified),
        F.count_if(is_sequence_start & is_uncertified & (F.col("bin") == 0)),
    )
    places, (total_sequences, uncertified_sequences, uncertified_parts) = (
        tasks.checkpoint_with_metrics(places, *metrics)
    )
    certified = []
    for iteration in itertools.count():
        if uncertified_parts < 2:
            break
        certified.append(places.filter(~is_uncertified))
        group_id = F.pmod(
            F.xxhash64("part", F.lit(iteration)), F.lit(uncertified_parts // 2)
        )
        to_repack = places.filter(is_uncertified).withColumn("meeting", group_id)
        sequences_before = uncertified_sequences
        places, (sequences_after, uncertified_sequences, uncertified_parts) = (
            tasks.checkpoint_with_metrics(
                tasks.map_groups(
                    to_repack, ["meeting"], _repack_unfilled_bins, _PLACES, capacity
                ),
                *metrics,
            )
        )
        if sequences_before - sequences_after <= min_gain * total_sequences:
            break
    return union_by_name(places, *certified)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items longest first in the fullest bin they fit."""
    order = np.argsort(-lengths, kind="stable")
    open_bins: list[tuple[int, int]] = []
    assignments, bin_counter = [], itertools.count()
    for length in lengths[order].tolist():
        index = bisect.bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(index)
            if index < len(open_bins)
            else (capacity, next(bin_counter))
        )
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
        assignments.append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales items so that any set that fitted in a bin still fits, so the
    rescaled total bounds the bin count. This tries the identity and the staircase functions, each
    composed with every threshold that drops small items and rounds their complements up to a bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, max(capacity // 2, 1) + 1)
    large_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    functions = [sizes]
    for k in range(1, _STAIRCASES + 1):
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        functions.append(np.where(remainders == 0, sizes * k, steps * capacity))
    best_bound = 0
    for rescaled in functions:
        prefix_sums = np.cumsum(rescaled * counts)
        medium_totals = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        best_bound = max(
            best_bound, int((large_counts - (-medium_totals // rescaled[-1])).max())
        )
    return best_bound


def _build_certified_placements(
    pieces: pa.Table, part: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build one partition's placements, with its sequence count and lower bound on every row."""
    order = arrays.stable_argsort(bins)
    lengths = pieces["length"].to_numpy()[order]
    bin_offsets = arrays.run_offsets(bins[order])
    bin_ids = arrays.parent_indices(np.diff(bin_offsets))
    token_offsets = arrays.lengths_to_offsets(lengths)
    return pa.table(
        {
            "key": pieces["key"].take(order),
            "length": lengths,
            "part": np.full(len(order), part),
            "bin": bin_ids,
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
            "n_sequences": np.full(len(order), len(bin_offsets) - 1),
            "lower_bound": np.full(len(order), lower_bound(lengths, capacity)),
        }
    )


def _pack_partition(pieces: pa.Table, capacity: int, may_leave: bool) -> pa.Table:
    """Pack one partition with best-fit decreasing.

    If ``may_leave`` is set, the emptiest bin's pieces are returned unassigned, provided that the
    bin is not full and holds at most half of the pieces.
    """
    pieces = pieces.sort_by("key")
    lengths = pieces["length"].to_numpy()
    bins = best_fit_decreasing(lengths, capacity)
    is_leftover = bins == np.bincount(bins, lengths).argmin()
    is_leftover &= (
        may_leave
        and lengths[is_leftover].sum() < capacity
        and is_leftover.mean() <= 0.5
    )
    placed = _build_certified_placements(
        pieces.filter(~is_leftover),
        pieces["part"][0].as_py(),
        bins[~is_leftover],
        capacity,
    )
    return pa.concat_tables(
        [placed, pieces.filter(is_leftover)], promote_options="default"
    )


def _repack_unfilled_bins(places: pa.Table, capacity: int) -> pa.Table:
    """Repack several partitions' unfilled bins together; redistribute all bins if any are saved."""
    places = places.drop_columns("meeting").sort_by("key")
    lengths = places["length"].to_numpy()
    parts = places["part"].to_numpy()
    bins = np.unique((parts << 32) + places["bin"].to_numpy(), return_inverse=True)[1]
    num_bins = bins.max() + 1
    in_unfilled_bin = np.bincount(bins, lengths)[bins] < capacity
    bins[in_unfilled_bin] = num_bins + best_fit_decreasing(
        lengths[in_unfilled_bin], capacity
    )
    used_bins, bins = np.unique(bins, return_inverse=True)
    if len(used_bins) >= num_bins:
        return places
    unique_parts = np.unique(parts)
    target_parts = unique_parts[bins % len(unique_parts)]
    return pa.concat_tables(
        _build_certified_placements(
            places.filter(target_parts == part),
            part,
            bins[target_parts == part],
            capacity,
        )
        for part in np.unique(target_parts)
    )
