"""Compute the word shingle sets of a batch of texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from footfall.llm import arrays

SHINGLE_BATCH_BYTES = 1 << 19


def _hash_words(texts: arrays.ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes with per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    data = data + ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    is_whitespace = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    is_boundary = np.ones(len(data) + 1, bool)
    np.logical_or(is_whitespace[:-1], is_whitespace[1:], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
    lengths = np.flatnonzero(is_boundary[1:] & ~is_whitespace) + 1 - starts

    chunk_counts = (lengths + 7) >> 3
    byte_offsets = arrays.concat_ranges(0, chunk_counts) << 3
    remaining_bytes = np.repeat(lengths, chunk_counts) - byte_offsets
    excess_bits = ((8 - remaining_bytes).clip(min=0) << 3).view(np.uint64)
    chunks = (
        arrays.sliding_uint64(data)[np.repeat(starts, chunk_counts) + byte_offsets]
        >> excess_bits
    )
    chunks = arrays.mix64(
        chunks + remaining_bytes.view(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    hashes = (
        np.add.reduceat(chunks, arrays.lengths_to_offsets(chunk_counts)[:-1])
        if len(chunks)
        else chunks
    )
    return hashes, np.searchsorted(starts, offsets)


def compute_shingle_sets(
    texts: arrays.ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their offsets.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    slices = [
        *arrays.iter_slices(arrays.flatten_bytes(texts)[1], SHINGLE_BATCH_BYTES)
    ] or [(0, 0)]
    hashes, offsets = zip(
        *(_compute_batch_shingle_sets(texts[start:end], width) for start, end in slices)
    )
    return np.concatenate(hashes), arrays.lengths_to_offsets(
        np.concatenate([*map(np.diff, offsets)])
    )


def _compute_batch_shingle_sets(
    texts: arrays.ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = _hash_words(texts)
    counts = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for i in range(width):
        hashes = arrays.mix64(hashes + padded[i : i + len(hashes)])
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    hashes = hashes[
        arrays.concat_ranges(
            offsets[:-1] + np.arange(len(counts)) * (width - 1), counts
        )
    ]

    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = arrays.run_start_mask(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]
