"""Tests for sequence packing, its lower bounds and cross-partition rebalancing."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import packing, queries
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df
from tests.llm.test_tokens import WORD_TOKENIZER_PATH, get_reference_token_ids


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, new_loads)
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def validate_and_count_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None)
@given(
    st.integers(1, 25).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1][:7] or [1])
    bins = packing.best_fit_decreasing(lengths, capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    optimal_count = min_bin_count(lengths.tolist(), capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= packing.lower_bound(lengths, capacity)
        <= optimal_count
    )
    assert optimal_count <= bins.max() + 1


def test_lower_bound_is_tighter_than_total_length_bound():
    assert packing.lower_bound(np.array([51] * 10), 100) == 10
    assert packing.lower_bound(np.array([34] * 10), 100) == 5


def test_packed_pieces_cover_all_document_tokens(spark, tmp_path):
    docs = samples.make_edge_case_docs()
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array([*get_reference_token_ids(text, WORD_TOKENIZER_PATH), 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected[
                doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    data_dir = samples.write_data_dir(tmp_path, documents=samples.make_doc_table(docs))
    result_df = queries.packed_pieces(spark, data_dir)
    assert (
        to_multiset(result_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    rows = result_df.collect()
    assert validate_and_count_sequences(rows, 4096) == math.ceil(
        sum(row.length for row in rows) / 4096
    )


def test_rebalancing_uncertified_partitions_reduces_sequence_count(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(n, rng.randint(20, 50), "old") for n in range(1200)]
    pieces_df = spark.createDataFrame(rows, "key long, length int, offset string")
    result = packing.pack(pieces_df, capacity=100, partition_pieces=30)
    placements = result.placements.collect()
    certificates = result.certificates.collect()
    assert sorted((row.key, row.length) for row in placements) == [
        row[:2] for row in rows
    ]
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    sequence_count = validate_and_count_sequences(placements, 100)
    assert sequence_count == sum(row.n_sequences for row in certificates)

    original_pack_partition = packing._pack_partition
    monkeypatch.setattr(
        packing,
        "_pack_partition",
        lambda rows, *_: original_pack_partition(rows, 100, False),
    )
    monkeypatch.setattr(
        packing, "_exchange_until_settled", lambda placements_df, *_: placements_df
    )
    baseline_placements = packing.pack(
        pieces_df, capacity=100, partition_pieces=30
    ).placements.collect()
    assert sequence_count < validate_and_count_sequences(baseline_placements, 100)


def test_rebalances_only_partitions_above_lower_bound(spark):
    # Each piece starts in its own sequence. The last partition already meets its lower bound.
    partitions = {0: ([60, 60, 10], 2), 1: ([40, 30], 1), 2: ([55, 55], 2)}
    rows = [
        (10 * partition_id + index, length, partition_id, index, 0, len(lengths), bound)
        for partition_id, (lengths, bound) in partitions.items()
        for index, length in enumerate(lengths)
    ]
    rebalanced_df = packing._exchange_until_settled(
        spark.createDataFrame(rows, packing._PLACES), 100, 0
    )
    loads_df = rebalanced_df.groupBy("part", "bin", "n_sequences", "lower_bound").sum(
        "length"
    )
    expected = [
        (0, 0, 1, 1, 100),
        (1, 0, 1, 1, 100),
        (2, 0, 2, 2, 55),
        (2, 1, 2, 2, 55),
    ]
    assert sorted(to_multiset(loads_df)) == expected


def test_merges_partial_sequences_across_partitions(spark):
    pieces_df = spark.range(1000).selectExpr("10 AS length")
    placements = packing.pack(
        pieces_df, capacity=100, partition_pieces=70
    ).placements.collect()
    assert (
        len(placements) == 1000 and validate_and_count_sequences(placements, 100) == 100
    )


def test_assemble_sequences_concatenates_pieces(spark):
    docs = [(n, samples.generate_text(n, 3 * n)) for n in range(12)]
    placements_df = packing.pack(
        packing.tokenize_and_split(make_docs_df(spark, docs), WORD_TOKENIZER_PATH, 32),
        32,
    ).placements
    sequences_by_id = {
        row.sequence_id: row
        for row in packing.assemble_sequences(placements_df).collect()
    }
    for row in placements_df.collect():
        sequence = sequences_by_id[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack(spark.createDataFrame([(length,)], "length int"), capacity=10)


def test_empty_input(spark):
    assert (
        packing.pack(
            packing.tokenize_and_split(make_docs_df(spark, []), WORD_TOKENIZER_PATH)
        ).placements.count()
        == 0
    )
