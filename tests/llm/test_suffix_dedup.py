"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, suffix_dedup
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df


def brute_force_dedup(docs, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_rank_by_window = {}
    for doc_id, text in sorted(texts, key=lambda doc: samples.rank(doc[0])):
        for start in range(len(text) - window_size + 1):
            min_rank_by_window.setdefault(
                text[start : start + window_size], samples.rank(doc_id)
            )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if min_rank_by_window[text[start : start + window_size]] < samples.rank(
                doc_id
            ):
                duplicate_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = bytes(itertools.compress(text, ~duplicate_mask))
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


@settings(deadline=None)
@given(st.lists(st.sampled_from(b"ab\0"), max_size=120), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(data, depth):
    pointers = suffix_dedup.compute_bucket_pointers(np.array(data, np.uint8), depth)
    starts = sorted(
        range(len(data) - depth + 1), key=lambda start: data[start : start + depth]
    )
    for left, right in zip(starts, starts[1:]):
        same_prefix = data[left : left + depth] == data[right : right + depth]
        assert (
            pointers[left] == pointers[right]
            if same_prefix
            else pointers[left] < pointers[right]
        )


@pytest.mark.parametrize(
    ("span", "options"),
    [(50, {}), (50, {"crowd": 3, "block_bytes": 20_000}), (9, {"crowd": 40}), (1, {})],
)
def test_spans_match_brute_force(spark, span, options):
    docs = samples.make_edge_case_docs()
    rows = suffix_dedup.find_duplicate_spans(
        make_docs_df(spark, docs), span, **options
    ).collect()
    actual = Counter(
        (doc_id, size, tuple(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in rows
    )
    assert actual == Counter(brute_force_dedup(docs, span))


def test_matches_and_spans_do_not_cross_document_boundaries(spark):
    text_a = samples.generate_text(1, 40)[:60]
    text_b = samples.generate_text(2, 40)[:60]
    docs = [
        (1, text_a),
        (2, text_b),
        (3, text_a[30:] + text_b[:30]),
        (4, text_a),
        (5, text_b),
        (6, text_a + text_b),
    ]
    rows = suffix_dedup.find_duplicate_spans(make_docs_df(spark, docs)).collect()
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in rows}
    assert spans == {1: [], 2: [], 3: [], 4: [(0, 60)], 5: [(0, 60)], 6: [(0, 120)]}


def test_span_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = samples.generate_text(1, 30)
    docs = [(1, f"é{passage}é"), (2, f"Щ{passage}è!"), (3, passage), (4, None), (5, "")]
    docs_df = make_docs_df(spark, docs)
    deduped_df = suffix_dedup.remove_duplicate_spans(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_docs = [docs[0], (2, "Щè!"), (4, None), (5, "")]
    assert to_multiset(deduped_df) == Counter(
        (*doc, *samples.CONFLICTING_COLUMNS) for doc in expected_docs
    )


def test_empty_input(spark):
    assert suffix_dedup.find_duplicate_spans(make_docs_df(spark, [])).count() == 0


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            zip(table["doc_id"], table["text"]), 50
        )
    )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == expected
