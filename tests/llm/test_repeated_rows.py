"""Tests that a heavily duplicated row causes neither task skew nor incorrect results."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm import (
    blocks,
    chunked_bpe,
    exact_dedup,
    jaccard_join,
    suffix_dedup,
    tasks,
    token_files,
    tokenizer,
)
from footfall.llm.queries import BYTE_TOKENIZER
from footfall.runtime import settings
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.plans import NO_BROADCAST_CONF, get_query_plan

SHARED_PASSAGE = samples.generate_text(-1, 40)
UNIQUE_TEXT = samples.generate_text(-2, 400, "bb")
HOT_KEY_DOC = (50, f"{UNIQUE_TEXT}.{SHARED_PASSAGE}")
NUM_DUPLICATES = 500
OTHER_DOCS = [
    (1, SHARED_PASSAGE),
    (2, ""),
    (2, ""),
    *((n, samples.generate_text(n, 200)) for n in range(60, 100)),
]
DOCS = [*OTHER_DOCS, *[HOT_KEY_DOC] * NUM_DUPLICATES, *[(None, None)] * NUM_DUPLICATES]


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


def test_duplicate_rows_do_not_skew_blocks(spark):
    partitioned = blocks.partition_into_blocks(
        tasks.select_id_and_text(make_docs_df(spark, DOCS)), block_bytes=20_000
    )
    _, rows = blocks.unpack(partitioned.parcels.toArrow())
    assert len(rows) == len(OTHER_DOCS) + 2


def test_finds_spans_for_every_duplicate_row(spark):
    rows = suffix_dedup.find_duplicate_spans(
        make_docs_df(spark, DOCS), block_bytes=20_000
    ).collect()
    actual = Counter(
        (doc_id, size, tuple(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in rows
    )
    *other_rows, hot_key_row, null_row = brute_force_dedup(
        [*OTHER_DOCS, HOT_KEY_DOC, (None, None)], 50
    )
    assert actual == Counter(other_rows + [hot_key_row, null_row] * NUM_DUPLICATES)


def test_span_removal_preserves_columns_of_each_duplicate_row(spark):
    docs_df = make_docs_df(spark, DOCS, number=pa.array(range(len(DOCS))))
    deduped_df = suffix_dedup.remove_duplicate_spans(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "number", "text") == Counter(
        (number, f"{UNIQUE_TEXT}." if doc == HOT_KEY_DOC else doc[1])
        for number, doc in enumerate(DOCS)
    )


def test_encodes_every_duplicate_row(spark):
    path = tokenizer.get_tokenizer_path(BYTE_TOKENIZER)
    reference_tokenizer = Tokenizer.from_file(path)
    encoded_df = chunked_bpe.encode(make_docs_df(spark, DOCS), path)
    assert encoded_df.columns == ["doc_id", "ids", "n_shared"]
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded_df.collect()) == {
        (
            doc_id,
            tuple(reference_tokenizer.encode(text or "", add_special_tokens=False).ids),
        ): count
        for (doc_id, text), count in Counter(DOCS).items()
    }


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    docs_df = make_docs_df(spark, [(7, "the same")] * 300)
    output_dir = str(tmp_path / "tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest_df = token_files.write(
            docs_df, output_dir, tokenizer.get_tokenizer_path(BYTE_TOKENIZER)
        )
    assert manifest_df.count() > 1
    stored_df = token_files.read(spark, output_dir)
    assert to_multiset(stored_df, "start", "n_tokens") == Counter(
        (3 * n, 3) for n in range(300)
    )


def test_exact_dedup_keeps_one_row_without_window_sort(spark):
    deduped_df = exact_dedup.drop_exact_duplicates(make_docs_df(spark, DOCS))
    assert "Window" not in get_query_plan(deduped_df)
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        {*OTHER_DOCS, HOT_KEY_DOC}
    )


def test_drops_near_duplicate_of_hot_key_row(spark):
    docs_df = make_docs_df(
        spark, [*DOCS, (51, samples.replace_words(HOT_KEY_DOC[1], 0, 1))]
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [*OTHER_DOCS, HOT_KEY_DOC, *[(None, None)] * NUM_DUPLICATES]
    )
