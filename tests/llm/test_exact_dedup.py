"""Tests for streaming deduplication: keep/drop decisions, state persistence and hash collisions."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from footfall.llm import exact_dedup, queries
from footfall.llm.exact_dedup import DedupStream
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df


def run_reference_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return Counter(connection.sql(queries.EXACT_COPIES_SQL).fetchall())


@pytest.mark.parametrize(
    "docs", [samples.make_edge_case_docs(), []], ids=["odd", "empty"]
)
def test_report_matches_reference_sql(spark, tmp_path, docs):
    table = samples.make_doc_table(docs)
    data_dir = samples.write_data_dir(tmp_path, documents=table)
    assert to_multiset(queries.exact_duplicates(spark, data_dir)) == run_reference_sql(
        table
    )


def test_report_on_sample_data_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert to_multiset(result_df) == run_reference_sql(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_state_persists_across_runs_and_smaller_id_becomes_canonical(spark, tmp_path):
    source_dir = tmp_path / "new docs"
    source_dir.mkdir()
    batches = [
        [(5, "a  b"), (6, "a b "), (7, None)],
        [(2, "a\t\nb"), (9, "A b"), (8, "")],
        [],
    ]
    for batch_id, docs in enumerate(batches):
        pq.write_table(samples.make_doc_table(docs), source_dir / f"{batch_id}.parquet")
        stream = DedupStream(spark, str(source_dir), str(tmp_path / "state")).catch_up()
    assert sorted(to_multiset(stream.decisions().drop("text_sha256")).elements()) == [
        (2, 2, 2, True),
        (5, 2, 2, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
    ]


def test_hash_collisions_do_not_drop_distinct_documents(spark, tmp_path):
    source_dir = tmp_path / "docs"
    source_dir.mkdir()
    table = samples.make_doc_table(
        (n, "hot" if n % 3 == 0 else "x" * (n % 400)) for n in range(900)
    )
    for part in range(3):
        pq.write_table(
            table[300 * part : 300 * part + 300], source_dir / f"{part}.parquet"
        )
    stream = DedupStream(
        spark, str(source_dir), str(tmp_path / "state"), digest_bytes=1
    )
    assert to_multiset(stream.catch_up(batch_files=1).decisions()) == run_reference_sql(
        table
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = [
        (3, "x y"),
        (3, "x y"),
        (4, "x\ny"),
        (None, "x y"),
        (None, "z"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = exact_dedup.drop_exact_duplicates(make_docs_df(spark, docs))
    assert to_multiset(deduplicated_df) == Counter(
        (*doc, *samples.CONFLICTING_COLUMNS) for doc in (docs[0], *docs[4:6])
    )
