"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from footfall.runtime import materialize
from tests.llm import samples
from tests.llm.samples import to_multiset


def make_documents_table(docs):
    return samples.make_doc_table(
        docs,
        lang=pa.array(["aa" if n % 9 else None for n in range(len(docs))], pa.string()),
        n_chars=pa.array(
            [None if text is None else len(text) for _, text in docs], pa.int64()
        ),
    )


def test_each_stage_removes_only_its_target_defect(spark):
    clean_docs = {n: samples.generate_text(n, 150) for n in range(200)}
    unique_text = samples.generate_text(500, 100)
    dirty_docs = {
        # Synthetic low-quality text.
        300: "x9$qz 7#kv&j " * 40,
        301: clean_docs[1].replace(" ", "\n"),
        302: samples.replace_words(clean_docs[2], 0, 1),
        303: f"{unique_text}.{clean_docs[3][100:500]}.",
    }
    expected = clean_docs | dirty_docs
    docs_df = spark.createDataFrame(make_documents_table(list(expected.items())))
    expected_dtypes = docs_df.dtypes
    for (_, stage), target_id in zip(corpus_pipeline.STAGES, dirty_docs):
        docs_df = materialize(stage(spark, docs_df, ""))
        del expected[target_id]
        if target_id == 303:
            expected[303] = f"{unique_text}.."
        assert docs_df.dtypes == expected_dtypes
        assert to_multiset(docs_df, "doc_id", "text", "n_chars") == {
            (doc_id, text, len(text)): 1 for doc_id, text in expected.items()
        }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "docs", [samples.make_edge_case_docs(), []], ids=["odd", "empty"]
)
def test_pipeline_end_to_end(spark, tmp_path, docs):
    packed_df = corpus_pipeline.run_pipeline(
        spark, samples.write_data_dir(tmp_path, documents=make_documents_table(docs))
    )
    retained_ids = {row.doc_id for row in packed_df.collect()}
    assert retained_ids >= {doc_id for doc_id, _ in docs} & {
        *range(10, 40),
        2**62,
        None,
    }
    assert not retained_ids & {1, 2, 3, 204, 208}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_downstream_stages_handle_edge_case_rows(spark, stage):
    result_df = stage(
        spark,
        spark.createDataFrame(make_documents_table(samples.make_edge_case_docs())),
        "",
    )
    assert {1, 3, 300, None} <= {row.doc_id for row in result_df.collect()}
