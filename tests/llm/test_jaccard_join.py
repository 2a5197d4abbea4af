"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from footfall.llm import components, queries
from footfall.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {
        words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold_pct):
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                yield i, j, overlap, len(a) + len(b) - overlap


def brute_force_clusters(docs, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j, _, _ in find_similar_pairs(shingle_sets, threshold_pct):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    min_doc_ids = {}
    for label, (doc_id, _) in zip(labels, docs):
        min_doc_ids[label] = min(min_doc_ids.get(label), doc_id, key=samples.rank)
    return Counter(
        (doc[0], len(shingle_set), min_doc_ids[label])
        for doc, shingle_set, label in zip(docs, shingle_sets, labels)
    )


def make_near_duplicates():
    """Build a large cluster near the threshold, a chain of cumulative edits, and prefixes of one text."""
    base_text, edited_text, full_text = (
        samples.generate_text(seed, 130) for seed in range(3)
    )
    texts = [samples.replace_words(base_text, n, 1 + n % 3) for n in range(90)]
    texts += [
        edited_text := samples.replace_words(edited_text, n, 2) for n in range(25)
    ]
    texts += [" ".join(full_text.split()[:n]) for n in range(1, 130, 2)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 30), (2, 100)])
def test_components_match_brute_force_on_edge_cases(spark, width, percent):
    docs = samples.make_edge_case_docs()
    result_df = JaccardJoin(make_docs_df(spark, docs), width, percent).components()
    assert to_multiset(result_df) == brute_force_clusters(docs, width, percent)


@pytest.mark.parametrize("tile_weight", [1 << 19, 9000])
def test_finds_all_similar_pairs_across_tiles(spark, tile_weight):
    docs = make_near_duplicates()
    join = JaccardJoin(make_docs_df(spark, docs), 3, 90, tile_weight)
    assert to_multiset(join.components()) == brute_force_clusters(docs, 3, 90)
    assert to_multiset(join.pairs()) == Counter(
        find_similar_pairs([shingles(text, 3) for _, text in docs], 90)
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, "a b c d e f g h i j"),
        (2, "A b c d e f g h i"),
        (3, "c d e f g h i j"),
    ]
    result_df = JaccardJoin(make_docs_df(spark, docs), 1, 90).components()
    assert sorted(to_multiset(result_df)) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = samples.generate_text(0, 200)
    docs = [(2, text), (7, ""), (8, None), (8, None), (None, "alone")]
    duplicates = [
        (2, text),
        (3, text.upper()),
        (None, text),
        (4, samples.replace_words(text, 0, 1)),
    ]
    input_df = make_docs_df(spark, docs + duplicates)
    assert to_multiset(drop_near_duplicates(input_df)) == Counter(
        (*doc, *samples.CONFLICTING_COLUMNS) for doc in docs
    )
    assert {(3, 2), (4, 4), (7, 7), (None, 2)} <= set(
        to_multiset(JaccardJoin(input_df).classes())
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(make_docs_df(spark, [])).components().count() == 0


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (900, 901), (5, 5)], "a long, b long"
    )
    assert dict(components.find_component_roots(edges).collect()) == {
        **dict.fromkeys(range(1, 300), 0),
        901: 900,
    }


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    docs = list(zip(table["doc_id"], table["text"]))
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(docs, 3, 90)
