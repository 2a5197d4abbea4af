"""Tests for approximate nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import centroids, neighbours, queries
from footfall.llm.neighbours import PruningConfig, VectorIndex
from tests.llm import samples


def make_vectors_df(spark, rows):
    rows = list(rows)
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float32())),
    }
    return spark.createDataFrame(
        pa.table({**columns, **samples.make_conflicting_columns(len(rows))})
    )


def compute_recall(result_df, matrix, k):
    """Return recall@k after validating the ordering, scores and completeness of the results."""
    matrix = matrix.astype(float)
    results_by_query = defaultdict(list)
    hits = 0
    for row in result_df.orderBy("rank").collect():
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(range(0, len(matrix), 20))
    for query_id, rows in results_by_query.items():
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert all(row.score == scores[row.vec_id] for row in rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(results_by_query))


def make_clustered_vectors(num_vectors):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=num_vectors)]
    matrix += 0.4 * rng.normal(size=matrix.shape)
    return (matrix * rng.uniform(0.5, 2, size=(num_vectors, 1))).astype(np.float32)


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 64)
    matrix = make_clustered_vectors(4000)
    matrix[::3] = matrix[1]
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    index = VectorIndex(vectors_df, k=10, list_size=32, shard_size=50)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert compute_recall(index.search(queries_df), matrix, 10) >= 0.93
    assert (
        compute_recall(
            index.search(queries_df, PruningConfig(beam=1000, ratio=math.inf)),
            matrix,
            10,
        )
        == 1
    )
    assert index.postings.count() > index.postings.select("vec_id").distinct().count()


def test_graph_search_finds_nearest_centroid_and_clusters_are_balanced():
    points = make_clustered_vectors(6000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = centroids.CentroidGraph(centroids.fit_balanced_centroids(points, 200))
    assignments = graph.search(points, 16)[0][:, 0]
    assert np.mean(assignments == np.argmax(points @ graph.centroids.T, axis=1)) > 0.98
    assert np.bincount(assignments).max() < 4 * 30


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [2]),
        (2, [1, 1]),
        (-20, [-1, 0]),
        (None, [9, 9]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1]]
    vectors_df = make_vectors_df(
        spark, rows + [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    result_df = VectorIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))
    assert sorted(map(tuple, result_df.collect())) == [
        (-20, 1, 0, -1.0),
        (-20, 2, 2, -1.0),
        (-20, 3, 3, -2.0),
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, -20, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        VectorIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0")).count()
        == 0
    )


def test_report_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.stack(table["embedding"].to_numpy())
    assert (
        compute_recall(queries.nearest_vectors(spark, sample_dir), matrix, 20) >= 0.93
    )
