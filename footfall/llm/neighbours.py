"""Approximate maximum inner product search over balanced posting lists.

Follows Chen et al. (NeurIPS 2021). Each vector is assigned to its nearest cluster's posting list,
and replicated to a few more if it is near a boundary. A query searches the in-memory centroid graph
and probes only the lists whose centroid is within a distance ratio of the nearest one. That ratio
is calibrated against brute-force search. An extra coordinate gives all vectors the same norm, which
reduces inner product search to nearest neighbour search.

Neighbouring lists are co-located in *shards* of bounded size, and an oversized list is split across
several. Queries are routed to the shards in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import arrays, tasks
from footfall.llm.centroids import CentroidGraph, fit_balanced_centroids
from footfall.runtime import empty_dataframe

_RESULT = "query_id bigint, rank int, vec_id bigint, score double"
_FOUND = (
    "query bigint, query_id bigint, found array<struct<cost: double, vec_id: bigint>>"
)
_SAMPLES_PER_LIST = 8
_FIRST_BEAM = 32
_QUERIES_PER_BLOCK = 1024
_SCORES_AT_ONCE = 1 << 21


class PruningConfig(NamedTuple):
    """The centroid search's beam width, and the maximum distance ratio to the nearest centroid."""

    beam: int
    ratio: float
    recall: float = math.nan
    """The fraction of true neighbours in the probed lists, or NaN if not measured."""


class VectorIndex:
    """An index on ``vec_id`` and ``embedding`` that returns up to ``k`` neighbours per query.

    Centroids are fitted on at most ``sample_size`` vectors, one per ``list_size`` rows if the
    sample is large enough; all rows are then assigned to posting lists. Among identical vectors,
    only the ``k + 1`` smallest ids can appear in a result, so the others are not indexed.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Short vectors are zero-padded, and rows are deduplicated. Different
    vectors with the same id are separate rows, but never each other's neighbours. Other columns are
    ignored, and an empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 20,
        list_size: int = 64,
        replicas: int = 4,
        boundary_slack: float = 0.1,
        sample_size: int = 32_768,
        shard_size: int = 4096,
    ) -> None:
        self._spark, self._k = vectors.sparkSession, k
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = (
            _filter_valid_vectors(vectors)
            .withColumn("place", duplicate_rank)
            .filter(F.col("place") <= k + 1)
        )
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        self._rows, (self._count, dimensions, max_norm) = tasks.checkpoint_with_metrics(
            rows.drop("place"), F.count("*"), F.max(F.size("embedding")), F.max(norm)
        )
        if not self._count:
            return
        self._space = _UnitSphereTransform(dimensions, max_norm)
        sample = _sample_by_hash(self._rows, self._count, sample_size)
        num_lists = max(
            1, min(self._count // list_size, len(sample) // _SAMPLES_PER_LIST)
        )
        graph = CentroidGraph(
            fit_balanced_centroids(self._space.points(sample["embedding"]), num_lists)
        )
        self._graph = self._spark.sparkContext.broadcast(graph)

        schema = self._rows.withColumn("list", F.lit(None).cast("bigint")).schema
        task_args = (self._space, self._graph, replicas, boundary_slack)
        self.postings = tasks.checkpoint(
            tasks.map_batches(self._rows, _assign_posting_lists, schema, *task_args)
        )
        sizes = np.zeros(num_lists, np.int64)
        for list_id, size in self.postings.groupBy("list").count().collect():
            sizes[list_id] = size
        first_shards = arrays.lengths_to_offsets(sizes)[:-1] // shard_size
        self._layout = _ShardLayout(
            sizes, first_shards, -(-sizes // shard_size), replicas * (k + 1)
        )

    def search(
        self, queries: DataFrame, pruning: PruningConfig | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours, excluding rows with the query's own id.

        The columns are ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the inner product
        in double precision. Higher scores rank first, and ties go to the smaller id. If ``pruning``
        is omitted, it is computed by :meth:`calibrate`.
        """
        if not self._count:
            return empty_dataframe(self._spark, _RESULT)
        pruning = pruning or self.calibrate(queries)
        queries = _with_query_id(_filter_valid_vectors(queries))
        routing_columns = {
            "shard": F.lit(None).cast("bigint"),
            "lists": F.lit(None).cast("array<bigint>"),
        }
        task_args = (self._space, self._graph, self._layout, pruning)
        routed_queries = tasks.checkpoint(
            tasks.map_batches(
                queries,
                _route_queries,
                queries.withColumns(routing_columns).schema,
                *task_args,
            )
        )

        block_counts = F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        block_counts = tasks.checkpoint(
            routed_queries.groupBy("shard").agg(block_counts)
        )
        routed_queries = routed_queries.join(block_counts, "shard").withColumn(
            "block", F.pmod("query", "blocks")
        )
        layout = {
            "first": self._layout.first_shards,
            "shards": self._layout.shard_counts,
        }
        layout = self._spark.createDataFrame(
            pa.table({"list": np.arange(len(self._layout.sizes)), **layout})
        )
        postings = (
            self.postings.join(F.broadcast(layout), "list")
            .withColumn(
                "shard", F.col("first") + F.pmod(F.xxhash64("vec_id"), "shards")
            )
            .join(block_counts, "shard")
            .withColumn("block", tasks.explode_range("blocks"))
            .select("shard", "block", "list", "vec_id", "embedding")
        )
        partial_results = tasks.map_cogroups(
            routed_queries,
            postings,
            ["shard", "block"],
            _scan_posting_lists,
            _FOUND,
            self._space,
            self._k,
        )
        return _merge_top_k(partial_results, self._k).drop("query")

    def calibrate(
        self, queries: DataFrame, target_recall: float = 0.97, sample_size: int = 256
    ) -> PruningConfig:
        """Find the smallest pruning ratio that achieves ``target_recall`` on a sample of queries.

        The ground truth comes from one brute-force scan of all rows.
        """
        queries = _with_query_id(_filter_valid_vectors(queries))
        sample = _sample_by_hash(queries, queries.count(), sample_size)
        if not (self._count and len(sample)):
            return PruningConfig(_FIRST_BEAM, 1.0)
        partial_results = tasks.map_batches(
            self._rows, _scan_all, _FOUND, sample, self._space, self._k
        )
        ground_truth = _merge_top_k(partial_results, self._k).select(
            "query", "rank", "vec_id"
        )
        true_postings = self.postings.join(F.broadcast(ground_truth), "vec_id").select(
            "query", "rank", "list"
        )
        true_postings = true_postings.toArrow().sort_by(
            [("query", "ascending"), ("rank", "ascending")]
        )
        if not len(true_postings):
            return PruningConfig(_FIRST_BEAM, 1.0)

        sample = sample.sort_by("query")
        query_indices = np.searchsorted(
            sample["query"].to_numpy(), true_postings["query"].to_numpy()
        )
        neighbour_starts = arrays.run_offsets(
            query_indices * (self._k + 1) + true_postings["rank"].to_numpy()
        )[:-1]
        points = self._space.directions(sample["embedding"])
        beam = _FIRST_BEAM
        while True:
            list_ids, distances = self._graph.value.search(points, beam)
            ratios = np.full((len(sample), len(self._layout.sizes)), np.inf)
            np.put_along_axis(
                ratios, list_ids, _compute_distance_ratios(distances), axis=1
            )
            min_ratios = np.minimum.reduceat(
                ratios[query_indices, true_postings["list"].to_numpy()],
                neighbour_starts,
            )
            ratio = np.sort(min_ratios)[math.ceil(target_recall * len(min_ratios)) - 1]
            if ratio < np.inf:
                return PruningConfig(
                    beam, float(ratio), float(np.mean(min_ratios <= ratio))
                )
            beam *= 2


class _UnitSphereTransform(NamedTuple):
    """Maps vectors onto a unit sphere, where a smaller distance means a larger inner product."""

    dimensions: int
    longest: float

    def matrix(self, vectors: arrays.ArrowColumn) -> np.ndarray:
        values, offsets = arrays.flatten_lists(vectors)
        lengths = np.diff(offsets)
        width = max(self.dimensions, lengths.max(initial=0))
        matrix = np.zeros((len(lengths), width))
        matrix[np.arange(width) < lengths[:, None]] = values
        return matrix[:, : self.dimensions]

    def points(self, vectors: arrays.ArrowColumn) -> np.ndarray:
        scaled = self.matrix(vectors) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def directions(self, queries: arrays.ArrowColumn) -> np.ndarray:
        matrix = self.matrix(queries)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        return np.column_stack([matrix / norms, np.zeros(len(matrix))])


class _ShardLayout(NamedTuple):
    """The size, first shard and shard count of each posting list."""

    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray
    enough: int
    """The number of postings to scan for a full top-k result, allowing for replicas."""


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{dtype}>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).distinct()


def _with_query_id(queries: DataFrame) -> DataFrame:
    """Add ``query``, a hash key that distinguishes vectors with the same id."""
    return queries.withColumn("query", F.xxhash64("vec_id", "embedding"))


def _sample_by_hash(rows: DataFrame, count: int, size: int) -> pa.Table:
    """Sample at most ``size`` rows by hash. A pre-filter limits how many rows the tasks send."""
    bucket = F.pmod(F.xxhash64("embedding", "vec_id"), F.lit(max(count, 1)))
    return (
        rows.filter(bucket < 2 * size).orderBy(bucket, "vec_id").limit(size).toArrow()
    )


def _compute_distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide distances by the nearest; the offset avoids dividing by zero exactly on a centroid."""
    smoothed = distances.astype(float) + 0.01
    return smoothed / smoothed[:, :1]


def _assign_posting_lists(
    batches: Iterator[pa.RecordBatch],
    space: _UnitSphereTransform,
    graph: Broadcast,
    replicas: int,
    slack: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, list_ids = graph.value.assign(
            space.points(batch["embedding"]), replicas, slack
        )
        yield batch.take(row_indices).append_column("list", pa.array(list_ids))


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    space: _UnitSphereTransform,
    graph: Broadcast,
    layout: _ShardLayout,
    pruning: PruningConfig,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, with the posting lists to probe in that shard."""
    num_shards = int((layout.first_shards + layout.shard_counts).max())
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK // 8):
            chunk = batch.slice(start, _QUERIES_PER_BLOCK // 8)
            points = space.directions(chunk["embedding"])
            list_ids, distances = graph.value.search(points, pruning.beam)
            sizes = layout.sizes[list_ids]
            needs_more_postings = np.cumsum(sizes, axis=1) - sizes < layout.enough
            probe_mask = (
                _compute_distance_ratios(distances) <= pruning.ratio
            ) | needs_more_postings
            query_indices = probe_mask.nonzero()[0]
            list_ids = list_ids[probe_mask]
            shard_counts = layout.shard_counts[list_ids]
            shard_ids = arrays.concat_ranges(
                layout.first_shards[list_ids], shard_counts
            )
            routing_keys = (
                np.repeat(query_indices, shard_counts) * num_shards + shard_ids
            )
            order = arrays.stable_argsort(routing_keys)
            offsets = arrays.run_offsets(routing_keys[order])
            query_indices, shard_ids = np.divmod(
                routing_keys[order[offsets[:-1]]], num_shards
            )
            probe_lists = arrays.to_list_array(
                np.repeat(list_ids, shard_counts)[order], offsets
            )
            routed = chunk.take(query_indices).append_column(
                "shard", pa.array(shard_ids)
            )
            yield routed.append_column("lists", probe_lists)


def _scan_posting_lists(
    visits: pa.Table, postings: pa.Table, space: _UnitSphereTransform, k: int
) -> pa.Table:
    postings = postings.sort_by("list")
    probe_lists, offsets = arrays.flatten_lists(visits["lists"])
    query_indices = arrays.parent_indices(np.diff(offsets))
    list_ids = postings["list"].to_numpy()
    list_offsets = arrays.run_offsets(list_ids)
    scan_groups = (
        (query_indices[probe_lists == list_ids[start]], np.arange(start, end))
        for start, end in zip(list_offsets, list_offsets[1:])
    )
    return _find_top_k(visits, postings, scan_groups, space, k)


def _scan_all(
    batches: Iterator[pa.RecordBatch],
    queries: pa.Table,
    space: _UnitSphereTransform,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scan_group = (np.arange(len(queries)), np.arange(len(batch)))
        yield from _find_top_k(queries, batch, [scan_group], space, k).to_batches()


def _find_top_k(
    queries: pa.Table, rows, scan_groups, space: _UnitSphereTransform, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows across its scan groups, as (negated score, id) pairs.

    A scan group pairs query indices with the row indices to score them against. Candidates are
    selected by matrix multiplication, whose rounding error depends on a row's position. They are
    therefore rescored in a fixed summation order, so that identical vectors get identical scores.
    """
    query_matrix = space.matrix(queries["embedding"])
    row_matrix = space.matrix(rows["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    tolerances = 1e-12 * space.longest * np.linalg.norm(query_matrix, axis=1)
    cutoffs = np.full(len(query_matrix), np.finfo(float).min)
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for group_queries, group_rows in scan_groups:
        for chunk in np.array_split(
            group_rows, len(group_queries) * len(group_rows) // _SCORES_AT_ONCE + 1
        ):
            scores = query_matrix[group_queries] @ row_matrix[chunk].T
            scores[query_ids[group_queries, None] == vec_ids[chunk]] = -np.inf
            if len(chunk) >= k:
                kth_scores = np.partition(scores, -k, axis=1)[:, -k]
                cutoffs[group_queries] = np.maximum(
                    cutoffs[group_queries], kth_scores - tolerances[group_queries]
                )
            query_idx, row_idx = np.nonzero(scores >= cutoffs[group_queries, None])
            candidates.append(
                (group_queries[query_idx], chunk[row_idx], scores[query_idx, row_idx])
            )

    query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
    query_idx, row_idx = (
        query_idx[scores >= cutoffs[query_idx]],
        row_idx[scores >= cutoffs[query_idx]],
    )
    costs = np.zeros(len(query_idx))
    for query_component, row_component in zip(
        query_matrix.T.copy(), row_matrix.T.copy()
    ):
        costs -= query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((vec_ids[row_idx], costs, query_idx))
    query_idx = query_idx[order]
    candidate_ids = vec_ids[row_idx[order]]
    costs = costs[order]
    is_distinct = (
        arrays.run_start_mask(query_idx)
        | arrays.run_start_mask(candidate_ids)
        | arrays.run_start_mask(costs)
    )
    starts = np.searchsorted(query_idx[is_distinct], np.arange(len(query_matrix) + 1))
    counts = np.diff(starts).clip(max=k)
    top_k_idx = np.flatnonzero(is_distinct)[arrays.concat_ranges(starts[:-1], counts)]
    pairs = pa.StructArray.from_arrays(
        [costs[top_k_idx], candidate_ids[top_k_idx]], ["cost", "vec_id"]
    )
    return pa.table(
        {
            "query": queries["query"],
            "query_id": queries["vec_id"],
            "found": arrays.to_list_array(pairs, arrays.lengths_to_offsets(counts)),
        }
    )


def _merge_top_k(found: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results, one per probed shard, into a deduplicated top ``k``."""
    merged = found.groupBy("query", "query_id").agg(
        F.sort_array(F.flatten(F.collect_list("found"))).alias("all")
    )
    deduplicated = F.filter(
        "all", lambda item, i: ~item.eqNullSafe(F.get("all", i - 1))
    )
    found = merged.withColumn("found", F.slice(deduplicated, 1, k))
    return found.select("query", "query_id", F.posexplode("found")).select(
        "query",
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - F.col("col.cost")).alias("score"),
    )
