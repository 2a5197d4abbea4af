"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Similar pairs are found with a :class:`~footfall.llm.count_tree.CountTree`. A corpus does not fit in
one tree, so Spark first builds overlapping candidate groups that together cover every similar pair:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Similar sets differ in few tokens. When hashed into more buckets (*cells*) than there are
   differences, they match on at least one whole cell, including one in a short prefix under any
   fixed order (Deng et al., 2015). Cells with more rare shingles sort first, which keeps shared
   boilerplate from generating candidates.
3. All nodes that match on a cell are assigned to the *group* of the smallest node among them.

Large groups are partitioned into *tiles* of bounded size. Pairs within tiles are found first. Tiles
are then probed only with nodes not yet connected to the group's largest component, so the cost is
linear in the size of a near-duplicate cluster. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, blocks, components, tasks
from footfall.llm.count_tree import CountTree
from footfall.llm.shingles import SHINGLE_BATCH_BYTES, compute_shingle_sets
from footfall.operators.joins import lookup, union_by_name

_PROFILE_SCHEMA = "doc_id bigint, row_key bigint, n_shingles bigint, digest binary, cells array<bigint>"
_LINK_SCHEMA = "node bigint, other bigint, n_shared bigint, n_either bigint"
_BATCH_BYTES = 7 << 20
_SLOT_BITS = 22
_COMMON_SHINGLE_THRESHOLD = 3
# Fixed per-set overhead added to the shingle count; it limits the number of small sets per tile.
_WEIGHT_PER_SET = 2048


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have at least ``percent`` similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    forms one shingle. Null or blank text has an empty set and matches nothing, not even its
    duplicates. Every row is a document, even if its ID is duplicated or null; non-null IDs take
    precedence as component IDs. Other columns are ignored, and empty input returns an empty result.

    ``tile_weight`` limits the shingles held in memory per task and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        tile_weight: int = 1 << 19,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100"
            )
        self._docs = docs
        self._width = width
        self._percent = percent
        self._tile_weight = tile_weight
        self._texts = tasks.select_id_and_text(docs).withColumn(
            "row_key", tasks.row_key()
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        The component ID is the smallest document ID in the connected component.
        """
        component_id = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(
            F.col("doc_id")
        )
        return self._with_first().select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    def representatives(self) -> DataFrame:
        """Return the ``doc_id`` and ``row_key`` of one row with the smallest ID per component."""
        return self._with_first().filter("row = first.row").select("doc_id", "row_key")

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest ID with the same shingles."""
        labelled = lookup(self._profiles, self._nodes, ["digest"])
        return labelled.select(
            "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of :meth:`classes`, with their intersection and union sizes.

        Unlike :meth:`components`, this is quadratic in the size of a near-duplicate cluster.
        """
        edges = (
            self._within_tiles(merge=False)
            .unionByName(self._across_tiles(None))
            .distinct()
        )
        class_ids = self._nodes.select("node", "first.doc_id")
        labelled = edges.join(class_ids.toDF("node", "one"), "node")
        labelled = labelled.join(class_ids.toDF("other", "two"), "other")
        ids = F.sort_array(F.array("one", "two"))
        return labelled.select(
            ids[0].alias("class_id"),
            ids[1].alias("other_class_id"),
            "n_shared",
            "n_either",
        )

    def _with_first(self) -> DataFrame:
        """Join each profile with its component's representative row, ``first``."""
        roots = components.find_component_roots(
            self._within_tiles(merge=True).select("node", "other")
        )
        if not self._members.filter("tiles > 1").isEmpty():
            cross_tile_edges = self._across_tiles(roots).select("node", "other")
            if not cross_tile_edges.isEmpty():
                roots = components.find_component_roots(roots.union(cross_tile_edges))
        nodes = components.with_component_root(self._nodes, roots)
        representatives = nodes.groupBy("root").agg(F.min("first").alias("first"))
        labelled = lookup(nodes.drop("first"), representatives, ["root"]).select(
            "digest", "first"
        )
        return self._profiles.join(labelled, "digest", "left")

    def _common_slots(self) -> Broadcast:
        """Broadcast a fixed-size mask of the hash slots of the corpus's most common shingles."""
        counts = tasks.map_batches(
            self._texts.select("text"),
            _count_common_shingles,
            "slot int, docs bigint",
            self._width,
        )
        totals = counts.groupBy("slot").agg(F.sum("docs").alias("docs")).toArrow()
        sort_keys = [("docs", "descending"), ("slot", "ascending")]
        common = np.zeros(1 << _SLOT_BITS, bool)
        common[totals.sort_by(sort_keys)["slot"].to_numpy()[: len(common) // 8]] = True
        return self._docs.sparkSession.sparkContext.broadcast(common)

    @cached_property
    def _profiles(self) -> DataFrame:
        task_args = (self._width, self._percent, self._common_slots())
        profiles = tasks.map_batches(
            self._texts, _profile_documents, _PROFILE_SCHEMA, *task_args
        )
        return tasks.checkpoint(
            profiles.withColumn("row", F.monotonically_increasing_id())
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        representative = F.min(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
        )
        nodes = (
            self._profiles.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative.alias("first"))
        )
        return tasks.checkpoint(nodes.withColumn("node", F.col("first.row")))

    @cached_property
    def _members(self) -> DataFrame:
        """The nodes of each candidate ``group``, with their ``tile`` and ``shingles``."""
        profiles = self._profiles.withColumnRenamed("row", "node")
        node_cells = profiles.select("node", F.explode("cells").alias("cell"))
        cell_groups = node_cells.groupBy("cell").agg(
            F.min("node").alias("group"), F.count("*").alias("n")
        )
        members = lookup(
            node_cells, cell_groups.filter("n > 1"), ["cell"], "inner"
        ).select("group", "node")
        weight = (F.col("n_shingles") + _WEIGHT_PER_SET).alias("weight")
        members = tasks.checkpoint(
            members.distinct()
            .join(self._nodes, "node", "left_semi")
            .join(profiles.select("node", "doc_id", "row_key", weight), "node")
        )
        texts, num_blocks, _ = blocks.partition_into_blocks(self._texts)
        candidates = self._tiled(members, fewest=2)
        candidates = candidates.select(
            "*", blocks.get_block_id(F.col("row_key"), num_blocks)
        )
        schema = candidates.withColumn("shingles", F.lit(b"")).schema.toNullable()
        return tasks.checkpoint(
            tasks.map_cogroups(
                texts, candidates, ["block"], _with_shingles, schema, self._width
            )
        )

    def _tiled(self, members: DataFrame, fewest: int = 1) -> DataFrame:
        group_size = F.count("*")
        num_tiles = F.least(
            F.ceil(F.sum("weight") / self._tile_weight), F.ceil(group_size / 2)
        )
        tile_counts = members.groupBy("group").agg(
            F.when(group_size >= fewest, num_tiles).alias("tiles")
        )
        members = lookup(members, tile_counts.dropna(), ["group"], "inner")
        return members.withColumn(
            "tile", F.pmod(F.xxhash64("group", "node"), F.col("tiles"))
        )

    def _within_tiles(self, merge: bool) -> DataFrame:
        self_join_cols = {
            "indexed": F.lit(True),
            "probes": F.lit(True),
            "turn": F.lit(0),
        }
        return self._join(
            self._members.withColumns({**self_join_cols, "root": F.col("node")}), merge
        )

    def _across_tiles(self, roots: DataFrame | None) -> DataFrame:
        """Probe every tile with the nodes outside its group's largest component by weight.

        If ``roots`` is None, probe with all nodes in the group.
        """
        multi_tile_members = self._members.filter("tiles > 1")
        members = multi_tile_members.select("group", "node", "weight", "tiles", "tile")
        if roots is None:
            probe_nodes = members = members.withColumn("root", F.col("node"))
        else:
            members = tasks.checkpoint(components.with_component_root(members, roots))
            weights = members.groupBy("group", "root").agg(
                F.sum("weight").alias("weight")
            )
            largest_components = weights.groupBy("group").agg(
                F.max(F.struct("weight", "root")).alias("main")
            )
            probe_nodes = (
                lookup(members, largest_components, ["group"])
                .filter("root != main.root")
                .drop("main")
            )
        probe_batches = self._tiled(
            probe_nodes.drop("tile").withColumnRenamed("tiles", "targets")
        )
        probe_batches = tasks.checkpoint(
            probe_batches.withColumnsRenamed({"tile": "turn", "tiles": "turns"})
        )

        probe_side = probe_batches.withColumns(
            {"tile": tasks.explode_range("targets"), "probes": F.lit(True)}
        )
        build_side = lookup(
            members,
            probe_batches.select("group", "turns").distinct(),
            ["group"],
            "inner",
        )
        build_side = build_side.withColumns(
            {"turn": tasks.explode_range("turns"), "probes": F.lit(False)}
        )
        join_input = union_by_name(probe_side, build_side).withColumn(
            "indexed", ~F.col("probes")
        )
        shingle_sets = multi_tile_members.select("group", "node", "shingles")
        return self._join(
            join_input.join(shingle_sets, ["group", "node"]), roots is not None
        )

    def _join(self, join_input: DataFrame, merge: bool) -> DataFrame:
        keys = ("group", "tile", "turn")
        rows = join_input.select(*keys, "node", "root", "indexed", "probes", "shingles")
        return tasks.checkpoint(
            tasks.map_groups(rows, keys, _links, _LINK_SCHEMA, self._percent, merge)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per component and all rows with null or blank text, preserving all columns."""
    representatives = tasks.run_with_scratch_cleanup(
        docs.sparkSession, JaccardJoin(docs, width, percent).representatives
    )
    blank_docs = docs.filter(~tasks.text_or_empty().rlike(r"[^\x20\x09-\x0D]"))
    return tasks.select_rows_by_key(docs, representatives).union(blank_docs)


def _get_hash_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int32)


def _count_common_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_by_text_size(batches, _BATCH_BYTES):
        shingles = np.sort(compute_shingle_sets(batch["text"], width)[0])
        runs = arrays.run_offsets(shingles)
        is_common = np.diff(runs) >= _COMMON_SHINGLE_THRESHOLD
        yield pa.record_batch(
            {
                "slot": _get_hash_slots(shingles[runs[:-1][is_common]]),
                "docs": np.diff(runs)[is_common],
            }
        )


def _with_shingles(parcels: pa.Table, wanted: pa.Table, width: int) -> pa.Table:
    def iter_keys(table: pa.Table) -> Iterator[tuple]:
        return zip(table["doc_id"].to_pylist(), table["row_key"].to_pylist())

    _, rows = blocks.unpack(parcels)
    index_by_key = {key: index for index, key in enumerate(iter_keys(rows))}
    texts = rows["text"].take(
        np.array([index_by_key[key] for key in iter_keys(wanted)], np.int64)
    )
    return wanted.append_column(
        "shingles", arrays.to_binary_array(*compute_shingle_sets(texts, width))
    )


def _profile_documents(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_by_text_size(batches, SHINGLE_BATCH_BYTES):
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "cells": _compute_prefix_signatures(
                    shingles, offsets, percent, common.value
                ),
            }
        )


def _compute_prefix_signatures(
    shingles: np.ndarray, offsets: np.ndarray, percent: int, common: np.ndarray
) -> pa.Array:
    """Compute cell hashes per set such that similar, non-identical sets share at least one.

    Two sets are compared using the larger set's cell count, a power of two. Each set is therefore
    partitioned once for every cell count that a match could require, which is usually just one.
    """

    def get_max_differences(size: np.ndarray) -> np.ndarray:
        return size * (100 - percent) // percent

    def get_cell_bits(size: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(1.25 * (get_max_differences(size) + 1))).astype(np.int64)

    sizes = np.diff(offsets)
    layout_counts = (
        get_cell_bits(sizes * 100 // percent) - get_cell_bits(sizes) + 1
    ) * (get_max_differences(sizes) > 0)
    set_indices = arrays.parent_indices(layout_counts)
    cell_counts = 1 << arrays.concat_ranges(get_cell_bits(sizes), layout_counts)
    sizes = sizes[set_indices]
    cell_offsets = arrays.lengths_to_offsets(cell_counts)

    tokens = shingles[arrays.concat_ranges(offsets[set_indices], sizes)]
    cell_ids = (tokens >> 32).view(np.int64) & np.repeat(cell_counts - 1, sizes)
    cell_ids += np.repeat(cell_offsets[:-1], sizes)
    cell_hashes = arrays.mix64(arrays.concat_ranges(cell_counts, cell_counts))
    np.add.at(cell_hashes, cell_ids, tokens)

    rare_counts = np.bincount(
        cell_ids[~common[_get_hash_slots(tokens)]], minlength=len(cell_hashes)
    ).clip(max=7)
    token_counts = np.bincount(cell_ids, minlength=len(cell_hashes)).clip(max=7)
    order = arrays.stable_argsort(
        arrays.parent_indices(cell_counts) * 64 + 63 - rare_counts * 8 - token_counts
    )
    prefix_lengths = get_max_differences(sizes) + 1
    signatures = cell_hashes[
        order[arrays.concat_ranges(cell_offsets[:-1], prefix_lengths)]
    ].view(np.int64)
    return arrays.to_list_array(
        signatures,
        arrays.lengths_to_offsets(prefix_lengths)[
            arrays.lengths_to_offsets(layout_counts)
        ],
    )


def _links(tile: pa.Table, percent: int, merge: bool) -> pa.Table:
    tile = tile.sort_by([("probes", "ascending"), ("node", "ascending")])
    indexed, probes = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("indexed", "probes")
    )
    pairs = []
    if len(indexed) and len(probes):
        data, offsets = arrays.flatten_bytes(tile["shingles"])
        tree = CountTree(data.view(np.uint64), offsets // 8, indexed)
        pairs = list(tree.join(probes, percent, tile["root"].to_numpy().copy(), merge))
    left, right, intersections, unions = np.array(pairs, np.int64).reshape(-1, 4).T
    endpoints = np.sort(tile["node"].to_numpy()[np.stack([left, right])], axis=0)
    return pa.table(
        {
            "node": endpoints[0],
            "other": endpoints[1],
            "n_shared": intersections,
            "n_either": unions,
        }
    )
