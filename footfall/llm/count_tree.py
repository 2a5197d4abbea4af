"""An R-tree over count vectors for set similarity joins within a bounded tile (Zhang et al., 2018).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Two sets
share at most the smaller count in each bucket, so the sum of those minima bounds their overlap. The
upper corner of a bounding box gives an upper bound for all vectors inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from footfall.llm import arrays

_LEAF_SIZE = 16
_FANOUT = 4
_FEWEST_GROUPS, _MOST_GROUPS = 16, 512


class SimilarPair(NamedTuple):
    """A verified pair of similar sets, identified by their indices in the tile."""

    one: int
    other: int
    intersection: int
    union: int


class _Node(NamedTuple):
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[_Node]


class CountTree:
    """An R-tree over sets of sorted, distinct hashes; ``indexed`` selects the sets to index."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, indexed: np.ndarray
    ) -> None:
        self._tokens = tokens
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        num_sets = len(self._sizes)
        num_buckets = min(max(len(tokens) // num_sets, _FEWEST_GROUPS), _MOST_GROUPS)
        bucket_ids = arrays.parent_indices(self._sizes) * num_buckets + (
            tokens % np.uint64(num_buckets)
        ).view(np.int64)
        points = np.bincount(bucket_ids, minlength=num_sets * num_buckets).reshape(
            num_sets, num_buckets
        )
        self._points = points.astype(np.min_scalar_type(points.max()))
        self._root = self._load(indexed)

    def _load(self, members: np.ndarray) -> _Node:
        """Bulk-load the tree top-down, splitting each bounding box on its widest dimension."""
        points = self._points[members]
        low, high = points.min(axis=0), points.max(axis=0)
        if len(members) <= _LEAF_SIZE:
            return _Node(members, low, high, [])
        sorted_members = members[
            np.argsort(points[:, np.argmax(high - low)], kind="stable")
        ]
        splits = np.array_split(
            sorted_members, min(_FANOUT, -(-len(members) // _LEAF_SIZE))
        )
        return _Node(members, low, high, [self._load(split) for split in splits])

    def join(
        self, probes: np.ndarray, percent: int, labels: np.ndarray, merge: bool
    ) -> Iterator[SimilarPair]:
        """Pair each probe with earlier indexed sets of at least ``percent`` Jaccard similarity.

        Sets with the same label are not compared. With ``merge``, each match merges two labels in
        place, so only a spanning forest of the similarity graph is yielded.
        """
        for member, candidates in self._survivors(self._root, probes, percent, labels):
            candidates = candidates[labels[candidates] != labels[member]]
            if not len(candidates):
                continue
            intersections = self._overlaps(member, candidates)
            unions = self._sizes[member] + self._sizes[candidates] - intersections
            for index in np.flatnonzero(100 * intersections >= percent * unions):
                candidate = candidates[index]
                if labels[candidate] != labels[member]:
                    if merge:
                        labels[labels == labels[candidate]] = labels[member]
                    yield SimilarPair(
                        member, candidate, intersections[index], unions[index]
                    )

    def _survivors(
        self, node: _Node, probes: np.ndarray, percent: int, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree with all probes at once, yielding indexed sets and their candidates."""
        probes = probes[probes > node.members.min()]
        member_labels = labels[node.members]
        if member_labels.min() == member_labels.max():
            probes = probes[labels[probes] != member_labels[0]]
        points = self._points[probes]
        sizes = self._sizes[probes]
        max_overlap = np.minimum(points, node.high).sum(axis=1, dtype=np.int64)
        min_union = np.maximum(
            np.maximum(points, node.low).sum(axis=1, dtype=np.int64),
            sizes + self._sizes[node.members].min() - max_overlap,
        )
        is_candidate = 100 * max_overlap >= percent * min_union
        if not is_candidate.any():
            return
        probes = probes[is_candidate]
        points = points[is_candidate]
        sizes = sizes[is_candidate]
        for child in node.children:
            yield from self._survivors(child, probes, percent, labels)
        for member in () if node.children else node.members:
            max_overlap = np.minimum(points, self._points[member]).sum(
                axis=1, dtype=np.int32
            )
            min_union = sizes + self._sizes[member] - max_overlap
            yield member, probes[
                (np.int64(100) * max_overlap >= percent * min_union) & (probes > member)
            ]

    def _overlaps(self, member: int, candidates: np.ndarray) -> np.ndarray:
        member_tokens = self._tokens[self._offsets[member] : self._offsets[member + 1]]
        sizes = self._sizes[candidates]
        candidate_tokens = self._tokens[
            arrays.concat_ranges(self._offsets[candidates], sizes)
        ]
        is_match = (
            member_tokens.take(
                np.searchsorted(member_tokens, candidate_tokens), mode="clip"
            )
            == candidate_tokens
        )
        return np.add.reduceat(
            is_match, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
