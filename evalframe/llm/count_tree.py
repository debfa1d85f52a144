"""An R-tree over count vectors for finding sets whose Jaccard similarity meets a threshold.

Elements are hashed into buckets, and each set is represented by a vector of its element counts per bucket. The sum
of the element-wise minima of two vectors is an upper bound on the sets' intersection size. Computed against the
upper corner of a node's bounding box, the same bound holds for every set in that subtree.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from evalframe.llm.ragged import Ragged, find, slice_by_weight, find_run_starts

Pairs = tuple[np.ndarray, np.ndarray]

_LEAF_POINTS, _FANOUT, _SCOUTS = 32, 4, 8
_MIN_GROUPS, _MAX_GROUPS = 32, 512
# Probe batch size for one tree traversal, measured in set elements plus vector coordinates.
_PROBE_WEIGHT = 2**18


class Matches(NamedTuple):
    """Matching row pairs and their intersection sizes."""

    probes: np.ndarray
    members: np.ndarray
    overlaps: np.ndarray


class _Node(NamedTuple):
    corner: np.ndarray
    smallest: int
    largest: int
    rows: np.ndarray
    children: list


class CountTree:
    """Indexes the ``members`` rows of ``sets``, which must be sorted by ascending set size.

    Elements unique to one set may be omitted from ``sets``, but must still be counted in ``sizes``.
    """

    def __init__(
        self, sets: Ragged, sizes: np.ndarray, members: np.ndarray, threshold: Fraction
    ) -> None:
        self._sets = sets
        self._sizes = sizes
        self._threshold = threshold
        n_buckets = int(np.clip(sets.lengths.mean() / 2, _MIN_GROUPS, _MAX_GROUPS))
        counts = np.bincount(
            sets.owners() * n_buckets + sets.values % n_buckets,
            minlength=len(sets) * n_buckets,
        )
        self._points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            len(sets), n_buckets
        )
        self._root = self._load(members)

    def matches(
        self, probes: np.ndarray, labels: np.ndarray | None = None
    ) -> Iterator[Matches]:
        """Yield, for each probe, all members in earlier rows that meet the similarity threshold.

        Rows with equal ``labels`` aren't compared. The caller may update the labels during iteration.
        """
        for probe_rows, member_rows in self.candidates(probes, labels):
            overlaps = self._overlaps(probe_rows, member_rows)
            is_match = self._reaches(
                overlaps, self._sizes[probe_rows] + self._sizes[member_rows]
            )
            yield Matches(
                probe_rows[is_match], member_rows[is_match], overlaps[is_match]
            )

    def candidates(
        self, probes: np.ndarray, labels: np.ndarray | None = None
    ) -> Iterator[Pairs]:
        """Yield the (probe, earlier member) pairs that pass the count vector filter, one leaf at a time."""
        labels = np.arange(len(self._sets)) if labels is None else labels
        # Search the last few probes first: they cover the most members, and other probes can skip rows they connect.
        yield from self._descend(self._root, probes[-_SCOUTS:], labels)
        remaining_probes = probes[:-_SCOUTS]
        for batch in slice_by_weight(
            self._sets.lengths[remaining_probes] + self._points.shape[1], _PROBE_WEIGHT
        ):
            yield from self._descend(self._root, remaining_probes[batch], labels)

    def _load(self, rows: np.ndarray) -> _Node:
        """Bulk-load the tree top-down, splitting each node on its widest dimension, including set size."""
        points = self._points[rows]
        sizes = self._sizes[rows]
        children = []
        if len(rows) > _LEAF_POINTS:
            spread = np.ptp(points, axis=0)
            split_key = (
                sizes if np.ptp(sizes) > spread.max() else points[:, spread.argmax()]
            )
            n_children = min(_FANOUT, -(-len(rows) // _LEAF_POINTS))
            children = [
                self._load(part)
                for part in np.array_split(rows[np.argsort(split_key)], n_children)
            ]
        return _Node(points.max(axis=0), sizes.min(), sizes.max(), rows, children)

    def _descend(
        self, node: _Node, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[Pairs]:
        probes = probes[self._sizes[probes] >= node.smallest]
        max_overlaps = (
            np.minimum(self._points[probes], node.corner)
            .sum(axis=1, dtype=np.int64)
            .clip(max=node.largest)
        )
        probes = probes[
            self._reaches(max_overlaps, self._sizes[probes] + node.smallest)
        ]
        if not len(probes):
            return
        for child in node.children:
            yield from self._descend(child, probes, labels)
        if not node.children:
            yield from self._search_leaf(node.rows, probes, labels)

    def _search_leaf(
        self, members: np.ndarray, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[Pairs]:
        eligible = (members < probes[:, None]) & (
            labels[members] != labels[probes, None]
        )
        probe_mask = eligible.any(axis=1)
        member_mask = eligible.any(axis=0)
        probes = probes[probe_mask]
        members = members[member_mask]
        eligible = eligible[probe_mask][:, member_mask]
        max_overlaps = np.minimum(
            self._points[probes, None], self._points[members]
        ).sum(axis=2, dtype=np.uint32)
        may_match = self._reaches(
            max_overlaps.astype(np.int64),
            self._sizes[probes, None] + self._sizes[members],
        )
        probe_indices, member_indices = np.nonzero(eligible & may_match)
        if len(probe_indices):
            yield probes[probe_indices], members[member_indices]

    def _reaches(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator
            >= (size_sum - overlap) * self._threshold.numerator
        )

    def _overlaps(self, probes: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes using bitmaps over the members' elements."""
        elements = np.sort(self._sets.take(np.flatnonzero(np.bincount(members))).values)
        elements = elements[find_run_starts(elements)]
        rows = np.flatnonzero(np.bincount(np.concatenate([probes, members])))
        sets = self._sets.take(rows)
        bits = np.zeros((len(rows), len(elements) // 64 * 64 + 64), bool)
        bits[sets.owners(), find(elements, sets.values)] = True
        bits[:, len(elements)] = False
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        intersections = (
            bitmaps[np.searchsorted(rows, probes)]
            & bitmaps[np.searchsorted(rows, members)]
        )
        return np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
