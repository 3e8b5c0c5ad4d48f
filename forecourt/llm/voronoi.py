"""Task-local Voronoi partitioning for the Jaccard similarity join (after Jacox and Samet, 2008).

Jaccard distance satisfies the triangle inequality. Pivots partition a region into Voronoi cells. If two sets within
radius r lie in different cells, each is at most 2r farther from the other's pivot than from its own. Each set is
therefore replicated to any lower-indexed cell whose 2r window contains it, so cells can be joined independently.

Every set has a bitmask, and two sets are compared only if their masks share no bit. Each recursion level uses two
bits. The first marks replicas, since pairs of replicas are handled elsewhere; this ensures each pair is examined exactly
once. When only connectivity matters, the second marks sets already known to be connected to the cell's pivot.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from forecourt.llm.texts import lengths_to_offsets, offsets_to_segment_ids, segment_sums
from forecourt.operators.components import local_connected_components

MAX_LEVELS = 31
# In dense regions the windows overlap, so partitioning would only replicate sets. These limits cap the fraction of a
# region's pairs left after a split and the cumulative replication factor across recursion levels.
MAX_REMAINING_PAIR_RATIO = 0.8
MAX_REPLICATION_FACTOR = 3.0

_NUM_PIVOTS = 8
_LEAF_SIZE = 8
# The last cell has a virtual pivot at this distance from every set. It holds the outliers that are far from all
# pivots and would otherwise fall in every window.
_OUTER_DISTANCE = 0.5
_EPSILON = 1e-9
_MAX_INCIDENCE_CELLS = 1 << 22


@dataclass(frozen=True)
class Cell:
    """A Voronoi cell's ``members`` and their updated ``masks``. ``settled`` flags those connected to the ``pivot``."""

    pivot: int
    members: np.ndarray
    masks: np.ndarray
    settled: np.ndarray


@dataclass(frozen=True)
class JaccardSpace:
    """Finds edges between sets whose Jaccard similarity is at least ``threshold``.

    If ``every_link`` is false, edges that do not change the connected components may be skipped.
    """

    threshold: Fraction
    every_link: bool

    def links(
        self,
        sets: Sequence[np.ndarray],
        masks: np.ndarray,
        level: int,
        replication_factor: float = 1.0,
    ) -> np.ndarray:
        """Return the edges among the sorted ``sets`` as a 2 x N index array, comparing pairs with disjoint masks."""
        if not _has_pending_pairs(masks):
            return np.empty((2, 0), np.int64)
        if len(sets) <= _LEAF_SIZE or level >= MAX_LEVELS:
            return self._compare_all(sets, masks)
        pivots = np.random.default_rng(level).choice(
            len(sets), _NUM_PIVOTS, replace=False
        )
        cells = list(self.cells(sets, masks, [sets[pivot] for pivot in pivots], level))
        cell_fractions = np.array(
            [
                len(cell.members) / len(sets)
                for cell in cells
                if _has_pending_pairs(cell.masks)
            ]
        )
        replication_factor *= cell_fractions.sum()
        if (
            cell_fractions @ cell_fractions > MAX_REMAINING_PAIR_RATIO
            or replication_factor > MAX_REPLICATION_FACTOR
        ):
            return self._compare_all(sets, masks)
        edges = []
        for cell in cells:
            cell_edges = self.links(
                [sets[member] for member in cell.members],
                cell.masks,
                level + 1,
                replication_factor,
            )
            pivot_edges = np.stack(
                np.broadcast_arrays(cell.members[cell.settled], pivots[cell.pivot])
            )
            edges += [cell.members[cell_edges], pivot_edges]
        return np.hstack(edges)

    def cells(
        self,
        sets: Sequence[np.ndarray],
        masks: np.ndarray,
        pivots: Sequence[np.ndarray],
        level: int,
    ) -> Iterator[Cell]:
        """Partition ``sets`` by nearest pivot, replicating those in an earlier cell's window. The outer cell has pivot -1."""
        window = 2 * float(1 - self.threshold) + _EPSILON
        pivot_pair_overlaps = _pivot_overlaps(pivots, pivots)
        selected = _select_separated_pivots(1 - np.divide(*pivot_pair_overlaps), window)
        intersection_sizes, union_sizes = _pivot_overlaps(sets, pivots)
        distances = np.column_stack(
            [
                1 - intersection_sizes[:, selected] / union_sizes[:, selected],
                np.full(len(sets), _OUTER_DISTANCE),
            ]
        )
        is_connected = np.zeros(distances.shape, bool)
        if not self.every_link:
            # An unselected pivot still connects its matching sets to the other pivots in its component.
            components = local_connected_components(
                len(pivots), np.array(np.nonzero(self._linked(*pivot_pair_overlaps)))
            )
            is_connected[:, :-1] = self._linked(intersection_sizes, union_sizes) @ (
                components[:, None] == components[selected]
            )
        nearest_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        for cell, pivot in enumerate([*selected, -1]):
            members = np.flatnonzero(
                (nearest_cells >= cell) & (distances[:, cell] <= min_distances + window)
            )
            bits = (nearest_cells[members] != cell) + 2 * is_connected[members, cell]
            yield Cell(
                pivot,
                members,
                masks[members] | bits << (2 * level),
                is_connected[members, cell],
            )

    def _linked(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            self.threshold.denominator * intersection_sizes
            >= self.threshold.numerator * union_sizes
        )

    def _compare_all(self, sets: Sequence[np.ndarray], masks: np.ndarray) -> np.ndarray:
        sizes = np.array([len(elements) for elements in sets])
        intersection_sizes = _pairwise_overlaps(sets)
        adjacency = self._linked(
            intersection_sizes, sizes[:, None] + sizes - intersection_sizes
        ) & (masks[:, None] & masks == 0)
        return np.array(np.nonzero(np.triu(adjacency, 1)))


def _has_pending_pairs(masks: np.ndarray) -> bool:
    return len(masks) > 1 and not np.bitwise_and.reduce(masks)


def _pivot_overlaps(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of each set with each pivot."""
    values = np.concatenate([np.empty(0, np.uint64), *sets])
    offsets = lengths_to_offsets([len(elements) for elements in sets])
    membership_masks = (
        pivot.take(np.searchsorted(pivot, values), mode="clip") == values
        for pivot in pivots
    )
    intersection_sizes = np.column_stack(
        [segment_sums(mask, offsets) for mask in membership_masks]
    )
    return (
        intersection_sizes,
        np.diff(offsets)[:, None]
        + [len(pivot) for pivot in pivots]
        - intersection_sizes,
    )


def _select_separated_pivots(distances: np.ndarray, window: float) -> list[int]:
    """Greedily select pivots more than ``window`` apart, most central first.

    If two pivots were any closer, one's entire cell would be replicated to the other's.
    """
    selected: list[int] = []
    for pivot in np.argsort(distances.sum(axis=1), kind="stable").tolist():
        if (distances[pivot, selected] > window).all():
            selected.append(pivot)
    return selected


def _pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying their incidence matrix by its transpose."""
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    keep_mask = is_shared[codes]
    rows = offsets_to_segment_ids(
        lengths_to_offsets([len(elements) for elements in sets])
    )[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = is_shared.sum()
    block_size = _MAX_INCIDENCE_CELLS // len(sets)
    for start in range(0, num_columns, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros(
            (len(sets), min(block_size, num_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
