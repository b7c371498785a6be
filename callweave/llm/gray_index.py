"""A hierarchical index for Hamming-distance search over 64-bit fingerprints.

Neighbours in Gray code order differ in few of their leading bits, so consecutive fingerprints share long
bit patterns. Each tree node stores the masked pattern common to all fingerprints in its subtree,
excluding bits already covered by an ancestor. A search accumulates the Hamming distance as it descends and
prunes a subtree once the distance exceeds the limit (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).
"""

from collections.abc import Iterator

import numpy as np

from callweave.llm.arrays import runs

FAN_OUT = 4

_VISITS_PER_STEP = 1 << 13


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's rank in the reflected binary Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> np.uint64(shift))
    return fingerprints


class GrayIndex:
    """An index of unsigned ``fingerprints`` that only compares fingerprints within the same cell."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.fingerprints = fingerprints[order]
        starts, sizes = runs(cells[order])
        self._cell_ends = np.repeat(starts + sizes, sizes)
        and_levels = _build_levels(np.bitwise_and, self.fingerprints)
        or_levels = _build_levels(np.bitwise_or, self.fingerprints)
        common_bits = [
            ~(all_set ^ any_set) for all_set, any_set in zip(and_levels, or_levels)
        ]
        parent_bits = [
            np.repeat(parent, FAN_OUT)[: len(child)]
            for child, parent in zip(common_bits, common_bits[1:])
        ]
        masks = [
            child & ~parent for child, parent in zip(common_bits, parent_bits)
        ] + common_bits[-1:]
        self._patterns = list(map(_group_by_parent, and_levels))
        self._masks = list(map(_group_by_parent, masks))
        self.nodes_visited = 0

    def components(self, max_distance: int) -> np.ndarray:
        """Label each of ``self.fingerprints`` with the lowest index in its connected component.

        Subtrees already contained in the query's component are also pruned, so a dense cluster of
        near-duplicates costs far less than an all-pairs comparison.
        """
        roots = np.arange(len(self.fingerprints))
        queries = np.flatnonzero(self._cell_ends > roots + 1)
        adjacent_distances = np.bitwise_count(
            self.fingerprints[queries] ^ self.fingerprints[queries + 1]
        )
        matches = queries[adjacent_distances <= max_distance]
        roots = _merge(roots, matches, matches + 1)
        common_roots = _compute_common_leaders(roots)
        zeros = np.zeros_like(queries)
        stack = list(
            _batch_visits(len(self._masks) - 1, queries, zeros, zeros.astype(np.uint8))
        )
        while stack:
            level, *visits = stack.pop()
            queries, nodes, distances = self._close_children(
                level, *visits, max_distance
            )
            unmerged = np.flatnonzero(
                common_roots[level].take(nodes) != roots.take(queries)
            )
            queries = queries.take(unmerged)
            nodes = nodes.take(unmerged)
            if level:
                stack += _batch_visits(
                    level - 1, queries, nodes, distances.take(unmerged)
                )
            elif len(unmerged):
                roots = _merge(roots, queries, nodes)
                common_roots = _compute_common_leaders(roots)
        return roots

    def _close_children(
        self,
        level: int,
        queries: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, ...]:
        """Find child nodes within ``max_distance`` that contain fingerprints after the query in its cell."""
        diff_bits = self._patterns[level].take(
            parents, axis=1
        ) ^ self.fingerprints.take(queries)
        distances = distances + np.bitwise_count(
            diff_bits & self._masks[level].take(parents, axis=1)
        )
        children = parents * FAN_OUT + np.arange(FAN_OUT)[:, None]
        subtree_size = FAN_OUT**level
        first = (queries + 1) // subtree_size
        last = (self._cell_ends.take(queries) - 1) // subtree_size
        in_range = (children >= first) & (children <= last)
        self.nodes_visited += np.count_nonzero(in_range)
        matches = np.flatnonzero(in_range & (distances <= max_distance))
        return (
            np.tile(queries, FAN_OUT).take(matches),
            children.take(matches),
            distances.take(matches),
        )


def _group_by_parent(nodes: np.ndarray) -> np.ndarray:
    """Reshape a level's nodes to one column per parent so that sibling comparisons can be vectorized."""
    return np.pad(nodes, (0, -len(nodes) % FAN_OUT)).reshape(-1, FAN_OUT).T.copy()


def _compute_common_leaders(roots: np.ndarray) -> list[np.ndarray]:
    """Return the component root shared by all fingerprints under each node, or -1 if their roots differ."""
    bounds = zip(_build_levels(np.minimum, roots), _build_levels(np.maximum, roots))
    return [
        np.where(min_root == max_root, min_root, -1) for min_root, max_root in bounds
    ]


def _build_levels(reducer: np.ufunc, leaves: np.ndarray) -> list[np.ndarray]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            reducer.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT))
        )
    return levels


def _batch_visits(level: int, *visits: np.ndarray) -> Iterator[tuple]:
    for start in range(0, len(visits[0]), _VISITS_PER_STEP):
        yield level, *(array[start : start + _VISITS_PER_STEP] for array in visits)


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each pair and compress paths so every element points directly to its root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
