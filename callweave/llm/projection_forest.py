"""A forest of random-projection spill trees over unit vectors.

Each node splits its vectors by the sign of a random projection, and those close to zero go to both
children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004). Nodes
at the same level share a direction (Hyvönen et al., "Fast Nearest Neighbor Search through Sparse Random
Projections and Voting", 2016). A forest is therefore fully determined by its seed and shape. As a result, the
probability that two vectors collide in a leaf depends only on their angle, not on the rest of the data, and
any task can determine a pair's first collision, so pairs are deduplicated without being emitted.

Trees are organized into groups (``groves``) that share their upper levels (``trunk``). The nodes at the
bottom of the trunk are the cells, which Spark uses as shuffle keys. Each tree has its own lower levels
(``crown``), which are evaluated locally within the task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log, sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from callweave.llm.arrays import runs

TREES_PER_GROVE = 8
# Minimum number of shared levels, so that even a table that fits in one cell is processed in parallel.
MIN_TRUNK = 3

# Quantization scales for vectors and directions. Projections are then integer-valued, so they are
# identical in every task regardless of the summation order in the matrix product.
_VECTOR_STEPS, _DIRECTION_STEPS = 2.0**20, 2.0**10
_NORMAL = NormalDist()


class BranchMasks(NamedTuple):
    """Bitmasks per tree and vector, marking the levels where it branches only ``left`` or only ``right``."""

    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class Forest:
    """A forest of ``groves`` tree groups, each with ``trunk`` shared levels and ``crown`` per-tree levels.

    ``spill`` is the fraction of vectors sent to both children at each split.
    """

    groves: int
    trunk: int
    crown: int
    spill: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_rows: int,
        cell_rows: int,
        leaf_rows: int,
        spill: float,
        cosine: float,
        recall: float,
    ) -> "Forest":
        """Return a forest with enough tree groups to find a pair at ``cosine`` with probability ``recall``."""
        shared_depth, total_depth = (
            ceil(log(max(num_rows / size, 1), 2 / (1 + spill)))
            for size in (cell_rows, leaf_rows)
        )
        shared_depth = max(shared_depth, MIN_TRUNK)
        local_depth = max(total_depth - shared_depth, 1)
        collision_prob = 1 - _separation_probability(cosine, spill)
        group_miss_prob = 1 - collision_prob**shared_depth * (
            1 - (1 - collision_prob**local_depth) ** TREES_PER_GROVE
        )
        num_groups = (
            ceil(log(1 - recall, group_miss_prob))
            if group_miss_prob > 1 - recall
            else 1
        )
        return cls(num_groups, shared_depth, local_depth, spill)

    def turns(self, unit_vectors: np.ndarray) -> BranchMasks:
        """Compute branch masks by projecting ``unit_vectors`` onto each tree's direction at every level."""
        quantized = np.rint(unit_vectors * _VECTOR_STEPS)
        margin = (
            _NORMAL.inv_cdf(0.5 + self.spill / 2) * _VECTOR_STEPS * _DIRECTION_STEPS
        )
        level_bits = 1 << np.arange(self.trunk + self.crown)
        masks = BranchMasks(
            *np.empty((2, self.groves * TREES_PER_GROVE, len(unit_vectors)), np.int64)
        )
        for grove in range(self.groves):
            projections = (
                _generate_projection_directions(self, grove, unit_vectors.shape[1])
                @ quantized.T
            )
            projections_by_tree = np.split(projections[self.trunk :], TREES_PER_GROVE)
            for tree, local_projections in enumerate(
                projections_by_tree, start=grove * TREES_PER_GROVE
            ):
                level_projections = np.vstack(
                    [projections[: self.trunk], local_projections]
                )
                masks.left[tree], masks.right[tree] = level_bits @ (
                    level_projections < -margin
                ), level_bits @ (level_projections > margin)
        return masks

    def cells(self, masks: BranchMasks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse each tree group's shared levels, yielding row indices and their non-negative cell ids."""
        for grove in range(self.groves):
            rows, nodes = _descend(masks, grove * TREES_PER_GROVE, range(self.trunk))
            yield rows, nodes * self.groves + grove

    def leaves(
        self, masks: BranchMasks, cell: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Split a ``cell`` into leaves, yielding (tree, leaf, sorted rows) for those with multiple vectors."""
        node, grove = divmod(cell, self.groves)
        for tree in range(grove * TREES_PER_GROVE, (grove + 1) * TREES_PER_GROVE):
            rows, leaves = _descend(
                masks, tree, range(self.trunk, self.trunk + self.crown)
            )
            for start, size in zip(*runs(leaves)):
                if size > 1:
                    yield tree, node | leaves[start], rows[start : start + size]


def filter_first_collisions(
    masks: BranchMasks, tree: int, leaf: int, pairs: np.ndarray
) -> np.ndarray:
    """Filter a leaf's ``pairs``, of shape (2, n), to those that collide in no earlier leaf of any tree."""
    # Within a tree, the first common leaf is reached by branching right only where either vector must.
    pairs = pairs[:, np.bitwise_or(*masks.right[tree][pairs]) == leaf]
    for left, right in zip(masks.left[:tree], masks.right[:tree]):
        if not pairs.size:
            break
        pairs = pairs[:, (left[pairs] & right[pairs[::-1]]).any(axis=0)]
    return pairs


def _descend(
    masks: BranchMasks, tree: int, levels: range
) -> tuple[np.ndarray, np.ndarray]:
    """Route all rows through ``levels`` and return row indices and node ids, sorted by node and row."""
    rows = np.arange(masks.left.shape[1])
    nodes = np.zeros_like(rows)
    for level in levels:
        to_left, to_right = (
            (mask[tree][rows] >> level) & 1 == 0 for mask in (masks.right, masks.left)
        )
        rows = np.concatenate([rows[to_left], rows[to_right]])
        nodes = np.concatenate([nodes[to_left], nodes[to_right] | 1 << level])
    return rows, nodes


@lru_cache(maxsize=4)
def _generate_projection_directions(
    forest: Forest, grove: int, width: int
) -> np.ndarray:
    shape = forest.trunk + TREES_PER_GROVE * forest.crown, width
    return np.rint(
        np.random.default_rng([forest.seed, grove]).standard_normal(shape)
        * _DIRECTION_STEPS
    )


def _separation_probability(
    cosine: float, spill: float, num_steps: int = 2_000
) -> float:
    """Estimate the probability that a single split separates two vectors.

    Their projections are normally distributed with correlation ``cosine``.
    """
    margin = _NORMAL.inv_cdf(0.5 + spill / 2)
    conditional_std = sqrt(max(1 - cosine**2, 1e-12))
    tail_quantiles = (
        _NORMAL.inv_cdf(1 - (step + 0.5) / num_steps * (1 - spill) / 2)
        for step in range(num_steps)
    )
    return (
        (1 - spill)
        * sum(
            _NORMAL.cdf(-(margin + cosine * z) / conditional_std)
            for z in tail_quantiles
        )
        / num_steps
    )
