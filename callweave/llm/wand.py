"""An inverted index that uses block-max WAND to find all items that meet a score threshold.

Each query keeps a cursor in the posting list of each of its terms. The per-list maximum weights give
the pivot, the first item that could reach the threshold. The maximum weights of the blocks around
the pivot then determine whether to score it or advance the cursors past those blocks (Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These steps are vectorized
across all queries in a batch.
"""

import numpy as np

from callweave.llm.arrays import positions_within_runs, runs

BLOCK_POSTINGS = 16


class BlockMaxIndex:
    """An index of postings, each consisting of a 64-bit term hash, an item id and a positive weight."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block: int = BLOCK_POSTINGS,
    ):
        self._terms, list_ids = np.unique(terms, return_inverse=True)
        # Every posting list ends with a zero-weight sentinel whose item id is one past the maximum.
        self._end = int(items.max(initial=0)) + 1
        sentinel_list_ids = np.arange(len(self._terms))
        keys = np.concatenate(
            [self._key(list_ids, items), self._key(sentinel_list_ids, self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.append(weights, np.zeros(len(sentinel_list_ids)))[order]
        list_ids, self._items = np.divmod(self._keys, self._end + 1)
        self._list_maxima = np.maximum.reduceat(self._weights, runs(list_ids)[0])
        block_starts = np.flatnonzero(positions_within_runs(list_ids) % block == 0)
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)
        # Most terms in a text are not indexed; a sparse bitmap filter rejects them with a single probe.
        self._shift = np.uint64(59 - len(self._terms).bit_length())
        self._may_hold = np.zeros(1 << (64 - int(self._shift)), bool)
        self._may_hold[self._terms >> self._shift] = True
        self.items_scored = 0

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``terms`` found in the index, and their posting list ids."""
        positions = np.flatnonzero(
            self._may_hold.take((terms >> self._shift).view(np.int64))
        )
        list_ids = np.searchsorted(self._terms, terms[positions])
        found = self._terms.take(list_ids, mode="clip") == terms[positions]
        return positions[found], list_ids[found]

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple]:
        """Return all ``(query, item, score)`` tuples with a score of at least ``threshold``.

        The two parallel arrays pair each query with its posting lists; duplicate pairs count once.
        """
        pairs = np.sort(queries * len(self._terms) + list_ids)
        queries, list_ids = np.divmod(pairs[runs(pairs)[0]], max(len(self._terms), 1))
        items, hits = self._items[self._seek(list_ids, 0)], []
        while len(queries):
            order = np.argsort(self._key(queries, items), kind="stable")
            queries, list_ids, items = queries[order], list_ids[order], items[order]
            pivots = self._pivots(queries, list_ids, items, threshold)
            queries, list_ids, items, pivots = (
                array[pivots < self._end]
                for array in (queries, list_ids, items, pivots)
            )
            starts, sizes = runs(queries)
            active = items <= pivots
            blocks = np.searchsorted(self._block_last_keys, self._key(list_ids, pivots))
            is_candidate = (
                np.add.reduceat(self._block_maxima[blocks] * active, starts)
                >= threshold
            )
            to_score = active & np.repeat(is_candidate, sizes)
            hits += self._score(
                queries[to_score], list_ids[to_score], pivots[to_score], threshold
            )
            block_ends = self._block_last_keys[blocks] - self._key(list_ids, 0) + 1
            next_candidates = np.minimum.reduceat(
                np.where(active, block_ends, items), starts
            )
            targets = np.where(
                is_candidate, pivots[starts] + 1, np.minimum(next_candidates, self._end)
            )
            items[active] = self._items[
                self._seek(list_ids[active], np.repeat(targets, sizes)[active])
            ]
        return hits

    def _pivots(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray,
        items: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return, per cursor, the first item where its query's summed upper bounds reach ``threshold``."""
        starts, sizes = runs(queries)
        upper_bounds = self._list_maxima[list_ids]
        cumulative = np.cumsum(upper_bounds)
        meets_threshold = (
            cumulative - np.repeat(cumulative[starts] - upper_bounds[starts], sizes)
            >= threshold
        )
        return np.repeat(
            np.minimum.reduceat(np.where(meets_threshold, items, self._end), starts),
            sizes,
        )

    def _score(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray,
        items: np.ndarray,
        threshold: float,
    ) -> list[tuple]:
        postings = self._seek(list_ids, items)
        starts = runs(queries)[0]
        scores = np.add.reduceat(
            self._weights[postings] * (self._items[postings] == items), starts
        )
        self.items_scored += len(scores)
        is_hit = scores >= threshold
        return list(
            zip(
                queries[starts][is_hit].tolist(),
                items[starts][is_hit].tolist(),
                scores[is_hit].tolist(),
            )
        )

    def _seek(self, list_ids: np.ndarray, items) -> np.ndarray:
        return np.searchsorted(self._keys, self._key(list_ids, items))

    def _key(self, list_ids: np.ndarray, items) -> np.ndarray:
        return list_ids * (self._end + 1) + items
