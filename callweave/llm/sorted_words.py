"""Find words at Levenshtein distance 1 from a query by scanning a sorted list.

Row ``d`` of the edit distance matrix between a word and the query depends only on the word's first ``d``
characters. Adjacent words in a sorted list share long prefixes, so the scan reuses the rows for the longest
common prefix (LCP) and computes only the rest. With at most one edit, each row is a band of three cells.
Once all three exceed one, no word with that prefix can match, and the scan skips all such words.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

_DISTANCE_CAP = 2


class SortedWords:
    """An index of distinct words in ascending order. ``rows_computed`` counts matrix rows across all scans."""

    def __init__(self, words: Sequence[str]):
        self._words = words
        # Each word's LCP length with its predecessor, and a skip pointer to the next word with a shorter LCP.
        self._shared = [0, *(len(commonprefix(pair)) for pair in pairwise(words)), 0]
        self._next_shorter = [len(words)] * len(self._shared)
        for index in reversed(range(1, len(words))):
            self._next_shorter[index] = self._past(index, max(self._shared[index], 1))
        self.rows_computed = 0

    def one_edit_from(self, query: str) -> Iterator[int]:
        """Yield the indices of words exactly one insertion, deletion or substitution away from ``query``."""
        padded = (None, *query, None, None, None)
        rows = [(_DISTANCE_CAP, 0, 1)]
        index = 0
        while index < len(self._words):
            word = self._words[index]
            del rows[self._shared[index] + 1 :]
            lower_diag, main_diag, upper_diag = rows[-1]
            for depth in range(len(rows) - 1, len(word)):
                character = word[depth]
                lower_diag = min(
                    lower_diag + (character != padded[depth]), main_diag + 1
                )
                main_diag = min(
                    main_diag + (character != padded[depth + 1]),
                    upper_diag + 1,
                    lower_diag + 1,
                )
                upper_diag = min(
                    upper_diag + (character != padded[depth + 2]), main_diag + 1
                )
                self.rows_computed += 1
                if min(lower_diag, main_diag, upper_diag) >= _DISTANCE_CAP:
                    index = self._past(index, depth + 1)
                    break
                rows.append((lower_diag, main_diag, upper_diag))
            else:
                length_diff = len(query) - len(word)
                if abs(length_diff) <= 1 and rows[-1][length_diff + 1] == 1:
                    yield index
                index += 1

    def _past(self, index: int, prefix_length: int) -> int:
        """Return the next index whose word does not share this word's first ``prefix_length`` characters."""
        index += 1
        while self._shared[index] >= prefix_length:
            index = self._next_shorter[index]
        return index
