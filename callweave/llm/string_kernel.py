"""Gap-weighted subsequence kernel and the packed sentence representation it operates on.

Two strings are similar if they share subsequences of ``ORDER`` characters. These need not be
contiguous: each skipped character, up to ``MAX_GAPS``, multiplies an occurrence's weight by ``DECAY``
(Lodhi et al., "Text Classification using String Kernels", 2002). A word with inserted characters
thus stays close to the original. Bounding the gaps lets the subsequences be enumerated and hashed, so
any weighted sum of kernel values costs one pass over a text, however many strings it is compared with.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from callweave.llm.arrays import offsets, positions_within_runs, concat_ranges
from callweave.llm.words import (
    CODE_POINTS,
    Chunk,
    all_characters,
    lower_case_table,
    mix_hash,
)

ORDER = 5
MAX_GAPS = 2
DECAY = 0.7
SENTENCE_WORDS = 12

_SLOT_BITS = 19
_BUCKETS = ORDER << _SLOT_BITS
# Enough zeros between adjacent strings that no subsequence can span both.
_PADDING = MAX_GAPS + 1
_STRINGS_PER_BATCH = 1_000
_POSITIONS_PER_BATCH = 1 << 13
_STOP, _SPACE, _LINE_BREAK = 1, 2, 3
# Leetspeak substitutions: digits and symbols mapped to the letters they resemble.
_LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}


@dataclass(frozen=True)
class Strings:
    """Strings packed into one array of code points, each wrapped in spaces and followed by padding."""

    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, strings: list[str]) -> "Strings":
        """Pack strings that are already normalized."""
        padded = [f" {string} " + "\0" * _PADDING for string in strings]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        return cls(codes, offsets(list(map(len, padded)))[:-1])

    def text(self, index: int) -> str:
        """Decode the string at ``index``."""
        end = (
            self.starts[index + 1] if index + 1 < len(self.starts) else len(self.codes)
        )
        return (
            self.codes[self.starts[index] : end]
            .tobytes()
            .decode("utf-32-le")
            .strip(" \0")
        )

    def evaluate(self, expansion: np.ndarray) -> np.ndarray:
        """Return each string's weighted sum of kernel values, given the output of ``Landmarks.expand``."""
        totals = np.zeros((MAX_GAPS + 1, len(self.codes)), np.float32)
        for start in range(0, len(self.codes), _POSITIONS_PER_BATCH):
            batch_totals = totals[:, start : start + _POSITIONS_PER_BATCH]
            for buckets, gaps in _hash_subsequences(
                self.codes[start:], batch_totals.shape[1]
            ):
                batch_totals[gaps] += expansion.take(buckets, mode="clip")
        return DECAY ** np.arange(MAX_GAPS + 1) @ np.add.reduceat(
            totals, self.starts, axis=1
        )


@dataclass(frozen=True)
class Sentences(Strings):
    """The sentences of a chunk, with each sentence's source row and each word's start offset."""

    rows: np.ndarray
    word_starts: np.ndarray

    @classmethod
    def split(cls, chunk: Chunk) -> "Sentences":
        """Split a chunk into sentences after applying ``_normalize_letters`` and merging spaced-out letters.

        A sentence ends at a line break, at ".", "!" or "?" before whitespace, or at ``SENTENCE_WORDS`` words.
        """
        normalized = _normalize_letters(chunk.codes)
        char_types = _build_delimiter_table().take(chunk.codes)
        spaces = np.flatnonzero(char_types >= _SPACE)
        is_letter = normalized != 0
        lengths = np.diff(np.cumsum(is_letter, dtype=np.int32)[spaces], prepend=0)
        is_sentence_end = (char_types[spaces] == _LINE_BREAK) | (
            char_types[spaces - 1] == _STOP
        )
        word_ids = np.flatnonzero(lengths)
        lengths = lengths[word_ids]
        segment_ids = offsets(is_sentence_end)[word_ids]
        ends = spaces[word_ids]
        piece_ids = np.searchsorted(chunk.bounds, ends, side="right") - 1
        is_new_word = np.ones(len(word_ids), bool)
        is_new_word[1:] = (
            (lengths[1:] > 1) | (lengths[:-1] > 1) | (piece_ids[1:] != piece_ids[:-1])
        )
        letters, lengths = _collapse_repeated_letters(
            normalized[is_letter], offsets(lengths)[:-1][is_new_word]
        )
        is_first = positions_within_runs(segment_ids[is_new_word]) % SENTENCE_WORDS == 0
        is_last = np.roll(is_first, -1)
        bounds = offsets(is_first + lengths + 1 + is_last * _PADDING)
        codes = np.full(bounds[-1], ord(" "), np.uint32)
        codes[concat_ranges(bounds[:-1] + is_first, lengths)] = letters
        codes[bounds[1:][is_last, None] - np.arange(1, _PADDING + 1)] = 0
        return cls(
            codes,
            bounds[:-1][is_first],
            chunk.rows[piece_ids[is_new_word][is_first]],
            bounds[:-1] + is_first,
        )

    @property
    def words(self) -> Strings:
        """A view of the same code points, split at the space before each word."""
        return Strings(self.codes, self.word_starts - 1)

    def evaluate_without_echoes(self, expansion: np.ndarray) -> np.ndarray:
        """Like ``evaluate``, but skip any word with the same letters as the next word in its sentence.

        Otherwise, repeating a word that only resembles an insult could score as high as a real insult.
        """
        char_hashes = np.where(
            self.codes > ord(" "),
            _build_slot_tables()[0].take(self.codes, mode="wrap"),
            0,
        )
        word_signatures = np.add.reduceat(char_hashes, self.word_starts)
        first_words = np.searchsorted(self.word_starts, self.starts)
        keep_mask = word_signatures != np.roll(word_signatures, -1)
        keep_mask[first_words - 1] = True
        return np.add.reduceat(self.words.evaluate(expansion) * keep_mask, first_words)


class Landmarks:
    """Nyström kernel approximation that projects strings onto the span of a few landmark strings."""

    def __init__(self, strings: list[str]):
        self._count = len(strings)
        string_ids, buckets, weights = _extract_subsequence_features(
            Strings.of(strings)
        )
        unique_keys, inverse = np.unique(
            buckets * self._count + string_ids, return_inverse=True
        )
        self._buckets, self._owners = np.divmod(unique_keys, self._count)
        self._weights = np.bincount(inverse, weights)
        self._used = np.zeros(_BUCKETS, bool)
        self._used[self._buckets] = True
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(strings))
        is_significant = eigenvalues > 1e-8 * eigenvalues.max(initial=1)
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def kernel(self, strings: list[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per string and one column per landmark."""
        string_ids, buckets, weights = _extract_subsequence_features(
            Strings.of(strings)
        )
        string_ids, buckets, weights = (
            array[self._used[buckets]] for array in (string_ids, buckets, weights)
        )
        starts, ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        entries = concat_ranges(starts, ends - starts)
        cell_ids = (
            np.repeat(string_ids, ends - starts) * self._count + self._owners[entries]
        )
        products = np.repeat(weights, ends - starts) * self._weights[entries]
        return np.bincount(cell_ids, products, len(strings) * self._count).reshape(
            len(strings), self._count
        )

    def features(self, strings: list[str]) -> np.ndarray:
        """Return feature vectors whose inner products approximate the kernel."""
        starts = range(0, max(len(strings), 1), _STRINGS_PER_BATCH)
        batches = (strings[start : start + _STRINGS_PER_BATCH] for start in starts)
        return np.vstack(
            [
                (self.kernel(batch) @ self._whitening).astype(np.float32)
                for batch in batches
            ]
        )

    def expand(self, weights: np.ndarray) -> np.ndarray:
        """Convert weights on ``features`` to one weight per subsequence bucket, for ``Strings.evaluate``."""
        contributions = self._weights * (self._whitening @ weights)[self._owners]
        return np.bincount(self._buckets, contributions, _BUCKETS + 1).astype(
            np.float32
        )


def insert_gaps(word: str, position: int, count: int = 1) -> str:
    """Insert ``count`` gap characters at ``position``. They match nothing and can only be skipped."""
    return word[:position] + "\0" * count + word[position:]


def _normalize_letters(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, decode leetspeak characters adjacent to a letter, and zero out everything else."""
    normalized = lower_case_table(digits=False).take(codes)
    replacements = _build_lookalike_table().take(codes)
    candidates = np.flatnonzero(replacements)
    in_word_positions = candidates[
        (normalized[candidates - 1] | normalized[candidates + 1]) != 0
    ]
    normalized[in_word_positions] = replacements[in_word_positions]
    return normalized


def _collapse_repeated_letters(
    letters: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop consecutive duplicate letters within each word; return the letters and new word lengths."""
    keep_mask = letters != np.roll(letters, 1)
    keep_mask[word_starts] = True
    return letters[keep_mask], np.add.reduceat(keep_mask, word_starts, dtype=np.int32)


def _hash_subsequences(
    codes: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield, per gap pattern, the subsequence buckets at the first ``count`` positions and the gap count.

    A subsequence that includes padding gets an out-of-range bucket index.
    """
    padded = np.append(
        codes[: count + ORDER + MAX_GAPS], np.zeros(ORDER + MAX_GAPS, np.intp)
    )
    hashes = [table.take(padded, mode="wrap") for table in _build_slot_tables()]
    prefixes = [(hashes[0][:count], 1, 0)]
    while prefixes:
        buckets, length, gaps = prefixes.pop()
        if length == ORDER:
            yield buckets, gaps
            continue
        for total_gaps in range(gaps, MAX_GAPS + 1):
            prefixes.append(
                (
                    buckets + hashes[length][length + total_gaps :][:count],
                    length + 1,
                    total_gaps,
                )
            )


def _extract_subsequence_features(strings: Strings) -> tuple[np.ndarray, ...]:
    """Return the string index, hash bucket and weight of every subsequence."""
    string_ids = np.repeat(
        np.arange(len(strings.starts)),
        np.diff(strings.starts, append=len(strings.codes)),
    )
    features = []
    for buckets, gaps in _hash_subsequences(strings.codes, len(string_ids)):
        valid = np.flatnonzero(buckets < _BUCKETS)
        features.append(
            (string_ids[valid], buckets[valid], np.full(len(valid), DECAY**gaps))
        )
    return tuple(map(np.concatenate, zip(*features)))


@cache
def _build_delimiter_table() -> np.ndarray:
    table = np.char.isspace(all_characters()) * np.uint8(_SPACE)
    table[list(map(ord, ".!?"))] = _STOP
    table[list(map(ord, "\n。！？"))] = _LINE_BREAK
    return table


@cache
def _build_lookalike_table() -> np.ndarray:
    table = np.zeros(CODE_POINTS, np.uint8)
    table[list(map(ord, _LOOKALIKES))] = list(map(ord, _LOOKALIKES.values()))
    return table


@cache
def _build_slot_tables() -> np.ndarray:
    """Build lookup tables of each character's contribution to the bucket index, per subsequence position."""
    keys = np.arange(ORDER << 16, dtype=np.uint64).reshape(ORDER, -1)
    tables = (
        mix_hash(mix_hash(keys + np.uint64(1))) >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)
    tables[:, 0] = _BUCKETS
    return tables
