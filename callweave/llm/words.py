"""Vectorized character and word processing for batches of texts, in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from callweave.llm.arrays import offsets

PIECE_CHARS = 1 << 17
CODE_POINTS = 0x110000

_BREAK_SEARCH_CHARS = 1 << 12
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Chunk:
    """Text pieces concatenated into one array of code points, with a newline after each piece."""

    codes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, row_indices: list[int], pieces: list[str]) -> "Chunk":
        """Build a chunk from ``pieces``; ``row_indices`` holds the index of each piece's source text."""
        code_points = np.frombuffer(
            "\n".join([*pieces, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(
            code_points,
            offsets([len(piece) + 1 for piece in pieces]),
            np.array(row_indices),
        )

    def count_per_piece(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall within each piece. They must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a case-insensitive hash of each word (alphanumeric run) and the word count per piece."""
        lowercased = lower_case_table(digits=True).take(self.codes)
        in_word = np.concatenate(([False], lowercased != 0))
        starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        powers, inverse_powers = _hash_power_tables()
        hashes = (
            np.add.reduceat(lowercased * powers[: len(lowercased)], starts)
            * inverse_powers[starts]
        )
        return mix_hash(hashes), self.count_per_piece(starts)


def chunk_texts(texts: Iterable[str | None], overlap: int = 0) -> Iterator[Chunk]:
    """Split texts into pieces and pack them into chunks, without truncation. A null text yields one empty piece.

    Consecutive pieces of a long text share ``overlap`` characters. Split points depend only on the text
    itself, so results are independent of how rows are batched.
    """
    row_indices, buffer, size = [], [], 0
    for row_index, text in enumerate(texts):
        for piece in _pieces(text or "", overlap):
            row_indices.append(row_index)
            buffer.append(piece)
            size += len(piece) + 1
            if size >= PIECE_CHARS:
                yield Chunk.of(row_indices, buffer)
                row_indices, buffer, size = [], [], 0
    if buffer:
        yield Chunk.of(row_indices, buffer)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """Return the hashes of each text's words."""
    parts = [[] for _ in texts]
    for chunk in chunk_texts(texts):
        hashes, counts = chunk.words()
        for row_index, part in zip(chunk.rows, np.split(hashes, np.cumsum(counts))):
            parts[row_index].append(part)
    return [np.concatenate(text_parts) for text_parts in parts]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each window of ``n`` consecutive word hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = (
            combined * np.uint64(_HASH_MULTIPLIER) + hashes[offset : offset + count]
        )
    return combined


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that any subset of their bits can be used as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables."""
    return np.arange(CODE_POINTS, dtype=np.uint32).view("U1")


@cache
def lower_case_table(*, digits: bool) -> np.ndarray:
    """Map letters, and optionally digits, to their lowercase code point and everything else to zero."""
    characters = all_characters()
    is_word_char = (
        np.char.isalnum(characters) if digits else np.char.isalpha(characters)
    )
    table = np.where(is_word_char, characters.view(np.uint32), np.uint32(0))
    for code_point in np.flatnonzero(
        is_word_char & (np.char.isupper(characters) | np.char.istitle(characters))
    ):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _pieces(text: str, overlap: int) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS:
        end = _find_break_before(text, start + PIECE_CHARS)
        yield text[start:end]
        start = _find_break_before(text, end - overlap) if overlap else end
    yield text[start:]


def _find_break_before(text: str, limit: int) -> int:
    """Return the last line boundary shortly before ``limit``, falling back to a word boundary, then ``limit``."""
    return next(
        filter(
            None,
            (text.rfind(sep, limit - _BREAK_SEARCH_CHARS, limit) + 1 for sep in "\n "),
        ),
        limit,
    )


@cache
def _hash_power_tables() -> tuple[np.ndarray, ...]:
    """Precompute powers of the multiplier and of its inverse modulo 2**64, one for each position in a chunk."""
    bases = _HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64)
    return tuple(
        np.cumprod(np.full(2 * PIECE_CHARS + 2, base, np.uint64)) for base in bases
    )
