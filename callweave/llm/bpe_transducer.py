"""Streaming byte-pair encoding and decoding with bounded state.

Future input can change existing tokens only through a chain of merges, each of which consumes the
left operand of the previous merge and ranks after it. The longest such chain in a merge list is its
sufficient lookahead: a token that ends at least that far before the end of the input is final
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import codecs
from collections.abc import Mapping, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)).difference(_PRINTABLE))
BYTE_LETTERS = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]


class MergeList:
    """The ranked merges of a byte-level vocabulary. An optional ``end_of_word_suffix`` marks a word's last token."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._inner_ids = [vocabulary[char] for char in BYTE_LETTERS]
        self._final_ids = [
            vocabulary[char + end_of_word_suffix] for char in BYTE_LETTERS
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[left + right] for left, right in merges]
        self.token_bytes = dict.fromkeys(self._inner_ids + self._final_ids, 1)
        for (left, right), merged in zip(self._ranks, self._merged_ids, strict=True):
            if (
                merged in self.token_bytes
                or left not in self.token_bytes
                or right not in self.token_bytes
            ):
                raise ValueError(
                    "every merge must make a new token from tokens that exist before it"
                )
            self.token_bytes[merged] = self.token_bytes[left] + self.token_bytes[right]
        # The last byte read is also unstable, since it may turn out to end the word.
        self.lookahead = self._longest_chain() + 1

    def apply(self, data: bytes, *, ends_word: bool) -> list[int]:
        """Tokenize one window, merging the lowest-rank pair first and breaking ties from the left."""
        tokens = [self._inner_ids[byte] for byte in data]
        if ends_word and data:
            tokens[-1] = self._final_ids[data[-1]]
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge_rank)), no_merge_rank]
        while (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._merged_ids[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
            if index + 1 < len(tokens):
                ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
        return tokens

    def _longest_chain(self) -> int:
        """Return the maximum number of bytes a change can propagate to the left.

        A merge can be affected once any prefix token of its right operand is unstable, which in turn
        makes its left operand unstable.
        """
        distance_by_token, left_operands = {}, {}
        for (left, right), merged in zip(self._ranks, self._merged_ids):
            distance, prefix = 0, right
            while prefix is not None:
                distance = max(distance, distance_by_token.get(prefix, 0))
                prefix = left_operands.get(prefix)
            distance_by_token[left] = max(
                distance_by_token.get(left, 0), distance + self.token_bytes[left]
            )
            left_operands[merged] = left
        return max(distance_by_token.values(), default=0)


class Transducer:
    """Incrementally encodes a word's bytes into tokens, buffering at most twice the lookahead."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the tokens that have become stable."""
        lookahead = self._merges.lookahead
        stable_tokens = []
        unread = memoryview(data)
        while len(unread) > (free_bytes := 2 * lookahead - len(self.pending)):
            window = self.pending + unread[:free_bytes]
            unread = unread[free_bytes:]
            consumed = 0
            for token in self._merges.apply(window, ends_word=False):
                if consumed >= lookahead:
                    break
                stable_tokens.append(token)
                consumed += self._merges.token_bytes[token]
            self.pending = window[consumed:]
        self.pending += unread
        return stable_tokens

    def finish(self) -> list[int]:
        """End the current word and return its remaining tokens."""
        remaining, self.pending = self.pending, b""
        return self._merges.apply(remaining, ends_word=True)


def build_decode_table(
    id_to_bytes: Mapping[int, bytes], separator: bytes = b""
) -> pa.BinaryArray:
    """Build a lookup table of output bytes by token id, with a trailing empty entry for out-of-range ids."""
    ids = range(max(id_to_bytes) + 2)
    return pa.array(
        [
            separator + id_to_bytes[token_id] if token_id in id_to_bytes else b""
            for token_id in ids
        ]
    )


class StreamDecoder:
    """Incrementally decodes token ids into text, buffering at most one incomplete character.

    ``decode_table`` must come from ``build_decode_table`` with the same ``separator``. Invalid UTF-8 bytes
    become U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, decode_table: pa.BinaryArray, separator: bytes = b""):
        self._spellings = decode_table
        self._separator = separator
        self._started = False
        self.pending = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Consume more token ids and return the fully decoded characters."""
        indices = np.minimum(
            np.asarray(ids).astype(np.uint32), len(self._spellings) - 1
        )
        token_bytes = self._spellings.take(indices)
        data = token_bytes.buffers()[-1][: token_bytes.total_values_length].to_pybytes()
        if data and not self._started:
            self._started, data = True, data.removeprefix(self._separator)
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete character becomes U+FFFD."""
        remaining, self._started, self.pending = self.pending, False, b""
        return remaining.decode(errors="replace")
