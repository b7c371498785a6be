"""Tests for text chunking and word hashing."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from callweave.llm.words import PIECE_CHARS, chunk_texts, word_hashes
from tests.llm.support import generate_text


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abÄäß1 .\n😀中"), max_size=5))
def test_words_and_hashes_map_one_to_one(texts):
    expected = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    hashes = word_hashes(texts)
    assert list(map(len, hashes)) == list(map(len, expected))
    pairs = {
        (word, int(word_hash))
        for words_and_hashes in zip(expected, hashes)
        for word, word_hash in zip(*words_and_hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_bounded_chunks_fully_cover_long_texts():
    texts = [generate_text(1, 100_000), "x" * 3 * PIECE_CHARS, None]
    covered_chars = np.zeros(3, int)
    for chunk in chunk_texts(texts):
        assert len(chunk.codes) <= 2 * PIECE_CHARS + 1
        np.add.at(covered_chars, chunk.rows, np.diff(chunk.bounds) - 1)
    assert covered_chars.tolist() == [len(texts[0]), len(texts[1]), 0]
    assert len(word_hashes(texts)[0]) == 100_000
