"""Tests comparing the streaming tokenizer with the reference ``tokenizers`` library."""

import hashlib
import json
import random
import struct
from functools import cache

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from callweave.llm.bpe import Tokenizer, decode_documents, encode_documents
from callweave.llm.bpe_transducer import BYTE_LETTERS, MergeList, Transducer
from callweave.llm.queries import read_table, token_digests
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import get_env_folder_or_skip, sort_rows, collect_sorted_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *"'rels!  \n\t\x1c\x85\xa0aZ7½ΣİẞÅ😀中",
    *[
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
        "\u11a8",
        "\u1c89",
        "\u1df6",
        "'re",
        "'ll",
        "ing",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "internationalization",
        "!!!!!!!!!!!!",
        " " * 12,
    ],
]


@cache
def loaded(name):
    path = str(get_env_folder_or_skip("TOKENIZER_DIR") / name)
    return path, Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def make_merge_list(merges):
    tokens = [*BYTE_LETTERS, *(left + right for left, right in merges)]
    return MergeList({token: token_id for token_id, token in enumerate(tokens)}, merges)


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=400, deadline=None)
@given(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
    st.integers(1, 20),
)
def test_encoding_matches_reference_for_any_chunk_size(name, text, chunk_chars):
    _, tokenizer, reference = loaded(name)
    expected = pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
    assert (
        b"".join(tokenizer.encode(text))
        == b"".join(tokenizer.encode(text, chunk_chars))
        == expected
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 51_000), max_size=20))
def test_incremental_decoding_matches_reference(name, ids):
    _, tokenizer, reference = loaded(name)
    decoder, text = tokenizer.decoder(), ""
    for token_id in ids:
        text += decoder.feed([token_id])
        assert len(decoder.pending) <= 3
    assert text + decoder.finish() == reference.decode(ids, skip_special_tokens=False)


def test_lookahead_covers_merge_chain_that_depends_on_last_byte():
    letters = "abcdefgh"
    chain = make_merge_list(
        [(left, right) for left, right in zip(letters[-2::-1], letters[::-1])]
    )
    assert (
        chain.apply(b"abcdefg", ends_word=False)[0]
        != chain.apply(b"abcdefgh", ends_word=False)[0]
    )
    assert chain.lookahead == 8
    assert make_merge_list(list(zip(letters, letters[1:]))).lookahead == 2


@pytest.mark.parametrize("seed", range(40))
def test_streaming_matches_batch_encoding_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 2 + seed % 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    merge_list = make_merge_list(merges)
    word = "".join(rng.choices(tokens, k=400)).encode()
    transducer = Transducer(merge_list)
    emitted = []
    for byte in word:
        emitted += transducer.feed(bytes([byte]))
        assert len(transducer.pending) <= 2 * merge_list.lookahead
    assert emitted and emitted + transducer.finish() == merge_list.apply(
        word, ends_word=True
    )


def test_rejects_non_streamable_tokenizer_definitions():
    with pytest.raises(ValueError, match="exist before"):
        make_merge_list([("ab", "c"), ("a", "b")])
    definition = json.loads(loaded(WORDS)[2].to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(json.dumps(definition))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_edge_case_rows_match_reference(spark, name):
    path, _, reference = loaded(name)
    long_word = "".join(filter(str.isalpha, generate_text(2, 20_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "Hé 😀<|endoftext|>"),
        (3, "Hé 😀<|endoftext|>"),
        (None, " \n"),
        (4, long_word),
    ]
    rows.append((5, generate_text(3, 40_000)))
    docs = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "token_ids", "decoded"
    )
    result = decode_documents(encode_documents(docs, path), path)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_tokens", "token_ids", "decoded"
    ) == sort_rows(expected)


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    path, _, reference = loaded(WORDS)
    ids = reference.encode("Größe 😀!", add_special_tokens=False).ids
    encoded = spark.createDataFrame(
        [([*ids, None, 99_999],), (None,)], "token_ids array<int>"
    )
    assert collect_sorted_rows(
        decode_documents(encoded, path, readable=True), "decoded"
    ) == [("",), ("größe 😀! ",)]


def test_empty_input_returns_no_rows(spark):
    path = loaded(WORDS)[0]
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).count()
        == 0
    )


def test_token_digests_match_reference(spark, sample_dir):
    reference, expected = loaded(WORDS)[2], []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(token_digests(spark, sample_dir)) == expected
