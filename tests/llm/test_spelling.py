"""Tests for edit-distance search over sorted words and spelling variant grouping. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from callweave.llm.queries import read_table, spelling_variants
from callweave.llm.sorted_words import SortedWords
from callweave.llm.spelling import count_words, group_spellings, word_occurrences
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_vocabulary_df(spark, rows):
    return make_df(spark, "word string, n bigint", rows).repartition(3)


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + char + suffix[n_deleted:]
        for prefix, suffix in splits
        for char in ["", *alphabet]
        for n_deleted in (0, 1)
    }
    return edits - {word}


def reference_groups(counts):
    alphabet = set("".join(counts))
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        neighbours[word] = generate_single_edits(word, alphabet) & counts.keys()
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best is not None and counts[best] >= 2 * n else None

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in sorted(counts.items())
    ]


@given(st.sets(st.text("abé", max_size=6)), st.text("abé", max_size=5))
def test_scan_returns_exactly_the_words_at_edit_distance_one(words, query):
    sorted_words = sorted(words)
    actual = [sorted_words[i] for i in SortedWords(sorted_words).one_edit_from(query)]
    assert actual == sorted(generate_single_edits(query, "abé") & words)


def test_scan_reuses_edit_distance_rows_and_prunes_non_matching_ranges():
    words = ["samestart" + "".join(letters) for letters in product("abcdef", repeat=5)]
    index = SortedWords(words)
    assert len(list(index.one_edit_from("samestartfaced"))) == 25
    assert index.rows_computed < len(words) / 10


@pytest.mark.parametrize("cell_size", [10_000, 6])
def test_dense_vocabulary_groups_are_exact_regardless_of_cell_size(
    spark, as_if_large, cell_size
):
    rng = random.Random(3)
    words = {"".join(rng.choices("aab￮😀", k=rng.randint(0, 9))) for _ in range(2_500)}
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 50]) for word in sorted(words)}
    groups_df = group_spellings(
        make_vocabulary_df(spark, counts.items()), cell_size=cell_size
    )
    assert collect_sorted_rows(groups_df) == reference_groups(counts)


def test_handles_long_chains_long_words_ties_duplicates_and_nulls(spark):
    chain = [("x" * length, 2**length) for length in range(1, 12)]
    long_word = "ab" * 50_000
    rows = [
        ("color", 2),
        ("color", 1),
        ("colour", 6),
        ("colon", 6),
        (None, 9),
        ("colos", None),
        ("colog", 0),
    ]
    vocabulary_df = make_vocabulary_df(
        spark, [*chain, *rows, (long_word, 1), (f"{long_word}s", 2)]
    )
    assert collect_sorted_rows(
        group_spellings(
            with_conflicting_columns(vocabulary_df, "form", "root", "width")
        )
    ) == [
        (long_word, f"{long_word}s", f"{long_word}s", 1, 1, 2),
        (f"{long_word}s", None, f"{long_word}s", 2, 1, None),
        ("colon", None, "colon", 6, 1, None),
        ("color", "colon", "colon", 3, 2, 6),
        ("colour", None, "colour", 6, 1, None),
        *reference_groups(dict(chain)),
    ]


def test_tokenization_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    long_text = "x " * 300_000 + "ÉCOLE"
    rows = [
        (1, "ÉCOLE, École;école"),
        (2, None),
        (3, ""),
        (None, "Words9WORDS_words wordś"),
        (4, long_text),
    ]
    occurrences_df = word_occurrences(
        with_conflicting_columns(documents(spark, rows), "word", "run")
    )
    assert collect_sorted_rows(count_words(occurrences_df)) == [
        ("words", 3),
        ("École", 3),
    ]


def test_accepts_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    empty_df = count_words(word_occurrences(documents(spark, [])))
    assert group_spellings(empty_df).count() == 0
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(empty_df, dominance=1)


def test_query_matches_reference(spark, tiny_dir):
    corpus_text = " ".join(
        text or ""
        for (text,) in collect_sorted_rows(
            read_table(spark, tiny_dir, "documents"), "text"
        )
    )
    counts = Counter(re.findall("[a-zÀ-ÿ]{5,}", corpus_text.encode().lower().decode()))
    expected = reference_groups({word: n for word, n in counts.items() if n >= 3})
    assert collect_sorted_rows(spelling_variants(spark, tiny_dir)) == expected
