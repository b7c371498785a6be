"""Tests for decontamination and its block-max WAND index. All benchmark items are synthetic."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from callweave.llm.decontamination import decontaminate, find_leaks, split_items
from callweave.llm.queries import benchmark_leaks, read_table
from callweave.llm.wand import BlockMaxIndex
from callweave.llm.words import PIECE_CHARS, mix_hash
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

BENCHMARK_ITEMS = [
    (item_id, generate_text(1_000 + item_id, 20), generate_text(2_000 + item_id, 12))
    for item_id in range(30)
]


def items(spark, rows):
    return make_df(spark, "item_id bigint, question string, answer string", rows)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def collect_leaks_by_doc(leaks_df):
    return {
        row.doc_id: [(leak.item_id, leak.kind) for leak in row.leaks]
        for row in leaks_df.collect()
    }


def test_wand_matches_brute_force_and_smaller_blocks_prune_more():
    rng = np.random.default_rng(1)
    term_probs = 0.8 / np.arange(1, 301)[:, None]
    weights = (
        (rng.random((300, 500)) < term_probs)
        * rng.random((300, 500))
        * -np.log(term_probs)
    )
    query_mask = rng.random((80, 320)) < np.append(term_probs, [0.1] * 20) + 0.1
    scores = query_mask[:, :300] @ weights
    expected = {
        (query, item): scores[query, item] for query, item in np.argwhere(scores >= 7)
    }
    hashes = mix_hash(np.arange(1, 321, dtype=np.uint64))
    terms, item_ids = np.nonzero(weights)
    queries, query_terms = np.tile(np.nonzero(query_mask), 2)
    items_scored = {}
    for block_size in (1, 4, 1_000):
        index = BlockMaxIndex(
            hashes[terms], item_ids, weights[terms, item_ids], block_size
        )
        in_index, posting_lists = index.lookup(hashes[query_terms])
        actual = {
            (query, item): score
            for query, item, score in index.search(
                queries[in_index], posting_lists, 7.0
            )
        }
        assert actual and actual == pytest.approx(expected)
        items_scored[block_size] = index.items_scored
    assert items_scored[1] < items_scored[4] < items_scored[1_000] < scores.size / 4


@pytest.mark.parametrize("shard_words", [1_000_000, 400])
def test_detects_exact_fuzzy_and_partial_leaks_without_false_positives(
    spark, shard_words
):
    long_item = (30, generate_text(30, 300), generate_text(31, 200))
    item_texts = [f"{question} {answer}" for _, question, answer in BENCHMARK_ITEMS]
    edited = [
        "changed" if i % 9 == 8 else word for i, word in enumerate(words(item_texts[2]))
    ]
    cases = {
        0: (item_texts[0], [(0, "both")]),
        1: (" -- ".join(words(item_texts[1])).upper(), [(1, "both")]),
        2: (" ".join(edited), [(2, "both")]),
        3: (BENCHMARK_ITEMS[3][1], [(3, "question")]),
        4: (BENCHMARK_ITEMS[4][2], [(4, "answer")]),
        5: (
            f"{item_texts[6]} {generate_text(5, 300)} {item_texts[5]}",
            [(5, "both"), (6, "both")],
        ),
        6: (" ".join(long_item[1:]), [(30, "both")]),
        7: (" ".join(words(long_item[1])[100:113]), [(30, "excerpt")]),
        8: (" ".join(sorted(words(item_texts[8]))), []),
        9: (" ".join(words(item_texts[9])[:6]), []),
    }
    rows = [
        (
            key,
            f"{generate_text(key, 50 + 9 * key)} {cases[key][0]} {generate_text(-key - 1, 90)}",
        )
        for key in cases
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        items(spark, [*BENCHMARK_ITEMS, long_item]),
        shard_words=shard_words,
    )
    assert collect_leaks_by_doc(leaks_df) == {
        key: expected for key, (_, expected) in cases.items()
    }


@pytest.mark.parametrize("shard_words", [1_000_000, 20])
def test_detects_short_cjk_and_nfd_normalized_items(spark, as_if_large, shard_words):
    texts = [
        "地球上最高的山是哪一座？答案是珠穆朗玛峰。",
        "Capital of Burkina? Ouagadougou",
        "Où l'élève a-t-il été félicité hier ? À côté du théâtre.",
        "Quuxification",
    ]
    benchmark = split_items(
        make_df(spark, "item_id bigint, text string", enumerate(texts))
    )
    nfd_texts = [unicodedata.normalize("NFD", text) for text in texts]
    clean_texts = [
        "Ouagadougou is the capital of Burkina",
        "山上的地球仪是最新的。",
        "Quuxifications",
        None,
    ]
    rows = enumerate(
        [
            *(f"{generate_text(1, 127)} 他说{nfd_text}" for nfd_text in nfd_texts),
            *clean_texts,
        ]
    )
    docs = with_conflicting_columns(documents(spark, rows), "digest", "row", "leaks")
    expected_leaks = {
        0: [(0, "both")],
        1: [(1, "both")],
        2: [(2, "both")],
        3: [(3, "question")],
    }
    assert collect_leaks_by_doc(
        find_leaks(docs, benchmark, shard_words=shard_words)
    ) == expected_leaks | dict.fromkeys(range(4, 8), [])


def test_score_is_bm25_over_word_bigrams(spark):
    def count_bigrams(item):
        tokens = words(f"{item[1]} {item[2]}")
        return Counter(zip(tokens, tokens[1:]))

    target = (99, "ba be ba be ba " + BENCHMARK_ITEMS[0][1], "di fo gu")
    item_bigrams = [count_bigrams(item) for item in [*BENCHMARK_ITEMS, target]]
    length_ratio = count_bigrams(target).total() / np.mean(
        [terms.total() for terms in item_bigrams]
    )
    expected = 0
    for term, term_freq in count_bigrams(target).items():
        doc_freq = sum(term in terms for terms in item_bigrams)
        idf = math.log(1 + (len(item_bigrams) - doc_freq + 0.5) / (doc_freq + 0.5))
        expected += (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * length_ratio))
        )
    leaks = (
        find_leaks(
            documents(spark, [(1, " ".join(target[1:]))]),
            items(spark, [*BENCHMARK_ITEMS, target]),
        )
        .first()
        .leaks
    )
    assert leaks[-1].asDict() == pytest.approx(
        {
            "item_id": 99,
            "kind": "both",
            "bm25": expected,
            "question_overlap": 1,
            "answer_overlap": 1,
        }
    )


def test_handles_edge_case_rows(spark):
    leak = " ".join(BENCHMARK_ITEMS[0][1:])
    cross_chunk_text = f"{generate_text(1, 40_000).replace(chr(10), ' ')[: PIECE_CHARS - 60]} {leak} {generate_text(2, 60_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, cross_chunk_text),
        (None, BENCHMARK_ITEMS[1][1]),
        (4, "be ba"),
        (4, "be ba"),
        (5, "..."),
        (6, "ba be"),
    ]
    edge_case_items = items(
        spark,
        [
            BENCHMARK_ITEMS[0],
            BENCHMARK_ITEMS[0],
            (None, BENCHMARK_ITEMS[1][1], None),
            (7, None, None),
            (8, "ba", "be"),
        ],
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "leaks", "contaminated", "row"
    )
    assert collect_leaks_by_doc(find_leaks(docs, edge_case_items)) == {
        1: [],
        2: [],
        3: [(0, "both"), (8, "both")],
        None: [(None, "question")],
        4: [],
        5: [],
        6: [(8, "both")],
    }
    clean_docs = decontaminate(docs, edge_case_items)
    assert collect_sorted_rows(clean_docs, "doc_id", "leaks") == [
        (doc_id, "extra") for doc_id in (1, 2, 4, 4, 5)
    ]


def test_handles_empty_tables(spark):
    assert (
        decontaminate(documents(spark, [(1, "some text")]), items(spark, [])).count()
        == 1
    )
    assert (
        decontaminate(documents(spark, []), items(spark, BENCHMARK_ITEMS)).count() == 0
    )


def test_items_are_split_into_question_and_answer(spark):
    texts = [
        "Why? Who?\nNobody.",
        "Name it. Answer: this",
        "Is it? ANSWER: no",
        "a b c d e",
        "Only a question?",
        None,
    ]
    assert collect_sorted_rows(
        split_items(make_df(spark, "item_id bigint, text string", enumerate(texts)))
    ) == [
        (0, "Why? Who?", "Nobody."),
        (1, "Name it. ", "this"),
        (2, "Is it? ", "no"),
        (3, "a b c", "d e"),
        (4, "Only a", "question?"),
        (5, "", ""),
    ]


def test_benchmark_leaks_match_substring_search_without_shuffle(spark, sample_dir):
    def read_normalized_texts(table, id_col):
        rows = collect_sorted_rows(read_table(spark, sample_dir, table), id_col, "text")
        return [(row_id, f" {' '.join(words(text))} ") for row_id, text in rows]

    item_texts = read_normalized_texts("benchmark", "item_id")
    leaks_df = benchmark_leaks(spark, sample_dir)
    expected = {
        doc_id: [(item_id, "both") for item_id, item in item_texts if item in text]
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    }
    assert any(expected.values()) and collect_leaks_by_doc(leaks_df) == expected
    assert "Exchange" not in get_physical_plan(leaks_df)
