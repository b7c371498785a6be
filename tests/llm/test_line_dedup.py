"""Tests for line deduplication, checked against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from callweave.llm import line_dedup
from callweave.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from callweave.llm.queries import deduplicated_lines
from tests.llm.support import documents, get_physical_plan, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    sort_rows,
    collect_sorted_rows,
)


def reference_line_dedup(rows, min_documents, keep_first):
    occurrences = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[line.encode().strip().lower()].add(
                (-1 if doc_id is None else doc_id, position)
            )
    first_occurrence_by_key = {
        key: min(locations)
        for key, locations in occurrences.items()
        if key and len({doc for doc, _ in locations}) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        first_occurrences = [
            first_occurrence_by_key.get(line.encode().strip().lower()) for line in lines
        ]
        retained_lines = [
            line
            for position, (line, first) in enumerate(zip(lines, first_occurrences))
            if not first
            or (keep_first and first == (-1 if doc_id is None else doc_id, position))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_edge_case_rows_match_reference(spark, as_if_large, keep_first):
    rng = random.Random(7)
    line_pool = [
        "Menu",
        " menu\t\r",
        "MENU\x0b",
        "",
        " ",
        "É",
        "é",
        "Éa",
        "ÉA",
        "\xa0menu",
        *map(str, range(60)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (None, "Menu\nown"),
        rows[3],
        (4, "another text\nmenu"),
        (62, "mine\n" * 9),
    ]
    rows.append(
        (63, "\n".join("menu" if i % 2 else f"line {i}" for i in range(60_000)))
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "position",
        "line",
        "text_hash",
        "id",
        "n_lines",
        "keep_bitmap",
    )
    result = drop_repeated_lines(docs_df, 5, keep_first=keep_first).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == sort_rows(reference_line_dedup(rows, 5, keep_first))
    assert set(
        collect_sorted_rows(result, "position", "text_hash", "id", "odd.name")
    ) == {("extra",) * 4}


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs_df = documents(spark, [(1, "a\nb\nx\nx\nc"), (2, "x"), (3, None)])
    bitmaps = {
        row.doc_id: list(map(tuple, row.keep_bitmap))
        for row in build_keep_bitmaps(docs_df, 2).collect()
    }
    assert bitmaps == {1: [(0, 2), (4, 1)], 2: [], 3: [(0, 1)]}


def test_first_occurrence_window_uses_one_range_shuffle_and_one_sort(spark):
    lines_df = line_dedup._hash_lines(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    window_subplan = get_physical_plan(
        line_dedup._find_duplicate_lines(lines_df, 2)
    ).partition("Window ")[2]
    assert (
        window_subplan.count("Exchange")
        == window_subplan.count("rangepartitioning")
        == 1
    )
    assert window_subplan.count("Sort [") == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_sql_definition_and_uses_no_python_udfs(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assert_same_rows(result_df, run_sql_definition(sample_dir, "lines_after_dedup"))
