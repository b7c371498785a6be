"""Tests that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from callweave.analytics.sketches import (
    approx_distinct_speakers,
    approx_frequent_question_phrases,
    approx_passage_length_quantiles,
)
from tests.support import run_sql_definition, collect_sorted_rows


@pytest.fixture(params=["world_dir", "sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_speakers(spark, source_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql_definition(source_dir, "distinct_speakers")
        )
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_distinct_speakers(spark, source_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_length_quantiles(spark, source_dir):
    exact = dict(collect_sorted_rows(run_sql_definition(source_dir, "passage_lengths")))
    estimated = collect_sorted_rows(approx_passage_length_quantiles(spark, source_dir))
    assert [row[0] for row in estimated] == list(exact)
    for speaker_type, passage_count, *quantiles, max_length in estimated:
        lengths = exact[speaker_type]
        assert (passage_count, max_length) == (len(lengths), lengths[-1])
        for probability, length in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert length in lengths
            assert bisect_left(lengths, length) / passage_count <= probability + 0.002
            assert bisect_right(lengths, length) / passage_count >= probability - 0.002


@pytest.mark.parametrize("min_share", [0.002, 0.02])
def test_frequent_phrases(spark, source_dir, min_share):
    estimated_df = approx_frequent_question_phrases(
        spark, source_dir, min_share=min_share
    )
    estimated_counts = {row[:2]: row[2] for row in collect_sorted_rows(estimated_df)}
    assert estimated_counts
    for year, phrase, occurrences, year_total in collect_sorted_rows(
        run_sql_definition(source_dir, "question_phrases")
    ):
        estimate = estimated_counts.pop((year, phrase), None)
        if estimate is None:
            assert occurrences < min_share * year_total
        else:
            assert (
                occurrences >= min_share / 2 * year_total >= abs(estimate - occurrences)
            )
    assert not estimated_counts
