"""Bounded sampling returns the same rows as fully sorting each class."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from callweave.llm.training import stratified_hash_sample, limit_to_budget
from tests.support import make_df, collect_sorted_rows, collect_plan_metrics


def test_sampling_large_class_shuffles_few_extra_rows(spark):
    duplicated_ids_df = spark.range(100_000).selectExpr("greatest(id, 40000) AS doc_id")
    labelled_df = duplicated_ids_df.withColumns(
        {"label": lit(1), "class_size": lit(60_000)}
    )
    sample_df = stratified_hash_sample(
        labelled_df, ["label"], 1_500, xxhash64("doc_id")
    ).select("draw", "doc_id")
    assert collect_plan_metrics(sample_df)["shuffled"] < 7_000
    sorted_by_hash = sorted(
        set(collect_sorted_rows(labelled_df.select(xxhash64("doc_id"), "doc_id")))
    )
    assert collect_sorted_rows(sample_df) == [
        (rank, doc_id)
        for rank, (_, doc_id) in enumerate(sorted_by_hash[:1_500], start=1)
    ]


@pytest.mark.parametrize("budget", [0, 37, 10_000])
def test_keeps_longest_prefix_within_budget(spark, budget):
    rng = random.Random(budget)
    rows = [
        (rng.randrange(3), rng.randrange(-9, 9), f"row {n}", rng.randrange(6))
        for n in range(300)
    ]
    expected = []
    for label in range(3):
        sorted_rows = sorted(row for row in rows if row[0] == label)
        running_totals = accumulate(row[-1] for row in sorted_rows)
        expected += [
            (*row, total)
            for row, total in zip(sorted_rows, running_totals)
            if total <= budget
        ]
    input_df = make_df(spark, "label int, lot int, name string, cost int", rows)
    assert (
        collect_sorted_rows(
            limit_to_budget(input_df, col("lot"), "name", col("cost"), budget)
        )
        == expected
    )
