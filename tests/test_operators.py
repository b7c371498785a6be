"""Compare ranking, sequence, join and key operators with brute-force results on data with one hot key."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from callweave.errors import ConstraintError
from callweave.operators.joins import salted_join, tiled_join
from callweave.operators.keys import assign_ids, require_unique
from callweave.operators.ranking import top_k
from callweave.operators.sequence import number_rows, with_previous
from tests.support import make_df, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key int, value bigint"


@pytest.fixture
def skewed():
    rng = random.Random(1)
    values = rng.sample(range(-(2**61), 2**61), 600)
    return [(7 if rng.random() < 0.7 else rng.randrange(40), value) for value in values]


def group_rows_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_top_k_puts_nulls_last_and_groups_null_keys(spark):
    df = make_df(
        spark, SCHEMA, [(1, None), (1, 5), (1, 3), (None, 9), (None, 8), (2, None)]
    )
    expected = [(None, 8, 1), (None, 9, 2), (1, 3, 1), (1, 5, 2), (2, None, 1)]
    assert collect_sorted_rows(top_k(df, ["key"], ["value"], 2, "rank")) == expected


def test_number_rows_within_groups(spark, skewed):
    expected = [
        (*row, row_number)
        for group in group_rows_by_key(skewed)
        for row_number, row in enumerate(group, 1)
    ]
    assert (
        collect_sorted_rows(
            number_rows(make_df(spark, SCHEMA, skewed), ["key"], ["value"], "place")
        )
        == expected
    )


def test_number_rows_over_all_rows_descending(spark, skewed):
    numbered_df = number_rows(
        make_df(spark, SCHEMA, skewed), [], [desc("value")], "place", start=0
    )
    descending_values = sorted((value for _, value in skewed), reverse=True)
    assert collect_sorted_rows(numbered_df, "place", "value") == list(
        enumerate(descending_values)
    )


def test_with_previous_crosses_block_boundaries(spark, skewed):
    expected = [
        (*row, prev_row[1])
        for group in group_rows_by_key(skewed)
        for row, prev_row in zip(group, [(None, None), *group])
    ]
    lagged_df = with_previous(make_df(spark, SCHEMA, skewed), ["key"], ["value"])
    assert (
        collect_sorted_rows(lagged_df.withColumn("previous", col("previous.value")))
        == expected
    )


def test_number_rows_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    numbered_df = number_rows(
        spark.range(8000).withColumn("key", lit(1)), ["key"], ["id"], "place"
    )
    partition_sizes = Counter(
        partition_id
        for _, partition_id in collect_sorted_rows(
            numbered_df.select("place", spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < 8000 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    df = make_df(spark, SCHEMA, [*skewed, (None, 1), (7, None), skewed[0]])
    lookup_df = make_df(
        spark, "key int, label string", [(7, "a"), (7, "b"), (3, None), (None, "c")]
    )
    joined_df = salted_join(df, lookup_df, ["key"], how, spread_by=["value"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_tiled_join_matches_plain_join(spark, skewed):
    left, right = skewed[:80], skewed[80:130]
    expected = [
        (key, left_value, right_value)
        for key, left_value in left
        for right_key, right_value in right
        if key == right_key
    ]
    input_dfs = make_df(spark, "key int, one bigint", left), make_df(
        spark, "key int, other bigint", right
    )
    assert collect_sorted_rows(
        tiled_join(*input_dfs, "key", "one", "other", side=8)
    ) == sort_rows(expected)


def test_tiled_join_distributes_small_single_key_input_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    df = spark.range(0, 200, 1, 1).selectExpr("id DIV 200 AS key", "id")
    joined_df = tiled_join(
        df.toDF("key", "one"), df.toDF("key", "other"), "key", "one", "other", side=20
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert (
        partition_sizes.total() == 200**2 and max(partition_sizes.values()) < 200**2 / 2
    )


def test_assigned_ids_are_unique_deterministic_and_above_last_id(spark):
    keys_df = spark.range(20_000).toDF("key")
    ids = dict(collect_sorted_rows(assign_ids(keys_df, ["key"], after=50)))
    assert len(set(ids.values())) == 20_000 and min(ids.values()) > 50
    assert (
        dict(collect_sorted_rows(assign_ids(keys_df.repartition(3), ["key"], after=50)))
        == ids
    )


def test_require_unique_ignores_null_keys(spark):
    require_unique(
        make_df(spark, SCHEMA, [(None, 1), (None, 2), (1, 3)]), ["key"], "rows"
    )
    with pytest.raises(ConstraintError, match="'key': 1"):
        require_unique(make_df(spark, SCHEMA, [(1, 1), (1, 2)]), ["key"], "rows")
