"""Tests for selecting statements by version and joining speakers by ID range. All names are synthetic."""

import random

from callweave.operators.joins import has_clustered_ids, join_by_id_run
from callweave.plans.statements import (
    select_latest_by_passage,
    select_latest_by_version,
    get_latest_passages,
)
from callweave.sources.tables import Sources
from tests.revised_calls import STATEMENT_COUNT, write_revised_calls
from tests.support import assert_same_rows, make_df, collect_plan_metrics


def test_join_by_id_run_matches_plain_join(spark, as_if_large):
    ids = [None, -(2**63), -65, -1, 0, 5, 5, 63, 64, 2**63 - 1]
    left_df = make_df(spark, "a int, id bigint", enumerate(ids))
    right_df = make_df(spark, "b int, id bigint", enumerate([*ids[:3], *ids[4:], 6]))
    assert_same_rows(
        join_by_id_run(left_df, right_df, "id"), left_df.join(right_df, "id").toArrow()
    )


def test_sparse_and_skewed_ids_are_not_considered_clustered(spark):
    assert has_clustered_ids(spark.range(1_000), "id")
    assert not has_clustered_ids(spark.range(0, 100_000, 100), "id")
    assert not has_clustered_ids(
        spark.range(200_000).selectExpr("least(id, 1000) AS id"), "id"
    )


def test_selection_strategies_agree_on_gaps_ties_nulls_and_shared_versions(
    spark, as_if_large
):
    choice = random.Random(3).choice
    positions = [None, -(2**31), -65, -1, 0, 1, 2, 63, 64, 127, 2**31 - 1]
    ids = [None, *range(-9, 300)]
    passages_df = make_df(
        spark,
        "transcriptcomponentid bigint, transcriptid bigint, componentorder int, transcriptpersonid bigint",
        [
            (n, choice([None, *range(20)]), choice(positions), choice([None, 7]))
            for n in ids
        ]
        * 2,
    )
    speakers_df = make_df(
        spark,
        "transcriptcomponentid bigint, transcriptpersonname string, speakertypename string",
        [
            (choice(ids), choice([None, "A", "B"]), choice([None, "X", "Y"]))
            for _ in range(400)
        ],
    )
    unique_listings = dict.fromkeys(
        (choice([None, 1, 2]), choice([None, 1, 2, 3]), choice(range(20)))
        for _ in range(50)
    )
    versions_df = make_df(
        spark, "companyid bigint, keydevid bigint, transcriptid bigint", unique_listings
    )
    expected = select_latest_by_passage(
        passages_df, speakers_df, versions_df, crowded=False
    ).toArrow()
    assert max(expected["copies"].to_pylist()) > 1
    assert_same_rows(
        select_latest_by_version(passages_df, speakers_df, versions_df), expected
    )


def test_superseded_passages_and_their_speakers_are_not_shuffled(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    sources = Sources.at(spark, write_revised_calls(tmp_path))
    latest_df = get_latest_passages(sources, sources["transcript_detail"])
    assert collect_plan_metrics(latest_df)["shuffled"] < 4 * STATEMENT_COUNT
    assert latest_df.count() == STATEMENT_COUNT
