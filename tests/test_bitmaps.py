"""Bitmaps of dense ids filter large tables before any shuffle, with no false positives."""

from callweave.operators.bitmaps import can_use_bitmaps, bitmap_semi_join
from callweave.operators.bloom import prefilter_by_keys
from callweave.operators.joins import prefilter_by_ids
from callweave.plans.statements import build_transcripts
from callweave.sources.tables import Sources
from tests.revised_calls import STATEMENT_COUNT, write_revised_calls
from tests.support import make_df, collect_sorted_rows, collect_plan_metrics


def test_bitmap_join_matches_semi_join_for_null_duplicate_and_extreme_ids(spark):
    values = [None, -(2**63), -4097, -64, -1, 0, 1, 1, 63, 64, 4095, 4096, 2**63 - 1]
    df = make_df(spark, "id bigint", zip(values))
    for keys in (values[::2], values[1::2] * 2):
        keys_df = make_df(spark, "id bigint", zip(keys))
        assert collect_sorted_rows(
            bitmap_semi_join(df, keys_df, "id")
        ) == collect_sorted_rows(df.join(keys_df, "id", "left_semi"))


def test_bitmaps_are_not_used_for_sparse_ids(spark):
    assert can_use_bitmaps(spark.range(1_000), "id")
    assert not can_use_bitmaps(spark.range(0, 10**9, 10**6), "id")


def test_prefilters_are_exact_above_broadcast_and_bloom_filter_limits(
    spark, monkeypatch
):
    monkeypatch.setattr("callweave.operators.joins.MAX_BROADCAST_IDS", 100)
    monkeypatch.setattr("callweave.operators.bloom.MAX_FILTERED_KEYS", 100)
    df = spark.range(30_000)
    keys_df = spark.range(0, 30_000, 3)
    assert (
        collect_sorted_rows(prefilter_by_ids(df, keys_df, "id"))
        == collect_sorted_rows(prefilter_by_keys(df, keys_df))
        == collect_sorted_rows(keys_df)
    )


def test_superseded_texts_are_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    sources = Sources.at(spark, write_revised_calls(tmp_path))
    statements_df = build_transcripts(
        sources, sources["transcript_detail"]
    ).statements()
    assert collect_plan_metrics(statements_df)["shuffled"] < 2.5 * STATEMENT_COUNT
    assert statements_df.count() == STATEMENT_COUNT
