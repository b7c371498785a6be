"""Tests for the physical plan properties that the core load needs in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from callweave.analytics.transcripts import statement_context
from callweave.archive import DerivedArchive
from callweave.jobs.recovery import resume_transcript_load, retry_and_resume
from callweave.jobs.staging import export_one_company
from callweave.loaders.transcripts import parse_staged, read_staged, store_staged
from callweave.operators.joins import salted_join
from callweave.operators.propagation import Network
from callweave.operators.ranking import keep_first
from callweave.plans.calls import get_listings_between
from callweave.plans.companies import DEFAULT_SINCE
from callweave.plans.graph import flatten, transcript_nodes
from callweave.plans.statements import (
    build_transcripts,
    prefilter_sources,
    get_latest_passages,
)
from callweave.sources.tables import Sources
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sources(spark, world_dir):
    return Sources.at(spark, world_dir)


def test_statement_selection_prunes_text_columns_and_pushes_down_filters(
    sources, plan_of
):
    listings_df = get_listings_between(sources, DEFAULT_SINCE).filter(
        col("companyid") == 1
    )
    plan = plan_of(get_latest_passages(sources, listings_df))
    assert "componenttext" not in plan and "headline" not in plan
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(mostimportantdateutc,2014-01-01)" in pushed_filters
    assert "EqualTo(companyid,1)" in pushed_filters


def test_text_is_shuffled_once(sources, plan_of):
    plan = plan_of(
        build_transcripts(sources, sources["transcript_detail"]).statements()
    )
    assert len(re.findall(r"\) Exchange\nInput .*componenttext", plan)) == 1


@pytest.mark.parametrize("broadcast_ids", [250_000, 200])
def test_prefilter_reduces_both_large_tables_without_shuffle(
    spark, sample_dir, plan_of, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("callweave.operators.joins.MAX_BROADCAST_IDS", broadcast_ids)
    all_sources = Sources.at(spark, sample_dir)
    listings_df = all_sources["transcript_detail"].filter("companyid % 40 = 1")
    filtered_sources = prefilter_sources(all_sources, listings_df)
    for table in ("transcript_component", "component_person"):
        assert ") Exchange" not in plan_of(filtered_sources[table])
        assert 0 < filtered_sources[table].count() < all_sources[table].count() / 8
    assert collect_sorted_rows(
        get_latest_passages(filtered_sources, listings_df)
    ) == collect_sorted_rows(get_latest_passages(all_sources, listings_df))


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (retry_and_resume, {"checkpoint": 5}),
        (resume_transcript_load, {"through": 1}),
        (export_one_company, {"companyid": 1}),
    ],
)
def test_selective_jobs_rank_only_required_speaker_rows(
    spark, world_dir, monkeypatch, job, options
):
    ranked_ids = []

    def keep_first_spy(df, group, order):
        if group == ["transcriptcomponentid"]:
            ranked_ids.extend(
                component_id for (component_id,) in collect_sorted_rows(df, *group)
            )
        return keep_first(df, group, order)

    monkeypatch.setattr("callweave.plans.statements.keep_first", keep_first_spy)
    job(spark, world_dir, **options)
    assert 111 in ranked_ids and not {201, 601, 701} & set(ranked_ids)


def test_statement_nodes_read_staged_files_with_one_scan_and_one_exchange(
    sources, warehouse, plan_of
):
    store_staged(warehouse, build_transcripts(sources, sources["transcript_detail"]))
    plan = plan_of(transcript_nodes(parse_staged(warehouse))["Statement"])
    assert re.findall(r"\) (Scan \w+|Exchange|\w*Join)", plan) == [
        "Scan parquet",
        "Exchange",
    ]
    assert all(
        "/_parquet/" in path
        for path in read_staged(warehouse).statements().inputFiles()
    )

    warehouse.staged("statements").replace(
        warehouse.staged("statements").read().limit(1)
    )
    assert read_staged(warehouse).passages.count() == 1


def test_message_passing_does_not_shuffle_or_sort_arcs_again(spark):
    network = Network.of_edges(
        spark.range(50).selectExpr("0L AS src", "id + 1 AS dst"), arcs_per_slice=10
    )
    messages_df = network.send(network.nodes.select("node", "degree"))
    plan_above_scan = (
        messages_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("InMemoryTableScan")[0]
    )
    assert "Join" in plan_above_scan and not re.search(
        r"Exchange|Sort \[", plan_above_scan
    )
    assert network.finish(messages_df).count() == 100


def test_graph_plan_avoids_python_udfs_cross_joins_and_windows_without_group_limit(
    sources, plan_of
):
    plan = plan_of(flatten(DerivedArchive(sources).graph, "string"))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)
    assert (
        len(re.findall(r"\) Window\n", plan))
        == len(re.findall(r"row_number\(\), 1, Partial", plan))
        > 0
    )


def test_adaptive_execution_splits_skewed_salted_join_partitions(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(50_000).withColumn("key", greatest(col("id") - 49_000, lit(0)))
    joined_df = salted_join(
        df, df.groupBy("key").count(), ["key"], spread_by=["id"], salts=2
    )
    totals_df = joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_year_filter_prunes_statement_context_partitions(spark, world_dir, plan_of):
    year_df = statement_context(spark, world_dir).filter("year = 2014")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2014", plan_of(year_df))
