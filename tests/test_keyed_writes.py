"""Tests for the cost of small keyed lookups, writes and deletes on large tables, with broadcasts disabled."""

import re

import pytest
from pyspark.sql.functions import substring_index

from callweave.errors import ConstraintError
from callweave.jobs.lookups import look_up_calls, look_up_statements
from callweave.loaders.graph import (
    between_stored_nodes,
    find_changed_nodes,
    create_nodes,
    merge_edges,
    merge_nodes,
)
from callweave.operators.bloom import bloom_join, prefilter_by_keys
from callweave.plans.statements import COMPONENT_ID_COLUMN
from callweave.storage.table import Table
from tests.support import (
    get_scanned_files,
    make_df,
    collect_sorted_rows,
    collect_plan_metrics,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

STORED_ROW_COUNT = 40_000


def statements(spark, end=STORED_ROW_COUNT, step=1, text_prefix="said"):
    columns = (
        f"id AS {COMPONENT_ID_COLUMN}",
        f"'{text_prefix} ' || id AS text",
        "'Kim' AS name",
        "1 AS statement_order",
    )
    return spark.range(0, end, step).selectExpr(*columns)


def ids(spark, values, column_name=COMPONENT_ID_COLUMN):
    return make_df(spark, f"{column_name} bigint", [(value,) for value in values])


@pytest.fixture
def nodes(spark, warehouse, monkeypatch):
    monkeypatch.setattr("callweave.storage.keyed.FILE_ROWS", 1_000)
    merge_nodes(warehouse, {"Statement": statements(spark)})
    return warehouse.graph_table("Statement")


@pytest.fixture
def text_shuffles(capsys):
    def count_text_shuffles(df):
        df.explain("formatted")
        return len(
            re.findall(
                r"\) Exchange\nInput .*(?:text|stored)#", capsys.readouterr().out
            )
        )

    return count_text_shuffles


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(200_000).selectExpr(
        "nullif(id % 1000, 0) AS a", "string(id DIV 1000) AS b"
    )
    keys_df = df.filter("xxhash64(b, a) % 40 = 0 OR (a IS NULL AND b = '7')")
    expected_keys = set(collect_sorted_rows(keys_df))
    filtered_df = prefilter_by_keys(df, keys_df.selectExpr("int(a) AS a", "b"))
    assert (
        expected_keys <= set(collect_sorted_rows(filtered_df))
        and filtered_df.count() < len(expected_keys) + 600
    )
    join_counts = (
        bloom_join(df, keys_df, len(expected_keys), how).count()
        for how in ("left_semi", "left_anti")
    )
    assert sum(join_counts) == 200_000
    assert prefilter_by_keys(df, keys_df.limit(0)).isEmpty()
    dates_df = spark.range(100).selectExpr("date_from_unix_date(int(id)) AS day")
    assert (
        prefilter_by_keys(dates_df, dates_df.filter("dayofmonth(day) = 1")).count() == 4
    )

    monkeypatch.setattr("callweave.operators.bloom.MAX_FILTERED_KEYS", 100)
    unfiltered_df = prefilter_by_keys(df, keys_df)
    assert expected_keys <= set(collect_sorted_rows(unfiltered_df))
    assert "Broadcast" not in unfiltered_df._jdf.queryExecution().toString()


def test_merge_writes_only_changes_without_shuffling_stored_text(
    spark, warehouse, nodes, configure, text_shuffles
):
    configure({"spark.sql.shuffle.partitions": "7"})
    merge_nodes(warehouse, {"Statement": statements(spark)})
    assert len(nodes.folders()) == 1

    revised_df = statements(spark, STORED_ROW_COUNT + 10, 2, "revised")
    assert text_shuffles(find_changed_nodes(nodes, revised_df)) == 1
    merge_nodes(warehouse, {"Statement": revised_df})
    assert text_shuffles(nodes.read()) == text_shuffles(nodes.lookup(revised_df)) == 0
    prefix_counts_df = nodes.read().groupBy(substring_index("text", " ", 1)).count()
    assert collect_sorted_rows(prefix_counts_df) == [
        ("revised", STORED_ROW_COUNT // 2 + 5),
        ("said", STORED_ROW_COUNT // 2),
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("callweave")
    ]


def test_compaction_buckets_unbucketed_table(spark, warehouse, text_shuffles):
    table = warehouse.graph_table("Statement")
    Table(spark, table.path, table.schema, table.key).append(statements(spark, 10))
    table.upsert(statements(spark, 10, 5, "revised"))
    assert text_shuffles(table.read()) == 1
    table.compact()
    table.upsert(statements(spark, 1, 1, "final"))
    assert text_shuffles(table.read()) == 0
    assert collect_sorted_rows(table.read(), COMPONENT_ID_COLUMN, "text")[::5] == [
        (0, "final 0"),
        (5, "revised 5"),
    ]


def test_shuffle_is_proportional_to_batch_size_for_sparse_ids(spark, warehouse):
    participants_df = spark.range(STORED_ROW_COUNT).selectExpr(
        "id AS c_transcriptpersonid", "'' AS name", "'' AS description"
    )
    call_table = warehouse.graph_table("ECC")
    call_table.append(
        call_table.read().unionByName(
            spark.range(STORED_ROW_COUNT).toDF("keydevid"), allowMissingColumns=True
        )
    )
    create_nodes(warehouse, "Participant", participants_df)
    merge_edges(
        warehouse,
        {
            "PARTICIPATED_IN": spark.range(STORED_ROW_COUNT).selectExpr(
                "0L AS src", "id AS dst"
            )
        },
    )
    batch_df = spark.range(0, STORED_ROW_COUNT + 1_000, 100).selectExpr(
        "if(id % 200 = 0, 0, id) AS src", "id AS dst"
    )
    edge_table = warehouse.graph_table("PARTICIPATED_IN")
    batch_size = batch_df.count()

    assert (
        collect_plan_metrics(
            between_stored_nodes(warehouse, "PARTICIPATED_IN", batch_df)
        )["shuffled"]
        < 5 * batch_size
    )
    assert (
        collect_plan_metrics(edge_table.lookup(batch_df))["shuffled"] < 3 * batch_size
    )
    merge_edges(warehouse, {"PARTICIPATED_IN": batch_df})
    assert collect_sorted_rows(edge_table.read().filter("src > 0")) == [
        (key, key) for key in range(100, STORED_ROW_COUNT, 200)
    ]
    assert edge_table.read().count() == STORED_ROW_COUNT + STORED_ROW_COUNT // 200
    with pytest.raises(ConstraintError, match="39999"):
        create_nodes(
            warehouse,
            "Participant",
            participants_df.withColumn(
                participants_df.columns[0], participants_df[0] + STORED_ROW_COUNT - 1
            ),
        )


def test_lookup_scans_small_fraction_of_multi_file_table(
    spark, warehouse, nodes, configure
):
    recent_ids = range(STORED_ROW_COUNT - 600, STORED_ROW_COUNT)
    sparse_ids = range(5, STORED_ROW_COUNT, 10_000)
    assert len(nodes.read().inputFiles()) >= 40
    for lookup_ids in (recent_ids, sparse_ids):
        result_df = nodes.lookup(ids(spark, lookup_ids))
        assert collect_plan_metrics(result_df)["scanned"] <= STORED_ROW_COUNT / 7
        assert collect_sorted_rows(result_df, COMPONENT_ID_COLUMN) == [
            (key,) for key in lookup_ids
        ]

    configure({"spark.sql.shuffle.partitions": "20"})
    edge_table = warehouse.graph_table("WAS_GIVEN_AT")
    edge_table.append(
        spark.range(STORED_ROW_COUNT)
        .selectExpr("id AS src", "id DIV 50 AS dst")
        .repartition("dst")
    )
    assert (
        collect_plan_metrics(edge_table.candidates(ids(spark, recent_ids, "src")))[
            "scanned"
        ]
        <= STORED_ROW_COUNT / 10
    )


def test_outlier_ids_do_not_widen_scan(spark, nodes):
    lookup_ids = [3, 4, *range(STORED_ROW_COUNT - 600, STORED_ROW_COUNT)]
    result_df = nodes.lookup(ids(spark, [*lookup_ids, None]))
    assert collect_plan_metrics(result_df)["scanned"] <= STORED_ROW_COUNT / 4
    assert collect_sorted_rows(result_df, COMPONENT_ID_COLUMN) == [
        (key,) for key in lookup_ids
    ]


@pytest.mark.parametrize(
    "wanted",
    [[None] * 300, [7] * 300, [-(2**63), None, *range(-900, 900, 3), 2**63 - 1]],
    ids=len,
)
def test_range_filter_retains_null_duplicate_and_extreme_ids(spark, wanted):
    stored_df = ids(spark, [-(2**63), None, *range(-1_000, 1_000), 2**63 - 1])
    assert {(key,) for key in wanted} <= set(
        collect_sorted_rows(prefilter_by_keys(stored_df, ids(spark, wanted)))
    )


def test_statement_lookup_for_old_and_new_calls_prunes_scan_without_text_shuffle(
    spark, warehouse, nodes, text_shuffles
):
    edges_df = spark.range(STORED_ROW_COUNT).selectExpr(
        "id AS src", "id DIV 100 AS dst"
    )
    warehouse.graph_table("WAS_GIVEN_AT").append(edges_df)
    result_df = look_up_statements(
        warehouse, ids(spark, [0, 397, 398, 399, 404], "keydevid")
    )
    assert (
        text_shuffles(result_df) == 0
        and collect_plan_metrics(result_df)["scanned"] <= STORED_ROW_COUNT / 4
    )
    assert collect_sorted_rows(result_df.groupBy("keydevid").count()) == [
        (call_id, 100) for call_id in (0, 397, 398, 399)
    ]


def test_call_lookup_by_id_does_not_read_sources(spark, world_dir, warehouse):
    assert collect_sorted_rows(
        look_up_calls(spark, world_dir, warehouse.root), COMPONENT_ID_COLUMN
    ) == [(102,), (103,), (111,)]
    result_df = look_up_calls(
        spark, "no such folder", warehouse.root, calls=[200, 200, 250, 404]
    )
    assert collect_sorted_rows(result_df, "keydevid", COMPONENT_ID_COLUMN, "name") == [
        (200, 201, "Operator")
    ]
    assert look_up_calls(spark, world_dir, warehouse.root, calls=[]).isEmpty()


def test_delete_rewrites_only_files_with_matching_keys(spark, nodes):
    files_before = get_scanned_files(nodes.read())
    nodes.delete(ids(spark, [12_345, -1, None]))
    files_after = get_scanned_files(nodes.read())
    assert len(files_before - files_after) == len(files_after - files_before) == 1
    assert (
        nodes.read().count() == STORED_ROW_COUNT - 1
        and nodes.lookup(ids(spark, [12_345])).isEmpty()
    )
    nodes.delete(ids(spark, [12_345]))
    assert get_scanned_files(nodes.read()) == files_after


@pytest.mark.parametrize("retired_files", [10_000, 3])
def test_deleted_keys_do_not_reappear_after_upserts_and_compaction(
    spark, warehouse, monkeypatch, retired_files
):
    monkeypatch.setattr("callweave.storage.keyed.FILE_ROWS", 100)
    monkeypatch.setattr("callweave.storage.table.MAX_PARTS", 4)
    monkeypatch.setattr("callweave.storage.table.MAX_RETIRED_FILES", retired_files)
    table, expected = warehouse.graph_table("Statement"), {}
    table.append(table.read())
    for step, keys_to_delete in (
        (1, []),
        (70, [0, 1]),
        (300, [140, 600]),
        (1_400, [70]),
    ):
        batch_df = statements(spark, 2_000, step, f"every {step}")
        table.upsert(batch_df)
        table.delete(ids(spark, keys_to_delete))
        expected |= collect_sorted_rows(batch_df, COMPONENT_ID_COLUMN, "text")
        expected = {
            key: text for key, text in expected.items() if key not in keys_to_delete
        }
        assert collect_sorted_rows(table.read(), COMPONENT_ID_COLUMN, "text") == sorted(
            expected.items()
        )
    table.delete(table.read())
    assert table.exists() and table.read().isEmpty()
