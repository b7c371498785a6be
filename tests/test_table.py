"""Tests for table storage, file formats, and scratch space."""

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from callweave.session import run_concurrently
from callweave.storage.formats import CSV, JSON_LINES
from callweave.storage.scratch import (
    Measured,
    materialize,
    scratch_path,
    shared_folder,
    temporary_scratch,
)
from callweave.storage.table import Table
from tests.support import make_df, collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    table.append(table.read())
    assert table.exists() and collect_sorted_rows(table.read()) == []


def test_insert_absent_skips_existing_keys(spark, table):
    table.insert_absent(make_df(spark, SCHEMA, [(1, "a"), (None, "n")]))
    table.insert_absent(make_df(spark, SCHEMA, [(1, "b"), (2, "c"), (None, "m")]))
    assert collect_sorted_rows(table.read()) == [(None, "n"), (1, "a"), (2, "c")]


def test_upsert_keeps_latest_value_even_if_null(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "a"), (3, "e"), (None, "n")]))
    table.upsert(make_df(spark, SCHEMA, [(1, "b"), (2, "c")]))
    table.append(make_df(spark, SCHEMA, [(4, "f")]))
    table.upsert(make_df(spark, SCHEMA, [(1, None), (4, "g"), (None, "m")]))
    assert collect_sorted_rows(table.read()) == [
        (None, "m"),
        (1, None),
        (2, "c"),
        (3, "e"),
        (4, "g"),
    ]


def test_upserts_are_compacted_into_one_folder_at_max_parts(spark, table, monkeypatch):
    monkeypatch.setattr("callweave.storage.table.MAX_PARTS", 3)
    for value in "abc":
        table.upsert(make_df(spark, SCHEMA, [(1, value), (ord(value), value)]))
    (folder,) = table.folders()
    assert collect_sorted_rows(spark.read.parquet(folder)) == [
        (1, "c"),
        (97, "a"),
        (98, "b"),
        (99, "c"),
    ]
    assert len(table.unused_folders()) == 3


def test_small_and_empty_appends_do_not_rewrite_large_part(spark, table, monkeypatch):
    monkeypatch.setattr("callweave.storage.table.MAX_PARTS", 8)
    table.append(
        spark.range(-20_000, 0).selectExpr(
            "id AS key", "sha2(string(id), 256) AS value"
        )
    )
    (large_folder,) = table.folders()
    for key in range(100):
        table.append(make_df(spark, SCHEMA, [(key, "small")] * (key % 4 == 0)))
    assert table.folders()[0] == large_folder and len(table.folders()) < 8
    assert table.read().count() == 20_025


def test_compaction_preserves_append_and_upsert_semantics(spark, table, monkeypatch):
    monkeypatch.setattr("callweave.storage.table.MAX_PARTS", 4)
    table.append(
        spark.range(-2_000, 3).selectExpr(
            "id AS key", "if(id < 0, sha2(string(id), 256), 'old') AS value"
        )
    )
    table.append(
        make_df(spark, SCHEMA, [(0, "beside"), (1, "overwritten")]).coalesce(1)
    )
    table.upsert(make_df(spark, SCHEMA, [(1, "new")]))
    table.append(make_df(spark, SCHEMA, [(1, "later")]))
    assert len(table.folders()) == 2
    assert collect_sorted_rows(table.read().filter("key >= 0")) == [
        (0, "beside"),
        (0, "old"),
        (1, "later"),
        (1, "new"),
        (2, "old"),
    ]


def test_repeated_full_upserts_do_not_accumulate_parts(spark, table):
    for _ in range(4):
        table.upsert(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    assert len(table.folders()) == 1


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    original_df = table.read()
    table.replace(original_df.filter("key = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert collect_sorted_rows(original_df) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    failing_col = when(col("id") == 99, raise_error("made-up outage")).otherwise("x")
    with pytest.raises(SparkRuntimeException, match="made-up outage"):
        write(
            table,
            spark.range(100).select(col("id").alias("key"), failing_col.alias("value")),
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(make_df(spark, SCHEMA, [(2, "b")]))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    "file_format", [JSON_LINES, CSV], ids=lambda file_format: file_format.name
)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@example(
    [
        None,
        "",
        "null",
        " ",
        "\\N",
        '""',
        "#",
        "a\r\nb",
        "\r",
        "\ufeffa",
        "\x00",
        "🙂\u2028",
    ]
)
@given(st.lists(st.none() | st.text('a ,"\\\r\n\t#é') | st.text(), min_size=40))
def test_text_formats_round_trip_arbitrary_strings(spark, file_format, texts):
    table = Table(spark, scratch_path(spark), SCHEMA, file_format=file_format)
    table.replace(make_df(spark, SCHEMA, enumerate(texts)))
    assert collect_sorted_rows(table.read()) == list(enumerate(texts))


def test_scratch_path_is_under_checkpoint_folder(spark):
    assert scratch_path(spark).startswith(shared_folder(spark) + "/")


def test_advance_deletes_previous_iteration_state(spark):
    initial_state = Measured(spark.range(5), highest=F.max("id"))
    assert (initial_state.count, initial_state.measures["highest"]) == (5, 4)
    folder = Path(initial_state.rows.inputFiles()[0].removeprefix("file://")).parent
    assert folder.exists()
    next_state = initial_state.advance(initial_state.rows.filter("id > 2"))
    assert not folder.exists()
    assert collect_sorted_rows(next_state.rows) == [(3,), (4,)]


def test_temporary_scratch_cleans_up_files_from_other_threads(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    retained_df = materialize(spark.range(5))
    with temporary_scratch(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(retained_df))
        assert exists_on_disk(temp_df)
    assert exists_on_disk(retained_df) and not exists_on_disk(temp_df)
