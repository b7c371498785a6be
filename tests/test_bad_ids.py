"""An id that cannot be cast fails only the affected company. The invalid values are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.loaders.transcripts import fetch_transcripts
from callweave.plans.graph import flatten
from callweave.plans.statements import COMPONENT_ID_COLUMN, add_company_status
from callweave.sources.schemas import build_id_casts
from tests.small_world import ALDER, BIRCH, ELM, FIR, TABLES
from tests.support import to_arrow_table, collect_sorted_rows, write_sources

# Birch's only statement in call 200, and one of Alder's superseded transcript components.
BAD_SPEAKER_IDS = {
    ("transcript_component", "transcriptpersonid"): {201: "7.5", 101: "n/a"}
}


def write_sources_with_bad_ids(folder, overrides):
    """Write ``TABLES`` with the given id columns cast to string, applying overrides keyed by each row's first id."""
    write_sources(folder, TABLES)
    tables = {table: to_arrow_table(table, TABLES[table]) for table, _ in overrides}
    for (table, column), replacements in overrides.items():
        string_values = tables[table][column].cast(pa.string()).to_pylist()
        updated_values = pa.array(
            [
                replacements.get(row[0], value)
                for row, value in zip(TABLES[table], string_values)
            ]
        )
        tables[table] = (
            tables[table].drop_columns(column).append_column(column, updated_values)
        )
        pq.write_table(tables[table], folder / f"{table}.parquet")
    return str(folder)


def read_statement_ids(warehouse):
    return [
        key
        for (key,) in collect_sorted_rows(
            warehouse.graph_table("Statement").read(), COMPONENT_ID_COLUMN
        )
    ]


@pytest.mark.parametrize("data_type", ["bigint", "double", "decimal(20, 2)"])
def test_component_order_downcast_is_lossless_or_null(spark, data_type):
    values_expr = f"explode(CAST(array(7, NULL, {2**31}) AS array<{data_type}>)) AS componentorder"
    df = spark.range(1).selectExpr(values_expr)
    cast_df = df.withColumns(build_id_casts(df, "transcript_component"))
    assert cast_df.dtypes == [("componentorder", "int")] and collect_sorted_rows(
        cast_df
    ) == [(None,), (None,), (7,)]


def test_bad_ids_are_attributed_only_to_affected_companies(spark, tmp_path):
    overrides = {
        ("transcript_component", "transcriptpersonid"): {111: "1e3"},
        ("transcript_component", "transcriptcomponentid"): {
            811: "",
            601: "unpublished",
        },
        ("transcript_detail", "keydevid"): {
            10: str(2**63),
            50: "too old",
            40: "unknown company",
        },
        ("transcript_detail", "transcriptid"): {60: "6O"},
        ("component_person", "transcriptcomponentid"): {701: "nobody's"},
    }
    run = Run.open(spark, write_sources_with_bad_ids(tmp_path, overrides))
    transcripts = fetch_transcripts(run, get_or_build_company_master(run))
    assert collect_sorted_rows(
        transcripts.bad_ids,
        "companyid",
        COMPONENT_ID_COLUMN,
        "column_name",
        "raw_value",
    ) == [
        (ALDER, 101, "keydevid", str(2**63)),
        (ALDER, 102, "keydevid", str(2**63)),
        (ALDER, 103, "keydevid", str(2**63)),
        (ALDER, 111, "transcriptpersonid", "1e3"),
        (BIRCH, 111, "transcriptpersonid", "1e3"),
        (ELM, None, "transcriptid", "6O"),
        (FIR, None, "transcriptcomponentid", ""),
    ]
    assert (
        collect_sorted_rows(
            add_company_status(get_or_build_company_master(run), transcripts), "status"
        )
        == [("failed",)] * 4
    )
    birch_transcripts = fetch_transcripts(
        run,
        get_or_build_company_master(run).filter(f"companyid = {BIRCH}"),
        selective=True,
    )
    assert collect_sorted_rows(birch_transcripts.failed_companies()) == [(BIRCH,)]
