"""Tests that excluding failed companies does not shuffle the remaining companies' passages."""

import pytest

from callweave.plans import statements
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    Transcripts,
)
from tests.support import collect_sorted_rows, collect_plan_metrics


@pytest.mark.parametrize(("limit", "shuffles"), [(50, False), (49, True)])
def test_failed_companies_are_broadcast_up_to_row_count_limit(
    spark, configure, monkeypatch, limit, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(statements, "MAX_BROADCAST_COMPANIES", limit, raising=False)
    columns = (
        "nullif(id % 100, 0) AS companyid",
        f"id AS {COMPONENT_ID_COLUMN}",
        f"id AS {PERSON_ID_COLUMN}",
        "id AS keydevid",
    )
    df = spark.range(1_000).selectExpr(*columns)
    filtered = Transcripts(df, df, df, df).without(
        spark.range(50, 100).toDF("companyid")
    )
    for result_df in (
        filtered.passages,
        filtered.participations,
        filtered.participants,
    ):
        assert bool(collect_plan_metrics(result_df)["shuffled"]) == shuffles
        assert collect_sorted_rows(result_df, COMPONENT_ID_COLUMN) == [
            (n,) for n in range(1_000) if n % 100 < 50
        ]
