"""Tests for building Statement nodes from staged rows. All text is synthetic."""

from callweave.plans.graph import statement_nodes
from callweave.plans.statements import COMPONENT_ID_COLUMN, POSITION_COLUMN, Transcripts
from tests.support import collect_sorted_rows


def test_staged_text_is_sorted_once(spark, as_if_large):
    columns = (
        "id AS companyid",
        f"id DIV 2 AS {COMPONENT_ID_COLUMN}",
        f"1 AS {POSITION_COLUMN}",
    )
    df = spark.range(6).selectExpr(
        *columns, "'said ' || id componenttext", "'Kim' transcriptpersonname"
    )
    nodes_df = statement_nodes(Transcripts(df, df, df, df), df)
    assert nodes_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert collect_sorted_rows(nodes_df, COMPONENT_ID_COLUMN, "text") == [
        (0, "said 1"),
        (1, "said 3"),
        (2, "said 5"),
    ]
