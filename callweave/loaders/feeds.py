"""Filter incoming feed rows: pass valid rows through and quarantine the rest in their raw form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callweave.loaders.deletions import removed_edges
from callweave.loaders.graph import get_incident_edges
from callweave.operators.joins import look_up
from callweave.plans.statements import COMPONENT_ID_COLUMN
from callweave.storage.scratch import materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse


def rejected_calls(warehouse: Warehouse) -> Table:
    """The rows of call extracts that had a problem or named an unknown company."""
    schema = """
        row_no bigint, companyid double, keydevid string, title string, datetime_utc string,
        reason string
    """
    return warehouse.table("quarantine/call_feed", schema)


def rejected_lines(warehouse: Warehouse) -> Table:
    """Return the quarantine table for statement feed lines that could not be parsed."""
    return warehouse.table("quarantine/statement_feed", "line_no bigint, line string")


def blocked_lines(warehouse: Warehouse) -> Table:
    """Return the quarantine table for statements of permanently deleted calls. Their text is not stored."""
    schema = f"line_no bigint, {COMPONENT_ID_COLUMN} bigint, keydevid bigint"
    return warehouse.table("quarantine/barred_statements", schema)


def quarantine_invalid_calls(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_calls`` and quarantine the rest."""
    rejected = validated.filter(col("reason").isNotNull())
    rejected_calls(warehouse).insert_absent(
        rejected.select("row_no", "delivered.*", "reason")
    )
    return validated.filter(col("reason").isNull()).drop("delivered", "reason")


def quarantine_invalid_statements(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_statements`` and quarantine the rest."""
    rejected = parsed.filter(~col("valid")).select(
        "line_no", col("rejected_line").alias("line")
    )
    rejected_lines(warehouse).insert_absent(rejected)
    return parsed.filter("valid")


def exclude_deleted_calls(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Filter out and quarantine ``lines`` for calls of permanently deleted companies, except reassigned calls."""
    if not warehouse.excluded_companies.exists():
        return lines
    excluded = {"Company": warehouse.excluded_companies.read()}
    arranged_edges = get_incident_edges(
        removed_edges(warehouse, "ARRANGED"), "ARRANGED", excluded
    )
    deleted_calls = materialize(
        warehouse.ecc.absent(arranged_edges.select(col("dst").alias("keydevid")))
    )
    blocked, accepted = (
        look_up(lines, "keydevid", deleted_calls, how, spread_by="line_no")
        for how in ("left_semi", "left_anti")
    )
    blocked_lines(warehouse).insert_absent(
        blocked.select("line_no", COMPONENT_ID_COLUMN, "keydevid")
    )
    return accepted
