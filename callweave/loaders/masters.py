"""Maintain the company and call master tables. In both, the first write of a key wins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callweave.loaders.run import Run
from callweave.operators.joins import salted_join
from callweave.operators.keys import assign_ids, require_empty
from callweave.plans.calls import (
    DEFECT_REASONS,
    call_candidates,
    get_listings_between,
    assign_call_owners,
    skipped_candidates,
)
from callweave.plans.companies import build_companies, add_missing_company_columns
from callweave.session import run_concurrently
from callweave.storage.scratch import materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse

CALL_QUARANTINE = "quarantine/calls"


def highest_id(master: Table) -> int:
    """Return the highest surrogate id in a master table, or 0 if it is empty."""
    if not master.exists():
        return 0
    return master.read().agg(F.max("id")).first()[0] or 0


def insert_new(master: Table, df: DataFrame) -> None:
    """Insert the rows whose key is not in the master, assigning ids above the current maximum."""
    master.append(assign_ids(master.absent(df), master.key, after=highest_id(master)))


def insert_companies(warehouse: Warehouse, companies: DataFrame) -> None:
    """Insert new, non-excluded companies. The input must be deduplicated; country and industry are optional."""
    if warehouse.excluded_companies.exists():
        companies = companies.join(
            warehouse.excluded_companies.read(), "companyid", "left_anti"
        )
    insert_new(warehouse.company, add_missing_company_columns(companies))


def store_companies(run: Run) -> None:
    """Insert the currently eligible companies that are not stored yet."""
    insert_companies(run.warehouse, build_companies(run.sources, run.since))


def store_calls(
    run: Run,
    listings: DataFrame | None = None,
    quarantine: str = CALL_QUARANTINE,
    strict: bool = False,
) -> DataFrame:
    """Insert the calls that are not stored yet, and return all valid calls in the listings.

    Skipped candidates, including those of unknown companies, go to the ``quarantine`` table. If
    ``strict``, a defective candidate fails the load before anything is written.
    """
    if listings is None:
        listings = get_listings_between(run.sources, run.since)
    candidates = materialize(
        call_candidates(listings, get_or_build_company_master(run))
    )
    if strict:
        require_empty(
            candidates.filter(col("reason").isin(*DEFECT_REASONS)), "call listings"
        )
    valid_calls = assign_call_owners(candidates)
    run_concurrently(
        run.spark,
        lambda: insert_new(run.warehouse.ecc, valid_calls),
        lambda: run.warehouse.publish(quarantine, skipped_candidates(candidates)),
    )
    return valid_calls


def get_or_build_company_master(run: Run) -> DataFrame:
    """Return the stored companies, building the master first if it does not exist."""
    if not run.warehouse.company.exists():
        store_companies(run)
    return run.warehouse.company.read()


def get_or_build_call_master(run: Run) -> DataFrame:
    """Return the stored calls, building the master first if it does not exist."""
    if not run.warehouse.ecc.exists():
        store_calls(run)
    return run.warehouse.ecc.read()


def delete_companies(warehouse: Warehouse, companies: DataFrame) -> None:
    """Delete companies and the calls they own from the master tables.

    Calls are deleted first, so that an interruption leaves no orphaned calls. Only the files that
    contain a deleted row are rewritten.
    """
    company_ids = materialize(companies.select("companyid").distinct())
    calls = warehouse.ecc.candidates(company_ids)
    warehouse.ecc.delete(
        salted_join(
            calls, company_ids, ["companyid"], "left_semi", spread_by=["keydevid"]
        )
    )
    warehouse.company.delete(company_ids)
