"""Jobs that build and maintain the company and call master tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.loaders.masters import (
    CALL_QUARANTINE,
    get_or_build_call_master,
    get_or_build_company_master,
    delete_companies,
    store_calls,
    store_companies,
)
from callweave.loaders.run import Run
from callweave.operators.stacking import union_with_label
from callweave.plans.calls import (
    CALL_COLUMNS,
    call_candidates,
    get_listings_between,
    skipped_candidates,
)
from callweave.plans.companies import DEFAULT_SINCE, closed_companies


def stage_companies(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Build the company master: one complete row per company with ticker, country and industry.

    Existing companies are not updated. Returns the stored table.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    store_companies(run)
    return run.warehouse.company.read()


def stage_calls(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
    strict: bool = False,
) -> DataFrame:
    """Build the call master: one row per call of a known company, with timestamps in UTC.

    Existing calls are not updated. Listings without a call id or title, or with a malformed time,
    are quarantined, or fail the job if ``strict``. Returns the stored table.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    store_calls(run, strict=strict)
    return run.warehouse.ecc.read()


def backfill_call_year(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = 2020,
) -> DataFrame:
    """Backfill the call master for one calendar year, reading only that year's listings.

    Returns the stored rows for those calls.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    listings = get_listings_between(run.sources, date(year, 1, 1), date(year, 12, 31))
    incoming_calls = store_calls(run, listings, quarantine=f"{CALL_QUARANTINE}_{year}")
    return run.warehouse.ecc.lookup(incoming_calls).select(CALL_COLUMNS)


def skipped_calls(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """List the calls that the call load would skip and why, without loading any calls.

    The reason is ``unknown_company``, ``null_call_id``, ``null_title``, ``bad_time`` or, for the
    second listing of a joint call, ``other_owner``. The result overwrites the quarantine table.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    companies = get_or_build_company_master(run)
    candidates = call_candidates(get_listings_between(run.sources, since), companies)
    return run.warehouse.publish(CALL_QUARANTINE, skipped_candidates(candidates))


def cascade_delete_companies(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete closed companies from the master tables, cascading to the calls they own.

    Returns the key and company id of every row remaining in either table.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    get_or_build_call_master(run)
    delete_companies(run.warehouse, closed_companies(run.sources))
    masters = {"company": run.warehouse.company, "ecc": run.warehouse.ecc}
    remaining = {
        name: master.read().select(col(master.key[0]).alias("row_key"), "companyid")
        for name, master in masters.items()
    }
    return union_with_label(remaining, "table_name")
