"""Jobs of a refresh: they bring the stored tables up to date and report what changed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from traction import schemas
from traction.functions.expressions import ts_lit
from traction.operators import dashboard, metrics, validation
from traction.operators.flags import AS_OF
from traction.operators.merging import merge_by_key
from traction.plans.queries import account_table
from traction.session import new_output_dir, shared_dir
from traction.sources.csv_files import read_csv_tolerant
from traction.sources.stored import StoredTable
from traction.sources.tables import Tables

log = logging.getLogger(__name__)


def account_export_merge(spark: SparkSession, base_dir: str, export: str) -> DataFrame:
    """Merge a fresh CSV export of accounts into the account list stored below ``base_dir``.

    The export's columns are found by name, in any order. One that lacks a
    declared column, or ends inside a quoted field, is refused before anything
    is written. Returns the merged list with each row's ``change``.
    """
    columns = [f.name for f in schemas.COMPANIES.fields]
    fresh = read_csv_tolerant(spark, export, schemas.COMPANIES, multiline=True, quoted_nulls=True).rows
    table = StoredTable(spark, f"{base_dir.rstrip('/')}/account_list")
    stored = table.read()
    stored = fresh.limit(0) if stored is None else stored.select(*columns)
    merged = table.replace(merge_by_key(stored, fresh, "company_id", "updated_at"))
    log.info("account list: %s", {r.change: r["count"] for r in merged.groupBy("change").count().collect()})
    return merged


def dashboard_refresh(spark: SparkSession, base_dir: str, root: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Store the account table without internal accounts, and from it the dashboard's figures per plan choice.

    Both replace what is stored below ``root`` (by default a new folder), the
    figures after the accounts. Input tables that are missing count as empty
    and are named in the log.
    """
    root = root or new_output_dir(spark, "dashboard")
    accounts = StoredTable(spark, f"{root}/accounts").replace(account_table(spark, base_dir, as_of=as_of, save=False))
    kept, total = accounts.count(), Tables(spark, base_dir).companies.count()
    log.info("account table: %s accounts, %s internal ones left out", kept, total - kept)
    return StoredTable(spark, f"{root}/figures").replace(dashboard.figures(accounts))


def overview_report(spark: SparkSession, base_dir: str, root: str | None = None, start: str | None = None,
                    end: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """All figures of the overview page per plan choice, from the stored account table.

    Stores the account table below ``root`` (by default a new folder) if none is
    there; one that ``dashboard_refresh`` stored is used as it is. The signup
    range is that of ``overview_kpis``, over all accounts, for every choice.
    """
    root = root or new_output_dir(spark, "dashboard")
    table = StoredTable(spark, f"{root}/accounts")
    accounts = table.read()
    if accounts is None:
        accounts = table.replace(account_table(spark, base_dir, as_of=as_of, save=False))
    first, last = metrics.default_date_range(accounts)
    figures = dashboard.overview(accounts, ts_lit(start) if start else first, ts_lit(end) if end else last)
    return StoredTable(spark, f"{root}/overview").replace(figures)


def refresh_validation(spark: SparkSession, base_dir: str, rejected: str | None = None) -> DataFrame:
    """Rows of freshly loaded tables by whether an account can be found for them.

    Those with no or an unknown account are written to ``rejected`` (by default a
    new folder) with their table, key and reason. Missing tables are named in the
    log and have zeros.
    """
    t = Tables(spark, base_dir)
    shared_dir(spark)
    checked = validation.checked_rows(t, t.companies).checkpoint()
    (checked.where("reason in ('no_account', 'unknown_account')").select("table_name", "record", "company_id", "reason")
     .write.parquet(rejected or new_output_dir(spark, "rejected_rows")))
    return validation.validation_report(checked)
