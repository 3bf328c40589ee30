"""Checking freshly loaded tables against the accounts that they name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Per table: the key of a row, the account that it names, its time, and the hours that it covers from then.
CHECKED = {
    "subscriptions": (["subscription_id", "product_id"], "company_id", "created_at", 0),
    "bots": (["bot_id"], "company_id", "created_at", 0),
    "credit_wallets": (["id"], "company_id", "created_at", 0),
    "wallet_transactions": (["transaction_id"], "company_id", "created_at", 0),
    "invoices": (["id"], "company_id", "created_at", 0),
    "workflow_runs": (["run_id"], "data.company.id", "createdAt", 0),
    "workflow_nodes": (["id"], "companyId", "createdAt", 0),
    "app_sessions": (["session_id"], "company_id", "started_at", 0),
    "template_events": (["event_id"], "company_id", "created_at", 0),
    "execution_logs": (["log_id"], "company.id", "createdAt", 24),
    "billing_customers": (["id"], "company_id", "created_at", 0),
}


def checked_rows(tables: Mapping[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Every row of the tables in ``CHECKED`` once: ``table_name``, ``record`` (its key), ``company_id``,
    ``copies`` and ``reason``, null for a valid row.

    The reasons are ``no_account``, ``unknown_account`` and ``before_signup``,
    for a row older than its account.
    """
    def part(name: str) -> DataFrame:
        key, account, time, hours = CHECKED[name]
        at = F.col(time) + F.make_dt_interval(hours=F.lit(hours))
        return tables[name].select(F.lit(name).alias("table_name"), F.to_json(F.struct(*key)).alias("record"),
                                   F.col(account).alias("company_id"), at.alias("at"))

    # Copies are counted before the join, so they never meet the accounts.
    rows = reduce(DataFrame.unionByName, [part(name) for name in CHECKED]).groupBy("table_name", "record").agg(
        F.min("company_id").alias("company_id"), F.min("at").alias("at"), F.count("*").alias("copies"))
    signups = accounts.groupBy("company_id").agg(F.min("created_at").alias("signup"))
    reason: Column = (F.when(F.col("company_id").isNull(), "no_account").when(F.col("signup").isNull(), "unknown_account")
                      .when(F.col("signup") > F.col("at"), "before_signup"))
    return rows.join(signups, "company_id", "left").select("table_name", "record", "company_id", "copies", reason.alias("reason"))


def validation_report(checked: DataFrame) -> DataFrame:
    """Rows per table by what is wrong with them; a table without rows has zeros."""
    counts = checked.groupBy("table_name").agg(
        F.sum("copies").alias("row_count"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in ("no_account", "unknown_account", "before_signup")],
        F.count_if(F.col("reason").isNull()).alias("valid_rows"))
    names = checked.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name in CHECKED])).alias("table_name"))
    return names.join(counts, "table_name", "left").na.fill(0)
