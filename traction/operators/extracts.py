"""Extracts of the relational sources: the refresh's first exports.

Each is a predicate and a projection over one table (pushed into the Parquet
scan or a JDBC query) or a chain of equi-joins; sorting is applied only where
an export is written in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import ts_lit
from traction.operators.rollups import one_per_id, recent_invoices


def extract_since(df: DataFrame, time_col: str, since: str | None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows created on or after ``since`` with the chosen columns."""
    out = df if since is None else df.where(F.col(time_col) >= ts_lit(since))
    return out.select(*columns) if columns else out


def newest_first(df: DataFrame, time_col: str, key: str) -> DataFrame:
    """Order by ``time_col`` descending (nulls last), then ``key``."""
    return df.orderBy(F.col(time_col).desc_nulls_last(), F.asc(key))


INVOICE_EXTRACT_COLUMNS = ["id", "company_id", "status", "billing_reason", "total", "amount_paid", "currency",
                           "paid_at", "period_start", "created_at"]


def invoice_extract(invoices: DataFrame, since: str | None) -> DataFrame:
    """Invoices whose period starts or that were created since ``since``;
    rows are copied as they are (repeats stay)."""
    return recent_invoices(invoices, since).select(*INVOICE_EXTRACT_COLUMNS)


def invoice_export_order(df: DataFrame) -> DataFrame:
    """Newest payment first (unpaid last), then newest created, then id."""
    return df.orderBy(F.col("paid_at").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.asc("id"))


def accounts_with_subscriptions(companies: DataFrame, subs: DataFrame, since: str | None) -> DataFrame:
    """Every account with each of its subscription items since ``since``,
    keeping accounts that have none (one row of null item columns)."""
    items = extract_since(subs, "created_at", since).where(F.col("company_id").isNotNull())
    items = (items.select("subscription_id", "product_id", "company_id", "product_name", "status",
                          F.col("created_at").alias("subscription_created_at"))
             .distinct().drop("product_id"))
    return (companies.select("company_id", "company_name", "plan")
            .join(items, "company_id", "left"))


#: The period whose sales are followed up, in UTC.
SALES_START, SALES_END = "2025-12-18T05:00:00", "2026-12-30T04:59:59"


def subscriptions_by_price(subs: DataFrame, price_ids: Sequence[str] | None = None, start: str = SALES_START,
                           end: str = SALES_END) -> DataFrame:
    """Subscription items on the given prices (all when None) created within
    ``[start, end]``, each item once."""
    priced = F.col("price_id").isNotNull() if price_ids is None else F.col("price_id").isin(list(price_ids))
    return (subs.where(priced & F.col("created_at").between(ts_lit(start), ts_lit(end)))
            .select("subscription_id", "product_id", "product_name", "price_id", "status",
                    F.col("current_period_start").alias("subscription_start"),
                    F.col("current_period_end").alias("subscription_end"), "created_at", "trial_start", "trial_end",
                    "canceled_at", "quantity").transform(one_per_id))


def account_payment_methods(methods: DataFrame, customers: DataFrame) -> DataFrame:
    """Every payment method once, with its account where a billing customer
    names one; customers and methods may be repeated."""
    owners = (customers.select(F.col("id").alias("customer_id"), "company_id").where(F.col("company_id").isNotNull())
              .groupBy("customer_id").agg(F.min("company_id").alias("company_id")))
    return (one_per_id(methods.select(F.col("id").alias("payment_method_id"), "customer_id", "type", "created_at"))
            .join(owners, "customer_id", "left")
            .select("payment_method_id", "customer_id", "company_id", "type", "created_at"))


def subscription_items_from_parts(subs: DataFrame, items: DataFrame, products: DataFrame,
                                  since: str | None = None) -> DataFrame:
    """One row per subscription item with its product name, from the
    normalised billing tables (subscriptions, items, products)."""
    subs = extract_since(subs, "created_at", since)
    named = items.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                       "product_id", "inner")
    return subs.join(named, "subscription_id", "inner")


def live_nodes_from_parts(nodes: DataFrame, workflows: DataFrame, apps: DataFrame) -> DataFrame:
    """Nodes resolved to their account through workflow and app, dropping
    soft-deleted nodes and workflows (apps are not checked)."""
    live_workflows = workflows.where(F.col("deletedAt").isNull()).select(
        F.col("id").alias("workflowId"), "appId")
    owners = apps.select(F.col("id").alias("appId"), F.col("companyId").alias("company_id"))
    return (nodes.where(F.col("deletedAt").isNull())
            .join(live_workflows, "workflowId", "inner")
            .join(owners, "appId", "inner"))
