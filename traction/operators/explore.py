"""Account lookup: directory, search, filtered listing, profile, related
record counts and the cross-source event timeline.

Lookups by id are semi joins against a DataFrame of ids, never a Python list
pulled through the driver, so they stay distributed for any number of ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.expressions import elapsed_days, ts_lit

LISTING_COLUMNS = ["company_id", "company_name", "plan", "created_at", "days_since_signup", "has_bot",
                   "has_prod_channel", "has_active_subscription", "actually_paid", "total_paid", "days_active"]

LISTING_FLAGS = ("has_bot", "has_active_subscription", "has_prod_channel", "actually_paid")


def id_frame(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    """A one-column DataFrame of requested account ids."""
    return spark.createDataFrame([(int(i),) for i in ids], "company_id long")


def restrict_to(df: DataFrame, ids: DataFrame | None, key: str = "company_id") -> DataFrame:
    """Keep rows whose ``key`` is among ``ids`` (a semi join); all when None."""
    if ids is None:
        return df
    return df.join(ids.select(F.col("company_id").alias(key)).distinct(), key, "left_semi")


def account_directory(companies: DataFrame) -> DataFrame:
    """Named accounts labelled ``name (slug)`` (just the name without a slug)."""
    label = F.when(F.col("slug").isNotNull(),
                   F.concat(F.col("company_name"), F.lit(" ("), F.col("slug"), F.lit(")"))
                   ).otherwise(F.col("company_name"))
    return (companies.where(F.col("company_name").isNotNull())
            .select("company_id", "company_name", "slug", label.alias("label")))


def search_accounts(companies: DataFrame, text: str, regex: bool = False) -> DataFrame:
    """Accounts whose name or slug contains ``text`` ignoring case (Unicode
    lower-casing); literal unless ``regex``. A null field never matches."""
    def match(c: str):
        if regex:
            return F.coalesce(F.col(c).rlike("(?iu)" + text), F.lit(False))
        return F.coalesce(F.lower(F.col(c)).contains(F.lower(F.lit(text))), F.lit(False))
    return companies.where(match("company_name") | match("slug")).select("company_id", "company_name", "slug")


def account_listing(features: DataFrame, required_flags: Sequence[str] = (),
                    retained_period: str | None = None, search: DataFrame | None = None) -> DataFrame:
    """Accounts narrowed by required flags (all must hold), a retention period
    flag and an optional search result; status columns for review."""
    df = features
    for flag in required_flags:
        if flag not in LISTING_FLAGS:
            raise ValueError(f"unknown flag {flag!r}")
        df = df.where(F.col(flag))
    if retained_period is not None:
        df = df.where(F.col(f"retained_{retained_period}"))
    if search is not None:
        df = df.join(search.select("company_id"), "company_id", "left_semi")
    return df.select(*LISTING_COLUMNS)


def listing_order(df: DataFrame) -> DataFrame:
    """Display order: newest signup first, then id."""
    return df.orderBy(F.desc("created_at"), F.asc("company_id"))


PROFILE_COLUMNS = ["company_id", "company_name", "plan", "created_at", "age_days", "has_bot", "bot_count",
                   "has_prod_channel", "has_subscription", "addon_active", "addon_trialing", "actually_paid",
                   "total_paid"]


def account_profile(features: DataFrame, as_of: str) -> DataFrame:
    """Plan, age in whole elapsed days, subscription, bot and payment status."""
    return features.withColumn("age_days", elapsed_days("created_at", ts_lit(as_of))).select(*PROFILE_COLUMNS)


def account_related_counts(accounts: DataFrame, subs: DataFrame, bots: DataFrame, txns: DataFrame,
                           invoices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per account: distinct subscriptions, bots, distinct ledger rows,
    invoices and sessions; 0 when none."""
    def count_of(df: DataFrame, key: str | None, name: str) -> DataFrame:
        df = df.where(F.col("company_id").isNotNull())
        agg = F.countDistinct(key) if key else F.count(F.lit(1))
        return df.groupBy("company_id").agg(agg.alias(name))
    out = accounts.select("company_id")
    parts = [(subs, "subscription_id", "subscriptions"), (bots, None, "bots"),
             (txns, "transaction_id", "transactions"), (invoices, "id", "invoices"),
             (sessions, "session_id", "sessions")]
    for df, key, name in parts:
        out = out.join(count_of(df, key, name), "company_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0).cast("long")))
    return out


#: Per source table: the record type, and the columns that hold the record's id, name, detail, status,
#: amount, creation and end. A row is a record by these and by the extra key, where there is one.
RELATED = {
    "subscriptions": ("subscription", "subscription_id", "product_name", None, "status", None, "created_at", "trial_end", "product_id"),
    "bots": ("bot", "bot_id", "bot_name", "type", "state", None, "created_at", None, None),
    "wallet_transactions": ("transaction", "transaction_id", "action", "reason", "status", "amount", "created_at", None, None),
    "invoices": ("invoice", "id", "billing_reason", None, "status", "amount_paid", "created_at", "paid_at", None),
    "app_sessions": ("session", "session_id", None, None, None, None, "started_at", "ended_at", None),
}


def account_related_records(accounts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per subscription item, bot, ledger transaction, invoice and
    session of ``accounts``; repeated rows count once.

    Each source is narrowed by a semi join, so that a busy account costs no more
    than its own rows.
    """
    ids, parts = accounts.select("company_id").distinct(), []
    for name, (kind, key, *columns, extra) in RELATED.items():
        kinds = zip(("name", "detail", "status", "amount", "created_at", "ended_at"),
                    ("string", "string", "string", "decimal(18,4)", "timestamp", "timestamp"), columns)
        values = [(F.lit(None) if c is None else F.col(c)).cast(t).alias(alias) for alias, t, c in kinds]
        rows = tables[name].select("company_id", F.lit(kind).alias("record_type"), F.col(key).cast("string").alias("record_id"),
                                   *values, (F.lit(None).cast("string") if extra is None else F.col(extra)).alias("_extra"))
        parts.append(restrict_to(rows.distinct(), ids).drop("_extra"))
    return reduce(DataFrame.unionByName, parts)


def account_timeline(companies: DataFrame, subs: DataFrame, bots: DataFrame, invoices: DataFrame,
                     sessions: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per source event with an account and a time, across sources.

    Sources with repeated rows are reduced to one row per source id. The
    result is a union; sorting it is left to whoever displays it.
    """
    def part(df: DataFrame, kind: str, time_col: str, id_col: str, account: str = "company_id",
             distinct: bool = True) -> DataFrame:
        out = df.select(F.col(account).alias("company_id"), F.col(time_col).alias("event_time"),
                        F.lit(kind).alias("event_type"), F.col(id_col).cast("string").alias("source_id"))
        out = out.where(F.col("company_id").isNotNull() & F.col("event_time").isNotNull())
        if not distinct:
            return out
        # Repeated rows of one source id collapse to its earliest time.
        return (out.groupBy("company_id", "event_type", "source_id")
                .agg(F.min("event_time").alias("event_time"))
                .select("company_id", "event_time", "event_type", "source_id"))
    runs_flat = runs.select(F.col("data.company.id").alias("company_id"), "createdAt", "run_id")
    pieces = [
        part(companies, "signup", "created_at", "company_id", distinct=False),
        part(subs, "subscription", "created_at", "subscription_id"),
        part(bots, "bot", "created_at", "bot_id", distinct=False),
        part(invoices, "invoice_paid", "paid_at", "id"),
        part(sessions, "session", "started_at", "session_id"),
        part(events, "template", "created_at", "event_id"),
        part(runs_flat, "run", "createdAt", "run_id"),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out
