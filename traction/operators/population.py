"""Choosing the accounts a metric is computed over.

The population is the account table narrowed by signup bounds and plan; all
bounds are inclusive timestamps and become Parquet filters. Internal accounts
(staff, impersonation, vendors, listed test names) can be removed first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.expressions import contains_any_ci, normalize_name, to_utc_datetime, ts_lit, utc_date

STAFF_EMAIL_PATTERNS = ("@corp.example", "impersonate")
VENDOR_SLUG_PATTERNS = ("vendorlab",)
EXCLUDED_NAMES = ("test", "qa")


def population(companies: DataFrame, start: str | None = None, end: str | None = None,
               plan: str | None = None, whole_end_day: bool = False) -> DataFrame:
    """Accounts signed up within ``[start, end]`` and on ``plan`` (all by default).

    With ``whole_end_day`` the end bound covers the whole of its day rather
    than its first instant.
    """
    df = companies
    if start is not None:
        df = df.where(F.col("created_at") >= ts_lit(start))
    if end is not None:
        if whole_end_day:
            df = df.where(utc_date("created_at") <= utc_date(ts_lit(end)))
        else:
            df = df.where(F.col("created_at") <= ts_lit(end))
    if plan is not None:
        df = df.where(F.col("plan") == plan)
    return df


def signup_week(companies: DataFrame, week: str) -> DataFrame:
    """Accounts that signed up in the Monday-based (UTC) week starting on the
    Monday ``week``, as a range on ``created_at`` so that it reaches the scan."""
    start = to_utc_datetime(week)
    if start.weekday() != 0:
        raise ValueError(f"{week} is not a Monday")
    end = start + dt.timedelta(days=7)
    return companies.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))


def names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A one-column DataFrame of excluded names, normalised."""
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return df.select(normalize_name("name").alias("name_key")).distinct()


def exclude_internal(companies: DataFrame, excluded_names: DataFrame | None = None,
                     email_patterns: Sequence[str] = STAFF_EMAIL_PATTERNS,
                     slug_patterns: Sequence[str] = VENDOR_SLUG_PATTERNS) -> DataFrame:
    """Drop staff and impersonation emails, vendor slugs and listed names.

    Patterns are literal and case-insensitive. A null email, slug or name
    never matches, so such accounts stay. ``excluded_names`` is a DataFrame
    with a ``name_key`` column of normalised names; it is anti-joined, which
    keeps null names (a ``NOT IN`` would drop them).
    """
    internal = contains_any_ci("email", email_patterns) | contains_any_ci("slug", slug_patterns)
    kept = companies.where(~internal)
    if excluded_names is None:
        return kept
    return exclude_listed(kept, excluded_names)


def exclude_listed(accounts: DataFrame, excluded_names: DataFrame) -> DataFrame:
    """Drop accounts whose normalised name is in ``excluded_names``
    (``name_key`` column). An anti join keeps null names, which a ``NOT IN``
    would drop; the list is small and Spark broadcasts it once measured."""
    keyed = accounts.withColumn("name_key", normalize_name("company_name"))
    return keyed.join(excluded_names.select("name_key").distinct(), "name_key", "left_anti").drop("name_key")
