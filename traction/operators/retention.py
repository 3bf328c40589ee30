"""Retention curves, segment curves, weekly cohorts and bounded retention.

All curves come from one row per account carrying ``days_since_signup``
(age) and ``days_to_last_activity`` (last). An account is eligible for a
period once its age reaches the period's minimum age, and retained when it is
eligible and its last activity is at least the period's offset after signup;
accounts without sessions stay eligible and are never retained.

Each curve is a single aggregation: one conditional count per period per
group (partial aggregation on every partition), then ``inline`` of one struct
per period. Nothing is sorted or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import date_lit, ratio_or_null, utc_date, week_label, week_start
from traction.operators.flags import AS_OF, RETENTION_PERIODS


def period_counts(periods=RETENTION_PERIODS, age: str = "days_since_signup",
                   last: str = "days_to_last_activity") -> list[Column]:
    """Aggregates of a curve: all accounts (``n``), and per period the eligible and retained ones."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, offset, min_age) in enumerate(periods, 1):
        eligible = F.col(age) >= min_age
        retained = eligible & F.coalesce(F.col(last) >= offset, F.lit(False))
        aggs += [F.count_if(eligible).alias(f"e{i}"), F.count_if(retained).alias(f"r{i}")]
    return aggs


def period_rows(periods=RETENTION_PERIODS, with_day0: bool = True) -> list[Column]:
    """One struct per period from the aggregates of ``period_counts``."""
    entries = []
    if with_day0:
        entries.append(F.struct(F.lit(0).alias("period_order"), F.lit("day0").alias("period"),
                                F.col("n").alias("eligible"), F.col("n").alias("retained")))
    for i, (name, _, _) in enumerate(periods, 1):
        entries.append(F.struct(F.lit(i).alias("period_order"), F.lit(name).alias("period"),
                                F.col(f"e{i}").alias("eligible"), F.col(f"r{i}").alias("retained")))
    return entries


def retention_curve(accounts: DataFrame, group_by: Sequence[str] = (),
                    periods=RETENTION_PERIODS) -> DataFrame:
    """Eligible, retained and rate per period, with a 100% day-0 row; periods
    nobody is eligible for are omitted. ``group_by`` gives one curve per group.
    """
    grouped = accounts.groupBy(*group_by) if group_by else accounts.groupBy()
    row = grouped.agg(*period_counts(periods))
    if not group_by:
        row = row.where(F.col("n") > 0)
    curve = row.select(*group_by, F.inline(F.array(*period_rows(periods))))
    return (curve.where(F.col("eligible") > 0)
            .withColumn("retention_pct", ratio_or_null("retained", "eligible")))


def retention_headline(accounts: DataFrame, periods=RETENTION_PERIODS,
                       shown: Sequence[str] = ("day1", "week1", "week4")) -> DataFrame:
    """Population size with the rates of a few periods (null when nobody is
    eligible for that period), from the same single aggregation."""
    row = accounts.agg(*period_counts(periods))
    index = {name: i for i, (name, _, _) in enumerate(periods, 1)}
    return row.select(F.col("n").alias("accounts"),
                      *[ratio_or_null(F.col(f"r{index[p]}"), F.col(f"e{index[p]}")).alias(f"{p}_pct")
                        for p in shown])


def segment_labels(segments: Sequence[tuple[str, Column]]) -> Column:
    """Array of the segment names an account belongs to (possibly several)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in segments]))


def retention_by_segment(accounts: DataFrame, segments: Sequence[tuple[str, Column]],
                         periods=RETENTION_PERIODS) -> DataFrame:
    """One curve per overlapping segment in a single pass: each account is
    expanded into its segments and the grouped curve is taken."""
    exploded = accounts.withColumn("segment", F.explode(segment_labels(segments)))
    return retention_curve(exploded, ["segment"], periods)


def cohort_retention(accounts: DataFrame, periods=RETENTION_PERIODS) -> DataFrame:
    """Per Monday signup week and period: label, size, eligible, retained and
    rate (null when nobody in the cohort is eligible). All periods are kept."""
    cohorts = accounts.withColumn("cohort_week", week_start(utc_date("created_at")))
    row = cohorts.groupBy("cohort_week").agg(*period_counts(periods))
    return (row.select("cohort_week", F.col("n").alias("cohort_size"),
                       F.inline(F.array(*period_rows(periods, with_day0=False))))
            .withColumn("cohort_label", week_label("cohort_week"))
            .withColumn("retention_pct", ratio_or_null("retained", "eligible"))
            .select("cohort_week", "period_order", "period", "cohort_label", "cohort_size",
                    "eligible", "retained", "retention_pct"))


def cohort_matrix(accounts: DataFrame, periods=RETENTION_PERIODS) -> DataFrame:
    """One row per signup week with one rate column per period; the column
    set is fixed even when a period has no eligible account anywhere."""
    cohorts = accounts.withColumn("cohort_week", week_start(utc_date("created_at")))
    row = cohorts.groupBy("cohort_week").agg(*period_counts(periods))
    rates = [ratio_or_null(F.col(f"r{i}"), F.col(f"e{i}")).alias(name)
             for i, (name, _, _) in enumerate(periods, 1)]
    return row.select("cohort_week", week_label("cohort_week").alias("cohort_label"),
                      F.col("n").alias("cohort_size"), *rates)


def bounded_weekly_retention(accounts: DataFrame, app_sessions: DataFrame, as_of: str = AS_OF,
                             weeks: int = 9) -> DataFrame:
    """Share of eligible accounts active *during* each week after signup.

    Sessions are first reduced to distinct (account, UTC day) pairs, which is
    a partial-aggregated shuffle far smaller than the sessions; the weeks an
    account was active become one integer bit mask per account, so the final
    count needs no per-week join.
    """
    days = (app_sessions.where(F.col("company_id").isNotNull())
            .select("company_id", utc_date("started_at").alias("day")).distinct())
    signup = accounts.select("company_id", utc_date("created_at").alias("signup_day"))
    week = F.floor(F.datediff("day", "signup_day") / F.lit(7)).cast("int")
    active = (days.join(signup, "company_id", "inner")
              .select("company_id", week.alias("week"))
              .where((F.col("week") >= 0) & (F.col("week") < weeks))
              .groupBy("company_id")
              .agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), week)")).alias("mask")))
    per_account = signup.join(active, "company_id", "left").select(
        F.datediff(date_lit(as_of), "signup_day").alias("age"),
        F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))
    aggs = []
    for w in range(weeks):
        eligible = F.col("age") >= 7 * (w + 1)
        hit = (F.col("mask").bitwiseAND(F.lit(1 << w)) != 0)
        aggs += [F.count_if(eligible).alias(f"e{w}"), F.count_if(eligible & hit).alias(f"a{w}")]
    row = per_account.agg(*aggs)
    return (row.select(F.inline(F.array(*[
        F.struct(F.lit(w).alias("week"), F.col(f"e{w}").alias("eligible"), F.col(f"a{w}").alias("active"))
        for w in range(weeks)])))
        .withColumn("active_pct", ratio_or_null("active", "eligible")))
