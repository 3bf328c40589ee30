"""Profiles, KPIs, distributions and signup series.

Each KPI row is one aggregation of conditional counts over an account feature
table; distributions count every fixed bin in the same aggregation and expand
the bins with ``inline``, so empty bins appear. Windows appear only over
already aggregated rows (days, weeks, at most a handful of categories) and
are noted where they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.functions.expressions import (
    contains_ci,
    elapsed_days,
    percent,
    ratio_or_null,
    round_half_even,
    ts_lit,
    utc_date,
    week_label,
    week_start,
)

QUARTILES = [0.25, 0.5, 0.75]


def _inline_rows(row: DataFrame, entries: Sequence[dict[str, Column]], by: Sequence[str] = ()) -> DataFrame:
    return row.select(*by, F.inline(F.array(*[F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries])))


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def value_frequency(df: DataFrame, fields: Sequence[str], table_label: str | None = None) -> DataFrame:
    """Count and percent of every non-null value of each field.

    The denominator is every row of the table, nulls included. All fields are
    counted in one pass: each row is expanded into (field, value) pairs and
    grouped; per-field totals come from a window partitioned by field over the
    grouped rows, whose size is the number of distinct values.
    """
    prefix = f"{table_label}." if table_label else ""
    pairs = F.array(*[F.struct(F.lit(prefix + f).alias("field"), F.col(f).cast("string").alias("value"))
                      for f in fields])
    counts = df.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("field"))
    return (counts.withColumn("pct", F.col("count") / total * F.lit(100.0))
            .where(F.col("value").isNotNull()))


def describe(values: DataFrame, group: str = "measure", value: str = "value",
             approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per group.

    Quartiles are exact with linear interpolation between closest ranks
    (pandas' default). Spark's exact ``percentile`` keeps one counter per
    distinct value, merged map-side; ``approx=True`` switches to the bounded
    sketch of ``percentile_approx`` for very large inputs.
    """
    v = F.col(value).cast("double")
    if approx:
        q = F.percentile_approx(v, QUARTILES, accuracy)
    else:
        q = F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES]))
    return (values.groupBy(group)
            .agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                 F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
            .select(group, "count", "mean", "stddev", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
                    "max"))


def describe_large(values: DataFrame, group: str = "measure", value: str = "value") -> DataFrame:
    """The same as ``describe``, for groups with more distinct values than a task can hold.

    Values are counted and dealt over the tasks by ranges. The counts per range
    tell how many values come before each, and so which ranges hold the wanted
    ranks. A group whose values are all null keeps its row. The counts are
    stored in the checkpoint folder, as several steps read them.
    """
    v = F.col(value).cast("double")
    counts = (values.select(F.col(group).alias("g"), v.alias("v")).groupBy("g", "v").agg(F.count("v").alias("n"))
              .repartitionByRange("g", "v").withColumn("range", F.spark_partition_id()).checkpoint())
    # One row per group and range.
    ranges = counts.groupBy("g", "range").agg(F.sum("n").alias("n"), F.sum(F.col("v") * F.col("n")).alias("sum"))
    earlier, whole = Window.partitionBy("g").orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("g")
    ranges = ranges.select("g", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(whole).alias("total"), (F.sum("sum").over(whole) / F.sum("n").over(whole)).alias("mean"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("g", "range").orderBy("v"))
    ranked = counts.join(ranges, ["g", "range"]).withColumn("upto", upto)

    def ranks(q: float) -> tuple[Column, Column]:
        place = (F.col("total") - 1) * F.lit(q)
        return F.floor(place), F.ceil(place)

    picked = [F.min(F.when(F.col("upto") > rank, F.col("v"))).alias(f"{side}{i}")
              for i, q in enumerate(QUARTILES) for side, rank in zip(("low", "high"), ranks(q))]
    square = F.sum(F.col("n") * F.pow(F.col("v") - F.col("mean"), 2))
    row = ranked.groupBy("g", "total", "mean").agg(square.alias("square"), F.min("v").alias("min"), F.max("v").alias("max"), *picked)
    quartiles = [(F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * ((F.col("total") - 1) * F.lit(q) - ranks(q)[0])).alias(f"p{q * 100:.0f}")
                 for i, q in enumerate(QUARTILES)]
    return row.select(F.col("g").alias(group), F.col("total").alias("count"), "mean",
                      F.when(F.col("total") > 1, F.sqrt(F.col("square") / (F.col("total") - 1))).alias("stddev"), "min", *quartiles, "max")


def children_per_account(children: dict[str, DataFrame]) -> DataFrame:
    """For each child table (``company_id`` rows): rows, accounts having any
    and the distribution of rows per account among those accounts. A table
    without rows has a row with counts of 0 and no distribution."""
    per_account = None
    for name, df in children.items():
        part = (df.where(F.col("company_id").isNotNull()).groupBy("company_id")
                .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("child_table"), "n"))
        # A row without a count keeps the name of an empty table.
        part = part.unionByName(df.sparkSession.range(1).select(
            F.lit(name).alias("child_table"), F.lit(None).cast("long").alias("n")))
        per_account = part if per_account is None else per_account.unionByName(part)
    q = F.percentile(F.col("n").cast("double"), F.array(*[F.lit(p) for p in QUARTILES]))
    return (per_account.groupBy("child_table")
            .agg(F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("child_rows"), F.count("n").alias("accounts"),
                 F.avg("n").alias("mean_per_account"), F.stddev_samp("n").alias("stddev_per_account"),
                 F.min("n").alias("min_per_account"), q.alias("_q"), F.max("n").alias("max_per_account"))
            .select("child_table", "child_rows", "accounts", "mean_per_account", "stddev_per_account",
                    "min_per_account", F.col("_q")[0].alias("p25_per_account"),
                    F.col("_q")[1].alias("median_per_account"), F.col("_q")[2].alias("p75_per_account"),
                    "max_per_account"))


def crosstab_with_totals(df: DataFrame, row: str, col: str, total_label: str = "All") -> DataFrame:
    """Counts per (row, col) pair with row, column and grand totals, from one
    ``cube``; null keys are left out first so the totals are not confused with
    them, and ``grouping`` tells totals apart."""
    keyed = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cubed = keyed.cube(row, col).agg(F.count(F.lit(1)).alias("items"),
                                     F.grouping(row).alias("_gr"), F.grouping(col).alias("_gc"))
    return cubed.select(
        F.when(F.col("_gr") == 1, F.lit(total_label)).otherwise(F.col(row)).alias(row),
        F.when(F.col("_gc") == 1, F.lit(total_label)).otherwise(F.col(col)).alias(col),
        "items")


def crosstab_wide(df: DataFrame, row: str, col: str, values: list[str]) -> DataFrame:
    """The cross table as one row per ``row`` value and one count column per
    given ``col`` value (fixed columns; absent pairs are 0) plus the row total."""
    keyed = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    wide = keyed.groupBy(row).pivot(col, values).agg(F.count(F.lit(1)))
    wide = wide.fillna(0, subset=values)
    total = keyed.groupBy(row).agg(F.count(F.lit(1)).alias("All"))
    return wide.join(total, row, "inner")


# --------------------------------------------------------------------------
# Signup series
# --------------------------------------------------------------------------

def _fill_calendar(counts: DataFrame, key: str, step_days: int) -> DataFrame:
    """Every day (or week) from the first to the last key, with 0 where the
    series has no row. The calendar is one ``sequence`` over the span, so its
    size follows the time span, not the data."""
    span = counts.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step_days} DAYS"))).alias(key))
    return (calendar.join(counts, key, "left")
            .withColumn("signups", F.coalesce(F.col("signups"), F.lit(0).cast("long"))))


def daily_signups(accounts: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Signups per UTC day over the days that have any, or over every day of
    the span with ``fill_gaps``."""
    counts = accounts.groupBy(utc_date("created_at").alias("signup_date")).agg(
        F.count(F.lit(1)).alias("signups"))
    return _fill_calendar(counts, "signup_date", 1) if fill_gaps else counts


def daily_signup_stats(accounts: DataFrame) -> DataFrame:
    """Mean, min and max of daily signups over observed days, and the mean
    over calendar days from the first to the last signup day."""
    days = daily_signups(accounts)
    return days.agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.avg("signups").alias("mean_per_observed_day"),
        F.min("signups").alias("min_per_day"),
        F.max("signups").alias("max_per_day"),
        (F.datediff(F.max("signup_date"), F.min("signup_date")) + 1).cast("long").alias("calendar_days"),
        F.sum("signups").alias("_total"),
    ).select("observed_days", "mean_per_observed_day", "min_per_day", "max_per_day",
             F.coalesce("calendar_days", F.lit(0).cast("long")).alias("calendar_days"),
             F.try_divide(F.col("_total").cast("double"), F.col("calendar_days").cast("double"))
             .alias("mean_per_calendar_day"))


def latest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent days (a top-k: Spark keeps ``n`` rows per task)."""
    return daily.orderBy(F.desc("signup_date")).limit(n)


def weekly_signups(accounts: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Signups per Monday-based UTC week (every week of the span with
    ``fill_gaps``)."""
    counts = accounts.groupBy(week_start(utc_date("created_at")).alias("signup_week")).agg(
        F.count(F.lit(1)).alias("signups"))
    return _fill_calendar(counts, "signup_week", 7) if fill_gaps else counts


def weekly_signup_growth(accounts: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Signups per observed week with the previous observed week's count and
    percent change (with ``fill_gaps`` the previous calendar week, so growth
    after an empty week is null). The window runs over weekly totals."""
    weeks = weekly_signups(accounts, fill_gaps)
    prev = F.lag("signups").over(Window.orderBy("signup_week"))
    return (weeks.withColumn("previous_signups", prev)
            .select("signup_week", F.date_add("signup_week", 6).alias("week_end"),
                    week_label("signup_week").alias("week_label"), "signups", "previous_signups",
                    (F.try_divide((F.col("signups") - F.col("previous_signups")).cast("double"),
                                  F.col("previous_signups").cast("double")) * F.lit(100.0)).alias("pct_change")))


def signup_week_list(accounts: DataFrame) -> DataFrame:
    """Monday-based signup weeks with labels and sizes."""
    return weekly_signups(accounts).select(
        F.col("signup_week").alias("week_start"), week_label("signup_week").alias("week_label"), "signups")


def default_date_range(companies: DataFrame, floor: str = "2025-09-01") -> tuple[Column, Column]:
    """Scalar subqueries for the later of the first signup and ``floor``, and
    the last signup."""
    start = companies.select(F.greatest(F.min("created_at"), ts_lit(floor))).scalar()
    end = companies.select(F.max("created_at")).scalar()
    return start, end


# --------------------------------------------------------------------------
# KPIs over account features
# --------------------------------------------------------------------------

OVERVIEW_FLAGS = ["has_bot", "has_prod_channel", "used_conversations", "exceeded_free_tier",
                  "actually_paid", "has_subscription", "has_builder", "has_addon", "addon_active",
                  "has_template_usage"]


def overview_kpis(features: DataFrame, start: Column, end: Column, by: Sequence[str] = ()) -> DataFrame:
    """Signups, signups per day over ``max(1, whole days from start to end)``
    and the count and share of signups of ten flags; per group with ``by``."""
    days = F.greatest(F.lit(1).cast("long"), elapsed_days(start, end))
    row = features.groupBy(*by).agg(F.count("company_id").alias("n"), *[F.count_if(f).alias(f) for f in OVERVIEW_FLAGS])
    entries = [
        {"metric": F.lit("signups"), "value": F.col("n").cast("double"), "pct_of_signups": F.lit(None).cast("double")},
        {"metric": F.lit("signups_per_day"), "value": F.col("n") / days, "pct_of_signups": F.lit(None).cast("double")},
    ]
    entries += [{"metric": F.lit(f), "value": F.col(f).cast("double"), "pct_of_signups": percent(f, "n")}
                for f in OVERVIEW_FLAGS]
    return _inline_rows(row, entries, by)


def activity_kpis(features: DataFrame) -> DataFrame:
    """Subscribers, self-service and flagged-production accounts, accounts
    running workflows, sandbox-only and production shares of runners."""
    sandbox_only = F.col("has_sandbox") & ~F.col("has_prod_exec")
    row = features.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("has_subscription").alias("with_subscription"),
        F.count_if(F.coalesce(F.col("plan") == "SELF_SERVICE", F.lit(False))).alias("self_service"),
        F.count_if(F.coalesce(F.col("in_production"), F.lit(False))).alias("flagged_in_production"),
        F.count_if("has_workflow").alias("with_runs"),
        F.count_if(sandbox_only).alias("sandbox_only"),
        F.count_if("has_prod_exec").alias("went_to_production"))
    return row.withColumns({
        "production_rate": percent("went_to_production", "with_runs"),
        "sandbox_only_rate": percent("sandbox_only", "with_runs"),
    })


def product_conversion(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Builder over-allowance rate, add-on adoption and activation, and the
    share of add-on accounts not trialing (paying ones included); per group with ``by``."""
    row = features.groupBy(*by).agg(F.count("company_id").alias("n"), F.count_if("exceeded_free_tier").alias("exceeded"),
                       F.count_if("has_builder").alias("builder"), F.count_if("has_addon").alias("addon"),
                       F.count_if("addon_active").alias("active"), F.count_if("addon_trialing").alias("trialing"))
    return row.select(
        *by, percent("exceeded", "builder").alias("builder_conversion_pct"),
        percent("addon", "n").alias("addon_adoption_pct"),
        percent("active", "addon").alias("addon_active_pct"),
        (F.lit(100.0) - percent("trialing", "addon")).alias("not_trialing_pct"))


def conversion_by_segment(features: DataFrame, by: str = "plan") -> DataFrame:
    """Per segment value: accounts, subscribed, active, in production and the
    three rates, rounded half to even to one place. Null segments are left out."""
    grouped = (features.where(F.col(by).isNotNull()).groupBy(by)
               .agg(F.count(F.lit(1)).alias("total"), F.count_if("has_subscription").alias("subscribed"),
                    F.count_if("has_active_subscription").alias("active"),
                    F.count_if("has_prod_channel").alias("in_production")))
    return grouped.withColumns({
        f"{name}_pct": round_half_even(percent(name, "total"), 1)
        for name in ("subscribed", "active")} | {
        "production_pct": round_half_even(percent("in_production", "total"), 1)})


def segment_summary(features: DataFrame) -> DataFrame:
    """Subscribed, active, trialing and production shares of the base, and
    the environment split of unsubscribed accounts (null environments stay
    in that denominator but get no row).

    Accounts are first counted per (environment, four flags): a table of at
    most a few rows per environment, from which both sections are taken.
    """
    flag_cols = ["has_subscription", "has_active_subscription", "has_trialing", "has_prod_channel"]
    counts = features.groupBy("environment", *flag_cols).agg(F.count(F.lit(1)).alias("n"))

    def total(cond: Column | None = None) -> Column:
        picked = F.col("n") if cond is None else F.when(cond, F.col("n"))
        return F.coalesce(F.sum(picked), F.lit(0)).cast("long")

    row = counts.agg(total().alias("n"), total(F.col("has_subscription")).alias("subscribed"),
                     total(F.col("has_active_subscription")).alias("active"),
                     total(F.col("has_trialing")).alias("trialing"),
                     total(F.col("has_prod_channel")).alias("production"))
    shares = _inline_rows(row, [
        {"section": F.lit("share"), "measure": F.lit(m), "accounts": F.col(m), "pct": percent(m, "n")}
        for m in ("subscribed", "active", "trialing", "production")])
    envs = (counts.where(~F.col("has_subscription")).groupBy("environment")
            .agg(F.sum("n").cast("long").alias("accounts")))
    # One row per environment value: the window spans only those rows.
    env_rows = (envs.withColumn("pct", percent("accounts", F.sum("accounts").over(Window.partitionBy())))
                .where(F.col("environment").isNotNull())
                .select(F.lit("unsubscribed_environment").alias("section"),
                        F.col("environment").alias("measure"), "accounts", "pct"))
    return shares.unionByName(env_rows)


def plan_and_product_mix(features: DataFrame) -> DataFrame:
    """Accounts by plan class, by product and by add-on status (overlapping)."""
    plan = F.col("plan")
    row = features.agg(
        F.count_if(F.coalesce(plan == "SELF_SERVICE", F.lit(False))).alias("self_service"),
        F.count_if(F.coalesce(plan == "ENTERPRISE", F.lit(False))).alias("enterprise"),
        F.count_if(~F.coalesce(plan.isin("SELF_SERVICE", "ENTERPRISE"), F.lit(False))).alias("other"),
        F.count_if("has_builder").alias("builder"), F.count_if("has_addon").alias("addon"),
        F.count_if("addon_active").alias("active"), F.count_if("addon_trialing").alias("trialing"))
    rows = [("plan", "self_service"), ("plan", "enterprise"), ("plan", "other"), ("product", "builder"),
            ("product", "addon"), ("addon_status", "active"), ("addon_status", "trialing")]
    return _inline_rows(row, [{"dimension": F.lit(d), "value": F.lit(v), "accounts": F.col(v)} for d, v in rows])


def product_match_counts(items: DataFrame, families: dict[str, str]) -> DataFrame:
    """Items whose product name contains each family's text (ignoring case),
    one row per family (0 allowed); an item may match several families, and
    items matching none are not counted anywhere."""
    row = items.agg(*[F.count_if(contains_ci("product_name", text)).alias(name) for name, text in families.items()])
    return _inline_rows(row, [{"family": F.lit(n), "items": F.col(n)} for n in families])


def free_tier_conversion(wallets: DataFrame) -> DataFrame:
    """Wallets with usage, over the allowance, and their ratio."""
    used = F.col("total_used")
    row = wallets.agg(
        F.count_if(F.coalesce(used > 0, F.lit(False))).alias("wallets_with_usage"),
        F.count_if(F.coalesce(used > F.col("free_conversations").cast("decimal(20,0)"), F.lit(False)))
        .alias("wallets_over_allowance"))
    return row.withColumn("conversion_pct", percent("wallets_over_allowance", "wallets_with_usage"))


USAGE_BINS = [(0, 25, "0-25"), (25, 50, "25-50"), (50, 75, "50-75"), (75, 100, "75-100"),
              (100, 150, "100-150"), (150, 200, "150-200"), (200, None, "200+")]


def usage_histogram(values: DataFrame, value: str = "free_tier_usage_pct", bins=USAGE_BINS) -> DataFrame:
    """Right-closed bins ``(lo, hi]``; values of exactly the lowest edge and
    nulls fall in no bin; every bin is reported, empty ones with 0."""
    v = F.col(value)
    aggs = []
    for i, (lo, hi, _) in enumerate(bins, 1):
        cond = v > lo if hi is None else (v > lo) & (v <= hi)
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"b{i}"))
    row = values.agg(*aggs)
    return _inline_rows(row, [{"bin_order": F.lit(i), "bin": F.lit(label), "wallets": F.col(f"b{i}")}
                              for i, (_, _, label) in enumerate(bins, 1)])


ACTIVE_DAY_RANGES = [(1, 1, "1"), (2, 3, "2-3"), (4, 7, "4-7"), (8, 14, "8-14"), (15, 28, "15-28"),
                     (29, 56, "29-56"), (57, None, "57+")]


def active_day_buckets(features: DataFrame, ranges=ACTIVE_DAY_RANGES) -> DataFrame:
    """Accounts with sessions by distinct active days in inclusive ranges, as
    a share of accounts with any active day."""
    d = F.col("days_active")
    aggs = [F.count_if(d >= 1).alias("base")]
    for i, (lo, hi, _) in enumerate(ranges, 1):
        aggs.append(F.count_if(d >= lo if hi is None else d.between(lo, hi)).alias(f"b{i}"))
    row = features.agg(*aggs)
    return _inline_rows(row, [{"bucket_order": F.lit(i), "bucket": F.lit(label), "accounts": F.col(f"b{i}"),
                               "pct_of_active": percent(f"b{i}", "base")}
                              for i, (_, _, label) in enumerate(ranges, 1)])


def active_day_thresholds(session_summary: DataFrame, cuts: Sequence[int] = (1, 7, 14, 28)) -> DataFrame:
    """Accounts with at least each number of distinct active days."""
    row = session_summary.agg(*[F.count_if(F.col("days_active") >= c).alias(f"c{c}") for c in cuts])
    return _inline_rows(row, [{"min_active_days": F.lit(c), "accounts": F.col(f"c{c}")} for c in cuts])


def time_in_app(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total minutes and hours, accounts with any time, their share and mean; per group with ``by``."""
    m = F.col("total_time_minutes")
    row = features.groupBy(*by).agg(F.count("company_id").alias("n"), F.sum(m).alias("total_minutes"),
                       F.count_if(m > 0).alias("accounts_with_time"),
                       F.avg(F.when(m > 0, m)).alias("mean_minutes_with_time"))
    return row.select(*by, F.coalesce("total_minutes", F.lit(0.0)).alias("total_minutes"),
                      (F.coalesce("total_minutes", F.lit(0.0)) / F.lit(60.0)).alias("total_hours"),
                      "accounts_with_time", percent("accounts_with_time", "n").alias("share_with_time_pct"),
                      "mean_minutes_with_time")


def executor_comparison(features: DataFrame) -> DataFrame:
    """Accounts that ran a workflow against those that did not: shares with a
    bot, a live production channel, builder nodes and templates, and mean
    active days, sessions and minutes in the app. One aggregation grouped by
    the two classes."""
    group = F.when(F.col("has_workflow"), "ran_workflow").otherwise("no_workflow")
    def share(flag: str) -> Column:
        return (F.avg(F.col(flag).cast("double")) * F.lit(100.0)).alias(f"{flag}_pct")
    return (features.groupBy(group.alias("group"))
            .agg(F.count(F.lit(1)).alias("accounts"), share("has_bot"), share("has_prod_channel"),
                 share("created_node"), share("has_template_usage"),
                 F.avg(F.col("days_active").cast("double")).alias("mean_active_days"),
                 F.avg(F.col("total_sessions").cast("double")).alias("mean_sessions"),
                 F.avg("total_time_minutes").alias("mean_minutes")))


def product_overlap(features: DataFrame) -> DataFrame:
    """Workflow runners and add-on holders: both, only one, only the other, either."""
    ran, addon = F.col("has_workflow"), F.col("has_addon")
    row = features.agg(F.count_if(ran & addon).alias("both"), F.count_if(ran & ~addon).alias("workflows_only"),
                       F.count_if(addon & ~ran).alias("addon_only"), F.count_if(ran | addon).alias("either"))
    return _inline_rows(row, [{"group_name": F.lit(g), "accounts": F.col(g)}
                              for g in ("both", "workflows_only", "addon_only", "either")])


def login_vs_execution(features: DataFrame) -> DataFrame:
    """Ran a workflow; else logged in without a run; else never logged in."""
    cls = (F.when(F.col("has_workflow"), "ran_workflow")
           .when(F.col("total_sessions") > 0, "logged_in_no_run").otherwise("never_logged_in"))
    counts = features.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("accounts"))
    # At most three rows: the window over them is bounded.
    return counts.withColumn("pct", percent("accounts", F.sum("accounts").over(Window.partitionBy())))


def time_to_first_run(features: DataFrame) -> DataFrame:
    """Distribution of days from signup day to first run day (may be negative)."""
    days = F.datediff(utc_date("first_execution"), utc_date("created_at"))
    ran = features.where(F.col("first_execution").isNotNull()).select(days.alias("days"))
    q = F.percentile(F.col("days").cast("double"), F.array(*[F.lit(p) for p in QUARTILES]))
    return ran.agg(F.count(F.lit(1)).alias("accounts"), F.avg("days").alias("mean_days"),
                   F.min("days").alias("min_days"), q.alias("_q"), F.max("days").alias("max_days")).select(
        "accounts", "mean_days", "min_days", F.col("_q")[0].alias("p25_days"),
        F.col("_q")[1].alias("median_days"), F.col("_q")[2].alias("p75_days"), "max_days")


def approx_run_quantiles(per_account: DataFrame, value: str = "total_executions",
                         quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a per-account measure with a bounded sketch
    (``percentile_approx``); the count and maximum are exact and every answer
    is one of the values.

    The sketch answers the value at rank ``ceil(p * n)``. Asking it for
    ``p = q - 1 / (2n)`` makes that the rank nearest to ``q * n``, so the
    answer is off by at most half a rank plus the sketch's ``n / accuracy``.
    ``n`` is one count over the per-account rows.
    """
    n = per_account.count()
    targets = [min(1.0, max(0.0, q - 0.5 / n)) if n else q for q in quantiles]
    q = F.percentile_approx(F.col(value), targets, accuracy)
    row = per_account.agg(F.count(F.lit(1)).alias("accounts"), q.alias("_q"), F.max(value).alias("max"))
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    return row.select("accounts", *[F.col("_q")[i].cast("long").alias(n_) for i, n_ in enumerate(names)],
                      F.col("max").cast("long").alias("max"))


def approx_distinct_users(events: Sequence[DataFrame], rsd: float = 0.01, exact: bool = True) -> DataFrame:
    """Distinct users per account over several event sources.

    By default the count is exact: distinct (account, user) pairs are removed
    map-side and counted per account, which needs a few bytes per pair.
    ``exact=False`` uses HyperLogLog++ with relative error about ``rsd``;
    Spark keeps its registers dense, about 13 KB per account at 1%, which
    only pays off for accounts with very many users.
    """
    users = None
    for df in events:
        part = df.where(F.col("company_id").isNotNull() & F.col("user_id").isNotNull()).select(
            "company_id", "user_id")
        users = part if users is None else users.unionByName(part)
    estimate = F.countDistinct("user_id") if exact else F.approx_count_distinct("user_id", rsd)
    return users.groupBy("company_id").agg(estimate.cast("double").alias("users_estimate"))


#: Target percentages: signups that run a workflow, of these in production, and add-on trials that pay.
SUCCESS_TARGETS = {"execute_pct": 25, "production_pct": 70, "trial_paid_pct": 10}


def success_metrics_by_week(features: DataFrame) -> DataFrame:
    """The three target rates per signup week, and how many reach their target.

    A rate without a base is null and reaches nothing.
    """
    week = features.groupBy(week_start(utc_date("created_at")).alias("signup_week")).agg(
        F.count("*").alias("signups"), F.count_if("has_workflow").alias("executed"), F.count_if("has_prod_exec").alias("in_production"),
        F.count_if("has_addon").alias("trials"), F.count_if("addon_active").alias("paid_trials"))
    week = week.withColumns({"execute_pct": ratio_or_null("executed", "signups"), "production_pct": ratio_or_null("in_production", "executed"),
                             "trial_paid_pct": ratio_or_null("paid_trials", "trials")})
    met = [F.when(F.col(rate) >= target, 1).otherwise(0) for rate, target in SUCCESS_TARGETS.items()]
    return week.withColumn("targets_met", sum(met[1:], met[0]).cast("int"))
