"""Dashboard figures for several selections of accounts at once.

A selection is all accounts or those on one plan, so selections overlap. Each
account is expanded into the few selections it belongs to, and one grouped
aggregation counts every funnel stage and retention period for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.functions.expressions import percent, utc_date, week_start
from traction.operators import funnels, metrics, retention

ALL_PLANS = "All Plans"
PLANS = ("SELF_SERVICE", "ENTERPRISE", "SMB", "POCKET")
FUNNELS = {"activation": funnels.ACTIVATION_STAGES, "builder": funnels.BUILDER_STAGES, "addon": funnels.ADDON_STAGES}


def by_selection(accounts: DataFrame, plans: Sequence[str] = PLANS) -> DataFrame:
    """``accounts`` with a row for each selection that an account belongs to."""
    own = F.when(F.col("plan").isin(list(plans)), F.col("plan"))
    return accounts.withColumn("selection", F.explode(F.array_compact(F.array(F.lit(ALL_PLANS), own))))


def selections(accounts: DataFrame, plans: Sequence[str] = PLANS) -> DataFrame:
    """The name of every selection, also of those without accounts."""
    names = F.array(*[F.lit(name) for name in (ALL_PLANS, *plans)])
    return accounts.sparkSession.range(1).select(F.explode(names).alias("selection"))


def figures(accounts: DataFrame, plans: Sequence[str] = PLANS) -> DataFrame:
    """Funnel stages and retention periods of every selection.

    ``accounts`` is the account table. ``accounts`` and ``base`` of a row are a
    stage's accounts and those of the first stage, or a period's retained and
    eligible accounts; periods without eligible accounts are left out.
    """
    flags = sorted({flag for stages in FUNNELS.values() for _, flag in stages if flag})
    row = by_selection(accounts, plans).groupBy("selection").agg(
        *retention.period_counts(), *[F.count_if(flag).alias(flag) for flag in flags])
    row = selections(accounts, plans).join(row, "selection", "left").na.fill(0)

    def entry(report: str, order, item, count, base):
        return F.struct(F.lit(report).alias("report"), F.lit(order).cast("int").alias("item_order"), F.lit(item).alias("item"),
                        count.alias("accounts"), base.alias("base"))

    def stage(flag: str | None):
        return F.col("n" if flag is None else flag)

    entries = [entry(report, i, name, stage(flag), stage(stages[0][1]))
               for report, stages in FUNNELS.items() for i, (name, flag) in enumerate(stages, 1)]
    periods = F.transform(F.array(*retention.period_rows()), lambda p: F.struct(
        F.lit("retention").alias("report"), p["period_order"].cast("int").alias("item_order"), p["period"].alias("item"),
        p["retained"].alias("accounts"), p["eligible"].alias("base")))
    return (row.select("selection", F.inline(F.concat(F.array(*entries), periods)))
            .where("report <> 'retention' or base > 0")
            .withColumn("pct", percent("accounts", "base")))


def overview(accounts: DataFrame, start: Column, end: Column, plans: Sequence[str] = PLANS) -> DataFrame:
    """All figures of the overview page for every selection, of accounts created from ``start`` to ``end``.

    ``accounts`` is the account table. One row per ``selection``, ``report``
    and ``item`` with its ``value`` and, where it has one, ``pct``.
    """
    chosen = by_selection(accounts.where(F.col("created_at").between(start, end)), plans)
    # A row without an account keeps a selection that has none; counts pass over it.
    rows, by = chosen.unionByName(selections(accounts, plans), allowMissingColumns=True), ["selection"]
    none = F.lit(None).cast("double")

    def part(report: str, table: DataFrame, item: Column, value: Column, pct: Column = none) -> DataFrame:
        return table.select("selection", F.lit(report).alias("report"), item.alias("item"), value.cast("double").alias("value"), pct.alias("pct"))

    def columns(report: str, table: DataFrame) -> DataFrame:
        names = [c for c in table.columns if c != "selection"]
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("number")) for c in names])
        return part(report, table.select("selection", F.inline(pairs)), F.col("name"), F.col("number"))

    weeks = chosen.groupBy("selection", week_start(utc_date("created_at")).alias("week")).agg(F.count("*").alias("signups"))
    before = F.lag("signups").over(Window.partitionBy("selection").orderBy("week"))
    return reduce(DataFrame.unionByName, [
        part("kpis", metrics.overview_kpis(rows, start, end, by), F.col("metric"), F.col("value"), F.col("pct_of_signups")),
        columns("products", metrics.product_conversion(rows, by)),
        columns("time", metrics.time_in_app(rows, by)),
        part("status", funnels.conversion_status(rows, by), F.col("slice"), F.col("accounts")),
        part("weeks", weeks.withColumn("before", before), F.date_format("week", "yyyy-MM-dd"), F.col("signups"),
             (F.col("signups") - F.col("before")) / F.col("before") * F.lit(100.0))])
