"""Conversion funnels, stage slices and furthest-stage classification.

A funnel is a list of named stage predicates over one row per account. All
stages are counted in a single aggregation (one pass, partial aggregation on
every partition, one small row out); stage-to-stage measures are column
arithmetic on that row, and ``inline`` turns it into one row per stage. No
window or sort is needed, so nothing is moved to a single partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import percent, round_half_even

Stage = tuple[str, Column]


def stage_counts_row(accounts: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """One row with ``s1..sN``: accounts meeting each stage predicate."""
    return accounts.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"s{i}")
                          for i, (_, cond) in enumerate(stages, 1)])


def unpivot_stages(row: DataFrame, stages: Sequence[Stage],
                   measures: Callable[[int, Column, Column | None, Column], dict[str, Column]],
                   order_name: str = "stage_order", name_name: str = "stage") -> DataFrame:
    """Expand the counts row into one row per stage.

    ``measures(i, count, previous_count, first_count)`` returns the extra
    columns of stage ``i`` (1-based); ``previous_count`` is None for stage 1.
    """
    first = F.col("s1")
    entries = []
    for i, (name, _) in enumerate(stages, 1):
        cur = F.col(f"s{i}")
        prev = F.col(f"s{i - 1}") if i > 1 else None
        fields = [F.lit(i).cast("int").alias(order_name), F.lit(name).alias(name_name),
                  cur.cast("long").alias("accounts")]
        fields += [v.alias(k) for k, v in measures(i, cur, prev, first).items()]
        entries.append(F.struct(*fields))
    return row.select(F.inline(F.array(*entries)))


def funnel(accounts: DataFrame, stages: Sequence[Stage],
           measures: Callable[[int, Column, Column | None, Column], dict[str, Column]]) -> DataFrame:
    """Count every stage in one aggregation and expand to one row per stage."""
    return unpivot_stages(stage_counts_row(accounts, stages), stages, measures)


# --------------------------------------------------------------------------
# Stage measures
# --------------------------------------------------------------------------

def share_and_drop(i: int, cur: Column, prev: Column | None, first: Column) -> dict[str, Column]:
    """Share of the first stage, change and absolute drop percent.

    The drop is |change| / previous * 100 rounded half to even to one place;
    0 when both are 0 and null (not infinity) when only the previous is 0.
    """
    if prev is None:
        change = F.lit(0).cast("long")
        drop = F.lit(0.0)
    else:
        change = (cur - prev).cast("long")
        drop = (F.when(prev == 0, F.when(change == 0, F.lit(0.0)))
                .otherwise(round_half_even(F.abs(change) / prev.cast("double") * F.lit(100.0), 1)))
    return {"pct_of_signups": percent(cur, first), "change": change, "drop_pct": drop.cast("double")}


def signed_drop_and_kept(i: int, cur: Column, prev: Column | None, first: Column) -> dict[str, Column]:
    """Share of the first stage, signed drop percent and kept ratio against
    the previous stage; both 0 when the previous stage is empty."""
    if prev is None:
        drop = F.lit(None).cast("double")
        kept = F.lit(None).cast("double")
    else:
        p = prev.cast("double")
        drop = F.when(prev == 0, F.lit(0.0)).otherwise((p - cur) / p * F.lit(100.0))
        kept = F.when(prev == 0, F.lit(0.0)).otherwise(cur / p)
    return {"pct_of_signups": percent(cur, first), "drop_pct": drop, "kept_ratio": kept}


def share_of_first(column: str, digits: int | None = None):
    """A measure giving each stage's share of the first stage."""
    def measure(i: int, cur: Column, prev: Column | None, first: Column) -> dict[str, Column]:
        value = percent(cur, first)
        if digits is not None:
            value = round_half_even(value, digits)
        return {column: value}
    return measure


# --------------------------------------------------------------------------
# Presets over an account feature table
# --------------------------------------------------------------------------

# Stage presets: (stage name, flag column); None counts every account.
ACTIVATION_STAGES = [
    ("signup", None), ("created_bot", "has_bot"), ("production_channel", "has_prod_channel"),
    ("used_conversations", "used_conversations"), ("exceeded_free_tier", "exceeded_free_tier"),
    ("paid", "actually_paid"),
]

BUILDER_STAGES = [
    ("signup", None), ("created_bot", "has_bot"), ("executed", "has_workflow"),
    ("sandbox", "has_sandbox"), ("production_run", "has_prod_exec"),
    ("used_conversations", "used_conversations"), ("exceeded_free_tier", "exceeded_free_tier"),
    ("paid", "actually_paid"),
]

ADDON_STAGES = [
    ("started", "has_addon"), ("trialing", "addon_trialing"),
    ("created_template", "has_template_usage"), ("paid", "addon_active"),
]

SUBSCRIPTION_STAGES = [
    ("signup", None), ("any_subscription", "has_subscription"), ("builder", "has_builder"),
    ("addon", "has_addon"), ("active", "has_active_subscription"), ("in_production", "in_production"),
]

TRIAL_STAGES = [
    ("signup", None), ("started_addon", "has_addon"), ("trialing", "addon_trialing"),
    ("active", "addon_active"),
]


def stages_of(preset: Sequence[tuple[str, str | None]]) -> list[Stage]:
    """Turn a preset of flag columns into stage predicates."""
    return [(name, F.lit(True) if flag is None else F.col(flag)) for name, flag in preset]


def activation_funnel(features: DataFrame) -> DataFrame:
    """Signup, bot, production channel, used, over allowance, paid."""
    return funnel(features, stages_of(ACTIVATION_STAGES), share_and_drop)


def builder_funnel(features: DataFrame) -> DataFrame:
    """The usage-billed product's eight stages with signed drop and kept ratio."""
    return funnel(features, stages_of(BUILDER_STAGES), signed_drop_and_kept)


def addon_funnel(features: DataFrame) -> DataFrame:
    """Add-on started (the 100% base), trialing, created a template, paying.
    The template stage counts the whole population, so it may exceed 100%."""
    return funnel(features, stages_of(ADDON_STAGES), share_of_first("pct_of_started"))


def subscription_funnel(features: DataFrame) -> DataFrame:
    """Signups, subscriptions by product, active, and accounts flagged in production."""
    return funnel(features, stages_of(SUBSCRIPTION_STAGES), share_of_first("pct_of_signups", 1))


def trial_funnel(features: DataFrame) -> DataFrame:
    """Add-on starts, trials and paid add-ons as shares of signups, with the
    trial-to-paid rate repeated on every row."""
    def measure(i, cur, prev, first):
        return {"pct_of_signups": round_half_even(percent(cur, first), 1),
                "trial_to_paid_pct": round_half_even(percent(F.col("s4"), F.col("s2")), 1)}
    return funnel(features, stages_of(TRIAL_STAGES), measure)


def conversion_status(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four slices from stage totals: no bot, bot without production,
    production not paid (clamped at 0), paid; per group with ``by``. They need
    not add up."""
    row = features.groupBy(*by).agg(F.count("company_id").alias("t"), F.count_if("has_bot").alias("b"),
                       F.count_if("has_prod_channel").alias("p"), F.count_if("actually_paid").alias("y"))
    slices = [("no_bot", F.col("t") - F.col("b")),
              ("bot_not_production", F.col("b") - F.col("p")),
              ("production_not_paid", F.greatest(F.lit(0).cast("long"), F.col("p") - F.col("y"))),
              ("paid", F.col("y"))]
    return row.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("slice_order"), F.lit(n).alias("slice"),
                 v.cast("long").alias("accounts"))
        for i, (n, v) in enumerate(slices, 1)])))


def furthest_stage(minutes: str = "total_time_minutes") -> Column:
    """The furthest stage an account reached, first match wins."""
    return (F.when(F.col("actually_paid"), "paid")
            .when(F.col("has_prod_channel"), "production_channel")
            .when(F.col("has_bot"), "bot")
            .when(F.col(minutes) > 0, "engaged")
            .otherwise("signup_only"))


def furthest_stage_time(features: DataFrame) -> DataFrame:
    """Accounts and mean minutes in the app (zeros included) per furthest stage."""
    return (features.groupBy(furthest_stage().alias("stage"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.avg("total_time_minutes").alias("avg_minutes")))
