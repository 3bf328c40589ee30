"""Account-level flags and features: one row per account.

Each feature block is a rollup of one source keyed by ``company_id`` plus the
defaults that fill its gaps (flags false, counts zero) and the columns derived
after the join. ``attach`` left-joins blocks onto any account DataFrame. The
rollup runs before the join, so the join never multiplies account rows, and
the rollup's output is already hash-partitioned by the key, so chained joins
onto the same accounts reuse one partitioning instead of re-shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import calendar_days, contains_ci, date_lit, minutes_between, utc_date
from traction.operators import rollups
from traction.operators.rollups import ADDON_PATTERN, BUILDER_PATTERN, RUNS_SINCE

AS_OF = "2026-03-01"

# Retention periods: name, offset in days after signup, minimum account age.
RETENTION_PERIODS = [
    ("day1", 1, 7), ("week1", 7, 14), ("week2", 14, 21), ("week3", 21, 28),
    ("week4", 28, 35), ("week5", 35, 42), ("week6", 42, 49), ("week7", 49, 56),
    ("week8", 56, 63),
]


@dataclass
class Block:
    """A per-account rollup with gap defaults and post-join columns."""
    rollup: DataFrame
    defaults: Mapping[str, object]
    derived: Mapping[str, Column] = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)


def attach(accounts: DataFrame, *blocks: Block) -> DataFrame:
    """Left-join each block's rollup onto ``accounts`` and fill its gaps."""
    out = accounts
    for block in blocks:
        out = out.join(block.rollup, "company_id", "left")
        out = out.withColumns({
            name: F.coalesce(F.col(name), F.lit(value).cast(block.rollup.schema[name].dataType))
            for name, value in block.defaults.items()})
        if block.derived:
            out = out.withColumns(dict(block.derived))
    return out


def _flags_of(accounts: DataFrame, block: Block, base: tuple[str, ...] = ("company_id",)) -> DataFrame:
    return attach(accounts.select(*base), block).select("company_id", *block.columns)


# --------------------------------------------------------------------------
# Blocks
# --------------------------------------------------------------------------

def subscription_block(subs: DataFrame, builder: str = BUILDER_PATTERN,
                       addon: str = ADDON_PATTERN) -> Block:
    """Eight subscription flags; product and status must hold on the same item."""
    is_builder = contains_ci("product_name", builder)
    is_addon = contains_ci("product_name", addon)
    active = F.col("status") == "ACTIVE"
    trialing = F.col("status") == "TRIALING"
    flags = {
        "has_subscription": F.lit(True),
        "has_active_subscription": active,
        "has_trialing": trialing,
        "has_builder": is_builder,
        "builder_active": is_builder & active,
        "has_addon": is_addon,
        "addon_active": is_addon & active,
        "addon_trialing": is_addon & trialing,
    }
    rollup = (subs.where(F.col("company_id").isNotNull())
              .groupBy("company_id")
              .agg(*[F.bool_or(cond).alias(name) for name, cond in flags.items()]))
    return Block(rollup, {name: False for name in flags}, columns=list(flags))


def bot_block(bots: DataFrame, require_active: bool = True) -> Block:
    """Bot presence, live production channel and bot count."""
    live = F.col("in_production")
    if require_active:
        live = live & (F.col("state") == 1)
    rollup = (bots.where(F.col("company_id").isNotNull())
              .groupBy("company_id")
              .agg(F.lit(True).alias("has_bot"),
                   F.bool_or(F.coalesce(live, F.lit(False))).alias("has_prod_channel"),
                   F.count(F.lit(1)).alias("bot_count")))
    return Block(rollup, {"has_bot": False, "has_prod_channel": False, "bot_count": 0},
                 columns=["has_bot", "has_prod_channel", "bot_count"])


def wallet_block(wallets: DataFrame) -> Block:
    """Usage and over-allowance flags with summed usage and allowance."""
    used = F.col("total_used")
    over = F.coalesce(used > F.col("free_conversations").cast("decimal(20,0)"), F.lit(False))
    rollup = (wallets.where(F.col("company_id").isNotNull())
              .groupBy("company_id")
              .agg(F.bool_or(F.coalesce(used > 0, F.lit(False))).alias("used_conversations"),
                   F.bool_or(over).alias("exceeded_free_tier"),
                   F.sum("total_used").alias("total_used"),
                   F.sum("free_conversations").alias("free_conversations")))
    cols = ["used_conversations", "exceeded_free_tier", "total_used", "free_conversations"]
    return Block(rollup, {"used_conversations": False, "exceeded_free_tier": False,
                          "total_used": 0, "free_conversations": 0}, columns=cols)


def payment_block(invoices: DataFrame, amounts: bool = True) -> Block:
    """Positive payments, one per invoice id. With ``amounts=False`` only the
    ``actually_paid`` flag is made; repeated invoices cannot change a flag,
    so the invoices are aggregated as they are, without removing copies."""
    if not amounts:
        rollup = (invoices.where(F.col("company_id").isNotNull() & (F.col("amount_paid") > 0))
                  .groupBy("company_id").agg(F.lit(True).alias("actually_paid")))
        return Block(rollup, {"actually_paid": False}, columns=["actually_paid"])
    paid = (invoices.where(F.col("company_id").isNotNull() & (F.col("amount_paid") > 0))
            .select("id", "company_id", "amount_paid")
            .transform(rollups.one_per_id))
    rollup = (paid.groupBy("company_id")
              .agg(F.lit(True).alias("actually_paid"), F.sum("amount_paid").alias("total_paid")))
    return Block(rollup, {"actually_paid": False, "total_paid": 0},
                 columns=["actually_paid", "total_paid"])


TEMPLATE_COUNTERS = ["total_events", "created_templates", "updated_templates", "deleted_templates"]


def template_block(events: DataFrame, counts: bool = True) -> Block:
    """Template event counters and whether a template was created. With
    ``counts=False`` only the flag is made, from the events as they are
    (repeated events cannot change it)."""
    if not counts:
        rollup = (events.where(F.col("company_id").isNotNull()).groupBy("company_id")
                  .agg(F.bool_or(F.col("action") == "CREATE").alias("has_template_usage")))
        return Block(rollup, {"has_template_usage": False}, columns=["has_template_usage"])
    rollup = rollups.template_counts(events).select("company_id", *TEMPLATE_COUNTERS)
    return Block(rollup, {name: 0 for name in TEMPLATE_COUNTERS},
                 {"has_template_usage": F.col("created_templates") > 0},
                 columns=TEMPLATE_COUNTERS + ["has_template_usage"])


def execution_block(runs: DataFrame, since: str | None = RUNS_SINCE, counts: bool = True) -> Block:
    """Sandbox and production run counts and the run flags. With
    ``counts=False`` only the flags are made: repeated runs cannot change
    them, so the runs are aggregated map-side as they are, with no
    copy-removing shuffle of the run table."""
    if not counts:
        rollup = (runs.where(rollups.skill_filter(since))
                  .groupBy(F.col("data.company.id").alias("company_id"))
                  .agg(F.bool_or(F.coalesce(F.col("isDebug"), F.lit(False))).alias("has_sandbox"),
                       F.bool_or(F.coalesce(~F.col("isDebug"), F.lit(False))).alias("has_prod_exec")))
        derived = {"has_workflow": F.col("has_sandbox") | F.col("has_prod_exec")}
        return Block(rollup, {"has_sandbox": False, "has_prod_exec": False}, derived,
                     columns=["has_workflow", "has_sandbox", "has_prod_exec"])
    flat = rollups.skill_runs(runs, since, columns=["company_id", "isDebug"])
    rollup = (flat.groupBy("company_id")
              .agg(F.count_if(F.col("isDebug")).alias("sandbox_executions"),
                   F.count_if(~F.col("isDebug")).alias("prod_executions")))
    derived = {
        "has_workflow": (F.col("sandbox_executions") + F.col("prod_executions")) > 0,
        "has_sandbox": F.col("sandbox_executions") > 0,
        "has_prod_exec": F.col("prod_executions") > 0,
    }
    return Block(rollup, {"sandbox_executions": 0, "prod_executions": 0}, derived,
                 columns=["sandbox_executions", "prod_executions", *derived])


def duration_block(app_sessions: DataFrame) -> Block:
    """Minutes in the app, mean session minutes and measured sessions."""
    rollup = rollups.session_duration_rollup(app_sessions)
    return Block(rollup, {"total_time_minutes": 0.0, "avg_session_minutes": 0.0, "session_count": 0},
                 columns=["total_time_minutes", "avg_session_minutes", "session_count"])


def retention_flag_columns(days_to_last: str | Column = "days_to_last_activity") -> dict[str, Column]:
    """``retained_<period>``: last activity at least the period's offset after
    signup; false without sessions."""
    last = F.col(days_to_last) if isinstance(days_to_last, str) else days_to_last
    return {f"retained_{name}": F.coalesce(last >= offset, F.lit(False))
            for name, offset, _ in RETENTION_PERIODS}


LIFECYCLE_COLUMNS = ["first_activity", "last_activity", "days_to_first_activity",
                     "days_to_last_activity", "days_since_signup", "days_active", "total_sessions"]


def lifecycle_block(app_sessions: DataFrame, as_of: str = AS_OF) -> Block:
    """Needs ``created_at`` on the accounts it is attached to."""
    rollup = (rollups.sessions(app_sessions.select("session_id", "company_id", "started_at"))
              .groupBy("company_id")
              .agg(F.min("started_at").alias("first_activity"),
                   F.max("started_at").alias("last_activity"),
                   F.countDistinct(utc_date("started_at")).alias("days_active"),
                   F.count(F.lit(1)).alias("total_sessions")))
    signup = utc_date("created_at")
    derived = {
        "days_to_first_activity": calendar_days(utc_date("first_activity"), signup),
        "days_to_last_activity": calendar_days(utc_date("last_activity"), signup),
        "days_since_signup": calendar_days(date_lit(as_of), signup),
    }
    return Block(rollup, {"days_active": 0, "total_sessions": 0}, derived,
                 columns=LIFECYCLE_COLUMNS)


ACTIVITY_COLUMNS = ["first_activity", "last_activity", "days_to_first_activity", "days_to_last_activity",
                    "days_since_signup", "days_active"]


def activity_block(app_sessions: DataFrame, as_of: str = AS_OF) -> Block:
    """``lifecycle_block`` without the session count: first and last session
    and distinct active days are unaffected by repeated sessions, so the
    sessions are aggregated as they are (distinct days only shuffle distinct
    (account, day) pairs). Needs ``created_at`` on the accounts."""
    rollup = (app_sessions.where(F.col("company_id").isNotNull())
              .groupBy("company_id")
              .agg(F.min("started_at").alias("first_activity"),
                   F.max("started_at").alias("last_activity"),
                   F.countDistinct(utc_date("started_at")).alias("days_active")))
    signup = utc_date("created_at")
    derived = {
        "days_to_first_activity": calendar_days(utc_date("first_activity"), signup),
        "days_to_last_activity": calendar_days(utc_date("last_activity"), signup),
        "days_since_signup": calendar_days(date_lit(as_of), signup),
    }
    return Block(rollup, {"days_active": 0}, derived, columns=ACTIVITY_COLUMNS)


def session_block(app_sessions: DataFrame, as_of: str = AS_OF) -> Block:
    """The columns of ``duration_block`` and ``lifecycle_block`` from one pass
    over the sessions. Needs ``created_at`` on the accounts."""
    measured = F.col("ended_at") >= F.col("started_at")
    rollup = (rollups.sessions(app_sessions.select("session_id", "company_id", "started_at", "ended_at"))
              .groupBy("company_id")
              .agg(F.sum(F.when(measured, minutes_between("started_at", "ended_at"))).alias("total_time_minutes"),
                   F.count_if(measured).alias("session_count"),
                   F.min("started_at").alias("first_activity"),
                   F.max("started_at").alias("last_activity"),
                   F.countDistinct(utc_date("started_at")).alias("days_active"),
                   F.count(F.lit(1)).alias("total_sessions"))
              .withColumn("avg_session_minutes", F.try_divide("total_time_minutes", "session_count"))
              .select("company_id", "total_time_minutes", "avg_session_minutes", "session_count", "first_activity",
                      "last_activity", "days_active", "total_sessions"))
    length, life = duration_block(app_sessions), lifecycle_block(app_sessions, as_of)
    return Block(rollup, {**length.defaults, **life.defaults}, life.derived, columns=length.columns + life.columns)


def node_block(usage_groups: DataFrame) -> Block:
    """``usage_groups``: live node usage with a ``node_group`` column."""
    rollup = (usage_groups.groupBy("company_id")
              .agg(F.array_sort(F.collect_set("node_group")).alias("node_groups"),
                   F.sum("nodes_created").alias("total_nodes_created")))
    return Block(rollup, {"total_nodes_created": 0},
                 {"node_groups": F.coalesce(F.col("node_groups"), F.array().cast("array<string>")),
                  "created_node": F.col("total_nodes_created") > 0},
                 columns=["node_groups", "total_nodes_created", "created_node"])


# --------------------------------------------------------------------------
# One-block results (one row per account of ``accounts``)
# --------------------------------------------------------------------------

def subscription_flags(accounts: DataFrame, subs: DataFrame, builder: str = BUILDER_PATTERN,
                       addon: str = ADDON_PATTERN) -> DataFrame:
    """Eight subscription flags; product and status must hold on the same
    item, and status is compared case-sensitively."""
    return _flags_of(accounts, subscription_block(subs, builder, addon))


def bot_flags(accounts: DataFrame, bots: DataFrame, require_active: bool = True) -> DataFrame:
    """``has_bot``, ``has_prod_channel`` (a bot in production and, by default,
    active) and ``bot_count``."""
    return _flags_of(accounts, bot_block(bots, require_active))


def wallet_flags(accounts: DataFrame, wallets: DataFrame) -> DataFrame:
    """Used conversations and over the allowance, with summed usage and allowance."""
    return _flags_of(accounts, wallet_block(wallets))


def payment_flags(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """``actually_paid`` and ``total_paid`` over positive payments, one per invoice."""
    return _flags_of(accounts, payment_block(invoices))


def template_flags(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Template event counters and whether the account created a template."""
    return _flags_of(accounts, template_block(events))


def execution_flags(accounts: DataFrame, runs: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """Sandbox and production run counts; ``has_workflow`` is their sum > 0,
    so runs of unknown mode alone do not count."""
    return _flags_of(accounts, execution_block(runs, since))


def duration_features(accounts: DataFrame, app_sessions: DataFrame) -> DataFrame:
    """Minutes in the app, mean session minutes and measured sessions."""
    return _flags_of(accounts, duration_block(app_sessions))


def lifecycle_features(accounts: DataFrame, app_sessions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Calendar days from signup to first and last session and to ``as_of``
    (a fixed date, never the wall clock), active days and sessions."""
    return _flags_of(accounts, lifecycle_block(app_sessions, as_of), ("company_id", "created_at"))


def retention_flags(accounts: DataFrame, app_sessions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Whether the last session came on or after day 1 and weeks 1 to 8
    after signup ("last seen on or after", not activity during the period).
    Only the last session matters, so copies of sessions are not removed."""
    life = _flags_of(accounts, activity_block(app_sessions, as_of), ("company_id", "created_at"))
    return life.select("company_id", *[c.alias(n) for n, c in retention_flag_columns().items()])


def node_type_flags(accounts: DataFrame, usage_groups: DataFrame) -> DataFrame:
    """Sorted node-type groups among the account's live nodes, live node
    total and whether it built any."""
    return _flags_of(accounts, node_block(usage_groups))


def node_type_flags_wide(node_flags: DataFrame, groups: list[str]) -> DataFrame:
    """One 0/1 column ``node_type_<group>`` per given group label, from the
    ``node_groups`` array (a projection, so no pivot shuffle is needed and
    the columns are the ones asked for even when a group has no nodes)."""
    return node_flags.select(
        "company_id",
        *[F.array_contains("node_groups", g).cast("int").alias(f"node_type_{g}") for g in groups],
        "total_nodes_created", "created_node")
