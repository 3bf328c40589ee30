"""Ready-to-run jobs: each binds the raw tables below one base folder to the
operators with the documented default parameters.

Every job takes ``(spark, base_dir)`` plus optional keyword parameters and
returns a lazy DataFrame; nothing is collected to the driver. Jobs whose
result is kept as a table write it to a fresh folder below the shared folder
named by ``spark.checkpoint.dir`` and return the table as read back, which
also cuts the lineage for whatever is computed from it next.

The population of account-level metrics is the accounts table narrowed by
optional inclusive signup bounds and a plan; internal accounts are removed by
``internal_account_exclusion`` when a caller wants them removed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, MapType, StringType, StructField, StructType

from traction import schemas
from traction.operators import explore, extracts, flags, funnels, journeys, metrics, retention, rollups
from traction.operators.flags import AS_OF, Block, attach
from traction.functions.expressions import ts_lit, utc_date
from traction.operators.population import population, signup_week
from traction.session import new_output_dir, shared_dir
from traction.sources import files
from traction.sources.tables import Tables

log = logging.getLogger(__name__)

SIGNUPS_SINCE = "2025-01-01"


# --------------------------------------------------------------------------
# Helpers
# --------------------------------------------------------------------------

def _tables(spark: SparkSession, base_dir: str, exclude_internal: bool) -> Tables:
    """The tables of a population job; ``exclude_internal`` leaves staff,
    vendor and test accounts out of ``companies``."""
    from traction.operators import population as chosen
    t = Tables(spark, base_dir)
    if exclude_internal:
        t["companies"] = chosen.exclude_internal(t.companies, chosen.names_frame(spark, chosen.EXCLUDED_NAMES))
    return t


def _pop(t: Tables, start=None, end=None, plan=None, cols: Sequence[str] = ("company_id",)) -> DataFrame:
    return population(t.companies, start, end, plan).select(*cols)


def _save(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table to a new shared folder and read it back
    with its known schema (no footer inference)."""
    path = new_output_dir(spark, name)
    files.write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _observed(observation: Observation) -> dict:
    """Metrics of an observation after its action; empty when Spark had no
    rows to observe (an empty input can be planned away entirely)."""
    try:
        return dict(observation.get)
    except Exception:
        return {}


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder (lineage cut)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _node_usage_groups(t: Tables) -> DataFrame:
    return journeys.label_node_groups(rollups.node_usage_by_account(t.workflow_nodes))


# --------------------------------------------------------------------------
# Source rollups
# --------------------------------------------------------------------------

def company_engagement(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Per-account SKILL run summary since ``since``, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.company_engagement(t.workflow_runs, since), "company_engagement")


def workflow_account_map(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Workflow-to-account map from each workflow's earliest SKILL run, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.workflow_account_map(t.workflow_runs, since), "workflow_account_map")


def node_execution_rollup(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Per-workflow node-run summary, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.node_execution_rollup(t.node_runs, since), "node_execution_rollup")


def builder_activity_rollup(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Per-workflow builder-edit summary, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.builder_activity_rollup(t.builder_activity, since), "builder_activity_rollup")


def builder_activity_by_account(spark: SparkSession, base_dir: str,
                                since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Builder edits attributed to accounts through the workflow map."""
    t = Tables(spark, base_dir)
    wmap = rollups.workflow_account_map(t.workflow_runs, since)
    return rollups.builder_activity_by_account(t.builder_activity, wmap, since)


def node_execution_by_account(spark: SparkSession, base_dir: str,
                              since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Node runs attributed to accounts through the workflow map."""
    t = Tables(spark, base_dir)
    wmap = rollups.workflow_account_map(t.workflow_runs, since)
    return rollups.node_execution_by_account(t.node_runs, wmap, since)


def node_usage_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live nodes per account and node type, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.node_usage_by_account(t.workflow_nodes), "node_usage_by_account")


def wallet_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per usage wallet: over the free allowance, paid excess and share of the allowance used."""
    return rollups.wallet_usage(Tables(spark, base_dir).credit_wallets)


def wallet_ledger_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: ledger rows, charges, amounts charged and credited, first and last transaction,
    actions and statuses."""
    return rollups.wallet_ledger_rollup(Tables(spark, base_dir).wallet_transactions)


def subscription_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: subscription items, distinct subscriptions, statuses, products, first subscription
    and product flags."""
    return rollups.subscription_rollup(Tables(spark, base_dir).subscriptions)


def bot_rollup(spark: SparkSession, base_dir: str, since: str | None = None) -> DataFrame:
    """Per account: bots, bots in production, connected bots, channel types, states, first and last
    creation."""
    return rollups.bot_rollup(Tables(spark, base_dir).bots, since)


def invoice_rollup(spark: SparkSession, base_dir: str, since: str | None = rollups.BILLING_SINCE) -> DataFrame:
    """Per account: invoices of the recent window, net paid, invoiced, paying invoices, payments,
    statuses and reasons."""
    return rollups.invoice_rollup(Tables(spark, base_dir).invoices, since)


def session_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account session summary, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.session_rollup(t.app_sessions), "session_rollup")


def session_duration_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: minutes in the app over closed sessions, mean session minutes and measured sessions."""
    return rollups.session_duration_rollup(Tables(spark, base_dir).app_sessions)


def template_event_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account template usage, kept as a table."""
    t = Tables(spark, base_dir)
    return _save(spark, rollups.template_event_rollup(t.template_events), "template_event_rollup")


def execution_log_rollup(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Per account: runs, completed, waiting and crashed ones summed from the execution logs, each log
    once."""
    return rollups.execution_log_rollup(Tables(spark, base_dir).execution_logs, since)


def payment_method_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: payment methods on file and the first one added, through billing customers."""
    t = Tables(spark, base_dir)
    return rollups.payment_method_rollup(t.payment_methods, t.billing_customers)


def payment_method_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment method on file with its account, written newest first."""
    t = Tables(spark, base_dir)
    rows = extracts.account_payment_methods(t.payment_methods, t.billing_customers)
    path = new_output_dir(spark, "payment_method_list")
    files.write_table(extracts.newest_first(rows, "created_at", "payment_method_id"), path)
    return spark.read.schema(rows.schema).parquet(path)


def execution_breakdown(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Runs since ``since`` by mode, channel and UTC day, with failure counts and rates."""
    return rollups.execution_breakdown(Tables(spark, base_dir).workflow_runs, since)


LEDGER_DETAILS = StructType([StructField("countryDistribution", MapType(StringType(), StructType([
    StructField("amount", DecimalType(18, 4)), StructField("quantity", LongType())])))])


def ledger_country_usage(spark: SparkSession, base_dir: str,
                         actions: Sequence[str] = ("DEDUCT", "CHARGE")) -> DataFrame:
    """Charged conversations and amounts per country from the ledger's JSON
    details; rows with null, invalid or country-less details add nothing.

    Rows with unparsable details are counted while the ledger is read (an
    observation, no extra pass) and logged once the per-country table is
    written; the table is returned as read back.
    """
    t = Tables(spark, base_dir)
    rows = (t.wallet_transactions.where(F.col("action").isin(list(actions)) & (F.col("status") == "COMPLETED"))
            .select("transaction_id", "details").transform(rollups.one_per_id)
            .withColumn("d", F.from_json("details", LEDGER_DETAILS)))
    observation = Observation("ledger_details")
    rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("details").isNotNull() & F.try_parse_json("details").isNull()).alias("unparsable"))
    per_country = rows.select(F.explode(F.col("d.countryDistribution")).alias("country", "v"))
    usage = (per_country.groupBy("country")
             .agg(F.count(F.lit(1)).alias("transactions"),
                  F.coalesce(F.sum("v.quantity"), F.lit(0).cast("long")).alias("quantity"),
                  F.coalesce(F.sum("v.amount"), F.lit(0).cast("decimal(28,4)")).alias("amount")))
    saved = _save(spark, usage, "ledger_country_usage")
    log.info("ledger details: %s", _observed(observation))
    return saved


# --------------------------------------------------------------------------
# Extracts
# --------------------------------------------------------------------------

def signup_extract(spark: SparkSession, base_dir: str, since: str | None = SIGNUPS_SINCE) -> DataFrame:
    """Accounts created since ``since`` with all signup columns, written newest first."""
    t = Tables(spark, base_dir)
    rows = extracts.extract_since(t.companies, "created_at", since)
    path = new_output_dir(spark, "signup_extract")
    files.write_table(extracts.newest_first(rows, "created_at", "company_id"), path)
    return spark.read.parquet(path)


def invoice_extract(spark: SparkSession, base_dir: str, since: str | None = rollups.BILLING_SINCE) -> DataFrame:
    """Recent invoices, written newest payment first."""
    t = Tables(spark, base_dir)
    rows = extracts.invoice_extract(t.invoices, since)
    path = new_output_dir(spark, "invoice_extract")
    files.write_table(extracts.invoice_export_order(rows), path)
    return spark.read.parquet(path)


def bot_extract(spark: SparkSession, base_dir: str, since: str | None = SIGNUPS_SINCE) -> DataFrame:
    """Bots created since ``since`` with their columns (the table carries no
    secrets), written newest first."""
    t = Tables(spark, base_dir)
    rows = extracts.extract_since(t.bots, "created_at", since)
    path = new_output_dir(spark, "bot_extract")
    files.write_table(extracts.newest_first(rows, "created_at", "bot_id"), path)
    return spark.read.parquet(path)


def wallet_transaction_extract(spark: SparkSession, base_dir: str,
                               since: str | None = SIGNUPS_SINCE) -> DataFrame:
    """Ledger rows since ``since`` with their eleven columns, rows copied as
    they are (repeats stay), written newest first."""
    t = Tables(spark, base_dir)
    rows = extracts.extract_since(t.wallet_transactions, "created_at", since)
    path = new_output_dir(spark, "wallet_transaction_extract")
    files.write_table(extracts.newest_first(rows, "created_at", "transaction_id"), path)
    return spark.read.parquet(path)


def accounts_with_subscriptions(spark: SparkSession, base_dir: str, since: str | None = SIGNUPS_SINCE) -> DataFrame:
    """Every account with each of its subscription items since ``since``; accounts without items keep
    one row."""
    t = Tables(spark, base_dir)
    return extracts.accounts_with_subscriptions(t.companies, t.subscriptions, since)


def subscriptions_by_price(spark: SparkSession, base_dir: str, price_ids: Sequence[str] | None = None,
                           start: str = extracts.SALES_START, end: str = extracts.SALES_END) -> DataFrame:
    """Subscription items sold at given prices (all by default) and created in a given period."""
    return extracts.subscriptions_by_price(Tables(spark, base_dir).subscriptions, price_ids, start, end)


# --------------------------------------------------------------------------
# Account flags
# --------------------------------------------------------------------------

def subscription_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: eight subscription flags (any, active, trialing; builder; add-on active and trialing)."""
    t = Tables(spark, base_dir)
    return flags.subscription_flags(t.companies, t.subscriptions)


def bot_flags(spark: SparkSession, base_dir: str, require_active: bool = True) -> DataFrame:
    """Per account: has a bot, has a live production channel, and how many bots."""
    t = Tables(spark, base_dir)
    return flags.bot_flags(t.companies, t.bots, require_active)


def wallet_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: used conversations, went over the free allowance, summed usage and allowance."""
    t = Tables(spark, base_dir)
    return flags.wallet_flags(t.companies, t.credit_wallets)


def payment_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: paid an invoice and the total of positive payments."""
    t = Tables(spark, base_dir)
    return flags.payment_flags(t.companies, t.invoices)


def template_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: template event counters and whether it created a template."""
    t = Tables(spark, base_dir)
    return flags.template_flags(t.companies, t.template_events)


def execution_flags(spark: SparkSession, base_dir: str, since: str | None = rollups.RUNS_SINCE) -> DataFrame:
    """Per account: sandbox and production run counts and the three run flags."""
    t = Tables(spark, base_dir)
    return flags.execution_flags(t.companies, t.workflow_runs, since)


def node_type_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: node-type groups built, live node total and whether it built any node."""
    t = Tables(spark, base_dir)
    return flags.node_type_flags(t.companies, _node_usage_groups(t))


def lifecycle_features(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per account: days from signup to first and last session and to ``as_of``, active days and sessions."""
    t = Tables(spark, base_dir)
    return flags.lifecycle_features(t.companies, t.app_sessions, as_of)


def retention_flags(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per account: last session on or after day 1 and weeks 1 to 8 after signup."""
    t = Tables(spark, base_dir)
    return flags.retention_flags(t.companies, t.app_sessions, as_of)


def account_table(spark: SparkSession, base_dir: str, as_of: str = AS_OF, exclude_internal: bool = True,
                  excluded_names: Sequence[str] = ("test", "qa"), save: bool = True) -> DataFrame:
    """The wide account table: signup columns plus every flag block, one row
    per account, by default without internal accounts (staff and
    impersonation emails, vendor slugs, listed names); kept as a table."""
    from traction.operators.population import exclude_internal as drop_internal, names_frame
    t = Tables(spark, base_dir)
    base = t.companies.select("company_id", "company_name", "slug", "plan", "email", "environment",
                              "in_production", "created_at")
    if exclude_internal:
        base = drop_internal(base, names_frame(spark, excluded_names))
    table = attach(base, flags.subscription_block(t.subscriptions), flags.bot_block(t.bots),
                   flags.wallet_block(t.credit_wallets), flags.payment_block(t.invoices),
                   flags.template_block(t.template_events), flags.execution_block(t.workflow_runs),
                   flags.session_block(t.app_sessions, as_of), flags.node_block(_node_usage_groups(t)))
    table = table.withColumns(flags.retention_flag_columns())
    return _save(spark, table, "account_table") if save else table


# --------------------------------------------------------------------------
# Funnels
# --------------------------------------------------------------------------

def activation_funnel(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None,
                      plan: str | None = None, exclude_internal: bool = False) -> DataFrame:
    """Six-stage activation funnel: signup, bot, live production channel,
    used conversations, over the free allowance, paid."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.bot_block(t.bots), flags.wallet_block(t.credit_wallets),
                      flags.payment_block(t.invoices, amounts=False))
    return funnels.activation_funnel(features)


def builder_funnel(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                   exclude_internal: bool = False) -> DataFrame:
    """Eight-stage funnel of the usage-billed builder product with signed drop and kept ratio."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.bot_block(t.bots),
                      flags.execution_block(t.workflow_runs, counts=False),
                      flags.wallet_block(t.credit_wallets), flags.payment_block(t.invoices, amounts=False))
    return funnels.builder_funnel(features)


def addon_funnel(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                 exclude_internal: bool = False) -> DataFrame:
    """Add-on funnel: started, trialing, created a template (whole population), paying."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.subscription_block(t.subscriptions),
                      flags.template_block(t.template_events, counts=False))
    return funnels.addon_funnel(features)


def subscription_funnel(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                        exclude_internal: bool = False) -> DataFrame:
    """Signups, subscriptions by product, active subscriptions and accounts flagged in production."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "in_production")),
                      flags.subscription_block(t.subscriptions))
    return funnels.subscription_funnel(features)


def trial_funnel(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                 exclude_internal: bool = False) -> DataFrame:
    """Add-on starts, trials and paid add-ons as shares of signups, with the trial-to-paid rate."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.subscription_block(t.subscriptions))
    return funnels.trial_funnel(features)


def conversion_status(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                      exclude_internal: bool = False) -> DataFrame:
    """Four conversion slices from stage totals: no bot, bot without production, production not paid, paid."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.bot_block(t.bots),
                      flags.payment_block(t.invoices, amounts=False))
    return funnels.conversion_status(features)


def furthest_stage_time(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                        exclude_internal: bool = False) -> DataFrame:
    """Accounts and mean minutes in the app per furthest stage reached."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.bot_block(t.bots),
                      flags.payment_block(t.invoices, amounts=False),
                      flags.duration_block(t.app_sessions))
    return funnels.furthest_stage_time(features)


# --------------------------------------------------------------------------
# Journeys and node groups
# --------------------------------------------------------------------------

def _journey_inputs(t: Tables, start=None, end=None, plan=None):
    """Labelled node usage, the population's journey features and the group
    ranks. Usage and features feed several branches of the journey plans, so
    each is checkpointed to the shared folder once (one row per account or
    per account and node type) instead of being recomputed from the raw
    tables by every branch; the ranks (at most six rows) are computed from
    them."""
    usage_groups = _checkpointed(_node_usage_groups(t))
    features = _checkpointed(attach(_pop(t, start, end, plan), flags.node_block(usage_groups),
                                    flags.execution_block(t.workflow_runs, counts=False),
                                    flags.subscription_block(t.subscriptions),
                                    flags.template_block(t.template_events, counts=False)))
    ranks = journeys.group_popularity(usage_groups, features.select("company_id", "node_groups"))
    return usage_groups, features, ranks


def node_type_popularity(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                         exclude_internal: bool = False) -> DataFrame:
    """Node-type groups with nodes built overall, accounts using each and their rank ('other' last)."""
    t = _tables(spark, base_dir, exclude_internal)
    usage_groups = _checkpointed(_node_usage_groups(t))
    node_flags = flags.node_type_flags(_pop(t, start, end, plan), usage_groups)
    return journeys.group_popularity(usage_groups, node_flags).select(
        "node_group", "total_nodes", "accounts_using", "rank")


def journey_states(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                   exclude_internal: bool = False) -> DataFrame:
    """Per account journey state: node group, product class, sandbox, production, templates, paid add-on."""
    t = _tables(spark, base_dir, exclude_internal)
    _, features, ranks = _journey_inputs(t, start, end, plan)
    primary = journeys.primary_group(features.select("company_id", "node_groups"), ranks)
    return journeys.journey_states(features, primary)


def journey_edges(spark: SparkSession, base_dir: str, start=None, end=None, plan=None) -> DataFrame:
    """Weighted edges of the account journey flow, for a flow diagram."""
    return journeys.journey_edges(journey_states(spark, base_dir, start, end, plan))


def journey_outcomes(spark: SparkSession, base_dir: str, start=None, end=None, plan=None) -> DataFrame:
    """Accounts and share of signups at every node of the account journey flow."""
    return journeys.journey_outcomes(journey_states(spark, base_dir, start, end, plan))


# --------------------------------------------------------------------------
# Retention
# --------------------------------------------------------------------------

def _lifecycle_pop(t: Tables, start=None, end=None, plan=None, as_of: str = AS_OF, extra: Sequence[Block] = ()):
    pop = _pop(t, start, end, plan, ("company_id", "created_at"))
    return attach(pop, flags.activity_block(t.app_sessions, as_of), *extra)


def retention_curve(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                    as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Retention curve from day 1 to week 8 with a 100% day-0 row, from each account's last session."""
    t = _tables(spark, base_dir, exclude_internal)
    return retention.retention_curve(_lifecycle_pop(t, start, end, plan, as_of))


def retention_by_segment(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                         as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Retention curves for all accounts, builder subscribers and add-on subscribers."""
    t = _tables(spark, base_dir, exclude_internal)
    accounts = _lifecycle_pop(t, start, end, plan, as_of, [flags.subscription_block(t.subscriptions)])
    segments = [("all", F.lit(True)), ("builder", F.col("has_builder")), ("addon", F.col("has_addon"))]
    return retention.retention_by_segment(accounts, segments).select(
        "segment", "period_order", "period", "eligible", "retained", "retention_pct")


def cohort_retention(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                     as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Weekly signup cohorts: size, eligible, retained and rate per retention period."""
    t = _tables(spark, base_dir, exclude_internal)
    return retention.cohort_retention(_lifecycle_pop(t, start, end, plan, as_of))


def cohort_matrix(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                  as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Cohort-by-period matrix of retention rates, one row per signup week."""
    t = _tables(spark, base_dir, exclude_internal)
    return retention.cohort_matrix(_lifecycle_pop(t, start, end, plan, as_of))


def retention_headline(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                       as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Population size with the day 1, week 1 and week 4 retention rates."""
    t = _tables(spark, base_dir, exclude_internal)
    return retention.retention_headline(_lifecycle_pop(t, start, end, plan, as_of))


def bounded_weekly_retention(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                             as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Share of eligible accounts active during each of the nine weeks after signup."""
    t = _tables(spark, base_dir, exclude_internal)
    return retention.bounded_weekly_retention(_pop(t, start, end, plan, ("company_id", "created_at")),
                                              t.app_sessions, as_of)


# --------------------------------------------------------------------------
# Metrics
# --------------------------------------------------------------------------

def login_vs_execution(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                       exclude_internal: bool = False) -> DataFrame:
    """Accounts that ran a workflow, only logged in, or never logged in."""
    t = _tables(spark, base_dir, exclude_internal)
    has_session = Block(t.app_sessions.where(F.col("company_id").isNotNull())
                        .groupBy("company_id").agg(F.count(F.lit(1)).alias("total_sessions")),
                        {"total_sessions": 0})
    features = attach(_pop(t, start, end, plan), flags.execution_block(t.workflow_runs, counts=False), has_session)
    return metrics.login_vs_execution(features)


def time_to_first_run(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                      exclude_internal: bool = False) -> DataFrame:
    """Distribution of days from signup to the first workflow run."""
    t = _tables(spark, base_dir, exclude_internal)
    first = rollups.first_runs(t.workflow_runs)
    features = _pop(t, start, end, plan, ("company_id", "created_at")).join(first, "company_id", "inner")
    return metrics.time_to_first_run(features)


def account_timeline(spark: SparkSession, base_dir: str, company_ids: Sequence[int] | None = None) -> DataFrame:
    """Every account's events across sources (signup, subscriptions, bots, payments, sessions,
    templates, runs)."""
    t = Tables(spark, base_dir, company_ids)
    return explore.account_timeline(t.companies, t.subscriptions, t.bots, t.invoices, t.app_sessions,
                                    t.template_events, t.workflow_runs)


def weekly_signup_growth(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                         fill_gaps: bool = False, exclude_internal: bool = False) -> DataFrame:
    """Signups per observed week with the previous week's count and percent change."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.weekly_signup_growth(_pop(t, start, end, plan, ("created_at",)), fill_gaps)


def daily_signups(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                  fill_gaps: bool = False, exclude_internal: bool = False) -> DataFrame:
    """Signups per UTC day over the days that have any."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.daily_signups(_pop(t, start, end, plan, ("created_at",)), fill_gaps)


def daily_signup_stats(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                       exclude_internal: bool = False) -> DataFrame:
    """Mean, minimum and maximum daily signups over observed and calendar days."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.daily_signup_stats(_pop(t, start, end, plan, ("created_at",)))


def latest_daily_signups(spark: SparkSession, base_dir: str, n: int = 10, start=None, end=None,
                         plan=None, exclude_internal: bool = False) -> DataFrame:
    """The ``n`` most recent days with signups."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.latest_days(metrics.daily_signups(_pop(t, start, end, plan, ("created_at",))), n)


def signup_week_list(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                     exclude_internal: bool = False) -> DataFrame:
    """Monday-based signup weeks with labels and sizes, for choosing a cohort."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.signup_week_list(_pop(t, start, end, plan, ("created_at",)))


def overview_kpis(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None,
                  plan: str | None = None, floor: str = "2025-09-01", exclude_internal: bool = False) -> DataFrame:
    """Overview figures for a signup range; the default range runs from the
    later of the first signup and ``floor`` to the last signup, computed by
    scalar subqueries inside the plan."""
    t = _tables(spark, base_dir, exclude_internal)
    default_start, default_end = metrics.default_date_range(t.companies, floor)
    lo = ts_lit(start) if start is not None else default_start
    hi = ts_lit(end) if end is not None else default_end
    pop = t.companies.where((F.col("created_at") >= lo) & (F.col("created_at") <= hi))
    if plan is not None:
        pop = pop.where(F.col("plan") == plan)
    features = attach(pop.select("company_id"), flags.bot_block(t.bots), flags.wallet_block(t.credit_wallets),
                      flags.payment_block(t.invoices, amounts=False), flags.subscription_block(t.subscriptions),
                      flags.template_block(t.template_events, counts=False))
    return metrics.overview_kpis(features, lo, hi)


def activity_kpis(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                  exclude_internal: bool = False) -> DataFrame:
    """Subscribers, self-service and flagged-production accounts, workflow runners and their shares."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "plan", "in_production")),
                      flags.subscription_block(t.subscriptions), flags.execution_block(t.workflow_runs, counts=False))
    return metrics.activity_kpis(features)


def product_conversion(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                       exclude_internal: bool = False) -> DataFrame:
    """Builder over-allowance rate, add-on adoption and activation, and the share not trialing."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.subscription_block(t.subscriptions),
                      flags.wallet_block(t.credit_wallets))
    return metrics.product_conversion(features)


def conversion_by_plan(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                       exclude_internal: bool = False) -> DataFrame:
    """Per plan: accounts, subscribed, active, in production and the three rates."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "plan")), flags.subscription_block(t.subscriptions),
                      flags.bot_block(t.bots))
    return metrics.conversion_by_segment(features, "plan").select(
        "plan", "total", "subscribed", "active", "in_production", "subscribed_pct", "active_pct", "production_pct")


def segment_summary(spark: SparkSession, base_dir: str, plan: str | None = None, start=None,
                    end=None, exclude_internal: bool = False) -> DataFrame:
    """Shares of subscribed, active, trialing and production accounts, and the environment split of
    unsubscribed ones."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "environment")),
                      flags.subscription_block(t.subscriptions), flags.bot_block(t.bots))
    return metrics.segment_summary(features)


def plan_product_mix(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                     exclude_internal: bool = False) -> DataFrame:
    """Accounts by plan class, by product held and by add-on status (overlapping groups)."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "plan")), flags.subscription_block(t.subscriptions))
    return metrics.plan_and_product_mix(features)


def product_match_counts(spark: SparkSession, base_dir: str,
                         families: dict[str, str] | None = None) -> DataFrame:
    """Subscription items matching each product family."""
    t = Tables(spark, base_dir)
    families = families or {"builder": rollups.BUILDER_PATTERN, "addon": rollups.ADDON_PATTERN}
    return metrics.product_match_counts(rollups.subscription_items(t.subscriptions, ["product_name"]), families)


def free_tier_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallets with usage, wallets over the free allowance and their ratio."""
    return metrics.free_tier_conversion(Tables(spark, base_dir).credit_wallets)


def usage_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallets by share of the free allowance used, in right-closed bins with empty bins shown."""
    return metrics.usage_histogram(rollups.wallet_usage(Tables(spark, base_dir).credit_wallets))


def active_day_buckets(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                       exclude_internal: bool = False) -> DataFrame:
    """Accounts with sessions by distinct active days in fixed ranges."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.active_day_buckets(_lifecycle_pop(t, start, end, plan))


def active_day_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with at least 1, 7, 14 and 28 distinct active days, over
    every account id in the sessions. Distinct days cannot change with
    repeated sessions, so the sessions are not de-duplicated first."""
    t = Tables(spark, base_dir)
    days = (t.app_sessions.where(F.col("company_id").isNotNull()).groupBy("company_id")
            .agg(F.countDistinct(utc_date("started_at")).alias("days_active")))
    return metrics.active_day_thresholds(days)


def time_in_app(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                exclude_internal: bool = False) -> DataFrame:
    """Total time in the app and the accounts that spent any."""
    t = _tables(spark, base_dir, exclude_internal)
    return metrics.time_in_app(attach(_pop(t, start, end, plan), flags.duration_block(t.app_sessions)))


def product_status_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription items by product and status with row, column and grand totals."""
    t = Tables(spark, base_dir)
    return metrics.crosstab_with_totals(rollups.subscription_items(t.subscriptions, ["product_name", "status"]),
                                        "product_name", "status")


def children_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and rows-per-account distribution for bots, subscription items and wallets."""
    t = Tables(spark, base_dir)
    return metrics.children_per_account({
        "bots": t.bots, "subscriptions": rollups.subscription_items(t.subscriptions, ["company_id"]),
        "credit_wallets": t.credit_wallets})


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of runs and workflows per account (one pass over
    the runs, both measures taken from each account row) and of wallet usage.
    A measure without values has a row with a count of 0."""
    t = Tables(spark, base_dir)
    engagement = (rollups.skill_runs(t.workflow_runs, columns=["company_id", "workflowId"])
                  .groupBy("company_id").agg(F.count(F.lit(1)).alias("total_executions"),
                                             F.countDistinct("workflowId").alias("workflow_count")))
    per_account = engagement.select(F.inline(F.array(
        F.struct(F.lit("total_executions").alias("measure"), F.col("total_executions").cast("double").alias("value")),
        F.struct(F.lit("workflow_count").alias("measure"), F.col("workflow_count").cast("double").alias("value")))))
    wallets = t.credit_wallets.select(F.lit("total_used").alias("measure"),
                                      F.col("total_used").cast("double").alias("value"))
    # A row without a value keeps the name of a measure whose source is empty.
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, ("total_executions", "workflow_count", "total_used")))).alias("measure"),
                                  F.lit(None).cast("double").alias("value"))
    shared_dir(spark)
    return metrics.describe_large(per_account.unionByName(wallets).unionByName(names))


def value_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percent of each value of categorical account, subscription and bot fields."""
    t = Tables(spark, base_dir)
    parts = [metrics.value_frequency(t.companies, ["plan", "environment"], "companies"),
             metrics.value_frequency(rollups.subscription_items(t.subscriptions, ["status", "product_name"]),
                                     ["status", "product_name"],
                                     "subscriptions"),
             metrics.value_frequency(t.bots, ["type"], "bots")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("field", "value", "count", "pct")


def product_overlap(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                    exclude_internal: bool = False) -> DataFrame:
    """Overlap of workflow runners and add-on holders."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan), flags.execution_block(t.workflow_runs, counts=False),
                      flags.subscription_block(t.subscriptions))
    return metrics.product_overlap(features)


def sandbox_only_accounts(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                          since: str | None = rollups.RUNS_SINCE, exclude_internal: bool = False) -> DataFrame:
    """Population accounts with a sandbox run and no production run (runs of
    unknown mode are ignored): accounts that ran in the sandbox minus those
    that ran in production, from one pass over the runs."""
    t = _tables(spark, base_dir, exclude_internal)
    cond = ((F.col("type") == "SKILL") & F.col("data.company.id").isNotNull()
            & (F.col("createdAt") >= ts_lit(since) if since is not None else F.lit(True)))
    modes = (t.workflow_runs.where(cond)
             .groupBy(F.col("data.company.id").alias("company_id"))
             .agg(F.bool_or(F.coalesce(F.col("isDebug"), F.lit(False))).alias("sandbox"),
                  F.bool_or(F.coalesce(~F.col("isDebug"), F.lit(False))).alias("production")))
    sandbox_only = modes.where(F.col("sandbox") & ~F.col("production")).select("company_id")
    return _pop(t, start, end, plan).join(sandbox_only, "company_id", "left_semi")


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active users per account across sessions and template events."""
    t = Tables(spark, base_dir)
    return metrics.approx_distinct_users([t.app_sessions, t.template_events])


def approx_run_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of runs per account, for sizing and spotting heavy accounts."""
    t = Tables(spark, base_dir)
    runs = rollups.skill_runs(t.workflow_runs, columns=["company_id"])
    # One row per account, stored once: the quantiles read it twice (a count
    # and the sketch) without reading the runs twice.
    per_account = _checkpointed(runs.groupBy("company_id").agg(F.count(F.lit(1)).alias("total_executions")))
    return metrics.approx_run_quantiles(per_account)


# --------------------------------------------------------------------------
# Account lookup
# --------------------------------------------------------------------------

def account_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named accounts labelled 'name (slug)' for lookup."""
    return explore.account_directory(Tables(spark, base_dir).companies)


def account_search(spark: SparkSession, base_dir: str, text: str = "salud") -> DataFrame:
    """Accounts whose name or slug contains ``text``, ignoring case."""
    return explore.search_accounts(Tables(spark, base_dir).companies, text)


def account_listing(spark: SparkSession, base_dir: str, start=None, end=None, plan=None, week: str | None = None,
                    required_flags: Sequence[str] = (), retained_period: str | None = None,
                    search: str | None = None, as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """Accounts narrowed by signup range, plan, week, flags, retention and search, with status columns."""
    t = _tables(spark, base_dir, exclude_internal)
    pop = population(t.companies, start, end, plan)
    if week is not None:
        pop = signup_week(pop, week)
    base = pop.select("company_id", "company_name", "plan", "created_at")
    features = attach(base, flags.bot_block(t.bots), flags.subscription_block(t.subscriptions),
                      flags.payment_block(t.invoices), flags.activity_block(t.app_sessions, as_of))
    features = features.withColumns(flags.retention_flag_columns())
    found = explore.search_accounts(t.companies, search) if search is not None else None
    return explore.account_listing(features, required_flags, retained_period, found)


def account_export_csv(spark: SparkSession, base_dir: str, path: str | None = None, **params) -> DataFrame:
    """The account listing, also written as one CSV file with a header in
    display order (newest signup first) to ``path`` (by default a new folder
    below the shared folder)."""
    rows = _save(spark, account_listing(spark, base_dir, **params), "account_listing")
    files.export_csv(explore.listing_order(rows), path or new_output_dir(spark, "account_export_csv"))
    return rows


def account_profile(spark: SparkSession, base_dir: str, company_ids: Sequence[int] | None = None,
                    as_of: str = AS_OF) -> DataFrame:
    """Chosen accounts' plan, age, subscription, bot and payment status."""
    t = Tables(spark, base_dir, company_ids)
    base = t.companies.select("company_id", "company_name", "plan", "created_at")
    features = attach(base, flags.bot_block(t.bots), flags.subscription_block(t.subscriptions),
                      flags.payment_block(t.invoices))
    return explore.account_profile(features, as_of)


def account_related_counts(spark: SparkSession, base_dir: str,
                           company_ids: Sequence[int] | None = None) -> DataFrame:
    """Chosen accounts' subscriptions, bots, ledger rows, invoices and sessions."""
    t = Tables(spark, base_dir, company_ids)
    accounts = t.companies.select("company_id")
    return explore.account_related_counts(accounts, t.subscriptions, t.bots, t.wallet_transactions, t.invoices,
                                          t.app_sessions)


#: Tables that the inventory lists.
INVENTORY = ("companies", "subscriptions", "bots", "credit_wallets", "wallet_transactions", "invoices", "workflow_runs",
             "node_runs", "workflow_nodes", "builder_activity", "app_sessions", "template_events")


def account_related_records(spark: SparkSession, base_dir: str,
                            company_ids: Sequence[int] | None = None) -> DataFrame:
    """Chosen accounts' subscriptions, bots, ledger rows, invoices and sessions in one table."""
    t = Tables(spark, base_dir, company_ids)
    return explore.account_related_records(t.companies, t)


def source_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, keys and time span of the listed tables; absent ones report 0."""
    from traction.sources.tables import read_table
    tables = {name: read_table(spark, base_dir, name) for name in INVENTORY}
    return files.source_inventory(tables, schemas.TIME_COLUMNS)


# --------------------------------------------------------------------------
# Streams
# --------------------------------------------------------------------------

def engagement_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the engagement stream over the run documents until every file that
    is there has been processed, then return the current summary table.

    ``root`` holds the stream's update log and checkpoint; running again with
    the same root resumes where the last run stopped.
    """
    from traction.streaming import runs as streams
    paths = streams.StreamPaths.below(root or new_output_dir(spark, "engagement_stream"))
    streams.start_engagement_stream(spark, f"{base_dir.rstrip('/')}/workflow_runs.parquet", paths).awaitTermination()
    return streams.engagement_table(spark, paths)


def daily_runs_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily run-count stream over the available run documents and
    return the current per-account daily table."""
    from traction.streaming import runs as streams
    paths = streams.StreamPaths.below(root or new_output_dir(spark, "daily_runs_stream"))
    streams.start_daily_runs_stream(spark, f"{base_dir.rstrip('/')}/workflow_runs.parquet", paths).awaitTermination()
    return streams.daily_runs_table(spark, paths)


# --------------------------------------------------------------------------
# Internal accounts
# --------------------------------------------------------------------------

def internal_account_exclusion(spark: SparkSession, base_dir: str, exclusion_list: str | None = None,
                               excluded_names: Sequence[str] = ("test", "qa"),
                               email_patterns: Sequence[str] = ("@corp.example", "impersonate"),
                               slug_patterns: Sequence[str] = ("vendorlab",)) -> DataFrame:
    """Accounts left after dropping staff and impersonation emails, vendor
    slugs and listed test names. Names come from the JSON exclusion list at
    ``exclusion_list`` when given, else from ``excluded_names``.

    Rows kept and dropped are counted while the table is written (two
    observations, no extra pass) and logged; the kept accounts are returned
    as read back.
    """
    from traction.operators.population import exclude_internal, names_frame
    t = Tables(spark, base_dir)
    names = (files.read_exclusion_list(spark, exclusion_list) if exclusion_list is not None
             else names_frame(spark, excluded_names))
    seen, left = Observation("accounts_seen"), Observation("accounts_kept")
    companies = (t.companies.select("company_id", "company_name", "email", "slug")
                 .observe(seen, F.count(F.lit(1)).alias("rows")))
    kept = exclude_internal(companies, names, email_patterns, slug_patterns).observe(
        left, F.count(F.lit(1)).alias("rows"))
    saved = _save(spark, kept, "internal_account_exclusion")
    total, remaining = _observed(seen).get("rows", 0), _observed(left).get("rows", 0)
    log.info("internal accounts: %s kept, %s dropped of %s", remaining, total - remaining, total)
    return saved


# --------------------------------------------------------------------------
# Segment breakdowns
# --------------------------------------------------------------------------

def executor_comparison(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                        as_of: str = AS_OF, exclude_internal: bool = False) -> DataFrame:
    """How accounts that ran a workflow differ from those that did not."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "created_at")),
                      flags.execution_block(t.workflow_runs, counts=False), flags.bot_block(t.bots),
                      flags.node_block(_node_usage_groups(t)), flags.template_block(t.template_events, counts=False),
                      flags.session_block(t.app_sessions, as_of))
    return metrics.executor_comparison(features)


def conversion_by_source(spark: SparkSession, base_dir: str, start=None, end=None, plan=None,
                         exclude_internal: bool = False) -> DataFrame:
    """Per acquisition source (ad campaign): accounts, subscribed, active, in
    production and the three rates; accounts without a source are left out."""
    t = _tables(spark, base_dir, exclude_internal)
    features = attach(_pop(t, start, end, plan, ("company_id", "ad_campaign_source")),
                      flags.subscription_block(t.subscriptions), flags.bot_block(t.bots))
    return metrics.conversion_by_segment(features, "ad_campaign_source").select(
        "ad_campaign_source", "total", "subscribed", "active", "in_production", "subscribed_pct", "active_pct",
        "production_pct")


def retention_by_plan(spark: SparkSession, base_dir: str, start=None, end=None, as_of: str = AS_OF,
                      exclude_internal: bool = False) -> DataFrame:
    """One retention curve per plan value as stored (null plans form their own
    curve), with the same periods and rules as the overall curve."""
    t = _tables(spark, base_dir, exclude_internal)
    pop = _pop(t, start, end, None, ("company_id", "created_at", "plan"))
    accounts = attach(pop, flags.activity_block(t.app_sessions, as_of))
    return retention.retention_curve(accounts, ["plan"]).select(
        "plan", "period_order", "period", "eligible", "retained", "retention_pct")
