"""Per-account and per-workflow rollups of the raw sources.

Each rollup is one aggregation keyed by the account (or workflow) id. Spark
aggregates map-side before the shuffle, so a very large account costs one
partial row per input partition, not one task holding all of its rows. The
aggregations are code-generated hash aggregations, except where a value is
taken from a group's earliest row (a struct minimum, which Spark aggregates
sort-based). Sources that may repeat rows (re-exports) are reduced to one row
per id first; where a result only takes minima or maxima, repeats cannot
change it and the reduction is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import (
    contains_ci,
    distinct_list,
    minutes_between,
    sorted_set,
    ts_lit,
    utc_date,
)

RUNS_SINCE = "2025-11-15"
BILLING_SINCE = "2025-11-01"
BUILDER_PATTERN = "brain"
ADDON_PATTERN = "connect"
AI_AGENT_NODE_TYPE = 21
DEBIT_ACTIONS = ("DEDUCT", "CHARGE", "DEBIT")
CREDIT_ACTIONS = ("ADD", "CREDIT", "TOPUP")


def one_per_id(df: DataFrame) -> DataFrame:
    """One row per source id, for sources whose repeated ids are exact copies
    (re-exports). ``distinct`` on the projected columns is a code-generated
    hash aggregation; ``dropDuplicates(id)`` would instead keep a ``first`` of
    every other column, which Spark runs as a sort-based aggregate when text
    columns are involved."""
    return df.distinct()


def earliest(order: Sequence[str | Column], value: str | Column) -> Column:
    """Value on the row that sorts first by ``order`` (nulls in the value kept)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    val = F.col(value) if isinstance(value, str) else value
    return F.min(F.struct(*cols, val.alias("_v")))["_v"]


# --------------------------------------------------------------------------
# Workflow runs
# --------------------------------------------------------------------------

RUN_COLUMNS = ["run_id", "workflowId", "isDebug", "status", "createdAt", "channel", "company_id", "company_name"]


def skill_filter(since: str | None = RUNS_SINCE, require_account: bool = True) -> Column:
    """SKILL runs since ``since`` (with an account id by default); every part
    is a predicate the Parquet scan can apply, nested account id included."""
    cond = F.col("type") == "SKILL"
    if since is not None:
        cond = cond & (F.col("createdAt") >= ts_lit(since))
    if require_account:
        cond = cond & F.col("data.company.id").isNotNull()
    return cond


def skill_runs(runs: DataFrame, since: str | None = RUNS_SINCE, require_account: bool = True,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Flat SKILL runs since ``since``: one row per run id.

    The type, time and account predicates reach the Parquet scan (the account
    test as a nested-field predicate) and only the used fields are read.
    ``columns`` narrows the flat run to what the caller needs, so the
    de-duplicating shuffle carries only those columns (``run_id`` is always
    kept, as it is what makes a run distinct).
    """
    cond = skill_filter(since, require_account)
    flat = {
        "run_id": F.col("run_id"), "workflowId": F.col("workflowId"), "isDebug": F.col("isDebug"),
        "status": F.col("status"), "createdAt": F.col("createdAt"), "channel": F.col("data.channel"),
        "company_id": F.col("data.company.id"), "company_name": F.col("data.company.name"),
    }
    wanted = RUN_COLUMNS if columns is None else ["run_id", *[c for c in columns if c != "run_id"]]
    return runs.where(cond).select(*[flat[c].alias(c) for c in wanted]).transform(one_per_id)


def first_runs(runs: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """Per account, the time of its first SKILL run since ``since``. A minimum
    cannot change with repeated rows, so no de-duplication is needed."""
    return (runs.where(skill_filter(since)).groupBy(F.col("data.company.id").alias("company_id"))
            .agg(F.min("createdAt").alias("first_execution")))


def engagement_aggregates() -> list[Column]:
    """Aggregates of the engagement summary over flat runs."""
    return [
        earliest(["createdAt", "run_id"], "company_name").alias("company_name"),
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(F.col("isDebug")).alias("sandbox_executions"),
        F.count_if(~F.col("isDebug")).alias("prod_executions"),
        F.count_if(F.col("channel") == "WHATSAPP").alias("whatsapp_executions"),
        F.count_if(F.col("channel") == "WEB").alias("web_executions"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.countDistinct("workflowId").alias("workflow_count"),
        F.min("createdAt").alias("first_execution"),
        F.max("createdAt").alias("last_execution"),
    ]


ENGAGEMENT_COLUMNS = [
    "company_id", "company_name", "total_executions", "sandbox_executions",
    "prod_executions", "whatsapp_executions", "web_executions", "completed", "failed",
    "workflow_count", "first_execution", "last_execution", "tested_sandbox", "went_to_prod",
]


def company_engagement(runs: DataFrame, since: str | None = RUNS_SINCE,
                       accounts: DataFrame | None = None) -> DataFrame:
    """Per account: SKILL runs by mode, channel and outcome, distinct workflows,
    first and last run, and whether it tested in the sandbox or went live.

    ``accounts`` (a DataFrame with ``company_id``) optionally restricts the
    runs to a population with a semi join.

    One scan and one de-duplicating shuffle feed a single aggregation. The
    account name on the earliest run is a struct minimum, which Spark only
    aggregates sort-based; that costs a per-task sort, where a separate
    hash-aggregated branch for the counters would read and shuffle the runs a
    second time. Partial aggregation leaves one row per account per task, so
    a very large account does not concentrate in one task.
    """
    flat = skill_runs(runs, since)
    if accounts is not None:
        flat = flat.join(accounts.select("company_id"), "company_id", "left_semi")
    return (flat.groupBy("company_id").agg(*engagement_aggregates())
            .withColumn("tested_sandbox", F.col("sandbox_executions") > 0)
            .withColumn("went_to_prod", F.col("prod_executions") > 0)
            .select(*ENGAGEMENT_COLUMNS))


def workflow_account_map(runs: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """One account per workflow: the account named on its earliest SKILL run.

    Only minima are taken, so repeated runs cannot change the result and no
    per-run de-duplication shuffle is needed.
    """
    cond = (F.col("type") == "SKILL") & F.col("workflowId").isNotNull()
    if since is not None:
        cond = cond & (F.col("createdAt") >= ts_lit(since))
    first = F.min(F.struct("createdAt", "run_id",
                           F.col("data.company.id").alias("company_id"),
                           F.col("data.company.name").alias("company_name")))
    return (runs.where(cond).groupBy("workflowId").agg(first.alias("f"))
            .select(F.col("workflowId").alias("workflow_id"),
                    F.col("f.company_id").alias("company_id"),
                    F.col("f.company_name").alias("company_name")))


def execution_breakdown(runs: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """Runs of any type by mode, by channel and by UTC day, with failures.

    The three dimensions come from one scan: each run is expanded into its
    three (dimension, value) pairs and a single aggregation counts them.
    """
    cond = F.lit(True) if since is None else F.col("createdAt") >= ts_lit(since)
    flat = (runs.where(cond)
            .select("run_id", "isDebug", "status", "createdAt", F.col("data.channel").alias("channel"))
            .transform(one_per_id))
    mode = (F.when(F.col("isDebug"), "sandbox").when(~F.col("isDebug"), "production")
            .otherwise("unknown"))
    pairs = F.array(
        F.struct(F.lit("mode").alias("dimension"), mode.alias("value")),
        F.struct(F.lit("channel").alias("dimension"),
                 F.coalesce(F.col("channel"), F.lit("unknown")).alias("value")),
        F.struct(F.lit("day").alias("dimension"),
                 F.date_format(utc_date("createdAt"), "yyyy-MM-dd").alias("value")),
    )
    return (flat.select(F.inline(pairs), (F.col("status") == "FAILED").alias("is_failed"))
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if("is_failed").alias("failed"))
            .withColumn("failure_pct", F.col("failed") / F.col("runs") * F.lit(100.0)))


# --------------------------------------------------------------------------
# Execution logs, node runs and builder edits
# --------------------------------------------------------------------------

def execution_log_rollup(logs: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """Sum pre-aggregated execution-log counters per account, each log once.

    ``processing`` is carried in the logs but, as in the source summary, not
    reported. Distinct skills ignore null names.
    """
    cond = F.col("company.id").isNotNull()
    if since is not None:
        cond = cond & (F.col("createdAt") >= ts_lit(since))
    return (logs.where(cond).select("log_id", "company", "skill", "total", "status", "createdAt").transform(one_per_id)
            .groupBy(F.col("company.id").alias("company_id"))
            .agg(earliest(["createdAt", F.col("skill.name")], F.col("company.name")).alias("company_name"),
                 F.sum("total").alias("total_executions"),
                 F.sum("status.completed").alias("completed"),
                 F.sum("status.waiting").alias("waiting"),
                 F.sum("status.crashed").alias("crashed"),
                 F.countDistinct("skill.name").alias("skill_count"),
                 F.min("createdAt").alias("first_execution"),
                 F.max("createdAt").alias("last_execution")))


def node_execution_rollup(node_runs: DataFrame, since: str | None = RUNS_SINCE,
                          ai_type: int = AI_AGENT_NODE_TYPE) -> DataFrame:
    """Per workflow: node runs, successes, failures, distinct node types, use
    of the AI-agent node, first and last node run."""
    df = node_runs
    if since is not None:
        df = df.where(F.col("createdAt") >= ts_lit(since))
    df = (df.select("node_run_id", "type", "createdAt",
                    F.col("Node.workflowId").alias("workflow_id"),
                    F.col("Node.nodeTypeId").alias("node_type_id"))
          .transform(one_per_id))
    return (df.groupBy("workflow_id")
            .agg(F.count(F.lit(1)).alias("total_node_executions"),
                 F.count_if(F.col("type") == "SUCCESS").alias("success_count"),
                 F.count_if(F.col("type") == "FAILED").alias("failed_count"),
                 F.countDistinct("node_type_id").alias("node_type_count"),
                 F.coalesce(F.bool_or(F.col("node_type_id") == ai_type), F.lit(False)).alias("has_ai_agent"),
                 F.min("createdAt").alias("first_node_exec"),
                 F.max("createdAt").alias("last_node_exec")))


def node_execution_by_account(node_runs: DataFrame, workflow_map: DataFrame, since: str | None = RUNS_SINCE,
                              ai_type: int = AI_AGENT_NODE_TYPE) -> DataFrame:
    """Node runs attributed to accounts through the workflow map: per account,
    node runs, successes, failures, workflows and node types used, use of the
    AI-agent node, first and last node run.

    Node runs are first aggregated per (workflow, node type), a few rows per
    workflow, and only those partial rows meet the map (one row per
    workflow), so the join never sees the raw node runs; distinct workflows
    and node types stay exact because they are keys of the partial rows.
    """
    df = node_runs
    if since is not None:
        df = df.where(F.col("createdAt") >= ts_lit(since))
    runs = one_per_id(df.select("node_run_id", "type", "createdAt",
                                F.col("Node.workflowId").alias("workflow_id"),
                                F.col("Node.nodeTypeId").alias("node_type_id")))
    partial = (runs.groupBy("workflow_id", "node_type_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("type") == "SUCCESS").alias("ok"),
                    F.count_if(F.col("type") == "FAILED").alias("bad"),
                    F.min("createdAt").alias("first"), F.max("createdAt").alias("last")))
    mapped = workflow_map.where(F.col("company_id").isNotNull()).select("workflow_id", "company_id")
    return (partial.join(mapped, "workflow_id", "inner")
            .groupBy("company_id")
            .agg(F.sum("n").alias("total_node_executions"),
                 F.sum("ok").alias("success_count"),
                 F.sum("bad").alias("failed_count"),
                 F.countDistinct("workflow_id").alias("workflow_count"),
                 F.countDistinct("node_type_id").alias("node_type_count"),
                 F.coalesce(F.bool_or(F.col("node_type_id") == ai_type), F.lit(False)).alias("has_ai_agent"),
                 F.min("first").alias("first_node_exec"),
                 F.max("last").alias("last_node_exec")))


def _builder_edit_aggregates() -> list[Column]:
    op = F.col("userOperation")
    return [
        F.count(F.lit(1)).alias("total_actions"),
        F.count_if(op == "CREATE_NODE").alias("create_node"),
        F.count_if(op == "UPDATE_NODE").alias("update_node"),
        F.count_if(op == "DELETE_NODE").alias("delete_node"),
    ]


def builder_edits(activity: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """Builder edits since ``since``, one row per activity id."""
    df = activity
    if since is not None:
        df = df.where(F.col("createdAt") >= ts_lit(since))
    return (df.select("activity_id", "workflowId", "userOperation", "user", "nodeTypeId", "createdAt")
            .transform(one_per_id))


def builder_activity_rollup(activity: DataFrame, since: str | None = RUNS_SINCE) -> DataFrame:
    """Per workflow: edits, node creates, updates and deletes, distinct editors
    and node types, first and last edit."""
    return (builder_edits(activity, since)
            .groupBy(F.col("workflowId").alias("workflow_id"))
            .agg(*_builder_edit_aggregates(),
                 F.countDistinct("user").alias("user_count"),
                 F.countDistinct("nodeTypeId").alias("node_type_count"),
                 F.min("createdAt").alias("first_activity"),
                 F.max("createdAt").alias("last_activity")))


def builder_activity_by_account(activity: DataFrame, workflow_map: DataFrame,
                                since: str | None = RUNS_SINCE) -> DataFrame:
    """Builder edits attributed to accounts through the workflow map.

    Edits are first aggregated per (workflow, operation, editor, node type)
    and only those partial rows meet the map (one row per workflow), so the
    join never sees the raw edits. Distinct editors and node types stay exact
    per account, because they are keys of the partial rows rather than sums
    of per-workflow counts.
    """
    op = F.col("userOperation")
    partial = (builder_edits(activity, since)
               .groupBy("workflowId", "userOperation", "user", "nodeTypeId")
               .agg(F.count(F.lit(1)).alias("n"), F.min("createdAt").alias("first"),
                    F.max("createdAt").alias("last")))
    mapped = workflow_map.where(F.col("company_id").isNotNull()).select(
        F.col("workflow_id").alias("workflowId"), "company_id")
    return (partial.join(mapped, "workflowId", "inner")
            .groupBy("company_id")
            .agg(F.sum("n").alias("total_actions"),
                 F.coalesce(F.sum(F.when(op == "CREATE_NODE", F.col("n"))), F.lit(0)).cast("long").alias("create_node"),
                 F.coalesce(F.sum(F.when(op == "UPDATE_NODE", F.col("n"))), F.lit(0)).cast("long").alias("update_node"),
                 F.coalesce(F.sum(F.when(op == "DELETE_NODE", F.col("n"))), F.lit(0)).cast("long").alias("delete_node"),
                 F.countDistinct("workflowId").alias("workflow_count"),
                 F.countDistinct("user").alias("user_count"),
                 F.countDistinct("nodeTypeId").alias("node_type_count"),
                 F.min("first").alias("first_activity"),
                 F.max("last").alias("last_activity")))


def live_nodes(nodes: DataFrame) -> DataFrame:
    """Builder nodes that are not soft-deleted and whose workflow is not."""
    return nodes.where(F.col("deletedAt").isNull() & F.col("workflowDeletedAt").isNull()
                       & F.col("companyId").isNotNull())


def node_usage_by_account(nodes: DataFrame) -> DataFrame:
    """Live nodes per account and node type, with first and last creation."""
    return (live_nodes(nodes)
            .groupBy(F.col("companyId").alias("company_id"), F.col("nodeTypeId").alias("node_type_id"))
            .agg(F.count(F.lit(1)).alias("nodes_created"),
                 F.min("createdAt").alias("first_node_at"),
                 F.max("createdAt").alias("last_node_at")))


# --------------------------------------------------------------------------
# Billing
# --------------------------------------------------------------------------

def wallet_usage(wallets: DataFrame) -> DataFrame:
    """Per wallet: over the free allowance, paid excess and share used."""
    used = F.col("total_used")
    free = F.col("free_conversations")
    free_dec = free.cast("decimal(20,0)")
    either_null = used.isNull() | free.isNull()
    pct = F.when(either_null, None).when(free == 0, F.lit(0)).otherwise(
        F.round(used * F.lit(100) / free_dec, 2))
    return wallets.select(
        "id", "company_id", "total_used", "free_conversations",
        (used > free_dec).alias("exceeded_free_tier"),
        F.when(either_null, None).when(used > free_dec, used - free_dec)
         .otherwise(F.lit(0)).cast("decimal(18,4)").alias("paid_conversations"),
        pct.cast("decimal(18,2)").alias("free_tier_usage_pct"),
    )


def wallet_ledger_rollup(txns: DataFrame, debit_actions: Sequence[str] = DEBIT_ACTIONS,
                         credit_actions: Sequence[str] = CREDIT_ACTIONS) -> DataFrame:
    """Per account: ledger rows, charges, amounts charged and credited, first
    and last transaction, actions and statuses."""
    zero = F.lit(0).cast("decimal(28,4)")
    debit = F.col("action").isin(list(debit_actions))
    credit = F.col("action").isin(list(credit_actions))
    return (txns.where(F.col("company_id").isNotNull())
            .select("transaction_id", "company_id", "action", "amount", "status", "created_at")
            .transform(one_per_id)
            .groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(debit).alias("charge_count"),
                 F.coalesce(F.sum(F.when(debit, F.col("amount"))), zero).alias("total_charged"),
                 F.coalesce(F.sum(F.when(credit, F.col("amount"))), zero).alias("total_credited"),
                 F.min("created_at").alias("first_transaction"),
                 F.max("created_at").alias("last_transaction"),
                 distinct_list("action").alias("actions"),
                 distinct_list("status").alias("statuses")))


def subscription_items(subs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Subscription items, one row per (subscription, product), with the
    item keys and the requested columns."""
    keys = ["subscription_id", "product_id"]
    if columns is not None:
        subs = subs.select(*keys, *[c for c in columns if c not in keys])
    return one_per_id(subs)


def subscription_rollup(subs: DataFrame, builder: str = BUILDER_PATTERN,
                        addon: str = ADDON_PATTERN) -> DataFrame:
    """Per account: items, distinct subscriptions, statuses and products,
    first subscription, status and product flags, add-on item counts."""
    is_builder = contains_ci("product_name", builder)
    is_addon = contains_ci("product_name", addon)
    status = F.col("status")
    items = subscription_items(subs.where(F.col("company_id").isNotNull()),
                               ["company_id", "product_name", "status", "created_at"])
    return (items.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("subscription_count"),
                 F.countDistinct("subscription_id").alias("distinct_subscriptions"),
                 sorted_set("status").alias("statuses"),
                 sorted_set("product_name").alias("products"),
                 F.min("created_at").alias("first_subscription"),
                 F.coalesce(F.bool_or(status == "ACTIVE"), F.lit(False)).alias("has_active"),
                 F.coalesce(F.bool_or(status == "TRIALING"), F.lit(False)).alias("has_trialing"),
                 F.bool_or(is_builder).alias("has_builder"),
                 F.bool_or(is_addon).alias("has_addon"),
                 F.count_if(is_addon & (status == "ACTIVE")).alias("addon_active_count"),
                 F.count_if(is_addon & (status == "TRIALING")).alias("addon_trialing_count")))


def bot_rollup(bots: DataFrame, since: str | None = None) -> DataFrame:
    """Per account: bots, in production, connected, channel types, states,
    first and last bot creation."""
    df = bots
    if since is not None:
        df = df.where(F.col("created_at") >= ts_lit(since))
    return (df.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("total_bots"),
                 F.count_if(F.col("in_production")).alias("production_bots"),
                 F.count_if(F.col("connected")).alias("connected_bots"),
                 sorted_set("type").alias("bot_types"),
                 sorted_set("state").alias("bot_states"),
                 F.min("created_at").alias("first_bot_created"),
                 F.max("created_at").alias("last_bot_created")))


def recent_invoices(invoices: DataFrame, since: str | None = BILLING_SINCE) -> DataFrame:
    """Invoices whose period starts, or which were created, on or after ``since``."""
    if since is None:
        return invoices
    return invoices.where((F.col("period_start") >= ts_lit(since))
                          | (F.col("created_at") >= ts_lit(since)))


def invoice_rollup(invoices: DataFrame, since: str | None = BILLING_SINCE) -> DataFrame:
    """Per account: invoices, net paid (credits included), invoiced, paying
    invoices, paid statuses, first and last payment, statuses and reasons."""
    df = (recent_invoices(invoices.where(F.col("company_id").isNotNull()), since)
          .select("id", "company_id", "status", "billing_reason", "total", "amount_paid", "paid_at")
          .transform(one_per_id))
    return (df.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.coalesce(F.sum("amount_paid"), F.lit(0).cast("decimal(28,4)")).alias("total_paid"),
                 F.coalesce(F.sum("total"), F.lit(0).cast("decimal(28,4)")).alias("total_invoiced"),
                 F.count_if(F.col("amount_paid") > 0).alias("paid_invoices"),
                 F.count_if(F.lower("status") == "paid").alias("paid_status_count"),
                 F.min("paid_at").alias("first_payment"),
                 F.max("paid_at").alias("last_payment"),
                 sorted_set(F.lower("status")).alias("invoice_statuses"),
                 sorted_set("billing_reason").alias("billing_reasons")))


def payment_method_rollup(methods: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account: payment methods on file and the first one added, resolved
    to the account through billing customers."""
    owners = customers.where(F.col("company_id").isNotNull()).select(
        F.col("id").alias("customer_id"), "company_id").distinct()
    return (one_per_id(methods.select("id", "customer_id", "created_at")).join(owners, "customer_id", "inner")
            .groupBy("company_id")
            .agg(F.countDistinct("id").alias("payment_methods"),
                 F.min("created_at").alias("first_method_added")))


# --------------------------------------------------------------------------
# App sessions and template events
# --------------------------------------------------------------------------

def sessions(app_sessions: DataFrame) -> DataFrame:
    """App sessions with an account, one row per session id."""
    return one_per_id(app_sessions.where(F.col("company_id").isNotNull()))


def session_rollup(app_sessions: DataFrame) -> DataFrame:
    """Per account: first and last session, distinct active UTC days,
    sessions and distinct users."""
    df = sessions(app_sessions.select("session_id", "company_id", "user_id", "started_at"))
    return (df.groupBy("company_id")
            .agg(F.min("started_at").alias("first_session"),
                 F.max("started_at").alias("last_session"),
                 F.countDistinct(utc_date("started_at")).alias("days_active"),
                 F.count(F.lit(1)).alias("total_sessions"),
                 F.countDistinct("user_id").alias("user_count")))


def session_duration_rollup(app_sessions: DataFrame) -> DataFrame:
    """Per account: total and mean minutes over measured sessions (closed,
    non-negative length; zero-length ones included) and their number."""
    df = sessions(app_sessions.select("session_id", "company_id", "started_at", "ended_at"))
    df = df.where(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")))
    return (df.groupBy("company_id")
            .agg(F.sum(minutes_between("started_at", "ended_at")).alias("total_time_minutes"),
                 F.count(F.lit(1)).alias("session_count"))
            .withColumn("avg_session_minutes", F.col("total_time_minutes") / F.col("session_count"))
            .select("company_id", "total_time_minutes", "avg_session_minutes", "session_count"))


def template_events_once(events: DataFrame) -> DataFrame:
    """Template events with an account, one row per event id."""
    return (events.where(F.col("company_id").isNotNull())
            .select("event_id", "company_id", "company_name", "user_id", "action", "created_at")
            .transform(one_per_id))


def template_counts(events: DataFrame) -> DataFrame:
    """Per account: template events, creates, updates, deletes (exact action
    names), first and last event, distinct users."""
    action = F.col("action")
    return (template_events_once(events).groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(action == "CREATE").alias("created_templates"),
                 F.count_if(action == "UPDATE").alias("updated_templates"),
                 F.count_if(action == "DELETE").alias("deleted_templates"),
                 F.min("created_at").alias("first_event"),
                 F.max("created_at").alias("last_event"),
                 F.countDistinct("user_id").alias("user_count")))


def template_event_rollup(events: DataFrame) -> DataFrame:
    """``template_counts`` plus the account name on its earliest event, in
    the same single aggregation."""
    action = F.col("action")
    return (template_events_once(events).groupBy("company_id")
            .agg(earliest(["created_at", "event_id"], "company_name").alias("company_name"),
                 F.count(F.lit(1)).alias("total_events"),
                 F.count_if(action == "CREATE").alias("created_templates"),
                 F.count_if(action == "UPDATE").alias("updated_templates"),
                 F.count_if(action == "DELETE").alias("deleted_templates"),
                 F.min("created_at").alias("first_event"),
                 F.max("created_at").alias("last_event"),
                 F.countDistinct("user_id").alias("user_count")))
