"""Declared schemas of the raw input tables.

Inputs are conformed to these once, on read, so that every operator sees the
same column names and types whatever the source (Parquet, CSV export or JSON
documents). Money is ``decimal(18,4)`` and times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)


def _struct(spec: str) -> StructType:
    """Build a flat schema from ``name type, ...`` text."""
    types = {
        "long": LongType(), "int": IntegerType(), "string": StringType(),
        "boolean": BooleanType(), "money": MONEY, "ts": TimestampType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


COMPANIES = _struct(
    "company_id long, company_name string, slug string, type string, plan string, "
    "email string, client_id string, in_production boolean, state string, "
    "environment string, category string, country string, timezone string, "
    "ad_campaign_source string, enable_self_unlock boolean, owner_id long, "
    "organization_id long, created_at ts, updated_at ts, enable_production_at ts, "
    "disable_production_at ts")

SUBSCRIPTIONS = _struct(
    "subscription_id string, company_id long, customer_id string, "
    "stripe_subscription_id string, product_id string, product_name string, "
    "status string, interval string, current_period_start ts, current_period_end ts, "
    "trial_start ts, trial_end ts, cancel_at ts, canceled_at ts, "
    "payment_attempts_count long, created_at ts, updated_at ts, trial_ended string, "
    "started_plan string, quantity long, price_id string")

BOTS = _struct(
    "bot_id string, bot_name string, image_url string, socket_id string, type string, "
    "template_id string, connected boolean, multi_language boolean, company_id long, "
    "hsm_count long, hsm_daily_limit long, language string, state int, "
    "in_production boolean, created_at ts, updated_at ts, router_id string")

CREDIT_WALLETS = _struct(
    "id string, company_id long, balance money, total_purchased money, total_used money, "
    "seats long, seats_used long, free_conversations long, plan_tier_id string, "
    "current_period_start ts, current_period_end ts, last_reset_at ts, "
    "last_processed_at ts, version long, free_tier_allowances string, created_at ts, "
    "updated_at ts")

WALLET_TRANSACTIONS = _struct(
    "transaction_id string, wallet_id string, company_id long, action string, "
    "balance_after money, reason string, details string, product_id string, "
    "amount money, status string, created_at ts")

INVOICES = _struct(
    "id string, stripe_invoice_id string, invoice_number string, company_id long, "
    "customer_id string, subscription_id string, payment_intent_id string, "
    "charge_id string, payment_method_id string, status string, billing_reason string, "
    "collection_method string, subtotal money, tax money, total money, amount_due money, "
    "amount_paid money, currency string, due_date ts, paid_at ts, period_start ts, "
    "period_end ts, hosted_invoice_url string, invoice_pdf string, description string, "
    "created_at ts, updated_at ts")

WORKFLOW_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("type", StringType()),
    StructField("workflowId", LongType()),
    StructField("isDebug", BooleanType()),
    StructField("status", StringType()),
    StructField("createdAt", TimestampType()),
    StructField("data", StructType([
        StructField("channel", StringType()),
        StructField("company", StructType([
            StructField("id", LongType()),
            StructField("name", StringType()),
        ])),
    ])),
])

NODE_RUNS = StructType([
    StructField("node_run_id", LongType()),
    StructField("Node", StructType([
        StructField("workflowId", LongType()),
        StructField("nodeTypeId", IntegerType()),
    ])),
    StructField("type", StringType()),
    StructField("createdAt", TimestampType()),
])

WORKFLOW_NODES = _struct(
    "id long, workflowId long, nodeTypeId int, createdAt ts, deletedAt ts, "
    "workflowDeletedAt ts, appId long, companyId long")

BUILDER_ACTIVITY = _struct(
    "activity_id long, workflowId long, userOperation string, user string, "
    "nodeTypeId int, createdAt ts")

APP_SESSIONS = _struct(
    "session_id long, company_id long, user_id long, started_at ts, ended_at ts")

TEMPLATE_EVENTS = _struct(
    "event_id long, company_id long, company_name string, user_id long, action string, "
    "template_name string, created_at ts")

# Pre-aggregated execution-log documents: one counter document per account,
# skill and period.
EXECUTION_LOGS = StructType([
    StructField("log_id", LongType()),
    StructField("company", StructType([
        StructField("id", LongType()),
        StructField("name", StringType()),
    ])),
    StructField("skill", StructType([StructField("name", StringType())])),
    StructField("total", LongType()),
    StructField("status", StructType([
        StructField("completed", LongType()),
        StructField("waiting", LongType()),
        StructField("processing", LongType()),
        StructField("crashed", LongType()),
    ])),
    StructField("createdAt", TimestampType()),
])

PAYMENT_METHODS = _struct("id string, customer_id string, type string, created_at ts")
BILLING_CUSTOMERS = _struct("id string, company_id long, created_at ts")

TABLES: dict[str, StructType] = {
    "companies": COMPANIES,
    "subscriptions": SUBSCRIPTIONS,
    "bots": BOTS,
    "credit_wallets": CREDIT_WALLETS,
    "wallet_transactions": WALLET_TRANSACTIONS,
    "invoices": INVOICES,
    "workflow_runs": WORKFLOW_RUNS,
    "node_runs": NODE_RUNS,
    "workflow_nodes": WORKFLOW_NODES,
    "builder_activity": BUILDER_ACTIVITY,
    "app_sessions": APP_SESSIONS,
    "template_events": TEMPLATE_EVENTS,
    "execution_logs": EXECUTION_LOGS,
    "billing_customers": BILLING_CUSTOMERS,
    "payment_methods": PAYMENT_METHODS,
}

# Creation-time column of each table, used for inventories and extracts.
TIME_COLUMNS = {
    "companies": "created_at",
    "subscriptions": "created_at",
    "bots": "created_at",
    "credit_wallets": "created_at",
    "wallet_transactions": "created_at",
    "invoices": "created_at",
    "workflow_runs": "createdAt",
    "node_runs": "createdAt",
    "workflow_nodes": "createdAt",
    "builder_activity": "createdAt",
    "app_sessions": "started_at",
    "template_events": "created_at",
    "execution_logs": "createdAt",
    "billing_customers": "created_at",
    "payment_methods": "created_at",
}
