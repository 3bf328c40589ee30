"""Hand-built rows for the rules that are easy to get wrong. All names,
emails and amounts below are made up for the tests."""

import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.rows import frame, money, ts
from traction import schemas
from traction.operators import flags, funnels, journeys, metrics, population, retention, rollups
from traction.operators.explore import search_accounts
from traction.plans import queries


def _by(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_wallet_usage_examples(spark):
    wallets = frame(spark, "credit_wallets", [
        {"id": "a", "company_id": 1, "total_used": money(50), "free_conversations": 50},
        {"id": "b", "company_id": 1, "total_used": money(51), "free_conversations": 50},
        {"id": "c", "company_id": 2, "total_used": money(5), "free_conversations": 0},
        {"id": "d", "company_id": 2, "total_used": None, "free_conversations": 50},
    ])
    out = _by(rollups.wallet_usage(wallets), "id")
    assert (out["a"].exceeded_free_tier, out["a"].paid_conversations, out["a"].free_tier_usage_pct) == \
        (False, money("0.0000"), money("100.00"))
    assert (out["b"].exceeded_free_tier, out["b"].paid_conversations, out["b"].free_tier_usage_pct) == \
        (True, money("1.0000"), money("102.00"))
    assert (out["c"].exceeded_free_tier, out["c"].paid_conversations, out["c"].free_tier_usage_pct) == \
        (True, money("5.0000"), money("0.00"))
    assert (out["d"].exceeded_free_tier, out["d"].paid_conversations, out["d"].free_tier_usage_pct) == \
        (None, None, None)


def test_subscription_flags_need_product_and_status_on_one_item(spark):
    companies = frame(spark, "companies", [{"company_id": 1}, {"company_id": 2}, {"company_id": 3}])
    subs = frame(spark, "subscriptions", [
        {"subscription_id": "s1", "product_id": "p1", "company_id": 1, "product_name": "Brain Pro", "status": "ACTIVE"},
        {"subscription_id": "s1", "product_id": "p2", "company_id": 1, "product_name": "Connect", "status": "CANCELED"},
        {"subscription_id": "s2", "product_id": "p2", "company_id": 2, "product_name": "CONNECT", "status": "active"},
    ])
    out = _by(flags.subscription_flags(companies, subs), "company_id")
    assert out[1].has_active_subscription and out[1].builder_active and out[1].has_addon
    assert not out[1].addon_active
    assert out[2].has_addon and not out[2].addon_active and not out[2].has_active_subscription
    assert not any(out[3][c] for c in out[3].asDict() if c != "company_id")


def test_production_channel_needs_an_active_bot_by_default(spark):
    companies = frame(spark, "companies", [{"company_id": 1}, {"company_id": 2}])
    bots = frame(spark, "bots", [
        {"bot_id": "b1", "company_id": 1, "state": 0, "in_production": True},
        {"bot_id": "b2", "company_id": 2, "state": 1, "in_production": None},
    ])
    strict = _by(flags.bot_flags(companies, bots), "company_id")
    loose = _by(flags.bot_flags(companies, bots, require_active=False), "company_id")
    assert strict[1].has_bot and not strict[1].has_prod_channel and loose[1].has_prod_channel
    assert not strict[2].has_prod_channel and not loose[2].has_prod_channel
    assert strict[2].bot_count == 1


def test_payment_flags_count_positive_payments_and_rollup_nets_credits(spark):
    companies = frame(spark, "companies", [{"company_id": 1}])
    invoices = frame(spark, "invoices", [
        {"id": "i1", "company_id": 1, "amount_paid": money(20), "total": money(20), "status": "paid",
         "period_start": ts("2025-12-01T00:00:00"), "created_at": ts("2025-12-01T00:00:00")},
        {"id": "i2", "company_id": 1, "amount_paid": money(-5), "total": money(-5), "status": "PAID",
         "period_start": ts("2025-12-02T00:00:00"), "created_at": ts("2025-12-02T00:00:00")},
        {"id": "i1", "company_id": 1, "amount_paid": money(20), "total": money(20), "status": "paid",
         "period_start": ts("2025-12-01T00:00:00"), "created_at": ts("2025-12-01T00:00:00")},
    ])
    paid = flags.payment_flags(companies, invoices).first()
    assert paid.actually_paid and paid.total_paid == money(20)
    roll = rollups.invoice_rollup(invoices).first()
    assert roll.total_paid == money(15) and roll.invoice_count == 2 and roll.paid_status_count == 2
    assert roll.invoice_statuses == ["paid"]


def test_run_with_unknown_mode_counts_only_in_total(spark):
    runs = spark.createDataFrame([
        (1, "SKILL", 7, None, "COMPLETED", ts("2025-12-01T00:00:00"), Row(channel="WEB", company=Row(id=1, name="A"))),
        (2, "SKILL", 7, True, "FAILED", ts("2025-12-02T00:00:00"), Row(channel="web", company=Row(id=1, name="B"))),
    ], schemas.WORKFLOW_RUNS)
    out = rollups.company_engagement(runs).first()
    assert (out.total_executions, out.sandbox_executions, out.prod_executions) == (2, 1, 0)
    assert (out.web_executions, out.company_name, out.workflow_count) == (1, "A", 1)
    ex = flags.execution_flags(frame(spark, "companies", [{"company_id": 1}]), runs.where("run_id = 1")).first()
    assert not ex.has_workflow


def test_usage_bins_are_right_closed_and_zero_falls_in_none(spark):
    values = spark.createDataFrame([(0.0,), (25.0,), (25.01,), (None,), (250.0,)], "free_tier_usage_pct double")
    out = {r.bin: r.wallets for r in metrics.usage_histogram(values).collect()}
    assert out == {"0-25": 1, "25-50": 1, "50-75": 0, "75-100": 0, "100-150": 0, "150-200": 0, "200+": 1}




def test_funnel_drop_handles_empty_and_growing_stages(spark):
    rows = [(i < 3,) for i in range(10)]
    features = spark.createDataFrame(rows, "late boolean")
    stages = [("all", F.lit(True)), ("none1", F.lit(False)), ("none2", F.lit(False)), ("late", F.col("late"))]
    out = funnels.funnel(features, stages, funnels.share_and_drop).orderBy("stage_order").collect()
    assert [r.accounts for r in out] == [10, 0, 0, 3]
    assert [r.change for r in out] == [0, -10, 0, 3]
    assert [r.drop_pct for r in out] == [0.0, 100.0, 0.0, None]


def test_weekly_growth_compares_with_previous_observed_week(spark):
    times = [ts("2025-11-03T10:00:00")] * 4 + [ts("2025-11-17T10:00:00")] * 6
    accounts = spark.createDataFrame([(t,) for t in times], "created_at timestamp")
    out = metrics.weekly_signup_growth(accounts).orderBy("signup_week").collect()
    assert len(out) == 2 and out[1].previous_signups == 4 and out[1].pct_change == 50.0
    assert out[0].week_label == "Nov 03 - Nov 09"


def test_retention_eligibility_and_last_seen(spark):
    accounts = spark.createDataFrame([(1, 13, 9), (2, 14, 7), (3, 14, None)],
                                     "company_id long, days_since_signup int, days_to_last_activity int")
    curve = {r.period: r for r in retention.retention_curve(accounts).collect()}
    assert (curve["week1"].eligible, curve["week1"].retained) == (2, 1)
    assert curve["day0"].retention_pct == 100.0 and "week2" not in curve


def test_cohorts_split_at_monday_midnight_utc(spark):
    accounts = spark.createDataFrame(
        [(1, ts("2025-11-23T23:59:00"), 30, None), (2, ts("2025-11-24T00:00:00"), 30, 2)],
        "company_id long, created_at timestamp, days_since_signup int, days_to_last_activity int")
    weeks = {r.cohort_week.isoformat() for r in retention.cohort_retention(accounts).collect()}
    assert weeks == {"2025-11-17", "2025-11-24"}


def test_both_class_flows_to_sandbox_and_templates_independently(spark):
    states = spark.createDataFrame([
        (1, False, None, "both", True, False, True, False),
        (2, False, None, "both", False, False, False, False),
    ], "company_id long, created_node boolean, primary_group string, product_class string, has_sandbox boolean, "
       "has_prod_exec boolean, has_template_usage boolean, addon_active boolean")
    edges = {(r.source, r.target): r.accounts for r in journeys.journey_edges(states).collect()}
    assert edges[("both", "sandbox")] == 1 and edges[("both", "templates")] == 1
    assert ("both", "dropped") not in edges
    assert edges[("no_node", "both")] == 2


def test_account_table_with_only_signups(spark):
    folder = tempfile.mkdtemp(prefix="only-signups-")
    frame(spark, "companies", [{"company_id": 1, "created_at": ts("2025-11-01T00:00:00")},
                               {"company_id": 2, "created_at": ts("2025-11-02T00:00:00")}]) \
        .write.parquet(os.path.join(folder, "companies.parquet"))
    table = queries.account_table(spark, folder, save=False).collect()
    assert len(table) == 2
    for row in table:
        assert not row.has_bot and not row.has_subscription and row.bot_count == 0 and row.days_active == 0
        assert row.node_groups == [] and not row.retained_day1


def test_internal_accounts_are_dropped_but_nulls_kept(spark):
    companies = frame(spark, "companies", [
        {"company_id": 1, "email": None, "company_name": "Acme"},
        {"company_id": 2, "email": "ops@CORP.EXAMPLE", "company_name": "Acme"},
        {"company_id": 3, "email": "a@b.example", "company_name": "\tTest "},
        {"company_id": 4, "email": "a@b.example", "company_name": None, "slug": "vendorlab-x"},
        {"company_id": 5, "email": "a@b.example", "company_name": "Testing Co"},
        {"company_id": 6, "email": "impersonate+x@b.example", "company_name": "Z"},
    ])
    names = population.names_frame(spark, ["test", "qa"])
    kept = {r.company_id for r in population.exclude_internal(companies, names).collect()}
    assert kept == {1, 5}


def test_signup_end_bound_is_an_instant_unless_whole_day(spark):
    companies = frame(spark, "companies", [{"company_id": 1, "created_at": ts("2025-11-30T00:00:00")},
                                           {"company_id": 2, "created_at": ts("2025-11-30T00:00:01")}])
    assert population.population(companies, end="2025-11-30").count() == 1
    assert population.population(companies, end="2025-11-30", whole_end_day=True).count() == 2


def test_search_is_literal_unicode_and_case_insensitive(spark):
    companies = frame(spark, "companies", [
        {"company_id": 1, "company_name": "Clínica Ñandú", "slug": None},
        {"company_id": 2, "company_name": None, "slug": "ñandú-2"},
        {"company_id": 3, "company_name": "N.andu", "slug": "x"},
    ])
    found = {r.company_id for r in search_accounts(companies, "ÑANDÚ").collect()}
    assert found == {1, 2}
    assert {r.company_id for r in search_accounts(companies, "n.andu").collect()} == {3}


def _write_text(lines):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_every_product_family_is_reported(spark):
    items = frame(spark, "subscriptions", [{"subscription_id": "s", "product_id": "p", "product_name": "Brain"},
                                           {"subscription_id": "t", "product_id": "q", "product_name": "Other"}])
    out = {r.family: r.items for r in metrics.product_match_counts(
        items, {"builder": "brain", "addon": "connect"}).collect()}
    assert out == {"builder": 1, "addon": 0}


def test_gap_filling_adds_empty_days_and_weeks(spark):
    times = [ts("2025-11-03T10:00:00")] * 4 + [ts("2025-11-17T10:00:00")] * 6
    accounts = spark.createDataFrame([(t,) for t in times], "created_at timestamp")
    days = metrics.daily_signups(accounts, fill_gaps=True).orderBy("signup_date").collect()
    assert len(days) == 15 and sum(r.signups for r in days) == 10 and days[1].signups == 0
    weeks = metrics.weekly_signup_growth(accounts, fill_gaps=True).orderBy("signup_week").collect()
    assert [r.signups for r in weeks] == [4, 0, 6]
    assert weeks[1].pct_change == -100.0 and weeks[2].previous_signups == 0 and weeks[2].pct_change is None


def test_jobs_run_on_a_folder_without_tables(spark):
    empty = tempfile.mkdtemp(prefix="no-tables-")
    for name in ("activation_funnel", "company_engagement", "retention_curve", "cohort_matrix",
                 "journey_edges", "overview_kpis", "account_table", "ledger_country_usage",
                 "engagement_stream", "daily_runs_stream", "internal_account_exclusion"):
        getattr(queries, name)(spark, empty).collect()
    inventory = queries.source_inventory(spark, empty).collect()
    assert len(inventory) == 12 and all(r.row_count == 0 and r.min_time is None for r in inventory)
    funnel = queries.activation_funnel(spark, empty).collect()
    assert [r.accounts for r in funnel] == [0] * 6 and funnel[1].drop_pct == 0.0


def test_wide_forms_have_the_requested_columns(spark):
    node_flags = spark.createDataFrame([(1, ["code", "other"], 3, True), (2, [], 0, False)],
                                       "company_id long, node_groups array<string>, total_nodes_created long, "
                                       "created_node boolean")
    wide = {r.company_id: r for r in flags.node_type_flags_wide(node_flags, ["message", "code", "other"]).collect()}
    assert (wide[1].node_type_message, wide[1].node_type_code, wide[1].node_type_other) == (0, 1, 1)
    assert wide[2].node_type_code == 0
    items = frame(spark, "subscriptions", [
        {"subscription_id": "a", "product_id": "p", "product_name": "Brain", "status": "ACTIVE"},
        {"subscription_id": "b", "product_id": "p", "product_name": "Brain", "status": "CANCELED"},
        {"subscription_id": "c", "product_id": "q", "product_name": "Connect", "status": "ACTIVE"}])
    table = {r.product_name: r for r in metrics.crosstab_wide(
        items, "product_name", "status", ["ACTIVE", "CANCELED", "TRIALING"]).collect()}
    assert (table["Brain"].ACTIVE, table["Brain"].CANCELED, table["Brain"].TRIALING, table["Brain"].All) == (1, 1, 0, 2)
    assert table["Connect"].CANCELED == 0


def test_account_table_can_leave_out_internal_accounts(spark, sf001):
    full = queries.account_table(spark, sf001, exclude_internal=False, save=False).count()
    kept = queries.account_table(spark, sf001, exclude_internal=True, save=False)
    assert kept.count() == queries.internal_account_exclusion(spark, sf001).count() < full
    assert queries.account_table(spark, sf001, save=False).count() == kept.count()
