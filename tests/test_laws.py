"""Relations the results must satisfy on any data, checked on the regular
tables and on the tables with nulls and repeated rows."""

import pytest

from traction.plans import queries


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cohorts_add_up_to_the_curve(spark, folder):
    curve = {r.period: r for r in queries.retention_curve(spark, folder).collect()}
    cohorts = queries.cohort_retention(spark, folder).groupBy("period").sum("eligible", "retained").collect()
    for row in cohorts:
        if row["sum(eligible)"] == 0:
            assert row.period not in curve
            continue
        assert (row["sum(eligible)"], row["sum(retained)"]) == (curve[row.period].eligible, curve[row.period].retained)
    for r in curve.values():
        assert 0 <= r.retained <= r.eligible


def test_retention_flags_imply_the_earlier_ones(spark, folder):
    cols = ["retained_day1"] + [f"retained_week{n}" for n in range(1, 9)]
    for row in queries.retention_flags(spark, folder).collect():
        values = [row[c] for c in cols]
        assert all(later <= earlier for earlier, later in zip(values, values[1:]))


def test_classes_and_slices_sum_to_the_population(spark, folder):
    population = queries.daily_signups(spark, folder).groupBy().sum("signups").first()[0]
    assert sum(r.accounts for r in queries.login_vs_execution(spark, folder).collect()) == population
    assert sum(r.accounts for r in queries.furthest_stage_time(spark, folder).collect()) == population
    plans = [r for r in queries.plan_product_mix(spark, folder).collect() if r.dimension == "plan"]
    assert sum(r.accounts for r in plans) == population
    overlap = {r.group_name: r.accounts for r in queries.product_overlap(spark, folder).collect()}
    assert overlap["both"] + overlap["workflows_only"] + overlap["addon_only"] == overlap["either"]
    buckets = queries.active_day_buckets(spark, folder).collect()
    active = queries.lifecycle_features(spark, folder).where("days_active >= 1").count()
    assert sum(r.accounts for r in buckets) == active
    states = queries.journey_states(spark, folder)
    assert states.count() == population
    assert states.where("product_class NOT IN ('both', 'workflows_only', 'addon_only', 'none')").count() == 0


def test_summaries_respect_their_bounds(spark, folder):
    for r in queries.company_engagement(spark, folder).collect():
        assert r.sandbox_executions + r.prod_executions <= r.total_executions
        assert r.workflow_count <= r.total_executions
    for r in queries.template_event_rollup(spark, folder).collect():
        assert r.created_templates + r.updated_templates + r.deleted_templates <= r.total_events
    thresholds = [r.accounts for r in queries.active_day_thresholds(spark, folder).orderBy("min_active_days").collect()]
    assert thresholds == sorted(thresholds, reverse=True)
    for dim in queries.execution_breakdown(spark, folder).groupBy("dimension").sum("runs").collect():
        assert dim["sum(runs)"] == queries.execution_breakdown(spark, folder).where("dimension = 'mode'") \
            .groupBy().sum("runs").first()[0]


def test_one_row_per_account_in_account_level_results(spark, folder):
    accounts = queries.account_directory(spark, folder).count()
    total = queries.signup_extract(spark, folder).count()
    assert accounts <= total
    for name in ("subscription_flags", "bot_flags", "wallet_flags", "payment_flags", "template_flags",
                 "execution_flags", "node_type_flags", "lifecycle_features", "retention_flags", "account_table"):
        everyone = {"exclude_internal": False} if name == "account_table" else {}
        df = getattr(queries, name)(spark, folder, **everyone)
        assert df.count() == total == df.select("company_id").distinct().count(), name
