"""Approximate results against brute force, the CSV export read back, and
results that must not depend on how the data is partitioned."""

import glob
import os
import tempfile

import pandas as pd
import pytest

from tests.frames import assert_same_rows
from traction.plans import queries


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_distinct_users_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    est = queries.approx_distinct_users(spark, folder).toPandas().set_index("company_id")["users_estimate"]
    frames = [pd.read_parquet(os.path.join(folder, f"{t}.parquet"), columns=["company_id", "user_id"])
              for t in ("app_sessions", "template_events")]
    users = pd.concat(frames).dropna()
    exact = users.groupby("company_id")["user_id"].nunique()
    assert set(est.index) == set(exact.index)
    for company, n in exact.items():
        assert abs(est[company] - n) <= 0.05 * n, (company, est[company], n)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_run_quantiles_are_values_with_close_ranks(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    out = queries.approx_run_quantiles(spark, folder).first()
    values = sorted(r.total_executions for r in queries.company_engagement(spark, folder).collect())
    n = len(values)
    assert out.accounts == n and out.max == values[-1]
    for q, got in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, f"{got} is not one of the values"
        assert min(abs(r - q * n) for r in ranks) <= max(0.5, 0.01 * n) + 1e-9


def test_export_writes_one_csv_with_header_in_display_order(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "accounts")
    rows = queries.account_export_csv(spark, sf001, path=path).toPandas()
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    written = pd.read_csv(parts[0], keep_default_na=False, na_values=[""])
    assert list(written.columns) == list(rows.columns)
    assert len(written) == len(rows)
    created = pd.to_datetime(written["created_at"])
    assert created.is_monotonic_decreasing
    assert set(written["company_id"]) == set(rows["company_id"])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = queries.company_engagement(spark, sf001).toPandas()
        funnel_one = queries.activation_funnel(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = queries.company_engagement(spark, sf001).toPandas()
        funnel_many = queries.activation_funnel(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)
    assert_same_rows(funnel_one, funnel_many)


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for name in ("company_engagement", "activation_funnel", "retention_curve", "account_listing",
                 "cohort_retention", "value_frequency", "journey_states"):
        plan = getattr(queries, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf001):
    plan = queries.activation_funnel(spark, sf001, start="2025-10-01")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<company_id:bigint,created_at:timestamp>" in plan


def test_sketch_variant_of_distinct_users_stays_within_five_percent(spark, sf001):
    from traction.operators import metrics
    from traction.sources.tables import read_table
    tables = [read_table(spark, sf001, "app_sessions"), read_table(spark, sf001, "template_events")]
    exact = {r.company_id: r.users_estimate for r in metrics.approx_distinct_users(tables).collect()}
    sketch = {r.company_id: r.users_estimate for r in metrics.approx_distinct_users(tables, exact=False).collect()}
    assert set(exact) == set(sketch)
    assert all(abs(sketch[c] - n) <= 0.05 * n for c, n in exact.items())
