"""Spark results against plain Python on random small inputs."""

import pytest
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from traction.operators import funnels, retention
from traction.operators.flags import RETENTION_PERIODS

ACCOUNTS = st.lists(st.tuples(st.integers(0, 80), st.one_of(st.none(), st.integers(-3, 80))),
                    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ACCOUNTS)
def test_retention_curve_matches_python(spark, accounts):
    df = spark.createDataFrame([(i, a, l) for i, (a, l) in enumerate(accounts)],
                               "company_id long, days_since_signup int, days_to_last_activity int")
    got = {r.period: (r.eligible, r.retained) for r in retention.retention_curve(df).collect()}
    expected = {}
    if accounts:
        expected["day0"] = (len(accounts), len(accounts))
    for name, offset, min_age in RETENTION_PERIODS:
        eligible = [last for age, last in accounts if age >= min_age]
        if eligible:
            expected[name] = (len(eligible), sum(1 for last in eligible if last is not None and last >= offset))
    assert got == expected


FLAGS = st.lists(st.tuples(st.booleans(), st.booleans(), st.booleans()), min_size=0, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(FLAGS)
def test_funnel_measures_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean")
    stages = [("all", F.lit(True)), ("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))]
    counts = [len(rows)] + [sum(1 for r in rows if r[i]) for i in range(3)]
    got = funnels.funnel(df, stages, funnels.share_and_drop).orderBy("stage_order").collect()
    kept = funnels.funnel(df, stages, funnels.signed_drop_and_kept).orderBy("stage_order").collect()
    for i, (row, krow) in enumerate(zip(got, kept)):
        assert row.accounts == counts[i]
        assert row.pct_of_signups == (counts[i] / counts[0] * 100 if counts[0] else 0.0)
        if i == 0:
            assert (row.change, row.drop_pct, krow.drop_pct, krow.kept_ratio) == (0, 0.0, None, None)
            continue
        prev, cur = counts[i - 1], counts[i]
        assert row.change == cur - prev
        if prev == 0:
            assert row.drop_pct == (0.0 if cur == 0 else None)
            assert (krow.drop_pct, krow.kept_ratio) == (0.0, 0.0)
        else:
            assert abs(row.drop_pct - round(abs(cur - prev) / prev * 100, 1)) < 0.051
            assert abs(krow.drop_pct - (prev - cur) / prev * 100) < 1e-9
            assert abs(krow.kept_ratio - cur / prev) < 1e-12


def test_quartiles_by_ranges_are_those_of_one_sorted_list(spark):
    import numpy as np
    import pandas as pd
    from traction.operators import metrics
    rng = np.random.default_rng(8)
    groups = {"many": rng.standard_normal(5000), "ties": rng.integers(0, 4, 900).astype(float), "four": np.array([1.0, 2, 3, 10]), "one": np.array([7.0])}
    frame = pd.DataFrame([(g, v) for g, values in groups.items() for v in values.tolist()], columns=["measure", "value"])
    rows = spark.createDataFrame(frame, "measure string, value double").unionByName(
        spark.createDataFrame([("none", None), ("ties", None)], "measure string, value double"))
    got = {r.measure: tuple(r)[1:] for r in metrics.describe_large(rows).collect()}
    assert got.pop("none") == (0, *[None] * 7) and got["one"] == (1, 7, None, 7, 7, 7, 7, 7) and got["four"][4] == 1.75
    for name, values in groups.items():
        expected = pd.Series(values).describe().tolist()
        assert [x if x is not None else float("nan") for x in got[name]] == pytest.approx(expected, nan_ok=True)
