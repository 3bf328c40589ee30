"""Trials, workflow lifecycles and conversion scores on rows made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.rows import frame, ts
from traction.operators import intervals, scoring, trials, workflows
from traction.plans import behaviour


def test_spans_meet_their_events_as_in_a_plain_join(spark):
    day, start = dt.timedelta(days=1), ts("2025-12-01")
    # Spans that touch, overlap, last for years, have no length or lie outside all events.
    spans = [(1, start, start + 2 * day), (1, start + 2 * day, start + 3 * day), (1, start - 4000 * day, start + 9000 * day),
             (2, start + day / 2, start + day / 2), (2, start + day, start), (3, start - 9 * day, start - 8 * day), (None, start, start + day)]
    events = [(c, start + h * day / 4) for c in (1, 2, 3, None) for h in range(-3, 16)] + [(1, None)]
    spans = spark.createDataFrame(spans, "company_id long, span_start timestamp, span_end timestamp")
    events = spark.createDataFrame(events, "company_id long, t timestamp")
    for closed in (False, True):
        end = F.col("t") <= F.col("span_end") if closed else F.col("t") < F.col("span_end")
        plain = spans.join(events, "company_id").where((F.col("t") >= F.col("span_start")) & end)
        got = intervals.events_within(spans, events, "t", closed)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    assert intervals.events_within(spans, events.limit(0), "t").count() == 0


def test_what_counts_within_a_trial(spark):
    subs = frame(spark, "subscriptions", [
        {"subscription_id": "a", "product_id": "p", "product_name": "CONNECT basic", "company_id": 1, "customer_id": "c1",
         "trial_start": ts("2025-12-01T10:00:00"), "trial_end": ts("2025-12-08T10:00:00"), "status": "ACTIVE"}] * 2 + [
        {"subscription_id": "b", "product_id": "p", "product_name": "Connect", "company_id": 1, "customer_id": "c2",
         "trial_start": ts("2025-12-08T10:00:00"), "status": "TRIALING"},
        {"subscription_id": "c", "product_id": "p", "product_name": "connect", "trial_start": ts("2025-12-01"), "status": "active"},
        {"subscription_id": "d", "product_id": "p", "product_name": "Brain", "company_id": 1, "trial_start": ts("2025-12-01"), "status": "ACTIVE"},
        {"subscription_id": "e", "product_id": "p", "product_name": "Connect", "company_id": 1, "status": "ACTIVE"}])
    events = frame(spark, "template_events", [
        {"event_id": 1, "company_id": 1, "user_id": 5, "action": "CREATE", "created_at": ts("2025-12-01T10:00:00")},
        {"event_id": 1, "company_id": 1, "user_id": 5, "action": "CREATE", "created_at": ts("2025-12-01T10:00:00")},
        {"event_id": 2, "company_id": 1, "action": "create", "created_at": ts("2025-12-08T09:59:59")},
        {"event_id": 3, "company_id": 1, "user_id": 5, "action": "SEND", "created_at": ts("2025-12-08T10:00:00")},
        {"event_id": 4, "company_id": 1, "user_id": 6, "action": "CREATE", "created_at": ts("2025-12-22T09:59:59")},
        {"event_id": 5, "company_id": 1, "user_id": 7, "action": "CREATE", "created_at": ts("2025-12-22T10:00:00")}])
    sessions = frame(spark, "app_sessions", [
        {"session_id": i, "company_id": 1, "started_at": ts(t)} for i, t in enumerate(
            ["2025-12-01T09:00:00", "2025-12-01T11:00:00", "2025-12-01T12:00:00", "2025-12-08T09:00:00", "2025-12-08T23:00:00"])])
    methods = frame(spark, "payment_methods", [
        {"id": "m1", "customer_id": "c1", "created_at": ts("2025-12-08T10:00:00")},
        {"id": "m2", "customer_id": "c2", "created_at": ts("2025-12-08T10:00:00")}, {"id": "m3", "created_at": ts("2025-01-01")}])
    got = {r.subscription_id: tuple(r)[5:] for r in trials.trial_engagement(trials.addon_trials(subs), events, sessions, methods).collect()}
    assert got == {"a": (2, 1, 1, 2, False, "paid"), "b": (2, 1, 2, 1, True, "trialing"), "c": (0, 0, 0, 0, False, "not_converted")}


def test_stages_that_are_skipped_or_out_of_order(spark):
    edit = lambda i, w, op, t, user=None: {"activity_id": i, "workflowId": w, "userOperation": op, "createdAt": ts(t), "user": user}
    edits = frame(spark, "builder_activity", [
        edit(1, 10, "CREATE_WORKFLOW", "2026-01-05", "A@x"), edit(1, 10, "CREATE_WORKFLOW", "2026-01-05", "A@x"),
        edit(2, 10, "UPDATE_NODE", "2026-01-06", "a@X"), edit(3, 11, "PUBLISH_WORKFLOW", "2026-01-07"),
        edit(4, 12, "UPDATE_NODE", "2026-02-28T23:00:00", "b"), edit(5, None, "UPDATE_NODE", "2026-02-01", "b")])
    run = lambda i, w, debug, t, kind="SKILL": {"run_id": i, "workflowId": w, "isDebug": debug, "createdAt": ts(t), "type": kind}
    runs = frame(spark, "workflow_runs", [
        run(1, 10, False, "2026-01-01"), run(2, 10, False, "2026-01-02"), run(3, 10, None, "2026-02-20"), run(4, 11, True, "2026-01-08"),
        run(5, 12, True, "2026-01-08", "FLOW"), run(6, 99, False, "2026-01-01")])
    nodes = frame(spark, "workflow_nodes", [
        {"id": 3, "workflowId": 10, "createdAt": ts("2026-01-02"), "companyId": 7}, {"id": 2, "workflowId": 10, "createdAt": ts("2026-01-02"), "companyId": 8},
        {"id": 1, "workflowId": 10, "createdAt": ts("2026-01-01")}, {"id": 9, "workflowId": 98, "createdAt": ts("2026-01-01"), "companyId": 8}])
    got = {r.workflow_id: r for r in workflows.workflow_lifecycle(edits, runs, nodes).collect()}
    assert {w: (r.company_id, r.edits, r.editors, r.furthest_stage, r.idle_days) for w, r in got.items()} == {
        10: (8, 2, 1, "production", 9), 11: (None, 1, 0, "sandbox", 52), 12: (None, 1, 1, "edited", 1)}
    assert got[10].first_sandbox_run is None and got[10].first_production_run < got[10].first_edit and got[10].first_publish is None


def _ended_runs():
    """Runs of four workflows over twelve days, some at the same time, some repeated, some that don't count."""
    rng = random.Random(5)
    rows = [{"run_id": i, "type": rng.choice(["SKILL"] * 9 + ["FLOW"]), "workflowId": rng.choice([1, 1, 1, 2, 3, 4, None]),
             "isDebug": rng.choice([True, False, None]), "status": rng.choice(["COMPLETED", "FAILED", "FAILED", "RUNNING"]),
             "createdAt": rng.choice([None] + [ts("2026-01-01") + dt.timedelta(hours=rng.randrange(288))] * 19),
             "data": rng.choice([None, ("WEB", None), ("WEB", (rng.randrange(5), "a"))])} for i in range(600)]
    return rows + rows[::3] + [rows[7]] * 50


def test_failures_are_followed_over_midnight_and_counted_once(spark):
    rows, expected = _ended_runs(), []
    counted = {r["run_id"]: r for r in rows if r["type"] == "SKILL" and r["workflowId"] and r["createdAt"] and r["status"] != "RUNNING"}
    for w in (1, 2, 3, 4):
        stretch = []
        for r in [*sorted((r for r in counted.values() if r["workflowId"] == w), key=lambda r: (r["createdAt"], r["run_id"])), None]:
            if r and r["status"] == "FAILED":
                stretch.append(r)
            elif stretch:
                company = stretch[0]["data"] and stretch[0]["data"][1]
                expected.append((w, stretch[0]["run_id"], company and company[0], len(stretch), sum(x["isDebug"] is False for x in stretch),
                                 stretch[0]["createdAt"], stretch[-1]["createdAt"], r and r["createdAt"]))
                stretch = []
    assert any(e[6].date() > e[5].date() + dt.timedelta(days=1) for e in expected) and any(e[7] is None for e in expected)
    got = workflows.failure_episodes(frame(spark, "workflow_runs", rows)).withColumns(
        {c: F.unix_micros(c) for c in ("first_failure", "last_failure", "recovered_at")})
    micros = lambda t: t and (t - ts("1970-01-01")) // dt.timedelta(microseconds=1)
    assert sorted(map(tuple, got.collect())) == sorted((*e[:5], *map(micros, e[5:])) for e in expected)
    assert workflows.failure_episodes(frame(spark, "workflow_runs", [])).count() == 0


def test_failures_are_found_in_one_read_of_the_runs(spark, tmp_path):
    frame(spark, "workflow_runs", _ended_runs()).write.parquet(f"{tmp_path}/workflow_runs.parquet")
    plan = behaviour.failure_episodes(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_scores_ignore_later_activity_and_held_out_payments(spark, tmp_path):
    signup = ts("2025-12-01")
    hour = dt.timedelta(hours=1)
    accounts = [{"company_id": i, "created_at": signup, "updated_at": signup} for i in range(60)]
    young = {"company_id": 99, "created_at": ts("2026-02-23"), "updated_at": signup}
    sessions = [{"session_id": i, "company_id": i, "started_at": signup + hour, "ended_at": signup + 2 * hour} for i in range(0, 60, 2)]
    late = [{"session_id": 1000 + i, "company_id": i, "started_at": signup + 7 * 24 * hour, "ended_at": signup + 999 * hour} for i in range(60)]
    held = {r.company_id for r in spark.range(60).withColumnRenamed("id", "company_id").where(scoring.held_out()).collect()}
    paid = [{"id": f"i{i}", "company_id": i, "amount_paid": 5, "created_at": signup} for i in range(0, 60, 2)]

    def scores(name, sessions, invoices):
        from decimal import Decimal
        folder = str(tmp_path / name)
        frame(spark, "companies", accounts + [young]).write.parquet(f"{folder}/companies.parquet")
        frame(spark, "app_sessions", sessions).write.parquet(f"{folder}/app_sessions.parquet")
        frame(spark, "invoices", [r | {"amount_paid": Decimal(r["amount_paid"])} for r in invoices]).write.parquet(f"{folder}/invoices.parquet")
        return {r.company_id: r for r in behaviour.conversion_scoring(spark, folder).collect()}
    first = scores("a", sessions, paid)
    assert set(first) == set(range(60)) and {i for i, r in first.items() if r.held_out} == held
    assert min(first[i].score for i in range(0, 60, 2)) > max(first[i].score for i in range(1, 60, 2))
    other = scores("b", sessions + late, [r for r in paid if r["company_id"] not in held])
    assert {i: r.score for i, r in other.items()} == {i: r.score for i, r in first.items()}
    assert not any(other[i].paid for i in held)
    assert {r.score for r in scores("c", sessions, []).values()} == {0.5}


def test_scoring_works_in_a_session_that_has_observed_metrics(spark, sf001):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = behaviour.conversion_scoring(spark, sf001)
    assert scored.select("score").distinct().count() > 1


def test_held_out_payers_rank_above_others(spark, sf001):
    scored = behaviour.conversion_scoring(spark, sf001.replace("sf0.01", "sf0.1"))
    assert 0.15 < scored.where("held_out").count() / scored.count() < 0.25
    assert scoring.pair_ranking(scored.where("held_out")) >= 0.6
    assert scoring.pair_ranking(spark.createDataFrame([(0.5, True), (0.5, False), (0.2, False)], "score double, paid boolean")) == pytest.approx(0.75)
