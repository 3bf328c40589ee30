"""A key holding a third of all rows and a run copied thousands of times.
All runs below are made up for the test."""

import datetime as dt
import random
import re

from pyspark.sql import Row

from traction import schemas
from traction.operators import rollups

UTC = dt.timezone.utc


def _runs():
    rng = random.Random(7)
    t0 = dt.datetime(2025, 11, 20, tzinfo=UTC)
    rows = []
    for run_id in range(3000):
        company = 1 if run_id % 3 == 0 else rng.randint(2, 40)
        debug = rng.choice([True, False, None])
        rows.append((run_id, "SKILL", rng.randint(1, 9), debug, rng.choice(["COMPLETED", "FAILED"]),
                     t0 + dt.timedelta(minutes=run_id), Row(channel="WEB", company=Row(id=company, name=f"c{company}"))))
    rows += [rows[3]] * 4000
    return rows


def test_hot_account_and_hot_copies_give_exact_results(spark):
    rows = _runs()
    df = spark.createDataFrame(rows, schemas.WORKFLOW_RUNS).repartition(16)
    got = {r.company_id: r for r in rollups.company_engagement(df).collect()}
    unique = {r[0]: r for r in rows}.values()
    expected = {}
    for r in unique:
        c = r[6].company.id
        e = expected.setdefault(c, {"total": 0, "sandbox": 0, "prod": 0, "failed": 0, "wf": set()})
        e["total"] += 1
        e["sandbox"] += r[3] is True
        e["prod"] += r[3] is False
        e["failed"] += r[4] == "FAILED"
        e["wf"].add(r[2])
    assert set(got) == set(expected)
    for c, e in expected.items():
        g = got[c]
        assert (g.total_executions, g.sandbox_executions, g.prod_executions, g.failed, g.workflow_count) == \
            (e["total"], e["sandbox"], e["prod"], e["failed"], len(e["wf"]))
    assert got[1].total_executions == 1000 and got[1].company_name == "c1"


def test_rollup_aggregates_before_every_shuffle(spark):
    df = spark.createDataFrame(_runs()[:100], schemas.WORKFLOW_RUNS)
    plan = rollups.company_engagement(df)._jdf.queryExecution().executedPlan().toString()
    # Both the copy removal and the account aggregation run a partial
    # aggregate on the map side, so no key sends all of its rows anywhere.
    assert "partial_count" in plan
    assert re.search(r"HashAggregate\(keys=\[[^\]]*run_id[^\]]*\], functions=\[\]", plan)
