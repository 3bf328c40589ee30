"""Column helpers and the smaller readers and joins. Names and values are
made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.rows import frame, ts
from traction.functions import expressions as X
from traction.operators import extracts, population
from traction.plans import queries
from traction.sources import files


def test_to_utc_honours_offsets_and_takes_naive_text_as_utc(spark):
    df = spark.createDataFrame([("2025-11-03T10:00:00Z",), ("2025-11-03 10:00:00",),
                                ("2025-11-03T05:00:00-05:00",), ("2025-11-03T10:00:00.123456+00:00",),
                                ("not a date",)], "t string")
    got = [r.u for r in df.select(X.to_utc("t").alias("u")).collect()]
    ten = dt.datetime(2025, 11, 3, 10, tzinfo=dt.timezone.utc)
    assert [g.astimezone(dt.timezone.utc) if g else None for g in got[:3]] == [ten, ten, ten]
    assert got[3].astimezone(dt.timezone.utc) == ten.replace(microsecond=123456)
    assert got[4] is None


def test_parse_date_columns_only_touches_date_names(spark):
    df = spark.createDataFrame([("2025-11-03", "2025-11-03T01:00:00Z", "x")],
                               "due_date string, paid_at string, note string")
    out = X.parse_date_columns(df)
    types = dict(out.dtypes)
    assert types == {"due_date": "timestamp", "paid_at": "timestamp", "note": "string"}


def test_week_helpers_and_percent_text(spark):
    row = spark.range(1).select(
        X.week_start(F.lit(dt.date(2025, 11, 23))).alias("sunday_week"),
        X.week_start(F.lit(dt.date(2025, 11, 24))).alias("monday_week"),
        X.week_label_with_size(F.lit(dt.date(2025, 11, 17)), F.lit(12)).alias("label"),
        X.percent_text(F.lit(1), F.lit(8)).alias("pct"),
        X.percent_text(F.lit(1), F.lit(0)).alias("pct0"),
        X.round_half_even(F.lit(6.25), 1).alias("r"),
        X.normalize_name(F.lit(" \tQA  ")).alias("name"),
        X.category_label(F.lit(14)).alias("c14"), X.category_label(F.lit(99)).alias("c99"),
    ).first()
    assert row.sunday_week == dt.date(2025, 11, 17) and row.monday_week == dt.date(2025, 11, 24)
    assert row.label == "Nov 17 - Nov 23 (n=12)"
    assert row.pct == "12.5%" and row.pct0 == "0.0%" and row.r == 6.2
    assert row.name == "qa" and row.c14 == "conditional" and row.c99 == "99"


def test_time_helpers_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.range(1).select(
            X.utc_date(F.lit(ts("2025-11-30T23:30:00"))).alias("d"),
            X.utc_timestamp_text(F.lit(ts("2025-11-30T23:30:00.000001"))).alias("t"),
            X.elapsed_days(F.lit(ts("2025-11-30T23:30:00")), X.ts_lit("2025-12-02")).alias("age")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2025, 11, 30) and row.t == "2025-11-30 23:30:00.000001" and row.age == 1


def test_signup_week_is_a_pushed_range(spark, sf001):
    from traction.sources.tables import read_table
    companies = read_table(spark, sf001, "companies")
    week = population.signup_week(companies, "2025-11-17")
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    for r in week.select("created_at").collect():
        assert dt.datetime(2025, 11, 17, tzinfo=dt.timezone.utc) <= r.created_at.astimezone(dt.timezone.utc) \
            < dt.datetime(2025, 11, 24, tzinfo=dt.timezone.utc)


def test_positional_header_and_normalised_joins(spark):
    folder = tempfile.mkdtemp(prefix="pos-")
    path = os.path.join(folder, "d.csv")
    with open(path, "w") as fh:
        fh.write("empresa,minutos,sesiones\n1,2.5,3\n")
    df = files.read_positional(spark, path, ["company_id", "total_time_minutes", "session_count"])
    assert df.columns == ["company_id", "total_time_minutes", "session_count"]
    nodes = spark.createDataFrame([(1, 10, 3, None), (2, 10, 5, ts("2025-11-01T00:00:00")), (3, 11, 3, None)],
                                  "id long, workflowId long, nodeTypeId int, deletedAt timestamp")
    workflows = spark.createDataFrame([(10, 100, None), (11, 100, ts("2025-11-01T00:00:00"))],
                                      "id long, appId long, deletedAt timestamp")
    apps = spark.createDataFrame([(100, 7)], "id long, companyId long")
    live = extracts.live_nodes_from_parts(nodes, workflows, apps).collect()
    assert [(r.id, r.company_id) for r in live] == [(1, 7)]
    subs = frame(spark, "subscriptions", [{"subscription_id": "s1", "company_id": 1,
                                           "created_at": ts("2025-11-01T00:00:00")}]).drop("product_id", "product_name")
    items = spark.createDataFrame([("s1", "p1", 1, "price")], "subscription_id string, product_id string, "
                                  "quantity long, price_id_item string")
    products = spark.createDataFrame([("p1", "Brain")], "id string, name string")
    joined = extracts.subscription_items_from_parts(subs, items, products).first()
    assert joined.product_name == "Brain" and joined.company_id == 1


def test_sort_rows_puts_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "k long, v long")
    assert [r.k for r in X.sort_rows(df, [("v", False)]).collect()] == [3, 2, 1]
    assert [r.k for r in X.sort_rows(df, [("v", True)]).collect()] == [2, 3, 1]


def test_execution_log_documents_roll_up(spark):
    from traction.operators import rollups
    from traction.sources import documents
    folder = tempfile.mkdtemp(prefix="logs-")
    path = os.path.join(folder, "logs.json")
    # Made-up log documents for the test.
    with open(path, "w") as fh:
        fh.write('{"company": {"id": 1, "name": "Acme"}, "skill": {"name": "greet"}, "total": 5, '
                 '"status": {"completed": 4, "waiting": 0, "processing": 1, "crashed": 0}, '
                 '"createdAt": "2025-11-20T00:00:00Z"}\n')
        fh.write('{"company": {"id": 1, "name": "Acme Inc"}, "skill": {"name": "route"}, "total": 2, '
                 '"status": {"completed": 1, "waiting": 1, "processing": 0, "crashed": 0}, '
                 '"createdAt": "2025-11-21T00:00:00Z"}\n')
        fh.write('{"company": null, "skill": {"name": "x"}, "total": 9, "status": null, '
                 '"createdAt": "2025-11-21T00:00:00Z"}\n')
    out = rollups.execution_log_rollup(documents.read_execution_logs(spark, path)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.total_executions, row.completed, row.waiting, row.skill_count, row.company_name) == \
        (7, 5, 1, 2, "Acme")


def test_conform_casts_fills_and_drops(spark):
    from traction.sources.tables import conform
    raw = spark.createDataFrame([("7", "Acme", "2025-11-01 00:00:00", "extra", "not a number")],
                                "company_id string, company_name string, created_at string, junk string, "
                                "owner_id string")
    out = conform(raw, "companies")
    assert out.columns[:3] == ["company_id", "company_name", "slug"]
    row = out.first()
    assert row.company_id == 7 and row.slug is None and row.owner_id is None
    assert "junk" not in out.columns and dict(out.dtypes)["created_at"] == "timestamp"


def test_command_line_runs_a_job_with_parameters(spark, sf0001, capsys):
    from traction.__main__ import jobs, main
    assert "activation_funnel" in jobs() and "_pop" not in jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "funnel")
    assert main(["activation_funnel", sf0001, out, "start=2025-10-01"]) == 0
    written = spark.read.parquet(out).orderBy("stage_order").collect()
    assert [r.stage for r in written][0] == "signup" and len(written) == 6
    assert main(["--list"]) == 0
    assert "retention_curve:" in capsys.readouterr().out


def test_related_records_are_those_that_are_counted(spark, sf001, odd):
    for folder, ids in ((sf001, [1001, 1002]), (odd, None)):
        counts = {r.company_id: r for r in queries.account_related_counts(spark, folder, ids).collect()}
        records = queries.account_related_records(spark, folder, ids).groupBy("company_id", "record_type").agg(
            F.countDistinct("record_id").alias("n")).collect()
        found = {(r.company_id, r.record_type): r.n for r in records}
        assert found == {(i, kind): row[f"{kind}s"] for i, row in counts.items()
                         for kind in ("subscription", "bot", "transaction", "invoice", "session") if row[f"{kind}s"]}


def test_elapsed_days_floor_and_distinct_lists_skip_nulls(spark):
    row = spark.range(1).select(
        X.elapsed_days(X.ts_lit("2025-11-30T10:00:00"), X.ts_lit("2025-11-30T00:00:00")).alias("neg"),
        X.calendar_days(F.lit(dt.date(2025, 11, 29)), F.lit(dt.date(2025, 11, 30))).alias("cal")).first()
    assert (row.neg, row.cal) == (-1, -1)
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "b")], "k long, v string")
    out = df.groupBy("k").agg(X.sorted_set("v").alias("s"), X.distinct_list("v").alias("l")).first()
    assert out.s == ["a", "b"] and out.l == "a,b"


def test_tables_stored_as_folders_of_parts_read_the_same(spark, sf001):
    from traction.plans import queries
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("companies", "bots", "credit_wallets", "invoices"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    parts = queries.activation_funnel(spark, folder).orderBy("stage_order").collect()
    single = queries.activation_funnel(spark, sf001).orderBy("stage_order").collect()
    assert parts == single


def test_numbers_lists_nested_fields_and_defaults(spark):
    df = spark.createDataFrame([("12", ["Connect basic", "Brain"], (5,)), ("x", ["Other"], None), (None, None, (None,))],
                               "t string, names array<string>, d struct<n: int>")
    got = df.select(X.coerce_number("t").cast("long").alias("n"), X.array_has("names", "Brain").alias("exact"),
                    X.array_has("names", "connect", substring=True).alias("part"), X.nested_field("d.n").alias("deep"),
                    X.has_field("d.n").alias("has")).collect()
    assert [(r.n, bool(r.exact), bool(r.part), r.deep, r.has) for r in got] == [
        (12, True, True, 5, True), (None, False, False, None, False), (None, False, False, None, False)]
    filled = X.fill_defaults(spark.createDataFrame([(None, None), (3, True)], "a long, b boolean"), {"a": 0, "b": False})
    assert sorted(map(tuple, filled.collect())) == [(0, False), (3, True)]


def test_listing_by_plan_flags_and_retention(spark, tmp_path):
    folder = str(tmp_path)
    frame(spark, "companies", [{"company_id": i, "plan": plan, "created_at": ts("2025-12-01")} for i, plan in (
        (1, "SMB"), (2, "SMB"), (3, "POCKET"), (4, None))]).write.parquet(f"{folder}/companies.parquet")
    frame(spark, "bots", [{"bot_id": str(i), "company_id": i, "state": 1, "in_production": i != 2} for i in (1, 2, 3)]).write.parquet(f"{folder}/bots.parquet")
    frame(spark, "app_sessions", [{"session_id": i, "company_id": i, "started_at": ts(t)} for i, t in (
        (1, "2025-12-07"), (2, "2025-12-08"), (4, "2025-12-30"))]).write.parquet(f"{folder}/app_sessions.parquet")
    ids = lambda **given: sorted(r.company_id for r in queries.account_listing(spark, folder, **given).collect())
    assert ids(plan="SMB") == [1, 2]
    assert ids(required_flags=["has_bot"]) == [1, 2, 3] and ids(required_flags=["has_bot", "has_prod_channel"]) == [1, 3]
    assert ids(retained_period="day1") == [1, 2, 4] and ids(retained_period="week1") == [2, 4] and ids(retained_period="week4", plan="SMB") == []
