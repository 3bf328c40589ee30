"""Refreshing stored tables: merges, replaced versions and the dashboard's figures."""

import pytest
from pyspark.sql import functions as F

from tests.rows import frame, ts
from traction import schemas
from traction.operators import dashboard
from traction.operators.merging import merge_by_key
from traction.plans import queries, refresh
from traction.sources.stored import StoredTable

NAMES = [f.name for f in schemas.COMPANIES.fields]


def export(path, rows, names=NAMES):
    """A made-up export: every value quoted, nulls as empty fields."""
    def field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'
    lines = [",".join(names)] + [",".join(field(r.get(n)) for n in names) for r in rows]
    path.write_text("\n".join(lines))
    return str(path)


def test_an_export_updates_the_account_list(spark, tmp_path):
    base = str(tmp_path / "stored")
    first = [{"company_id": i, "company_name": f"old {i}", "created_at": "2025-10-01 00:00:00.000000"} for i in (1, 2)]
    assert {r.change for r in refresh.account_export_merge(spark, base, export(tmp_path / "1.csv", first)).collect()} == {"new"}
    fresh = [{"company_id": 2, "company_name": 'two\n"lines", here', "plan": "NA", "in_production": "true", "extra": "{}",
              "created_at": "2025-10-01 00:00:00.000000"}, {"company_id": 3, "company_name": " three "}]
    path = export(tmp_path / "2.csv", fresh, ["extra", *reversed(NAMES)])
    merged = {r.company_id: r for r in refresh.account_export_merge(spark, base, path).collect()}
    assert {i: (r.company_name, r.plan, r.in_production, r.change) for i, r in merged.items()} == {
        1: ("old 1", None, None, "kept"), 2: ('two\n"lines", here', None, True, "updated"), 3: (" three ", None, None, "new")}
    assert merged[2].created_at == merged[1].created_at

    bad = export(tmp_path / "3.csv", fresh, [n for n in NAMES if n != "plan"])
    with pytest.raises(ValueError, match="no column plan"):
        refresh.account_export_merge(spark, base, bad)
    stored = StoredTable(spark, f"{base}/account_list")
    assert stored.log().count() == 2 and stored.read().count() == 3


def test_repeated_keys_and_rows_without_one(spark):
    stored = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 1, "c"), (None, 1, "d")], "k long, t int, v string")
    fresh = spark.createDataFrame([(2, None, "e"), (2, 0, "f"), (3, None, None), (None, 2, "g")], "k long, t int, v string")
    assert sorted(map(tuple, merge_by_key(stored, fresh, "k", "t").collect())) == [
        (1, 7, "b", "kept"), (2, 0, "f", "updated"), (3, None, None, "new")]


def test_a_version_counts_only_when_all_of_it_is_written(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.replace(spark.range(3))
    table.replace(table.read().where("id > 0"))
    failing = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing)
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    assert table.read(1).count() == 3 and table.log().count() == 2


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_each_figure_is_that_of_its_own_job(spark, request, data):
    folder = request.getfixturevalue(data)
    got = {(r.selection, r.report, r.item_order): tuple(r)[3:] for r in refresh.dashboard_refresh(spark, folder).collect()}
    expected = {}
    for selection in (dashboard.ALL_PLANS, *dashboard.PLANS):
        plan = None if selection == dashboard.ALL_PLANS else selection
        for report, job in (("activation", queries.activation_funnel), ("builder", queries.builder_funnel), ("addon", queries.addon_funnel)):
            rows = sorted(job(spark, folder, plan=plan, exclude_internal=True).collect(), key=lambda r: r.stage_order)
            for r in rows:
                base = rows[0].accounts
                expected[selection, report, r.stage_order] = (r.stage, r.accounts, base, r.accounts / base * 100 if base else 0)
        for r in queries.retention_curve(spark, folder, plan=plan, exclude_internal=True).collect():
            expected[selection, "retention", r.period_order] = (r.period, r.retained, r.eligible, r.retention_pct)
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert got[key][:3] == row[:3] and got[key][3] == pytest.approx(row[3])


def test_figures_of_no_accounts_and_what_they_read(spark, tmp_path):
    got = refresh.dashboard_refresh(spark, str(tmp_path)).collect()
    assert len(got) == 5 * 18 and {(r.accounts, r.base, r.pct) for r in got} == {(0, 0, 0.0)}
    stored = StoredTable(spark, str(tmp_path / "accounts")).replace(queries.account_table(spark, str(tmp_path), save=False))
    plan = dashboard.figures(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_the_overview_is_made_of_the_jobs_figures(spark, request, data):
    folder = request.getfixturevalue(data)
    accounts = queries.account_table(spark, folder)
    start, end = accounts.agg(F.greatest(F.min("created_at"), F.lit(ts("2025-09-01"))), F.max("created_at")).first()
    start, end = (t.astimezone(ts("2025-01-01").tzinfo).isoformat() for t in (start, end))
    got = {(r.selection, r.report, r.item): (r.value, r.pct) for r in refresh.overview_report(spark, folder).collect()}
    expected = {}
    for selection in (dashboard.ALL_PLANS, *dashboard.PLANS):
        given = {"start": start, "end": end, "exclude_internal": True, "plan": None if selection == dashboard.ALL_PLANS else selection}
        for r in queries.overview_kpis(spark, folder, **given).collect():
            expected[selection, "kpis", r.metric] = r.value, r.pct_of_signups
        for report, job in (("products", queries.product_conversion), ("time", queries.time_in_app)):
            for name, value in job(spark, folder, **given).first().asDict().items():
                expected[selection, report, name] = value, None
        for r in queries.conversion_status(spark, folder, **given).collect():
            expected[selection, "status", r.slice] = r.accounts, None
        for r in queries.weekly_signup_growth(spark, folder, **given).collect():
            expected[selection, "weeks", str(r.signup_week)] = r.signups, r.pct_change
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert got[key] == tuple(None if v is None else pytest.approx(v) for v in row), key


def test_selections_without_accounts_keep_their_figures(spark, tmp_path):
    got = refresh.overview_report(spark, str(tmp_path)).collect()
    assert {r.report for r in got} == {"kpis", "products", "time", "status"} and len({r.selection for r in got}) == 5
    assert {r.value for r in got if r.item == "total_minutes"} == {0}


def test_rows_without_an_account_are_set_aside(spark, tmp_path):
    folder = str(tmp_path / "in")
    frame(spark, "companies", [{"company_id": 1, "created_at": ts("2025-12-02T12:00:00")}]).write.parquet(f"{folder}/companies.parquet")
    log = lambda i, company, t: {"log_id": i, "company": {"id": company, "name": None}, "createdAt": ts(t)}
    frame(spark, "execution_logs", [log(1, 1, "2025-12-01T13:00:00"), log(1, 1, "2025-12-01T13:00:00"), log(2, 1, "2025-12-01T11:00:00"),
                                    log(3, 2, "2025-12-09"), log(4, None, "2025-12-09")]).write.parquet(f"{folder}/execution_logs.parquet")
    got = {r.table_name: tuple(r)[1:] for r in refresh.refresh_validation(spark, folder, str(tmp_path / "out")).collect()}
    assert got.pop("execution_logs") == (5, 1, 1, 1, 1, 1) and len(got) == 10 and set(got.values()) == {(0, 0, 0, 0, 0, 0)}
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).select("table_name", "record", "company_id", "reason").collect())) == [
        ("execution_logs", '{"log_id":3}', 2, "unknown_account"), ("execution_logs", '{"log_id":4}', None, "no_account")]
