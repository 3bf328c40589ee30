"""Jobs for chosen accounts, and metrics without internal accounts."""

import datetime as dt
import os
import tempfile

from tests.frames import assert_same_rows
from traction import schemas
from traction.plans import queries

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_filter_every_scan_by_account_and_match_the_full_result(spark):
    ids = [row.company_id for row in queries.account_profile(spark, DATA).orderBy("company_id").limit(3).collect()]
    for job in (queries.account_profile, queries.account_related_counts, queries.account_timeline):
        some, everyone = job(spark, DATA, company_ids=ids), job(spark, DATA)
        scans = [line for line in _plan(some).splitlines() if "FileScan" in line]
        assert scans and all("company" in line.split("DataFilters")[1] and " IN (" in line for line in scans)
        expected = everyone.where(everyone.company_id.isin(ids))
        assert expected.count() > 0
        assert_same_rows(some.toPandas(), expected.toPandas())
        assert job(spark, DATA, company_ids=[]).count() == 0


def test_metrics_can_leave_out_internal_accounts(spark):
    folder = tempfile.mkdtemp(prefix="accounts-")
    when = dt.datetime(2025, 11, 3, 12, tzinfo=dt.timezone.utc)
    # Made-up accounts for the test: two customers (one without a name), staff, a vendor and a test account.
    made_up = [(1, "Acme", "acme", "ann@acme.example"), (2, None, None, None), (3, "Desk", "desk", "bo@corp.example"),
               (4, "Lab", "vendorlab-4", "cy@lab.example"), (5, " TEST ", "t", "di@t.example")]
    names = schemas.TABLES["companies"].names
    rows = [tuple({"company_id": i, "company_name": name, "slug": slug, "email": email, "created_at": when}.get(c)
                  for c in names) for i, name, slug, email in made_up]
    spark.createDataFrame(rows, schemas.TABLES["companies"]).write.parquet(f"{folder}/companies.parquet")

    def signups(**params):
        """What the funnel counts at its first stage."""
        return max(row.accounts for row in queries.activation_funnel(spark, folder, **params).collect())

    assert queries.account_listing(spark, folder).count() == 5
    kept = queries.account_listing(spark, folder, exclude_internal=True).collect()
    assert sorted(row.company_id for row in kept) == [1, 2]
    assert signups() == 5 and signups(exclude_internal=True) == 2
    curve = queries.retention_curve(spark, folder, exclude_internal=True).toPandas()
    assert curve["eligible"].max() == 2
    assert queries.retention_curve(spark, folder).toPandas()["eligible"].max() == 5
