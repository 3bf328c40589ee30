"""Every job that has reference SQL must return the same rows as DuckDB
running that SQL over the same tables: the regular tables and the small
tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.conftest import duck_for
from tests.frames import assert_same_rows
from traction.__main__ import jobs
from traction.plans.reference_sql import load_all

SQL = load_all()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck_for(folder).execute(SQL[name]).fetchdf()
    actual = jobs()[name](spark, folder).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
