from traction.plans import queries


def test_measures_without_values_keep_their_row(spark, tmp_path):
    rows = queries.numeric_describe(spark, str(tmp_path)).collect()
    assert sorted((r["measure"], r["count"], r["mean"], r["p50"]) for r in rows) == [
        ("total_executions", 0, None, None), ("total_used", 0, None, None), ("workflow_count", 0, None, None)]
