"""Streams must end with the same tables as the batch jobs, whatever the
order rows arrive in, however often they repeat, and across a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Row

from tests.frames import assert_same_rows
from traction import schemas
from traction.operators import rollups
from traction.streaming import runs as streams

UTC = dt.timezone.utc


def _run(run_id, company, when, debug=True, status="COMPLETED", channel="WEB", wf=1, kind="SKILL", name="Acme"):
    data = None if company is None else Row(channel=channel, company=Row(id=company, name=name))
    return (run_id, kind, wf, debug, status, when, data)


def _made_up_runs():
    # Made-up runs for the test: copies, late arrivals, null modes and accounts.
    t0 = dt.datetime(2025, 11, 20, 10, tzinfo=UTC)
    day = dt.timedelta(days=1)
    return [
        [_run(1, 10, t0, True, wf=1), _run(2, 10, t0 + day, False, wf=2, name="Acme Inc"),
         _run(3, 20, t0 + 2 * day, None, "FAILED", "WHATSAPP", wf=3)],
        [_run(4, 20, t0 + 9 * day, True, wf=3), _run(1, 10, t0, True, wf=1),
         _run(5, None, t0 + 9 * day), _run(6, 30, t0 + 9 * day, False, kind="FLOW")],
        # Six days late, and a copy of run 4.
        [_run(7, 10, t0 + 3 * day, True, "FAILED", wf=9, name="acme "), _run(4, 20, t0 + 9 * day, True, wf=3)],
        [_run(8, 30, t0 + 10 * day, False, wf=4), _run(9, 10, t0 + 4 * day, True)],
        # Before the engagement window: counted per day, not in the summary.
        [_run(10, 10, t0 + 5 * day - 20 * day, True)],
    ]


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schemas.WORKFLOW_RUNS).coalesce(1)
        df.write.parquet(os.path.join(folder, f"part{i}"))


def test_engagement_stream_survives_restart_and_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "runs")
    batches = _made_up_runs()
    paths = streams.StreamPaths.below(os.path.join(root, "out"))
    _write_files(spark, source, batches[:2])
    streams.start_engagement_stream(spark, source, paths, max_files_per_trigger=1).awaitTermination()
    first = streams.engagement_table(spark, paths).toPandas()
    assert set(first["company_id"]) == {10, 20}
    _write_files(spark, os.path.join(source, "later"), batches[2:])
    streams.start_engagement_stream(spark, source, paths, max_files_per_trigger=1).awaitTermination()
    actual = streams.engagement_table(spark, paths).toPandas()
    all_rows = spark.createDataFrame([r for b in batches for r in b], schemas.WORKFLOW_RUNS)
    expected = rollups.company_engagement(all_rows).toPandas()
    assert_same_rows(actual, expected)
    by_id = actual.set_index("company_id")
    assert by_id.loc[10, "total_executions"] == 4
    assert by_id.loc[10, "company_name"] == "Acme"
    assert by_id.loc[20, "sandbox_executions"] + by_id.loc[20, "prod_executions"] < by_id.loc[20, "total_executions"]


def test_daily_runs_stream_counts_late_rows_in_their_own_day(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "runs")
    batches = _made_up_runs()
    _write_files(spark, source, batches)
    paths = streams.StreamPaths.below(os.path.join(root, "out"))
    streams.start_daily_runs_stream(spark, source, paths, max_files_per_trigger=1).awaitTermination()
    actual = streams.daily_runs_table(spark, paths).toPandas()
    days = {(r.company_id, str(r.run_date)): r.runs for r in actual.itertuples()}
    assert days[(10, "2025-11-23")] == 1
    assert days[(10, "2025-11-20")] == 1
    assert days[(20, "2025-11-29")] == 1
    assert days[(10, "2025-11-24")] == 1
    # Run 10 came 16 days after later-timed runs.
    assert days[(10, "2025-11-05")] == 1
    assert sum(actual["runs"]) == 8


def test_daily_runs_stream_resumes_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "runs")
    batches = _made_up_runs()
    paths = streams.StreamPaths.below(os.path.join(root, "out"))
    _write_files(spark, source, batches[:2])
    streams.start_daily_runs_stream(spark, source, paths, max_files_per_trigger=1).awaitTermination()
    _write_files(spark, os.path.join(source, "later"), batches[2:])
    streams.start_daily_runs_stream(spark, source, paths, max_files_per_trigger=1).awaitTermination()
    # Running again with nothing new must change nothing.
    streams.start_daily_runs_stream(spark, source, paths, max_files_per_trigger=1).awaitTermination()
    actual = streams.daily_runs_table(spark, paths).toPandas()
    assert sum(actual["runs"]) == 8
    assert actual.groupby(["company_id", "run_date"]).size().max() == 1
    compacted = streams.compact(streams.daily_runs_table(spark, paths), os.path.join(root, "compacted"))
    assert_same_rows(compacted.toPandas(), actual)


def test_a_repeated_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "runs")
    _write_files(spark, source, _made_up_runs())
    paths = streams.StreamPaths.below(os.path.join(root, "out"))
    streams.start_engagement_stream(spark, source, paths).awaitTermination()
    before = streams.engagement_table(spark, paths).toPandas()
    # A new checkpoint makes the stream take in every file again as batch 0.
    again = streams.StreamPaths(paths.runs, paths.table, os.path.join(root, "checkpoint2"))
    streams.start_engagement_stream(spark, source, again).awaitTermination()
    assert_same_rows(streams.engagement_table(spark, again).toPandas(), before)


def test_tables_are_empty_before_the_first_batch(spark):
    paths = streams.StreamPaths.below(tempfile.mkdtemp(prefix="stream-test-"))
    assert streams.engagement_table(spark, paths).count() == 0
    assert streams.daily_runs_table(spark, paths).count() == 0
