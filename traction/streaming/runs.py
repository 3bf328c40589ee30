"""Incremental run summaries with Structured Streaming.

Run documents arrive as files. Each micro-batch stores its runs by UTC day,
then recomputes the partial counts of the account days that it touched from
all their stored runs, and appends them to a log. The tables are derived from
each partial's latest version. So a run counts in its own day however late it
comes, repeated runs count once, and no run ids or counts are held in memory
between batches.

Progress is checkpointed, so a restart with the same folders resumes where the
last run stopped. A batch that is repeated after a failure stores its runs
again and computes the same partials, which changes nothing.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from traction import schemas
from traction.functions.expressions import ts_lit, utc_date
from traction.operators.rollups import ENGAGEMENT_COLUMNS, RUNS_SINCE

#: Files of a micro-batch at most, which bounds the work that a failure repeats.
FILES_PER_BATCH = 1000


@dataclass
class StreamPaths:
    """Where a stream keeps its runs, its log of partial counts and its checkpoint."""
    runs: str
    table: str
    checkpoint: str

    @classmethod
    def below(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(runs=f"{root}/runs", table=f"{root}/table", checkpoint=f"{root}/checkpoint")


def source_glob(path: str) -> str:
    """A file-source path for a table given as one file or one folder: a
    one-entry glob, which the file source accepts for both."""
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_run_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run documents as a file stream with the declared schema."""
    # Arriving files may sit in dated sub-folders; pick them up at any depth.
    reader = spark.readStream.schema(schemas.WORKFLOW_RUNS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob(path))


RUN_SCHEMA = (
    "run_id bigint, workflow_id bigint, is_debug boolean, status string, created_at timestamp, channel string, "
    "company_id bigint, company_name string")
PARTIAL_SCHEMA = (
    "company_id bigint, run_date date, workflow_id bigint, runs bigint, sandbox_runs bigint, production_runs bigint, "
    "whatsapp_runs bigint, web_runs bigint, completed_runs bigint, failed_runs bigint, "
    "first_run struct<created_at: timestamp, run_id: bigint, company_name: string>, last_run timestamp")
PARTIAL_KEYS = ["company_id", "run_date", "workflow_id"]


def _skill_runs(runs: DataFrame, since: str | None) -> DataFrame:
    cond = (F.col("type") == "SKILL") & F.col("data.company.id").isNotNull()
    if since is not None:
        cond = cond & (F.col("createdAt") >= ts_lit(since))
    return runs.where(cond).select(
        "run_id", F.col("workflowId").alias("workflow_id"), F.col("isDebug").alias("is_debug"), "status",
        F.col("createdAt").alias("created_at"), F.col("data.channel").alias("channel"),
        F.col("data.company.id").alias("company_id"), F.col("data.company.name").alias("company_name"),
        utc_date(F.col("createdAt")).alias("run_date"))


def _partials(runs: DataFrame) -> DataFrame:
    """Counts per account, day and workflow, each run once."""
    return runs.distinct().groupBy(*PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("is_debug").alias("sandbox_runs"),
        F.count_if(~F.col("is_debug")).alias("production_runs"),
        F.count_if(F.col("channel") == "WHATSAPP").alias("whatsapp_runs"),
        F.count_if(F.col("channel") == "WEB").alias("web_runs"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
        F.min(F.struct("created_at", "run_id", "company_name")).alias("first_run"),
        F.max("created_at").alias("last_run"))


def _update(spark: SparkSession, paths: StreamPaths):
    """What a micro-batch does: store its runs, then log the partials of the account days they fall on."""
    def update(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("run_date", "batch_id").parquet(paths.runs))
        stored = spark.read.schema(f"{RUN_SCHEMA}, run_date date, batch_id bigint").parquet(paths.runs)
        touched = stored.where(F.col("batch_id") == batch_id).select("company_id", "run_date").distinct()
        # At most one row per calendar day; with them, only those days' folders are read.
        days = [row.run_date for row in touched.select("run_date").distinct().collect()]
        of_days = F.col("run_date").isin([day for day in days if day is not None])
        if None in days:
            of_days = of_days | F.col("run_date").isNull()
        runs = stored.where(of_days).drop("batch_id").alias("run").join(
            touched.alias("t"), F.expr("run.company_id = t.company_id and run.run_date <=> t.run_date"), "left_semi")
        (_partials(runs).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(paths.table))
    return update


def start_run_stream(spark: SparkSession, source: str, paths: StreamPaths, since: str | None = None,
                     max_files_per_trigger: int | None = FILES_PER_BATCH, available_now: bool = True,
                     query_name: str = "run_stream") -> StreamingQuery:
    """Keep partial run counts current as runs (from ``since`` on, if given) arrive below ``source``."""
    runs = _skill_runs(read_run_stream(spark, source, max_files_per_trigger), since)
    writer = (runs.writeStream.queryName(query_name).option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_update(spark, paths)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_partials(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest version of every partial count (none before the first batch)."""
    try:
        log = spark.read.schema(f"{PARTIAL_SCHEMA}, batch_id bigint").parquet(paths.table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in (err.getCondition() or str(err)):
            raise
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    values = [c for c in log.columns if c not in (*PARTIAL_KEYS, "batch_id")]
    return log.groupBy(*PARTIAL_KEYS).agg(F.max(F.struct("batch_id", *values)).alias("latest")).select(
        *PARTIAL_KEYS, *[f"latest.{c}" for c in values])


def start_engagement_stream(spark: SparkSession, source: str, paths: StreamPaths, since: str | None = RUNS_SINCE,
                            max_files_per_trigger: int | None = FILES_PER_BATCH,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the per-account engagement summary current as runs arrive."""
    return start_run_stream(spark, source, paths, since, max_files_per_trigger, available_now, "engagement_stream")


def engagement_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The engagement stream's current table: one row per account."""
    return current_partials(spark, paths).groupBy("company_id").agg(
        F.min("first_run").alias("first_run"),
        F.sum("runs").alias("total_executions"),
        F.sum("sandbox_runs").alias("sandbox_executions"),
        F.sum("production_runs").alias("prod_executions"),
        F.sum("whatsapp_runs").alias("whatsapp_executions"),
        F.sum("web_runs").alias("web_executions"),
        F.sum("completed_runs").alias("completed"),
        F.sum("failed_runs").alias("failed"),
        F.count_distinct("workflow_id").alias("workflow_count"),
        F.max("last_run").alias("last_execution"),
    ).select(
        "*", F.col("first_run.company_name").alias("company_name"),
        F.col("first_run.created_at").alias("first_execution"),
        (F.col("sandbox_executions") > 0).alias("tested_sandbox"),
        (F.col("prod_executions") > 0).alias("went_to_prod")).select(*ENGAGEMENT_COLUMNS)


def start_daily_runs_stream(spark: SparkSession, source: str, paths: StreamPaths,
                            max_files_per_trigger: int | None = FILES_PER_BATCH,
                            available_now: bool = True) -> StreamingQuery:
    """Keep per-account daily run counts current; a late run is counted in its own UTC day."""
    return start_run_stream(spark, source, paths, None, max_files_per_trigger, available_now, "daily_runs_stream")


def daily_runs_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The daily run stream's current table: one row per account and day with runs."""
    counts = ["runs", "sandbox_runs", "production_runs", "failed_runs"]
    return current_partials(spark, paths).groupBy("company_id", "run_date").agg(*[F.sum(c).alias(c) for c in counts])


def compact(current: DataFrame, path: str) -> DataFrame:
    """Write a stream's current table (``engagement_table`` or
    ``daily_runs_table``) to a new folder and return it as read back, so
    readers scan one row per key instead of the whole log of partials. Run it
    between micro-batches or while the stream is stopped."""
    current.write.mode("errorifexists").parquet(path)
    return current.sparkSession.read.schema(current.schema).parquet(path)
