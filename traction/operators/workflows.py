"""How far workflows get from their first edit to production, and where their runs fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traction.functions.expressions import date_lit, utc_date
from traction.operators.flags import AS_OF
from traction.operators.rollups import one_per_id


def workflow_owners(nodes: DataFrame) -> DataFrame:
    """``workflow_id`` and ``owner``: the account of its earliest node that has one, deleted nodes included,
    behind the node's time and id."""
    return nodes.where(F.col("companyId").isNotNull()).select(
        F.col("workflowId").alias("workflow_id"),
        F.struct("createdAt", "id", F.col("companyId").alias("company_id")).alias("owner"))


def workflow_lifecycle(edits: DataFrame, runs: DataFrame, nodes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per edited workflow: its account, edits, first time of each stage, furthest stage and idle days.

    Edits, runs and nodes each give a part of a workflow's state, and all parts
    are merged in one aggregation, without joins. Stages count on their own: a
    workflow may skip some or reach them in another order. Repeated edits count
    once; repeated runs change no first or last time.
    """
    edited = one_per_id(edits.where(F.col("workflowId").isNotNull())
                        .select("activity_id", F.col("workflowId").alias("workflow_id"), "userOperation", "user", "createdAt"))
    edited = edited.groupBy("workflow_id").agg(
        F.count("*").alias("edits"), F.countDistinct(F.lower("user")).alias("editors"), F.min("createdAt").alias("first_edit"),
        F.min(F.when(F.col("userOperation") == "PUBLISH_WORKFLOW", F.col("createdAt"))).alias("first_publish"),
        F.max("createdAt").alias("last_seen"))
    ran = runs.where((F.col("type") == "SKILL") & F.col("workflowId").isNotNull()).select(
        F.col("workflowId").alias("workflow_id"), F.when(F.col("isDebug"), F.col("createdAt")).alias("first_sandbox_run"),
        F.when(~F.col("isDebug"), F.col("createdAt")).alias("first_production_run"), F.col("createdAt").alias("last_seen"))
    parts = edited.unionByName(ran, allowMissingColumns=True).unionByName(workflow_owners(nodes), allowMissingColumns=True)
    first = ["first_edit", "first_publish", "first_sandbox_run", "first_production_run"]
    merged = parts.groupBy("workflow_id").agg(
        F.min("owner").alias("owner"), F.sum("edits").alias("edits"), F.sum("editors").alias("editors"),
        *[F.min(c).alias(c) for c in first], F.max("last_seen").alias("last_seen")).where("edits > 0")
    stage = (F.when(F.col("first_production_run").isNotNull(), "production").when(F.col("first_sandbox_run").isNotNull(), "sandbox")
             .when(F.col("first_publish").isNotNull(), "published").otherwise("edited"))
    return merged.select("workflow_id", F.col("owner.company_id").alias("company_id"), "edits", "editors", *first,
                         stage.alias("furthest_stage"), F.datediff(date_lit(as_of), utc_date("last_seen")).alias("idle_days"))


def failure_episodes(runs: DataFrame) -> DataFrame:
    """Every stretch of failed runs of a workflow, and when the workflow recovered.

    Only completed and failed runs with a time count, each once. A stretch is
    known by the number of completed runs before it, and the next completed run
    ends it. Stretches are put together within each day first and then over
    midnight, so that no task has to sort all runs of a busy workflow.
    """
    failed, completed = F.col("failed"), ~F.col("failed")
    ended = (runs.where((F.col("type") == "SKILL") & F.col("workflowId").isNotNull() & F.col("createdAt").isNotNull()
                        & F.col("status").isin("COMPLETED", "FAILED"))
             .select("run_id", F.col("workflowId").alias("workflow_id"), F.col("createdAt").alias("at"), (F.col("status") == "FAILED").alias("failed"),
                     "isDebug", F.col("data.company.id").alias("company_id")))
    # Of a completed run only the time is used, so the shuffles carry nothing else of it.
    kept = one_per_id(ended.withColumns({c: F.when(failed, F.col(c)) for c in ("isDebug", "company_id")})).withColumn("day", utc_date("at"))
    in_day = Window.partitionBy("workflow_id", "day").orderBy("at", "run_id")
    parts = (kept.withColumns({"part": F.count_if(completed).over(in_day.rowsBetween(Window.unboundedPreceding, -1)),
                               "after_failure": F.lag("failed", 1, True).over(in_day)})
             # A completed run right after another ends nothing; a day's first run may end a stretch of an earlier day.
             .where("failed or after_failure").groupBy("workflow_id", "day", "part")
             .agg(F.min(F.when(failed, F.struct("at", "run_id", "company_id"))).alias("first"), F.count_if(failed).alias("failed_runs"),
                  F.count_if(failed & ~F.col("isDebug")).alias("production_failures"), F.max(F.when(failed, F.col("at"))).alias("last_failure"),
                  F.max(F.when(completed, F.col("at"))).alias("recovered_at")))
    # A stretch with completed runs on both sides within its day is whole and grouped by itself. That leaves at most two
    # parts of a workflow's day, its first and its last, to be joined with those of other days.
    whole = F.when((F.col("part") > 0) & F.col("recovered_at").isNotNull(), F.col("first.run_id"))
    earlier = Window.partitionBy("workflow_id", "whole").orderBy("day", "part").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("whole", whole).withColumn("episode", F.count("recovered_at").over(earlier))
            .groupBy("workflow_id", "whole", "episode")
            .agg(F.min("first").alias("first"), F.sum("failed_runs").alias("failed_runs"), F.sum("production_failures").alias("production_failures"),
                 F.max("last_failure").alias("last_failure"), F.max("recovered_at").alias("recovered_at"))
            .where("failed_runs > 0")
            .select("workflow_id", F.col("first.run_id").alias("first_run_id"), F.col("first.company_id").alias("company_id"), "failed_runs",
                    "production_failures", F.col("first.at").alias("first_failure"), "last_failure", "recovered_at"))
