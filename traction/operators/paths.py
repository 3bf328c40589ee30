"""Which steps accounts take after signup, and what they do in a session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traction.functions.expressions import minutes_between, percent
from traction.operators.intervals import events_within
from traction.operators.rollups import one_per_id
from traction.operators.workflows import workflow_owners

#: Steps in the order in which equal times count.
STEPS = ("login", "bot", "build", "sandbox", "production", "template", "payment")


def first_steps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``company_id``, ``step`` and ``at``, its first time, for every kind of step that an account took.

    All sources are aggregated together, so a busy account sends one row per
    task and step. Repeated rows change no first time.
    """
    def part(table: str, time: str, step: Column, account: str = "company_id") -> DataFrame:
        return tables[table].select(F.col(account).alias("company_id"), step.alias("step"), F.col(time).alias("at"))

    skill = F.col("type") == "SKILL"
    rows = (part("app_sessions", "started_at", F.lit("login"))
            .unionByName(part("bots", "created_at", F.lit("bot")))
            .unionByName(part("workflow_nodes", "createdAt", F.lit("build"), "companyId"))
            .unionByName(part("workflow_runs", "createdAt", F.when(skill & F.col("isDebug"), "sandbox").when(skill & ~F.col("isDebug"), "production"),
                              "data.company.id"))
            .unionByName(part("template_events", "created_at", F.when(F.col("action") == "CREATE", "template")))
            .unionByName(part("invoices", "paid_at", F.when(F.col("amount_paid") > 0, "payment"))))
    return rows.where("company_id is not null and step is not null and at is not null").groupBy("company_id", "step").agg(F.min("at").alias("at"))


def activation_paths(accounts: DataFrame, steps: DataFrame) -> DataFrame:
    """The paths that ``accounts`` took, as ``signup > login > ...``, and how many took each exactly."""
    order = F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("step"))
    taken = steps.groupBy("company_id").agg(F.array_sort(F.collect_list(F.struct("at", order.alias("order"), "step"))).alias("taken"))
    names = F.coalesce(F.transform("taken", lambda t: t["step"]), F.array().cast("array<string>"))
    paths = (accounts.select("company_id").join(taken, "company_id", "left")
             .groupBy(F.array_join(F.concat(F.array(F.lit("signup")), names), " > ").alias("path"), F.size(names).alias("steps"))
             .agg(F.count("*").alias("accounts")))
    # Only some thousand paths are possible, so their total is a small window.
    everyone = F.sum("accounts").over(Window.partitionBy())
    return paths.select("path", "steps", "accounts", percent("accounts", everyone).alias("pct"))


def session_outcomes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each closed app session was used for: edits, sandbox runs and template events within it.

    An action counts in every session of its account that was open at its time.
    Builder edits belong to the account that owns the workflow.
    """
    sessions = one_per_id(tables["app_sessions"].where("company_id is not null and ended_at >= started_at")
                          .select("session_id", "company_id", "started_at", "ended_at"))
    owners = workflow_owners(tables["workflow_nodes"]).groupBy(F.col("workflow_id").alias("workflowId")).agg(
        F.min("owner")["company_id"].alias("company_id"))
    actions = (one_per_id(tables["builder_activity"].select("activity_id", "workflowId", F.col("createdAt").alias("at")))
               .join(owners, "workflowId").select("company_id", "at", F.lit("edit").alias("kind"))
               .unionByName(one_per_id(tables["workflow_runs"].where("type = 'SKILL' and isDebug")
                                       .select("run_id", F.col("data.company.id").alias("company_id"), F.col("createdAt").alias("at")))
                            .select("company_id", "at", F.lit("sandbox").alias("kind")))
               .unionByName(one_per_id(tables["template_events"].select("event_id", "company_id", F.col("created_at").alias("at")))
                            .select("company_id", "at", F.lit("template").alias("kind"))))
    spans = sessions.select("session_id", "company_id", F.col("started_at").alias("span_start"), F.col("ended_at").alias("span_end"))
    counts = {"edits": "edit", "sandbox_runs": "sandbox", "template_events": "template"}
    used = events_within(spans, actions, "at", closed=True).groupBy("session_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in counts.items()])
    outcome = (F.when(F.col("sandbox_runs") > 0, "tested").when(F.col("edits") > 0, "built")
               .when(F.col("template_events") > 0, "templates").otherwise("idle"))
    return sessions.join(used, "session_id", "left").na.fill(0, list(counts)).select(
        "session_id", "company_id", "started_at", minutes_between("started_at", "ended_at").alias("minutes"), *counts, outcome.alias("outcome"))
