"""Jobs on what accounts do: during trials, with their workflows, and before they pay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.expressions import ts_lit
from traction.operators import customers, flags, metrics, paths, population, revenue, scoring, trials, workflows
from traction.operators.flags import AS_OF
from traction.session import new_output_dir, shared_dir
from traction.sources.tables import Tables

log = logging.getLogger(__name__)


def trial_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each account did during its add-on trial, and how the trial ended."""
    t = Tables(spark, base_dir)
    return trials.trial_engagement(trials.addon_trials(t.subscriptions), t.template_events, t.app_sessions, t.payment_methods)


def workflow_lifecycle(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How far each edited workflow got towards production, and how long it has been idle."""
    t = Tables(spark, base_dir)
    return workflows.workflow_lifecycle(t.builder_activity, t.workflow_runs, t.workflow_nodes, as_of)


def conversion_scoring(spark: SparkSession, base_dir: str, as_of: str = AS_OF, model_dir: str | None = None) -> DataFrame:
    """How likely each account is to pay, from its first seven days.

    Accounts younger than that at ``as_of`` are left out. The model is trained on
    four of five accounts and stored in ``model_dir`` (by default a new folder);
    how well it ranks the others is logged.
    """
    t = Tables(spark, base_dir)
    grown = t.companies.where(F.col("created_at") + F.make_dt_interval(F.lit(scoring.FIRST_DAYS)) <= ts_lit(as_of))
    done = scoring.first_days(grown, t.app_sessions, t.workflow_runs, t.template_events, t.bots)
    shared_dir(spark)
    # Training and scoring read the same stored rows.
    accounts = (flags.attach(done, flags.payment_block(t.invoices, amounts=False)).withColumnRenamed("actually_paid", "paid")
                .withColumn("held_out", scoring.held_out()).checkpoint())
    model = scoring.train(accounts.where("not held_out"), model_dir or new_output_dir(spark, "conversion_model"))
    scored = scoring.score(model, accounts)
    log.info("conversion model: %s of the held-out pairs ranked right", scoring.pair_ranking(scored.where("held_out")))
    return scored.select("company_id", "score", "paid", "held_out")


def _customers(t: Tables) -> DataFrame:
    """The accounts that are not internal."""
    return population.exclude_internal(t.companies, population.names_frame(t.spark, population.EXCLUDED_NAMES))


def activation_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which steps accounts take after signup, in which order, and where they stop."""
    t = Tables(spark, base_dir)
    return paths.activation_paths(_customers(t), paths.first_steps(t))


def session_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each app session was used for: testing, building, templates or nothing."""
    return paths.session_outcomes(Tables(spark, base_dir))


def failure_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of failed runs of a workflow, and whether it recovered."""
    return workflows.failure_episodes(Tables(spark, base_dir).workflow_runs)


def duplicate_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped by customer, with the first signup of each."""
    shared_dir(spark)
    return customers.duplicate_signups(_customers(Tables(spark, base_dir)))


def revenue_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, returned, grown, shrunk, unchanged and lost revenue per currency and month."""
    return revenue.revenue_movements(revenue.monthly_revenue(Tables(spark, base_dir).invoices))


def success_metrics_by_week(spark: SparkSession, base_dir: str, plan: str | None = "SELF_SERVICE") -> DataFrame:
    """The three target rates per signup week: to the first run, to production, from trial to paid."""
    t = Tables(spark, base_dir)
    accounts = population.population(_customers(t), plan=plan).select("company_id", "created_at")
    return metrics.success_metrics_by_week(flags.attach(
        accounts, flags.execution_block(t.workflow_runs, counts=False), flags.subscription_block(t.subscriptions)))
