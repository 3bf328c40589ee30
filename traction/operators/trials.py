"""What accounts do during their trial of the add-on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import contains_ci, utc_date
from traction.operators.intervals import events_within
from traction.operators.rollups import ADDON_PATTERN, one_per_id

#: Days of a trial whose end isn't recorded.
TRIAL_DAYS = 14

_KEY = ["subscription_id", "product_id"]


def addon_trials(subs: DataFrame, addon: str = ADDON_PATTERN, days: int = TRIAL_DAYS) -> DataFrame:
    """One row per add-on item that had a trial, with the trial's start and end."""
    end = F.coalesce("trial_end", F.col("trial_start") + F.make_dt_interval(F.lit(days)))
    return (subs.where(contains_ci("product_name", addon) & F.col("trial_start").isNotNull())
            .select(*_KEY, "company_id", "customer_id", "trial_start", end.alias("trial_end"), "status").transform(one_per_id))


def trial_engagement(trials: DataFrame, events: DataFrame, app_sessions: DataFrame, methods: DataFrame) -> DataFrame:
    """Template events, active days and payment methods of every trial, and how it ended.

    ``trials`` comes from ``addon_trials``. Something counts from the trial's
    start to before its end; trials without any activity stay.
    """
    spans = trials.select(*_KEY, "company_id", F.col("trial_start").alias("span_start"), F.col("trial_end").alias("span_end"))
    events = one_per_id(events.select("event_id", "company_id", "user_id", "action", "created_at"))
    used = events_within(spans, events, "created_at").groupBy(*_KEY).agg(
        F.count("*").alias("template_events"), F.count_if(F.col("action") == "CREATE").alias("created_templates"),
        F.countDistinct("user_id").alias("template_users"))
    # A session on a day makes it active, however often it is repeated.
    active = events_within(spans, app_sessions.select("company_id", "started_at").distinct(), "started_at").groupBy(*_KEY).agg(
        F.countDistinct(utc_date("started_at")).alias("active_days"))
    first_method = (methods.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.min("created_at").alias("first_method")))
    outcome = F.when(F.col("status") == "ACTIVE", "paid").when(F.col("status") == "TRIALING", "trialing").otherwise("not_converted")
    counts = ["template_events", "created_templates", "template_users", "active_days"]
    return (trials.join(used, _KEY, "left").join(active, _KEY, "left").join(first_method, "customer_id", "left")
            .na.fill(0, counts)
            .select(*_KEY, "company_id", "trial_start", "trial_end", *counts,
                    F.coalesce(F.col("first_method") < F.col("trial_end"), F.lit(False)).alias("has_payment_method"),
                    outcome.alias("outcome")))
