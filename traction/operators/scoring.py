"""How likely accounts are to pay, learned from their first days."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import utc_date
from traction.operators.intervals import events_within
from traction.operators.rollups import one_per_id

#: Days after signup whose activity counts, and one in how many accounts is kept from training.
FIRST_DAYS, HELD_OUT = 7, 5
#: What an account did in its first days.
FEATURES = ["sessions", "active_days", "minutes", "sandbox_runs", "production_runs", "template_events", "bots"]


def first_days(accounts: DataFrame, app_sessions: DataFrame, runs: DataFrame, events: DataFrame, bots: DataFrame,
               days: int = FIRST_DAYS) -> DataFrame:
    """``FEATURES`` of each of ``accounts`` (``company_id``, ``created_at``) over ``days`` from signup.

    Each is on a logarithmic scale: the step from none to one tells more than
    that from 100 to 101. What comes later has no effect, whatever it is, and a
    session's length counts only up to the end of the days.
    """
    end = F.col("created_at") + F.make_dt_interval(F.lit(days))
    spans = accounts.select("company_id", F.col("created_at").alias("span_start"), end.alias("span_end"))

    def totals(rows: DataFrame, time: str, **measures: Column) -> DataFrame:
        return events_within(spans, one_per_id(rows), time).groupBy("company_id").agg(*[m.alias(n) for n, m in measures.items()])

    length = F.unix_micros(F.least("ended_at", "span_end")) - F.unix_micros("started_at")
    skill = runs.where("type = 'SKILL'").select("run_id", F.col("data.company.id").alias("company_id"), "isDebug", "createdAt")
    parts = [
        totals(app_sessions.select("session_id", "company_id", "started_at", "ended_at"), "started_at", sessions=F.count("*"),
               active_days=F.countDistinct(utc_date("started_at")), minutes=F.sum(F.greatest(length, F.lit(0))) / F.lit(60e6)),
        totals(skill, "createdAt", sandbox_runs=F.count_if("isDebug"), production_runs=F.count_if(~F.col("isDebug"))),
        totals(events.select("event_id", "company_id", "created_at"), "created_at", template_events=F.count("*")),
        totals(bots.select("bot_id", "company_id", "created_at"), "created_at", bots=F.count("*"))]
    out = accounts.select("company_id")
    for part in parts:
        out = out.join(part, "company_id", "left")
    return out.select("company_id", *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES])


def held_out() -> Column:
    """Whether an account is kept from training: one in ``HELD_OUT``, by its id."""
    return F.pmod(F.xxhash64("company_id"), F.lit(HELD_OUT)) == 0


def train(known: DataFrame, folder: str) -> PipelineModel | None:
    """A model of ``paid`` from ``FEATURES``, stored in ``folder``; None unless some accounts paid and some did not.

    It is read back from there: a fitted model also holds its training summary
    and with it the session, which cannot be sent to tasks once it has observed metrics.
    """
    label = F.col("paid").cast("double").alias("label")
    known = known.select(*FEATURES, label)
    if known.select("label").distinct().count() < 2:
        return None
    # A little regularisation keeps the weights of rare activities small.
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)]
    Pipeline(stages=steps).fit(known).write().save(folder)
    return PipelineModel.load(folder)


def score(model: PipelineModel | None, accounts: DataFrame) -> DataFrame:
    """``accounts`` with ``score``, from 0 to 1; the same for all without a model.

    Scores are rounded to what doesn't depend on the order of the training rows.
    """
    if model is None:
        return accounts.withColumn("score", F.lit(0.5))
    scored = model.transform(accounts)
    return scored.select(*accounts.columns, F.round(vector_to_array("probability")[1], 6).alias("score"))


def pair_ranking(scored: DataFrame) -> float | None:
    """Of all pairs of one that paid and one that did not: the share in which the first has the higher
    ``score``, ties counting half. None without such pairs."""
    labelled = scored.select("score", F.col("paid").cast("double").alias("label"))
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(labelled)
