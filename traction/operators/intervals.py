"""Events that fall into spans of time, per account.

A plain join on the account would bring all events of a busy account into one
task. Time is cut into cells instead, and rows meet by account and cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _cell(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("long")


def events_within(spans: DataFrame, events: DataFrame, time: str, closed: bool = False) -> DataFrame:
    """Each pair of a span and an event of its account within it.

    ``spans`` has ``company_id``, ``span_start`` and ``span_end``, ``events`` has
    ``company_id`` and the column ``time``; their other names differ. The start
    belongs to the span, the end only if ``closed``. Rows without an account or
    a time pair with nothing; an event in two spans pairs with both.
    """
    events = events.where(F.col("company_id").isNotNull() & F.col(time).isNotNull()).withColumn("_cell", _cell(F.col(time)))
    # However long a span is, it only has cells where there are events.
    reach = events.agg(F.min("_cell").alias("first"), F.max("_cell").alias("last")).first()
    first = F.greatest(_cell(F.col("span_start")), F.lit(reach.first or 0))
    last = F.least(_cell(F.col("span_end")), F.lit(-1 if reach.last is None else reach.last))
    cells = spans.where(F.col("company_id").isNotNull() & (first <= last)).withColumn("_cell", F.explode(F.sequence(first, last)))
    ends = F.col(time) <= F.col("span_end") if closed else F.col(time) < F.col("span_end")
    return cells.join(events, ["company_id", "_cell"]).where((F.col(time) >= F.col("span_start")) & ends).drop("_cell")
