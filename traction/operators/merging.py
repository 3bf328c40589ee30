"""Merging fresh rows into a table that is kept between refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(stored: DataFrame, fresh: DataFrame, key: str, newest: str) -> DataFrame:
    """One row per ``key`` of either table: the fresh row where there is one, else the stored one.

    Both have the same columns. ``change`` tells whether a row is ``new``,
    ``updated`` or ``kept``. Of rows that repeat a key on one side, the one with
    the latest ``newest`` counts. Rows without a key are left out. The rows of
    both sides meet in one aggregation, so neither is shuffled for a join.
    """
    both = stored.select(F.lit(False).alias("_fresh"), "*").unionByName(fresh.select(F.lit(True).alias("_fresh"), "*"))
    columns = [c for c in stored.columns if c != key]
    # Absent times sort first, and the other columns make the choice between equal times repeatable.
    row = F.max(F.struct("_fresh", newest, *[c for c in columns if c != newest]))
    merged = both.where(F.col(key).isNotNull()).groupBy(key).agg(
        row.alias("_row"), F.bool_and("_fresh").alias("_only_fresh"))
    change = F.when(F.col("_only_fresh"), "new").when(F.col("_row._fresh"), "updated").otherwise("kept")
    return merged.select(*[F.col(key) if c == key else F.col(f"_row.{c}") for c in stored.columns], change.alias("change"))
