"""Small helpers for column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that a join may broadcast: 16 MB of numbers.
BROADCAST_KEYS = 2_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def having(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys`` (distinct, stored).

    A counted, small set of keys is broadcast, which spares wide rows a
    shuffle; a larger one is joined by shuffling.
    """
    small = keys.count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if small else keys, key, "left_semi")
