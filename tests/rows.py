"""Building small typed DataFrames from partial rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from traction import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame with ``table``'s declared schema; absent fields are null."""
    schema = schemas.TABLES[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
