"""Reading the raw tables with their declared schemas.

A table is a Parquet dataset below a base folder (``<base>/<name>.parquet``).
Missing tables read as empty DataFrames with the declared schema, so that
account-level results still come out (flags false, counts zero) when a source
was not exported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction import schemas

log = logging.getLogger(__name__)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], schemas.TABLES[name])


def read_table(spark: SparkSession, base_dir: str, name: str,
               missing_ok: bool = True) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    The declared schema skips schema inference and lets Catalyst prune columns
    (nested fields included) and push filters into the Parquet scan.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.schema(schemas.TABLES[name]).parquet(path)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in (err.getCondition() or str(err)):
            log.warning("no table %s below %s: it counts as empty", name, base_dir)
            return empty_table(spark, name)
        raise


class Tables:
    """Lazy name-to-DataFrame mapping over one base folder.

    With ``company_ids``, tables that name an account hold only the rows of
    those accounts; the ids are part of each scan's filter.
    """

    def __init__(self, spark: SparkSession, base_dir: str, company_ids: Sequence[int] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.company_ids = None if company_ids is None else [int(i) for i in company_ids]
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            table = read_table(self.spark, self.base_dir, name)
            account = "data.company.id" if name == "workflow_runs" else "company_id"
            if self.company_ids is not None and (name == "workflow_runs" or account in table.columns):
                table = table.where(F.col(account).isin(self.company_ids))
            self._cache[name] = table
        return self._cache[name]

    def __setitem__(self, name: str, table: DataFrame) -> None:
        self._cache[name] = table

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self[name]
        raise AttributeError(name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring a DataFrame from any source (JDBC, CSV, JSON) to the declared
    schema of table ``name``: declared columns in order, cast with
    ``try_cast`` so a bad value becomes null, absent columns as typed nulls,
    other columns dropped. Nested documents are expected to match already."""
    have = set(df.columns)
    cols = []
    for field in schemas.TABLES[name].fields:
        if field.name in have:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A relational source read over JDBC and conformed to table ``name``.
    Filters and column choices on the result are pushed into the database
    query by Spark's JDBC source."""
    return conform(spark.read.jdbc(url, table, properties=properties or {}), name)
