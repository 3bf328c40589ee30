"""Tables that a refresh replaces as a whole, without ever overwriting one.

A stored table is a folder. Each version of its rows lies in a folder of its
own, and a log names the current one. A new version counts only once its log
entry is written, after all of its rows: readers see the old rows until then,
and a failed refresh leaves the table as it was. Old versions stay until
someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version long, folder string, written_at timestamp"


class StoredTable:
    """The table below ``root``. It has one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """``version``, ``folder`` and ``written_at`` of every version; empty for a table never written."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in (err.getCondition() or str(err)):
                return self.spark.createDataFrame([], _LOG)
            raise

    def read(self, version: int | None = None) -> DataFrame | None:
        """The current rows, or those of a version; None where there are none."""
        log = self.log() if version is None else self.log().where(F.col("version") == version)
        entry = log.orderBy(F.desc("version")).first()
        return self.spark.read.parquet(f"{self.root}/{entry.folder}") if entry else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the current version and return them as read back.

        ``rows`` may be computed from the version that they replace.
        """
        latest = self.log().agg(F.max("version")).first()[0] or 0
        folder = f"rows-{latest + 1}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        entry = self.spark.range(1).select(F.lit(latest + 1).cast("long").alias("version"), F.lit(folder).alias("folder"),
                                           F.current_timestamp().alias("written_at"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")
