"""Exported documents (JSON lines) with declared nested schemas.

Documents are read with a declared schema, so no inference pass runs over
the data and nested fields are pruned to what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traction import schemas

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON-lines documents with ISO-8601 times (offset or ``Z``)."""
    return (spark.read.schema(schema)
            .option("timestampFormat", ISO_TIMESTAMP)
            .option("mode", "PERMISSIVE")
            .json(path))


RUN_COLUMNS = ["run_id", "type", "workflow_id", "is_debug", "status", "created_at", "channel",
               "company_id", "company_name"]


def flatten_runs(docs: DataFrame) -> DataFrame:
    """One flat row per run document; a null ``data`` or ``company`` gives
    null account fields."""
    return docs.select(
        "run_id", "type", F.col("workflowId").alias("workflow_id"), F.col("isDebug").alias("is_debug"),
        "status", F.col("createdAt").alias("created_at"), F.col("data.channel").alias("channel"),
        F.col("data.company.id").alias("company_id"), F.col("data.company.name").alias("company_name"))


def read_run_documents(spark: SparkSession, path: str) -> DataFrame:
    """Run documents from JSON lines, flattened."""
    return flatten_runs(read_documents(spark, path, schemas.WORKFLOW_RUNS))


def documents_to_csv(docs: DataFrame, path: str) -> None:
    """Write flattened documents as CSV part files with a header, values kept
    as they are (see ``files.export_csv``)."""
    from traction.sources.files import export_csv
    export_csv(docs, path, single_file=False)


def read_execution_logs(spark: SparkSession, path: str) -> DataFrame:
    """Pre-aggregated execution-log documents (account, skill, counters,
    time) from JSON lines, for ``rollups.execution_log_rollup``."""
    return read_documents(spark, path, schemas.EXECUTION_LOGS)
