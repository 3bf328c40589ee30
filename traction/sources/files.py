"""Small inputs and outputs: the exclusion list, the table inventory and
the writers for tables and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.expressions import normalize_name


def read_exclusion_list(spark: SparkSession, path: str, field: str = "excluded_companies") -> DataFrame:
    """Names from a JSON document ``{"<field>": [names]}`` or a JSON array of
    names, normalised (edge white space stripped, lower-cased) and distinct."""
    text = spark.read.text(path, wholetext=True).select(F.trim("value").alias("value"))
    array = F.when(F.col("value").startswith("["), F.col("value")).otherwise(F.get_json_object("value", f"$['{field}']"))
    names = text.select(F.explode(F.from_json(array, "array<string>")).alias("name"))
    return (names.select(normalize_name("name").alias("name_key"))
            .where(F.col("name_key").isNotNull()).distinct())


def read_positional(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """A CSV export whose header is in another language or spelling: the
    header line is skipped and columns are named by position."""
    df = spark.read.option("header", True).csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"{path} has {len(df.columns)} columns, expected {len(names)}")
    return df.toDF(*names)


def source_inventory(tables: Mapping[str, DataFrame | None], time_columns: Mapping[str, str]) -> DataFrame:
    """Rows, distinct first-column keys and creation-time span per table.

    One aggregation per table, unioned; a missing table (None) reports zero
    rows and null times.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(None)
            continue
        key = df.columns[0]
        t = F.col(time_columns[name])
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.countDistinct(key).alias("distinct_keys"),
                            F.min(t).alias("min_time"), F.max(t).alias("max_time")))
    present = [p for p in parts if p is not None]
    out = present[0]
    for p in present[1:]:
        out = out.unionByName(p)
    return out


def write_table(df: DataFrame, path: str, columns: list[str] | None = None, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a result table to a new folder (never overwriting one).

    Only the listed columns that exist are written, so one column list can
    serve account tables built from different sources.
    """
    if columns:
        df = df.select(*[c for c in columns if c in df.columns])
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write rows as CSV with a header; fields with commas, quotes or line
    breaks are quoted with inner quotes doubled, nulls are empty fields.

    With ``single_file`` the (already ordered) rows are coalesced into one
    file for people outside the cluster; the sort before it still runs in
    parallel. Without it each partition writes its own part.
    """
    if single_file:
        df = df.coalesce(1)
    # Spark's CSV writer trims edge white space unless told not to; values are
    # written as they are.
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("escapeQuotes", True).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
