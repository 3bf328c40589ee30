"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
stored before the next one reads it. ``docs`` has the columns of the table
``documents``; all stages but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.llm import jobs, language_id, line_dedup, mixing, near_dedup, packing
from traction.session import new_output_dir

#: Share of a text's n-grams that its language must know.
LEAST_KNOWN = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains."""
    model = language_id.train(docs.where(~jobs.held_out()))
    rows = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_KNOWN)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; a document that has none of its own goes."""
    rows = line_dedup.dedup_lines(docs)
    left = rows.where("lines_removed = 0 or text rlike '[\\\\p{L}\\\\p{N}]'").drop("lines_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.without_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lay the documents out in the order of the mix, so that sources appear by their target weights."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack related documents into training sequences, numbered in the order of the mix."""
    return packing.pack_documents(mixing.mix(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; each result is stored in the shared folder."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
