"""Ready-to-run corpus jobs: ``(spark, base_dir)`` to a result, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.llm import (
    credentials, filter_audit, language_id, line_dedup, mixing, near_dedup, neighbours, packing, quality_rules, sharding,
    vector_dedup)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of equal and nearly equal texts of every document, and which document stays."""
    return near_dedup.duplicate_classes(_documents(spark, base_dir))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without lines that occurred before in the corpus, exactly or nearly."""
    return line_dedup.dedup_lines(_documents(spark, base_dir)).select("doc_id", "text", "lines_removed")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality measurements, whether it fails the base policy, and whether it is kept."""
    entries = quality_rules.ledger(_documents(spark, base_dir))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"), quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "failed")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, predicted from its text by a model of the documents not held out."""
    docs = _documents(spark, base_dir)
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(rows, F.col("id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's block and slot in a mix in which small sources weigh more than their size."""
    return mixing.mix(_documents(spark, base_dir)).select("doc_id", "source", "mix_bytes", "mix_block", "mix_slot")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's token ids."""
    return packing.pack_documents(_documents(spark, base_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def linked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: those known by their form, and weak ones beside their complement."""
    return credentials.report(credentials.scan(_documents(spark, base_dir)))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard, of 16 of nearly equal bytes, and its place there."""
    return sharding.shard_documents(_documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links to nearly equal ones, its class, and whether it stays as the class's only one."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_dedup.duplicate_vectors(rows).select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), "kept")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes in every language, at every place in every order."""
    failed = filter_audit.failed_filters(_documents(spark, base_dir))
    return filter_audit.audit(failed, spark.read.parquet(f"{base_dir}/labels.parquet"))
