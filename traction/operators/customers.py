"""Accounts that belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.functions.expressions import normalize_name


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id that links reach) of every id in ``links`` (``a``, ``b``, long).

    Each round tells every id's neighbours the smallest of them, and links them
    with it, so the number of rounds grows only with the logarithm of the
    longest chain. Rounds are stored in the checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        told = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        told = (told.unionByName(smallest.select("a", F.col("least").alias("b")))
                .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        # Of an id's smaller neighbours only the link to the smallest stays; the others are linked with that one.
        least = told.groupBy("a").agg(F.min("b").alias("least"))
        kept = least.select("a", F.col("least").alias("b")).unionByName(
            told.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        if kept.exceptAll(links).isEmpty() and links.exceptAll(kept).isEmpty():
            members = links.select(F.col("a").alias("id"), F.col("b").alias("group"))
            return members.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
        links = kept


def duplicate_signups(accounts: DataFrame) -> DataFrame:
    """Groups of ``accounts`` that share an owner, an organization or an email, directly or through others.

    Emails are compared without edge white space and case; null values and empty
    emails link nothing. Every account gets a row; ``first_signup`` marks the
    earliest of its group.
    """
    keys = F.array(F.struct(F.lit("owner").alias("kind"), F.col("owner_id").cast("string").alias("value")),
                   F.struct(F.lit("organization").alias("kind"), F.col("organization_id").cast("string").alias("value")),
                   F.struct(F.lit("email").alias("kind"), normalize_name("email").alias("value")))
    shared = accounts.select("company_id", F.inline(keys)).where("value is not null and value <> ''")
    # All accounts with a key are linked through the smallest of them, so a common key makes no pairs.
    smallest = shared.groupBy("kind", "value").agg(F.min("company_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(smallest, ["kind", "value"]).select(F.col("company_id").alias("a"), "b")
    groups = connected(links).select(F.col("id").alias("company_id"), F.col("group").alias("group_id"))
    rows = accounts.select("company_id", "created_at").join(groups, "company_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "company_id"))
    sizes = rows.groupBy("group_id").agg(F.count("*").alias("group_size"), F.min(F.struct("created_at", "company_id")).alias("first"))
    return rows.join(sizes, "group_id").select(
        "company_id", "group_id", "group_size", (F.col("company_id") == F.col("first.company_id")).alias("first_signup"))
