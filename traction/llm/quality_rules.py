"""Quality rules as a ledger of failure bits and measurements.

``ledger`` measures every text once and stores which rules it fails as bits of
one number. A policy is a versioned choice of rules, applied to the stored
bits; changing a policy, or asking what each of its rules does, needs no text.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.llm.columns import let

#: ASCII white space separates words.
SPACE = " \\t-\\r"

#: A rule's bit is its place here; append new rules, never reorder them. Each
#: condition says when a text fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}


class Policy(NamedTuple):
    """A named, versioned choice of rules; a text that fails one of them goes."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_passages"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    sort them; neighbours that are equal mark places, and the windows at these
    places, in order, cover the words counted.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(
            F.array_sort(F.transform(
                F.filter(s, lambda e, j: F.coalesce(e.h == F.get(s, j - 1).h, F.lit(False))
                         | F.coalesce(e.h == F.get(s, j + 1).h, F.lit(False))), lambda e: e.i)),
            lambda at: F.aggregate(
                F.transform(at, lambda i, j: F.least(F.lit(5), F.coalesce(F.get(at, j + 1) - i, F.lit(5)))),
                F.lit(0).cast("long"), lambda total, n: total + n)))

    def counted(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.xxhash64(*[w[i + k] for k in range(5)]))
        return let(windows, lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("long")))

    return F.when(F.size(words) > 5, counted(words)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each whole text; a null text counts as empty.

    ``n_words`` (what lies between ASCII white space), ``word_chars`` (code
    points in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (such lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word windows found twice or more).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    facts = F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("x"))
    return docs.select("doc_id", facts.alias("f")).select(
        "doc_id", "f.w.n_words", "f.w.word_chars", "f.n_symbols", "f.x.n_dup_lines", "f.w.n_repeat_words", "f.x.n_lines")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of ``docs`` (``doc_id``, ``text``) and ``failed``, the bits of the failed rules.

    One row per row of ``docs``, repeated rows included. An empty or null text
    fails ``few_words``.
    """
    failed = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", sum(failed[1:], failed[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a row of a ledger passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """What each rule of each policy does: ``policy``, ``version``, ``rule``,
    ``failed`` (texts that fail the rule) and ``only`` (texts that the policy
    would keep without the rule).

    The ledger is first counted per set of failed rules, at most one row for
    each such set, so its size doesn't matter afterwards.
    """
    sets = entries.groupBy("failed").agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(
        F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
        F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"), F.lit(p.mask).cast("long").alias("mask"))
        for p in policies for rule in p.rules])
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("failed").bitwiseAND(F.col("r.mask")) == F.col("r.bit")
    return sets.select("failed", "n", F.explode(rules).alias("r")).groupBy("r.policy", "r.version", "r.rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(only, F.col("n")).otherwise(0)).alias("only"))
