"""What each of several filters removes, in every order in which they can run.

Filters overlap: a document may fail several, and then only the first of them
removes it. So what a filter is worth depends on the order. ``audit`` counts
once, for each coalition (subset) of the filters, how many documents it removes;
everything else follows from these few numbers: the steps of an order are
differences between growing coalitions, and a filter's fair share over all
orders, its Shapley value, is the exact solution of a weighted least-squares
problem over the coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The five filters, in the order of their bits, and what fails a document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PCT, MOST_CAPITALS_PCT = 200, 50, 3
SYMBOLS = "[#$%&*|]"

_SPACE = "\t\n\x0b\x0c\r"

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _bits(conditions: Sequence[Column]) -> Column:
    """An integer whose bit i says whether condition i holds; null counts as no."""
    total = F.lit(0)
    for i, condition in enumerate(conditions):
        total = total + F.when(condition, F.lit(1 << i)).otherwise(F.lit(0))
    return total


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails`` of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``fails`` has a bit for each filter that the document fails: few words (A),
    few different words (B), many capitals (C), symbols (D), and the text of a
    document with a smaller id (E). A null text is an empty one; a null language
    is the part ``''``. A row without an id never fails E, and rows that share
    an id and a text are no copies of one another.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), "")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    narrow = rows.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        _bits([F.size("words") < LEAST_WORDS,
               100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PCT * F.size("words"),
               100 * capitals > MOST_CAPITALS_PCT * F.length("text"),
               F.col("text").rlike(SYMBOLS)]).alias("fails"))
    # One row per text, whatever the number of its copies; the join's key is unique, so no copy is hot.
    first = narrow.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return narrow.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copied, F.lit(1 << 4)).otherwise(F.lit(0))).alias("fails"))


def shapley_weights(filters: int) -> list[list[int]]:
    """What each coalition's value adds to each filter's Shapley value, times the number of orders.

    The Shapley values are the numbers x that come closest to the coalitions'
    values by their sums, under the Shapley kernel's weights, while all of them
    together give the value of all filters. That system is linear in the values,
    so it's solved once, in fractions, for a value of one in each coalition.
    """
    everyone = (1 << filters) - 1
    members = [[s >> i & 1 for i in range(filters)] for s in range(everyone + 1)]
    weight = [Fraction(0)] * (everyone + 1)
    for s in range(1, everyone):
        k = sum(members[s])
        weight[s] = Fraction(filters - 1, comb(filters, k) * k * (filters - k))
    # Normal equations with one more unknown, the multiplier of the constraint; one right side per coalition.
    rows = [[sum((w * m[i] * m[j] for w, m in zip(weight, members)), Fraction(0)) for j in range(filters)] + [Fraction(1)]
            + [weight[s] * members[s][i] for s in range(everyone + 1)] for i in range(filters)]
    rows.append([Fraction(1)] * filters + [Fraction(0)] + [Fraction(int(s == everyone)) for s in range(everyone + 1)])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    scaled = [[x * factorial(filters) for x in row[filters + 1:]] for row in rows[:filters]]
    if any(x.denominator != 1 for row in scaled for x in row):
        raise ArithmeticError("a Shapley value over all orders is a whole number")
    return [[int(x) for x in row] for row in scaled]


def steps(removed: Sequence[int], good: Sequence[int], toxic: Sequence[int], documents: int,
          names: str = FILTERS) -> Iterator[tuple]:
    """The rows of ``REPORT`` after ``part``, from the documents that each coalition removes."""
    everyone = len(removed) - 1
    shares = [sum(w * v for w, v in zip(row, removed)) for row in shapley_weights(len(names))]
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield ("".join(names[j] for j in order), step, documents - removed[after], here, removed[1 << i] - here,
                   removed[everyone] - removed[everyone & ~(1 << i)], good[after] - good[before],
                   toxic[after] - toxic[before], shares[i])
            before = after


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step, as in ``REPORT``.

    ``failed`` comes from ``failed_filters``; ``labels`` (``doc_id``,
    ``quality``, ``toxic``) marks some documents as good or toxic, and rows that
    repeat an id count once. ``shapley`` is what the filter removes, summed over
    all orders. Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kinds = failed.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # One row per part and combination of failed filters is left: at most 32 a part.
    coalitions = [F.array(*[F.coalesce(F.sum(F.when(F.col("fails").bitwiseAND(F.lit(s)) != 0, F.col(kind))), F.lit(0))
                            for s in range(1 << len(FILTERS))]).alias(kind) for kind in ("all", "good", "toxic")]
    parts = kinds.groupBy("part").agg(F.sum("all").alias("documents"), *coalitions)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = zip(*[(row["part"], *r) for r in steps(row["all"], row["good"], row["toxic"], row["documents"])])
                kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                                 [name.split()[0] for name in REPORT.split(", ")])
    return parts.mapInArrow(report, REPORT)
