"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its five-word shingles with their counts. Every
unit of weight of a shingle is a region into which hashed darts fall, one per
unit of rank; the earliest dart of each of ``COORDINATES`` coordinates is the
signature. Two documents agree in a coordinate with the probability of their
weighted Jaccard similarity, so documents that agree in a whole band are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.llm.columns import having
from traction.llm.groups import cut, link_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
#: Bands x rows: of pairs with similarity 0.8, 99.9 % share a band.
BANDS, ROWS = 24, 6
#: Two bits of each coordinate differ in 15 % of the coordinates at similarity
#: 0.8, on average; pairs that differ in more than 3.5 deviations above that
#: are not compared.
PRINT_DIFFERENCES = int(COORDINATES * 0.15 + 3.5 * (COORDINATES * 0.15 * 0.85) ** 0.5)

#: For documents that resemble a large class without a link to it: the number
#: of coordinates with one bit each, of which 10 % differ at similarity 0.8.
LONG_PRINT = 2048
LONG_DIFFERENCES = int(LONG_PRINT * 0.1 + 3.5 * (LONG_PRINT * 0.1 * 0.9) ** 0.5)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(2 * n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word (what lies between ASCII white space), in order."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    power, inverse = _power_table(len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * power[:len(raw)], dtype=np.uint64)))
    return _mix((total[end] - total[start]) * inverse[start])


def shingle_units(text: str) -> np.ndarray:
    """The weighted shingles of a text as distinct hashes, one per unit of weight.

    The n-th occurrence of a shingle is its n-th unit, so the overlap of two
    such sets is the sum of the smaller weights. A text of fewer than five
    words is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    shingles = np.zeros(n, np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(0x100000001B3) + words[i:i + n]
    shingles = np.sort(_mix(shingles))
    new = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    nth = np.arange(n) - np.repeat(new, np.diff(np.append(new, n)))
    return np.where(nth > 0, _mix(shingles + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), shingles)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two results of ``shingle_units``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def signature(units: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The hash of the earliest dart in each coordinate, for at least one unit.

    Unit ``u`` receives one dart in each interval [q, q + 1) of the rank axis.
    Darts are thrown up to a rank that fills every coordinate; the rank grows
    for the few sets that leave one empty.
    """
    top = coordinates * (np.log(coordinates) + 3) / len(units)
    while True:
        darts = (units[None, :] + np.arange(int(np.ceil(top)), dtype=np.uint64)[:, None] * np.uint64(0xA0761D6478BD642F))
        darts = _mix(darts ^ np.uint64(0xE7037ED1A0B428DB))
        rank = (darts >> np.uint64(11)).astype(np.float64) * 2.0**-53 + np.arange(len(darts))[:, None]
        near = rank < top
        darts, rank = darts[near], rank[near]
        name = _mix(darts + np.uint64(0x2545F4914F6CDD1D))
        order = np.argsort(rank)[::-1]
        out, filled = np.zeros(coordinates, np.uint64), np.zeros(coordinates, bool)
        at = (name[order] % np.uint64(coordinates)).astype(np.int64)
        out[at], filled[at] = name[order], True  # of equal places the last assignment, the earliest dart, stays
        if filled.all():
            return out
        top *= 2


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band, none = np.arange(BANDS, dtype=np.uint64), np.empty(0, np.int64)
    for batch in batches:
        keys, prints = [], []
        for text in batch.column("text").to_pylist():
            units = shingle_units(text)
            if not len(units):
                keys.append(none)
                prints.append(none)
                continue
            names, key = signature(units), band
            for row in names[:BANDS * ROWS].reshape(BANDS, ROWS).T:
                key = _mix(key * np.uint64(0x100000001B3) + row)
            bits = np.stack([names >> np.uint64(40), names >> np.uint64(41)]).astype(np.uint8) & 1
            keys.append(key.view(np.int64))
            prints.append(np.packbits(bits, axis=1).reshape(-1).view(np.int64))
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(keys, kind), pa.array(prints, kind)], [*batch.schema.names[:-1], "keys", "print"])


def _near(a: Column, b: Column) -> Column:
    """Whether two two-bit fingerprints differ in few enough coordinates."""
    half = COORDINATES // 64
    apart = [F.bit_count((a[i].bitwiseXOR(b[i])).bitwiseOR(a[i + half].bitwiseXOR(b[i + half]))) for i in range(half)]
    return sum(apart[1:], apart[0]) <= PRINT_DIFFERENCES


def _nearer(a: Column, b: Column) -> Column:
    """Whether two long fingerprints differ in few enough coordinates."""
    apart = [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(LONG_PRINT // 64)]
    return sum(apart[1:], apart[0]) <= LONG_DIFFERENCES


def _long_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [signature(shingle_units(text), LONG_PRINT) for text in batch.column("text").to_pylist()]
        prints = [np.packbits((name >> np.uint64(40)).astype(np.uint8) & 1).view(np.int64) for name in names]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(prints, pa.list_(pa.int64()))], ["node", "print"])


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[int, np.ndarray] = {}
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for i, (a, text_a, text_b) in enumerate(zip(batch["a"], batch["text_a"], batch["text_b"])):
            if a not in known:
                known = {a: shingle_units(text_a)}
            keep[i] = similarity(known[a], shingle_units(text_b)) >= SIMILARITY
        yield batch.loc[keep, ["a", "b"]]


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with ``node``: the id, or a hash of the text where that is null.

    Of different texts under one id, one has the id as its node, the others a
    hash of both.
    """
    digest, docs = F.xxhash64("text"), docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    clashes = cut(docs.where("doc_id is not null and text is not null").groupBy("doc_id")
                  .agg(F.min(digest).alias("own"), F.max(digest).alias("other")).where("own <> other").select("doc_id", "own"))
    node = F.coalesce("doc_id", digest)
    if clashes.isEmpty():
        return docs.withColumn("node", node)
    return (docs.join(clashes, "doc_id", "left")
            .withColumn("node", F.when(F.col("own") != digest, F.xxhash64("doc_id", "text")).otherwise(node)).drop("own"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id``, ``keep``.

    Documents are linked if their texts are equal or their weighted five-word
    shingles have a Jaccard similarity of 0.8 or more. ``class_id`` is the
    smallest id of all documents linked directly or through others, and
    ``keep`` marks the document that has it. Texts without words are linked
    if they are equal. A row with a null text is a class of its own and kept.
    Rows that repeat id and text are one document. A document without an id
    counts under a hash of its text, and so does one whose id another text has.
    """
    texts = _identified(docs.select("doc_id", "text"))
    signed = cut(texts.where("text is not null")
                 .select("doc_id", "node", F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low"), "text")
                 .mapInArrow(lambda batches: _signatures(batches), "doc_id long, node long, high long, low long, "
                              "keys array<long>, print array<long>"))
    nodes = cut(signed.groupBy("high", "low").agg(
        F.min("node").alias("first"), F.first("keys").alias("keys"), F.first("print").alias("print")))

    def confirm(pairs: DataFrame) -> DataFrame:
        named = cut(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        known = cut(having(texts.where("text is not null"), named, "node").select("node", "text"))
        return (pairs.join(known.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                .join(known.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .select("a", "b", "text_a", "text_b")
                .mapInPandas(lambda batches: _similar(batches), "a long, b long").distinct())

    def sharpen(open_: DataFrame) -> DataFrame:
        return cut(having(texts.where("text is not null"), open_, "node").select("node", "text")
                   .mapInArrow(lambda batches: _long_prints(batches), "node long, print array<long>").dropDuplicates(["node"]))

    linked = link_groups(nodes.select(F.col("first").alias("node"), "keys", "print"), _near, confirm, sharpen, _nearer)
    classes = nodes.select("high", "low", "first").join(
        linked.select(F.col("node").alias("first"), "component"), "first", "left").select(
        "high", "low", F.coalesce("component", "first").alias("class_id"))
    return (signed.select("doc_id", "node", "high", "low").join(classes, ["high", "low"])
            .select("doc_id", "class_id", (F.col("node") == F.col("class_id")).alias("keep"))
            .unionByName(texts.where("text is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("keep"))))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each class of ``duplicate_classes``.

    All columns stay. Of rows that repeat the id and the text of a kept
    document, one stays; rows with a null text all stay.
    """
    kept = duplicate_classes(docs).where("keep and class_id is not null").select("class_id").distinct()
    rows = _identified(docs.where("text is not null").select("doc_id", "text", F.struct("*").alias("row")))
    some = (rows.join(kept.select(F.col("class_id").alias("node")), "node", "left_semi")
            .groupBy("node").agg(F.first("row").alias("row")).select("row.*"))
    return some.unionByName(docs.where("text is null"))
