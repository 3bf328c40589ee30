"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of equal bytes. In an ideal mix a source of
weight w advances by w blocks per slot; its j-th block then runs over a
certain stretch of slots, which gives the block a release time and a deadline.
Filling each slot with the released block of the earliest deadline keeps every
source within one block of its ideal share at all times. When a source runs
out, the others share its slots in proportion to their weights.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The whole mix has about so many blocks, and a block so many pieces.
BLOCKS, PIECES = 4096, 64
#: Without given weights, a source's weight is its bytes to this power, which
#: lets small sources appear more often than their size alone would.
EVENNESS = 0.7


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> list[tuple[str | None, int]]:
    """The source and block number of each slot.

    ``blocks`` gives the number of blocks of each source. Sources without a
    positive weight follow after all others.
    """
    exact = {s: Fraction(weights[s]).limit_denominator(10**9) for s in blocks if weights.get(s, 0) > 0}
    exact = {s: w for s, w in exact.items() if w > 0}
    ends = sorted((Fraction(blocks[s]) / w, w, blocks[s]) for s, w in exact.items())

    # Slots used up by the time v at which a source of weight w has had w * v blocks.
    marks, done, rate = [], 0, sum(exact.values())
    for end, w, n in ends:
        marks.append((end, done, rate))
        done, rate = done + n, rate - w

    def windows(source):
        at, start = 0, 0
        for j in range(blocks[source]):
            v = Fraction(j + 1) / exact[source]
            while marks[at][0] < v:
                at += 1
            finish = marks[at][1] + v * marks[at][2]
            yield math.floor(start), math.ceil(finish), j
            start = finish

    names = list(exact)
    coming, ready, out = [], [], []
    streams = [windows(source) for source in names]
    for i, stream in enumerate(streams):
        release, deadline, j = next(stream)
        coming.append((release, deadline, i, j))
    heapq.heapify(coming)
    while coming or ready:
        while coming and coming[0][0] <= len(out):
            release, deadline, i, j = heapq.heappop(coming)
            heapq.heappush(ready, (deadline, i, j))
        deadline, i, j = heapq.heappop(ready)
        out.append((names[i], j))
        if (following := next(streams[i], None)) is not None:
            heapq.heappush(coming, (following[0], following[1], i, following[2]))
    return out + [(s, j) for s in blocks if s not in exact for j in range(blocks[s])]


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, blocks: int = BLOCKS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with its place in the mix.

    Adds ``mix_bytes`` (of the text; a null text counts as empty),
    ``mix_block`` (of its source, from 0) and ``mix_slot`` (of the whole mix,
    from 0); reading by ``mix_slot`` gives the mix. No row is dropped or
    repeated. A null source is a source of its own.

    A row's hash puts it into a piece of its source; consecutive pieces make a
    block. Only sums per source and per piece are gathered, at most about
    ``blocks * PIECES`` numbers besides those for each source.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("source", F.col("row.source").cast("string")).withColumn(
        "bytes", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")).withColumn(
        "hash", F.xxhash64("row.doc_id", "row.text"))
    sums = {row.source: row.bytes for row in rows.groupBy("source").agg((F.sum("bytes") + F.count("*")).alias("bytes")).collect()}
    spark, total = docs.sparkSession, sum(sums.values())
    size = max(1, math.ceil(total / blocks))
    counts = {source: max(1, round(n / size)) for source, n in sums.items()}
    weights = {s: n**EVENNESS for s, n in sums.items()} if weights is None else weights
    slots = spark.createDataFrame(
        [(s, j, slot) for slot, (s, j) in enumerate(schedule(counts, weights))], "source string, mix_block long, mix_slot long")
    sources = spark.createDataFrame([(s, counts[s], sums[s]) for s in sums], "source string, blocks long, total long")

    pieced = rows.alias("r").join(F.broadcast(sources.alias("s")), F.expr("r.source <=> s.source")).select(
        "row", "r.source", "bytes", "hash", "blocks", "total", F.pmod("hash", F.col("blocks") * PIECES).alias("piece"))
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieced.groupBy("source", "piece", "blocks", "total").agg((F.sum("bytes") + F.count("*")).alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .select("source", "piece", F.floor(F.col("start") * F.col("blocks") / F.col("total")).alias("mix_block")))
    placed = pieces.alias("p").join(F.broadcast(slots.alias("t")), F.expr("p.source <=> t.source and p.mix_block = t.mix_block")).select(
        "p.source", "piece", "p.mix_block", "mix_slot")
    own = [f"row.`{name}`" for name in docs.columns if name not in ("mix_bytes", "mix_block", "mix_slot")]
    return pieced.alias("d").join(F.broadcast(placed.alias("p")), F.expr("d.source <=> p.source and d.piece = p.piece")).select(
        *own, F.col("bytes").alias("mix_bytes"), "mix_block", "mix_slot")


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The rows of ``docs``, unchanged, laid out so that files written from them hold the mix in order."""
    mixed = mix(docs, weights)
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot").drop("mix_bytes", "mix_block", "mix_slot")
