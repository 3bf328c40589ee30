"""Sharding through fixed virtual slots.

A record's hash puts it into one of ``SLOTS`` slots for good. A small map,
stored with a version, assigns slots to shards so that these are of nearly
equal size in bytes. Adding a shard or evening out sizes edits the map: only
records of the moved slots change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traction.llm.groups import cut

SLOTS = 4096


def slot_of(slots: int = SLOTS) -> Column:
    """The virtual slot of a record, by its id and the hash of its text.

    The text spreads records that have no id.
    """
    return F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(slots)).cast("int")


def assign_slots(loads: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The first map: the shard of each slot, given the bytes in each slot.

    The largest slots go first, each to the shard with the fewest bytes.
    """
    heap, out = [(0, shard) for shard in range(shards)], [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + loads.get(slot, 0), shard))
    return out


def rebalance(slot_map: list[int], loads: dict[int, int], shards: int) -> list[int]:
    """``slot_map`` edited for ``shards`` shards (no fewer than before) and new sizes.

    Slots move one at a time from the largest shard to the smallest while that
    lowers the larger of the two; all others stay where they are.
    """
    out, sizes, own = list(slot_map), [0] * shards, [[] for _ in range(shards)]
    for slot, shard in enumerate(out):
        sizes[shard] += loads.get(slot, 0)
        heapq.heappush(own[shard], (loads.get(slot, 0), slot))
    while True:
        high, low = max(range(shards), key=sizes.__getitem__), min(range(shards), key=sizes.__getitem__)
        while own[high] and not own[high][0][0]:
            heapq.heappop(own[high])
        if not own[high] or sizes[low] + own[high][0][0] >= sizes[high]:
            return out
        load, slot = heapq.heappop(own[high])
        heapq.heappush(own[low], (load, slot))
        sizes[high], sizes[low], out[slot] = sizes[high] - load, sizes[low] + load, low


def save_map(spark, slot_map: list[int], version: int, path: str) -> None:
    """Store a map as version ``version`` below ``path``; an existing version is an error."""
    rows = [(slot, shard) for slot, shard in enumerate(slot_map)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark, version: int, path: str) -> list[int]:
    """The map stored as ``version`` below ``path``: the shard of each slot."""
    return [row.shard for row in spark.read.parquet(f"{path}/version={version}").orderBy("slot").collect()]


def measure(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus one; a null text has none),
    ``text_crc32`` and ``virtual_slot`` of each row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(slots).alias("virtual_slot"))


def slot_loads(measured: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot: one number for each of a fixed number of slots."""
    return {row.virtual_slot: row.bytes for row in
            measured.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def place(measured: DataFrame, slot_map: list[int]) -> DataFrame:
    """``measured`` with ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    Rows are numbered within their virtual slot; a shard's slots follow each
    other, so the counts per slot give the offsets and no task holds a shard.
    """
    shard = F.element_at(F.array(*[F.lit(s) for s in slot_map]), F.col("virtual_slot") + 1)
    counts = measured.groupBy("virtual_slot").agg(F.count("*").alias("n")).withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (measured.withColumn("at", F.row_number().over(within))
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", F.col("offset") + F.col("at") - 1).drop("at", "offset"))


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its shard, of ``shards`` of nearly equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``
    and ``slot``. Rows equal in id and text share a virtual slot.
    """
    measured = cut(measure(docs, slots))
    return place(measured, assign_slots(slot_loads(measured), shards, slots))
