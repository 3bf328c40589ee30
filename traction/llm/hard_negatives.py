"""Hard negatives for contrastive training: near rows of another label, but not too near.

An anchor's positives are its nearest rows of the same label by inner product.
For each of them the hardest negatives are wanted: the best rows of other labels
whose score lies in a band below the positive's.

Rows lie in buckets of similar length, dealt into chunks of bounded size. A
chunk keeps its rows' directions as one sorted list per coordinate. A score that
an anchor asks for means an angle at most, and with it a feasible range of values
in each coordinate; the ranges of the anchor's strongest coordinates, its focus,
cut slices out of the sorted lists, and only rows in all slices are compared
exactly. So the result is exact, and a bucket too short for the score is never
visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traction.llm.groups import cut

#: Components are compared as whole numbers: floor(SCALE * x).
SCALE = 256
#: Positives of an anchor, negatives of a positive, and their least and largest score in percent of the positive's.
POSITIVES, NEGATIVES, LEAST_PCT, MOST_PCT = 5, 10, 30, 90
#: Rows of a chunk, about; length of the shortest row of a bucket against its longest; coordinates in focus.
CHUNK, SHORTEST, FOCUS = 4096, 0.9, 4
#: Longest scaled vector whose inner products are exact in double precision.
LONGEST = 2.0**26

_ANY = 1 << 62
_FOUND = "anchor long, positive long, positive_score long, id long, score long"


def scaled_rows(vectors: DataFrame) -> DataFrame:
    """``id``, ``label``, ``bytes`` (whole components), ``length`` and ``bucket`` of the rows that take part.

    Left out are rows with a null id, label or vector, with null or non-finite
    components, with another number of components than most rows, and with a
    length from 2**18, whose scores would not be exact. Of rows that repeat an
    id, the one with the smallest label, then vector, counts.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = (rows.where(F.size("vector") == (size.size if size else 0))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) * SCALE)
            length = np.sqrt(np.square(matrix).sum(1))
            kept = np.flatnonzero(length < LONGEST)
            # A vector of zeros has the lowest bucket.
            bucket = np.floor(np.log(np.maximum(length, 0.5)) / -math.log(SHORTEST)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept)), batch.column("label").take(pa.array(kept)),
                 pa.array([row.tobytes() for row in matrix[kept].astype("<i4")], pa.binary()), pa.array(length[kept]),
                 pa.array(bucket[kept])], ["id", "label", "bytes", "length", "bucket"])
    return rows.mapInArrow(scaled, "id long, label long, bytes binary, length double, bucket int")


def _matrix(raw: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(raw.to_pylist()), "<i4").reshape(len(raw), -1).astype(np.float64)


class Chunk:
    """Some rows with the sorted lists of their directions' coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray):
        self.ids, self.labels, self.matrix = ids, labels, matrix
        length = np.sqrt(np.square(matrix).sum(1))
        self.longest = length.max()
        self.unit = matrix / np.maximum(length, 1e-9)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all rows whose score with ``anchor`` can reach ``least``."""
        everything = np.arange(len(self.ids))
        length = math.sqrt(anchor @ anchor)
        if least <= 0 or not length or not self.longest:
            return everything if least <= 0 else everything[:0]
        cosine = least / (length * self.longest)
        if cosine > 1 + 1e-9:
            return everything[:0]
        angle = math.acos(min(cosine, 1.0))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        from_axis = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, from_axis + angle)) - 1e-7
        high = np.cos(np.maximum(0, from_axis - angle)) + 1e-7
        slices = [(np.searchsorted(self.sorted[:, f], lo), np.searchsorted(self.sorted[:, f], hi, "right"))
                  for f, lo, hi in zip(focus, low, high)]
        narrowest = min(range(len(focus)), key=lambda i: slices[i][1] - slices[i][0])
        places = self.order[slice(*slices[narrowest]), focus[narrowest]]
        if 2 * len(places) > len(everything):
            # Comparing whole rows costs less than looking up most of them.
            return everything
        values = self.unit[np.ix_(places, focus)]
        return places[((values >= low) & (values <= high)).all(1)]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple]:
        """For each band of scores from ``low`` to ``high``: the best ``k`` allowed rows, ties by smaller id.

        The rows at the end of the strongest coordinate's list come first: the
        scores found there show what the others must reach.
        """
        strongest = np.argmax(np.abs(anchor))
        ends = self.order[:, strongest]
        ends = ends[-8 * k:] if anchor[strongest] > 0 else ends[:8 * k]
        scores = self.matrix[ends[allowed[ends]]] @ anchor
        least = low.astype(np.float64)
        for b in range(len(low)):
            inside = scores[(scores >= low[b]) & (scores <= high[b])]
            if len(inside) >= k:
                least[b] = np.partition(inside, -k)[-k]
        places = self.feasible(anchor, least.min())
        places = places[allowed[places]]
        scores = self.matrix[places] @ anchor
        found = []
        for b in range(len(low)):
            inside = np.flatnonzero((scores >= least[b]) & (scores <= high[b]))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            inside = inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]
            found.append((self.ids[places[inside]], scores[inside].astype(np.int64)))
        return found


def _visited(rows: DataFrame, visitors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``_FOUND`` for anchors (``chunk``, ``id``, ``label``, ``bytes``, ``goals``) in the chunks that they visit.

    ``goals`` are an anchor's bands: the positive's id and score, and the least
    and largest score. Each task reads a chunk's rows, then the visitors pass by.
    """
    goals = "array<struct<positive: bigint, score: bigint, low: bigint, high: bigint>>"
    both = rows.select("chunk", F.lit(0).alias("visits"), "id", "label", "bytes", F.lit(None).cast(goals).alias("goals")).unionByName(
        visitors.select("chunk", F.lit(1).alias("visits"), "id", "label", "bytes", F.col("goals").cast(goals).alias("goals")))

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, members, chunk = None, [], None
        for batch in batches:
            numbers, visits = batch.column("chunk").to_numpy(), batch.column("visits").to_numpy()
            edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(visits) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, labels, matrix = part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("bytes"))
                if numbers[start] != number:
                    number, members, chunk = numbers[start], [], None
                if not visits[start]:
                    members.append((ids, labels, matrix))
                    continue
                if not members:
                    continue
                if chunk is None:
                    chunk = Chunk(*(np.concatenate(column) for column in zip(*members)))
                out = []
                for anchor, label, vector, bands in zip(ids, labels, matrix, part.column("goals").to_pylist()):
                    allowed = (chunk.labels == label) & (chunk.ids != anchor) if same_label else chunk.labels != label
                    low, high = np.array([b["low"] for b in bands]), np.array([b["high"] for b in bands])
                    for band, (found, scores) in zip(bands, chunk.best(vector, allowed, low, high, k)):
                        out += [(anchor, band["positive"], band["score"], i, s) for i, s in zip(found, scores)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)],
                                                     [name.split()[0] for name in _FOUND.split(", ")])
    return both.repartition("chunk").sortWithinPartitions("chunk", "visits").mapInArrow(passed, _FOUND)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for each anchor and positive among ``vectors`` (``id``, ``label``, ``vector``).

    ``is_anchor`` tells from a row's ``id`` and ``label`` whether it is an
    anchor. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; scores are whole
    inner products of scaled vectors, and ties go to the smaller id. Anchors with
    fewer others get what there is, down to no row. Rows that ``scaled_rows``
    leaves out take no part.
    """
    rows = cut(scaled_rows(vectors))
    # One row per bucket: a length has at most 200 of them.
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).orderBy("bucket").collect()
    if not buckets:
        buckets = [(0, 1, 0.0)]
    parts = [-(-b[1] // CHUNK) for b in buckets]
    first = [sum(parts[:i]) for i in range(len(parts))]
    place = F.element_at(F.create_map(*[F.lit(x) for b, f, n in zip(buckets, first, parts) for x in (b[0], f)]), F.col("bucket"))
    spread = F.element_at(F.create_map(*[F.lit(x) for b, n in zip(buckets, parts) for x in (b[0], n)]), F.col("bucket"))
    rows = rows.withColumn("chunk", place + F.pmod(F.xxhash64("id"), spread).cast("int"))
    reach = F.array(*[F.struct(F.lit(f).alias("first"), F.lit(f + n - 1).alias("last"), F.lit(float(b[2])).alias("longest"))
                      for b, f, n in zip(buckets, first, parts)])

    def visits(anchors: DataFrame, least: Column) -> DataFrame:
        """A row for each chunk in which a row can reach the score ``least`` with the anchor."""
        near = F.filter(reach, lambda b: b["longest"] * F.col("length") * (1 + 1e-9) >= least)
        return anchors.withColumn("chunk", F.explode(F.flatten(F.transform(near, lambda b: F.sequence(b["first"], b["last"])))))

    def goal(positive: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(positive.alias("positive"), score.alias("score"), low.alias("low"), high.alias("high"))

    def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where(is_anchor).drop("chunk")
    none = F.lit(0).cast("long")
    open_band = anchors.withColumn("goals", F.array(goal(none, none, F.lit(-_ANY), F.lit(_ANY))))
    positives = ranked(_visited(rows, visits(open_band, F.lit(-float(_ANY))), True, POSITIVES), POSITIVES, "anchor")
    goals = positives.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(goal(F.col("id"), F.col("score"), F.expr(f"(score * {LEAST_PCT} + 99) div 100"),
                            F.expr(f"score * {MOST_PCT} div 100"))).alias("goals"))
    asked = cut(anchors.join(goals, "id"))
    least = F.array_min(F.transform("goals", lambda g: g["low"])).cast("double")
    return ranked(_visited(rows, visits(asked, least), False, NEGATIVES), NEGATIVES, "anchor", "positive").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
