"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of codes form a
grid: with a few hundred centres the index has as many cells as a codebook of
tens of thousands. Every vector is listed in the cell of its two nearest codes.
A vector looks for near ones in the cells around it, nearest first: it walks its
two sorted lists of codes together, and stops where the cells are so far away
that the target share of all vectors within the similarity has been met. How far
that is comes from probes, made vectors that are only just similar enough. What
lies in a visited cell is compared exactly.

No list of pairs is written. A cell's task counts links, and names for each
linked vector one other of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.llm.groups import components, cut
from traction.llm.neighbours import usable

#: Least cosine of a link, and share of such links at that very cosine that the index must find.
SIMILARITY, RECALL = 0.95, 0.99
#: Vectors that the codebooks are fitted on, at most; vectors of a cell on average; codes of a half, at most.
SAMPLE, CELL, CODES = 20_000, 32, 512
#: Listed vectors that one task compares at a time, about.
PART = 4096

_FOUND = "node long, links long, other long"


def _unit(raw: pa.Array) -> np.ndarray:
    """Vectors of length one, in double precision, from the bytes of the original ones."""
    matrix = np.frombuffer(b"".join(raw.to_pylist()), "<f4").reshape(len(raw), -1).astype(np.float64)
    # Very long and very short vectors must not overflow when squared.
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(1, keepdims=True))


def _centres(points: np.ndarray, codes: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by the usual rounds of assigning and averaging."""
    centres = points[rng.choice(len(points), codes, replace=False)]
    for _ in range(rounds):
        near = np.argmin(np.square(centres).sum(1) - 2 * points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=codes)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass
class Codebooks:
    """The centres of both halves, and how much farther than its own a vector's cells may be."""
    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def _excess(self, unit: np.ndarray) -> list[np.ndarray]:
        """Per half: each code's squared distance beyond that of the nearest one."""
        split = self.halves[0].shape[1]
        out = []
        for centres, part in zip(self.halves, (unit[:, :split], unit[:, split:])):
            far = np.square(centres).sum(1) - 2 * part @ centres.T
            out.append(far - far.min(1, keepdims=True))
        return out

    def home(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = self._excess(unit)
        return first.argmin(1) * len(self.halves[1]) + second.argmin(1)

    def beyond(self, unit: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How much farther than its own cell each vector's entry of ``cells`` is."""
        first, second = self._excess(unit)
        row = np.arange(len(unit))
        return first[row, cells // len(self.halves[1])] + second[row, cells % len(self.halves[1])]

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``unit`` and the cells within reach of each."""
        excess = self._excess(unit)
        orders = [np.argsort(e, axis=1, kind="stable") for e in excess]
        first, second = (np.take_along_axis(e, o, axis=1) for e, o in zip(excess, orders))
        rows, cells = [], []
        for step in range(first.shape[1]):
            # The step's code of the first half goes with ever fewer codes of the second.
            open_ = np.flatnonzero(first[:, step] <= self.reach)
            if not len(open_):
                break
            wide = int((second[open_] <= self.reach).sum(1).max())
            row, place = np.nonzero(first[open_, step, None] + second[open_, :wide] <= self.reach)
            rows.append(open_[row])
            cells.append(orders[0][open_[row], step] * len(self.halves[1]) + orders[1][open_[row], place])
        return np.concatenate(rows), np.concatenate(cells)


def fit(sample: np.ndarray, vectors: int, similarity: float = SIMILARITY, recall: float = RECALL, seed: int = 3) -> Codebooks:
    """Codebooks for about ``vectors`` vectors like those of ``sample`` (of length one).

    Probes, four for each of some sample vectors, lie at exactly the least
    similarity in random directions; the reach is what finds ``recall`` of them.
    """
    rng = np.random.default_rng(seed)
    codes = min(max(1, int((vectors / CELL) ** 0.5)), CODES, len(sample))
    split = max(1, sample.shape[1] // 2)
    books = Codebooks(tuple(_centres(half, codes, rng) for half in (sample[:, :split], sample[:, split:])))
    base = np.repeat(sample[rng.permutation(len(sample))[:4000]], 4, axis=0)
    aside = rng.standard_normal(base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.maximum(np.sqrt(np.square(aside).sum(1, keepdims=True)), 1e-12)
    probes = similarity * base + (1 - similarity**2) ** 0.5 * aside
    books.reach = float(np.quantile(books.beyond(base, books.home(probes)), recall)) + 1e-9
    return books


class Listed:
    """The vectors listed in a part of a cell, their links and classes so far."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, unit: np.ndarray):
        self.nodes, self.copies, self.unit = nodes, copies, unit
        self.links = np.zeros(len(nodes), np.int64)
        self.root = np.arange(len(nodes))

    def meet(self, nodes: np.ndarray, copies: np.ndarray, unit: np.ndarray, at_home: np.ndarray, similarity: float) -> tuple:
        """Compare visitors with all; return those with links, their counts and one linked vector each.

        Vectors of one cell visit each other there, so ``at_home`` a pair counts
        only once, for the visitor with the smaller number.
        """
        near = unit @ self.unit.T >= similarity
        near &= ~at_home[:, None] | (nodes[:, None] < self.nodes)
        self.links += copies @ near
        linked = np.flatnonzero(near.any(1))
        for row in linked:
            roots = self.root[near[row]]
            if (roots != roots[0]).any():
                self.root[np.isin(self.root, roots)] = roots.min()
        return nodes[linked], near[linked] @ self.copies, self.nodes[near[linked].argmax(1)]

    def rest(self) -> tuple:
        """Listed vectors with links, their counts and one of their class each."""
        linked = np.flatnonzero(self.links)
        return self.nodes[linked], self.links[linked], self.nodes[self.root[linked]]


def _links(nodes: DataFrame, books: Codebooks, similarity: float) -> DataFrame:
    """``_FOUND`` for ``nodes`` (``node``, ``copies``, ``bytes``): parts of their link counts and classes."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = pa.array(books.home(_unit(batch.column("bytes"))), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, home], [*batch.schema.names, "home"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows, cells = books.visits(_unit(part.column("bytes")))
                # A pair meets in the cell with the larger number, so nobody looks in smaller ones.
                ahead = cells >= part.column("home").to_numpy()[rows]
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(rows[ahead])).columns, pa.array(cells[ahead], pa.int32())],
                                                 [*part.schema.names, "cell"])

    listed = cut(nodes.mapInArrow(placed, "node long, copies long, bytes binary, home int"))
    # At most CODES * CODES rows of two numbers.
    parts = F.broadcast(listed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / F.lit(PART)).cast("int").alias("parts")))
    members = listed.withColumn("cell", F.col("home")).join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    visitors = (listed.mapInArrow(sent, "node long, copies long, bytes binary, home int, cell int").join(parts, "cell")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    both = members.withColumn("visits", F.lit(0)).unionByName(visitors.withColumn("visits", F.lit(1)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: tuple) -> Iterator[pa.RecordBatch]:
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], ["node", "links", "other"])

        place, members, here = None, [], None
        for batch in batches:
            cell, part, visits = (batch.column(name).to_numpy().astype(np.int64) for name in ("cell", "part", "visits"))
            edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0) | (np.diff(visits) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                some = batch.slice(start, end - start)
                group = some.column("node").to_numpy(), some.column("copies").to_numpy(), _unit(some.column("bytes"))
                if (cell[start], part[start]) != place:
                    if here:
                        yield from rows(here.rest())
                    place, members, here = (cell[start], part[start]), [], None
                if not visits[start]:
                    members.append(group)
                elif members:
                    here = here or Listed(*(np.concatenate(column) for column in zip(*members)))
                    yield from rows(here.meet(*group, some.column("home").to_numpy() == cell[start], similarity))
        if here:
            yield from rows(here.rest())

    return (both.select("cell", "part", "visits", "node", "copies", "home", "bytes").repartition("cell", "part")
            .sortWithinPartitions("cell", "part", "visits").mapInArrow(compared, _FOUND))


def duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links and classes of ``vectors`` (``id`` long, ``vector``) with a cosine of ``similarity`` or more.

    Returns a row for each different pair of id and vector: ``id``, ``links``
    (other rows linked directly), ``component`` (the smallest id that links
    reach, its own included) and ``kept`` (whether that is its own). Every link
    is real; ``recall`` of those at the least similarity are found, and more of
    nearer ones. Equal vectors are always linked. Vectors that are null, zero,
    of another length than most or with null or non-finite components link with
    nothing, and so do rows with a null id, whose component is null.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>").alias("vector")).distinct()
    numbered = F.monotonically_increasing_id()
    nodes = cut(usable(rows).groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("id")))
    nodes = nodes.withColumn("node", numbered)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype("<f4")
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), pa.array([r.tobytes() for r in matrix], pa.binary())],
                                                 ["node", "copies", "bytes"])
    flat = nodes.select("node", "copies", "vector").mapInArrow(packed, "node long, copies long, bytes binary")
    sample = flat.orderBy(F.xxhash64("node")).limit(SAMPLE).select("bytes").toArrow().column("bytes").combine_chunks()
    if not len(sample):
        return rows.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"), F.lit(True).alias("kept"))
    found = cut(_links(flat, fit(_unit(sample), nodes.count(), similarity, recall), similarity))
    classes = components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).join(nodes.select("node", "id"), "node")
    smallest = classes.groupBy("component").agg(F.min("id").alias("smallest"))
    classes = classes.join(smallest, "component").select("node", F.col("smallest").alias("component"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    told = (nodes.join(links, "node", "left").join(classes, "node", "left")
            .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    # Copies of one vector may be very many; adaptive execution splits such a key.
    named = F.col("id").isNotNull()
    return (rows.join(told, "vector", "left")
            .select("id", F.coalesce(F.when(named, F.col("links")), F.lit(0).cast("long")).alias("links"),
                    F.when(named, F.coalesce("component", "id")).alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))
