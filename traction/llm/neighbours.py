"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

``build_graph`` links every vector to its nearest others. It starts from blocks
of vectors that lie on the same sides of random planes, and improves the links
by joins of neighbours with their neighbours: a neighbour of my neighbour is
likely mine. ``search`` walks from each query's best vectors so far to the
vectors linked to them until nothing nearer turns up.

The vectors are dealt over shards of bounded size with a graph each, so that a
task can hold one while it searches; a query visits every shard.

Vectors travel as bytes, and numpy multiplies those that meet in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traction.llm.groups import cut

#: Links of a vector, and how many of them (in either direction) join in a round.
LINKS, JOINED = 32, 16
#: Sets of random planes, planes in a set, and vectors in a block.
FORESTS, PLANES, BLOCK = 6, 16, 512
ROUNDS = 3
#: Vectors of a shard at most, about; queries of a block.
SHARD, QUERIES = 50_000, 8192
#: Vectors from which a search starts at least, nearest ones that it keeps, and how many it follows at once.
ENTRIES, POOL, FOLLOWED = 256, 160, 16

_LISTS = "node long, links binary, scores binary"


def _rows(columns: dict[str, list | np.ndarray], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in kinds.items()], list(kinds))


def _lists(node: np.ndarray, links: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_LISTS`` from matrices with a row for each node."""
    return _rows({"node": node, "links": [row.tobytes() for row in links.astype("<i8")],
                  "scores": [row.tobytes() for row in scores.astype("<f4")]},
                 {"node": pa.int64(), "links": pa.binary(), "scores": pa.binary()})


def _best(node: np.ndarray, matrix: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` nearest others of each of a few vectors."""
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    most = min(most, len(node) - 1)
    near = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    return _lists(node, node[near], np.take_along_axis(scores, near, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (array<float>) of the rows of ``vectors`` that can take part.

    Null ids and vectors, vectors with null or non-finite components, zero
    vectors and those of another length than most are left out.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length.length if length else 0))


def _as_bytes(rows: DataFrame, norm: float | None) -> DataFrame:
    """``node`` and ``bytes``: the vector and one more component.

    That component lifts every vector to length ``norm``, so that a long vector
    is not everyone's neighbour; a query's is 0, which leaves its inner
    products as they are.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            rest = 0 if norm is None else np.sqrt(np.maximum(norm**2 - np.square(matrix, dtype=np.float64).sum(1), 0))
            matrix = np.column_stack([matrix, np.broadcast_to(rest, len(matrix))]).astype("<f4")
            yield _rows({"node": batch.column("node").to_numpy(), "bytes": [row.tobytes() for row in matrix]},
                        {"node": pa.int64(), "bytes": pa.binary()})
    return rows.select("node", "vector").mapInArrow(packed, "node long, bytes binary")


def _merged(lists: DataFrame, most: int) -> DataFrame:
    """One row per node with the best ``most`` of its links in all rows of ``lists``."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_links, out_scores = [], []
            for links, scores in zip(batch.column("links").to_pylist(), batch.column("scores").to_pylist()):
                links, scores = np.frombuffer(b"".join(links), "<i8"), np.frombuffer(b"".join(scores), "<f4")
                links, first = np.unique(links, return_index=True)
                order = np.argsort(-scores[first], kind="stable")[:most]
                out_links.append(links[order].tobytes())
                out_scores.append(scores[first][order].tobytes())
            yield _rows({"node": batch.column("node"), "links": out_links, "scores": out_scores},
                        {"node": pa.int64(), "links": pa.binary(), "scores": pa.binary()})
    return lists.groupBy("node").agg(F.collect_list("links").alias("links"), F.collect_list("scores").alias("scores")).mapInArrow(merged, _LISTS)


def _blocks(vectors: DataFrame, seed: int) -> DataFrame:
    """Links within blocks of a shard's vectors that lie on the same sides of random planes."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), "<f4").reshape(batch.num_rows, -1)
            planes = np.random.default_rng(seed).standard_normal((FORESTS, matrix.shape[1], PLANES))
            for forest in range(FORESTS):
                code = (matrix @ planes[forest] > 0) @ (1 << np.arange(PLANES))
                code += (batch.column("shard").to_numpy() * FORESTS + forest) << PLANES
                yield _rows({"code": code, "node": batch.column("node"), "bytes": batch.column("bytes")},
                            {"code": pa.int64(), "node": pa.int64(), "bytes": pa.binary()})

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []

        def block(rows: list) -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                yield _best(np.array([row[1] for row in rows]), np.stack([np.frombuffer(row[2], "<f4") for row in rows]), LINKS)

        for batch in batches:
            for row in zip(*[batch.column(name).to_pylist() for name in ("code", "node", "bytes")]):
                if len(held) == BLOCK or held and row[0] >> PLANES != held[0][0] >> PLANES:
                    yield from block(held)
                    held = []
                held.append(row)
        yield from block(held)

    return (vectors.mapInArrow(coded, "code long, node long, bytes binary")
            .repartitionByRange("code", "node").sortWithinPartitions("code", "node").mapInArrow(linked, _LISTS))


def _unpacked(lists: DataFrame, most: int) -> DataFrame:
    """``node``, ``link`` and ``score`` for the first ``most`` links of each node."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x, "<i8")[:most] for x in batch.column("links").to_pylist()]
            scores = [np.frombuffer(x, "<f4")[:most] for x in batch.column("scores").to_pylist()]
            if links:
                yield _rows({"node": np.repeat(batch.column("node").to_numpy(), [len(x) for x in links]),
                             "link": np.concatenate(links), "score": np.concatenate(scores)},
                            {"node": pa.int64(), "link": pa.int64(), "score": pa.float32()})
    return lists.mapInArrow(rows, "node long, link long, score float")


def _improved(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """One round: all that are linked with a node, in either direction, meet there.

    Of the nodes that link to one vector only the nearest ``JOINED`` invite it,
    so a vector that is near very many doesn't multiply.
    """
    edges = _unpacked(graph, JOINED)
    nearest = Window.partitionBy("link").orderBy(F.desc("score"), "node")
    edges = edges.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= JOINED).select("node", "link")
    meets = edges.unionByName(edges.select(F.col("link").alias("node"), F.col("node").alias("link"))).distinct()

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, raw in zip(batch.column("ids").to_pylist(), batch.column("raw").to_pylist()):
                if len(ids) > 1:
                    yield _best(np.array(ids), np.frombuffer(b"".join(raw), "<f4").reshape(len(ids), -1), JOINED // 2)

    guests = meets.join(vectors.select(F.col("node").alias("link"), "bytes"), "link").groupBy("node").agg(
        F.collect_list("link").alias("ids"), F.collect_list("bytes").alias("raw"))
    return _merged(graph.unionByName(guests.select("ids", "raw").mapInArrow(met, _LISTS)), LINKS)


def build_graph(vectors: DataFrame, rounds: int = ROUNDS, seed: int = 7) -> DataFrame:
    """The nearest found neighbours of each of ``vectors`` (``shard``, ``node``, ``bytes``; stored) in its shard."""
    graph = cut(_merged(_blocks(vectors, seed), LINKS))
    for _ in range(rounds):
        graph = cut(_improved(graph, vectors))
    return graph


class Graph:
    """The linked vectors of one shard, in memory."""

    def __init__(self, nodes: pa.Table):
        order = np.argsort(nodes.column("node").to_numpy())
        self.ids = nodes.column("node").to_numpy()[order]
        self._matrix = np.frombuffer(b"".join(nodes.column("bytes").to_pylist()), "<f4").reshape(len(order), -1)[order]
        lists = [np.frombuffer(x or b"", "<i8") for x in nodes.column("links").to_pylist()]
        lists = [np.searchsorted(self.ids, lists[i]) for i in order]
        # A walk can follow a link in both directions.
        a, b = np.repeat(np.arange(len(order)), [len(x) for x in lists]), np.concatenate(lists)
        a, b = np.append(a, b), np.append(b, a)
        self._links = np.split(b[np.argsort(a, kind="stable")], np.cumsum(np.bincount(a, minlength=len(order)))[:-1])
        # Every vector is an entry or linked with one, so a group that no link leaves is entered too.
        entries, near = [], np.zeros(len(order), bool)
        for i in np.random.default_rng(len(order)).permutation(len(order)):
            if len(entries) < ENTRIES or not near[i]:
                entries.append(i)
                near[self._links[i]] = True
        self._entries = np.array(entries)

    def search(self, query: np.ndarray) -> np.ndarray:
        """The ids of the best ``POOL`` vectors on greedy walks from the entries.

        Each step follows the links of the best vectors not yet followed; it
        ends when all that are in the pool have been.
        """
        seen, followed = np.zeros(len(self.ids), bool), np.zeros(len(self.ids), bool)
        pool, scores, reached = np.empty(0, int), np.empty(0, np.float32), self._entries
        while True:
            seen[reached] = True
            pool, scores = np.append(pool, reached), np.append(scores, self._matrix[reached] @ query)
            if len(pool) > POOL:
                best = np.argpartition(-scores, POOL)[:POOL]
                pool, scores = pool[best], scores[best]
            open_ = np.flatnonzero(~followed[pool])
            if not len(open_):
                return self.ids[pool]
            coming = pool[open_[np.argsort(-scores[open_])[:FOLLOWED]]]
            followed[coming] = True
            reached = np.unique(np.concatenate([self._links[i] for i in coming]))
            reached = reached[~seen[reached]]


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query`` and ``link``: the nearest vectors found for each of ``queries`` (``query``, ``bytes``).

    A block of queries meets one shard of the graph in each task; a shard and
    a block have a fixed size at most.
    """
    blocks = max(8, queries.count() // QUERIES)
    index = (vectors.join(graph.select("node", "links"), "node", "left")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    shards = vectors.agg(F.max("shard")).first()[0] or 0
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards))))

    def walk(nodes: pa.Table, some: pa.Table) -> pa.Table:
        found = []
        if nodes.num_rows and some.num_rows:
            shard = Graph(nodes)
            found = [shard.search(np.frombuffer(query, "<f4")) for query in some.column("bytes").to_pylist()]
        return pa.table({
            "query": np.repeat(some.column("query").to_numpy(), [len(x) for x in found]) if found else pa.array([], pa.int64()),
            "link": np.concatenate(found) if found else pa.array([], pa.int64())})

    return index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(walk, "query long, link long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest others of each row of ``vectors`` (``id``, ``vector``) for which ``is_query`` holds.

    Nearness is the inner product of the vectors in double precision. Returns
    ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``id`` and
    ``score``. Rows that ``usable`` leaves out take no part. Equal vectors are
    indexed once, and a result lists the smallest ids among them.
    """
    rows = cut(usable(vectors).distinct())
    copy = Window.partitionBy("vector").orderBy("id")
    # The query itself may be among the copies, so one more than k is enough.
    copies = cut(rows.withColumn("place", F.row_number().over(copy)).where(F.col("place") <= k + 1)
                 .withColumn("node", F.min("id").over(Window.partitionBy("vector"))))
    nodes = copies.where("id = node")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    norm = nodes.agg(F.max(square)).first()[0] or 0.0
    shards = nodes.count() // SHARD + 1
    indexed = cut(_as_bytes(nodes, norm**0.5).withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")))
    asked = cut(rows.where(is_query).join(nodes.select("vector", "node"), "vector").select("id", "node", "vector"))
    queries = _as_bytes(asked.select("node", "vector").distinct(), None).withColumnRenamed("node", "query")
    found = search(build_graph(indexed), indexed, queries)

    near = (asked.select(F.col("id").alias("query_id"), F.col("node").alias("query"), F.col("vector").alias("q"))
            .join(found, "query").join(copies.select(F.col("node").alias("link"), "id", "vector"), "link").where("id <> query_id"))
    score = F.aggregate(F.zip_with("q", "vector", lambda a, b: a.cast("double") * b.cast("double")),
                        F.lit(0.0), lambda total, x: total + x)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.select("query_id", "id", score.alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
