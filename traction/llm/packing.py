"""Packing of documents into training sequences by lexical retrieval.

Documents that share rare terms are packed together. The corpus is sorted by
the terms that documents are strong in, those that most share first, so that
related documents meet in a shard wherever they were stored. Each shard has an
inverted index with BM25 weights. These terms and weights come from the whole
corpus. A seed document asks the index for its nearest unused neighbours, which
fill its window one after the other; the one that no longer fits is cut, and its
rest seeds the next window. So only the last window of a shard is padded.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.llm.groups import cut
from traction.llm.tokens import VOCABULARY, encoder

WINDOW = 2048
#: Ends every document.
END = 1
#: A shard is indexed once it has this many documents or tokens.
SHARD_DOCUMENTS, SHARD_TOKENS = 4096, 8_000_000
#: A sequence_id has the slot in the mix from this bit on, below it the shard's
#: partition, and in so many lowest bits the number in the partition.
SLOT_AT, SEQUENCE_BITS = 43, 23
#: A seed asks with its terms of the largest weight.
QUERY_TERMS = 12
K1, B = 1.2, 0.75


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values`` in order; for short arrays more than twice as fast as ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, documents, length = np.zeros(VOCABULARY, np.int64), 0, 0
    for batch in batches:
        for ids in batch["ids"]:
            ids = np.frombuffer(ids, "<u2")
            counts[_distinct(ids)] += 1
            documents, length = documents + 1, length + len(ids)
    terms = np.flatnonzero(counts)
    yield pd.DataFrame({"term": np.append(terms, [-1, -2]), "n": np.append(counts[terms], [documents, length])})


def _weighted(ids: np.ndarray, idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a document and their BM25 weights."""
    term, n = np.unique(ids, return_counts=True)
    return term, idf[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ids) / mean_length))


def _strongest(term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return term[np.argsort(-weight, kind="stable")[:QUERY_TERMS]]


class Index:
    """An inverted index of token arrays with BM25 weights."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        terms, weights = [], []
        for ids in documents:
            term, weight = _weighted(ids, idf, mean_length)
            terms.append(term)
            weights.append(weight)
        # Each document's own terms of the largest weight are its query.
        self.queries = [_strongest(term, weight) for term, weight in zip(terms, weights)]
        owner = np.repeat(np.arange(len(documents)), [len(term) for term in terms])
        term, weight = np.concatenate(terms), np.concatenate(weights)
        order = np.argsort(term, kind="stable")
        self._owner, self._weight = owner[order], weight[order]
        self._start = np.searchsorted(term[order], np.arange(VOCABULARY + 1))
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """The unused documents, those nearest to ``seed`` first; ties in order of place."""
        spans = [slice(self._start[t], self._start[t + 1]) for t in self.queries[seed]]
        score = np.bincount(np.concatenate([self._owner[s] for s in spans]),
                            np.concatenate([self._weight[s] for s in spans]), len(self.unused))
        score = np.where(self.unused, score, -1.0)
        if len(score) > 64:
            near = np.sort(np.argpartition(-score, 32)[:32])
            yield from (int(i) for i in near[np.argsort(-score[near], kind="stable")] if self.unused[i])
        yield from (int(i) for i in np.argsort(-score, kind="stable") if self.unused[i])


def pack_shard(documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of token arrays as document, start, length, sequence and offset.

    Whole windows are cut off long documents first; what is left of each is packed.
    """
    sequence, left = 0, []
    for i, ids in enumerate(documents):
        whole = len(ids) - len(ids) % WINDOW
        for start in range(0, whole, WINDOW):
            yield i, start, WINDOW, sequence, 0
            sequence += 1
        left.append(whole)
    index = Index(documents, idf, mean_length)
    for i, start in enumerate(left):
        index.unused[i] = start < len(documents[i])
    seed, fresh = None, iter(range(len(documents)))
    while True:
        if seed is None:
            seed = next((i for i in fresh if index.unused[i]), None)
            if seed is None:
                return
        index.unused[seed] = False
        offset, rest = 0, None
        for i in _from(seed, index):
            index.unused[i] = False
            start, length = left[i], min(len(documents[i]) - left[i], WINDOW - offset)
            yield i, start, length, sequence, offset
            offset, left[i] = offset + length, start + length
            if left[i] < len(documents[i]):
                rest = i
            if offset == WINDOW:
                break
        sequence, seed = sequence + 1, rest


def _from(seed: int, index: Index) -> Iterator[int]:
    yield seed
    yield from index.neighbours(seed)


class Topics:
    """The terms that documents are strong in, which sort the corpus by topic.

    A document's strong terms are compared in order of how many documents are
    strong in them; a term of very many documents is split by the next ones.
    """

    def __init__(self, frequency: np.ndarray):
        # A term that one document has, or none, brings nobody together and comes last.
        self.rarest = np.argsort(np.where(frequency < 2, np.inf, frequency), kind="stable")
        self.rarity = _places(self.rarest)
        self.rank = np.arange(VOCABULARY)

    def strong(self, ids: np.ndarray) -> np.ndarray:
        """The rarest terms of a document; counting them would cost more than it tells."""
        return self.rarest[_distinct(self.rarity[ids])[:QUERY_TERMS]]

    def route(self, ids: np.ndarray) -> bytes:
        """The ranks of a document's strong terms, upper bytes first, so that bytes sort as the ranks do."""
        return np.sort(self.rank[self.strong(ids)]).astype(">u2").tobytes()


def _places(order: np.ndarray) -> np.ndarray:
    """The place of each term in ``order``."""
    places = np.empty(VOCABULARY, np.uint16)
    places[order] = np.arange(VOCABULARY)
    return places


def _idf(documents: int, frequency: np.ndarray) -> np.ndarray:
    return np.log1p((documents - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)


def _counted(tokens: DataFrame) -> tuple[int, int, np.ndarray]:
    """Documents and ids in ``tokens``, and the documents that have each id: a row for each known id at most."""
    counts = dict(tokens.select("ids").mapInPandas(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    total, length = counts.pop(-1, 0), counts.pop(-2, 0)
    frequency = np.zeros(VOCABULARY)
    frequency[list(counts)] = list(counts.values())
    return total, length, frequency


def _topics(tokens: DataFrame, frequency: np.ndarray) -> Topics:
    """``Topics`` of all ``tokens``, of which ``frequency`` documents have each id."""
    topics = Topics(frequency)

    def strong(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts[topics.strong(np.frombuffer(ids, "<u2"))] += 1
        yield pd.DataFrame({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = tokens.select("ids").mapInPandas(strong, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    common = np.zeros(VOCABULARY, np.int64)
    common[[row.term for row in counts]] = [row.n for row in counts]
    topics.rank = _places(np.argsort(-common, kind="stable"))
    return topics


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) in pieces of sequences of at most ``WINDOW`` tokens.

    A document is the ids of its text, then ``END``; a null text is empty, so
    it is one token. Returns one row per piece: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence, without gaps) and ``ids`` (four bytes per id,
    lower bytes first). Each id lies in one piece; repeated rows are packed each.

    If ``docs`` has a column ``mix_slot``, sequences are numbered in its order: each
    takes the slot of the document that it starts with.

    ``tokenizer_dir`` holds the vocabulary file on every machine; by default
    it is what the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(folder).encode, END.to_bytes(2, "little")
        for batch in batches:
            ids = [encode(text) + end if text else end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), batch.column("slot")], ["doc_id", "ids", "slot"])

    slot = (F.col("mix_slot") if "mix_slot" in docs.columns else F.lit(0)).cast("long").alias("slot")
    tokens = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", slot)
                 .mapInArrow(encoded, "doc_id long, ids binary, slot long"))
    total, length, frequency = _counted(tokens)
    idf, mean_length, topics = _idf(total, frequency), length / max(total, 1), _topics(tokens, frequency)

    @F.pandas_udf("binary")
    def route(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: topics.route(np.frombuffer(x, "<u2")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << SEQUENCE_BITS
        names, documents, slots, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            nonlocal first
            pieces = list(pack_shard(documents, idf, mean_length))
            place = {sequence: slots[i] << SLOT_AT for i, _, _, sequence, offset in pieces if offset == 0}
            rows = [(names[i], start, n, len(documents[i]), place[sequence] + first + sequence, offset,
                     documents[i][start:start + n].astype("<u4").tobytes())
                    for i, start, n, sequence, offset in pieces]
            first += len(place)
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in list(zip(*rows))[:-1]] + [pa.array([row[-1] for row in rows], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for name, ids, slot in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "ids", "slot")]):
                names.append(name)
                slots.append(slot)
                documents.append(np.frombuffer(ids, "<u2"))
                size += len(documents[-1])
                if len(names) >= SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                    yield shard()
                    names, documents, slots, size = [], [], [], 0
        if names:
            yield shard()

    shards = max(1, math.ceil(total / SHARD_DOCUMENTS), math.ceil(length / SHARD_TOKENS))
    # Routes are computed on the way to the shards, so that the encoded texts are stored once.
    routed = tokens.withColumn("route", route("ids")).repartitionByRange(shards, "route", "doc_id")
    return routed.sortWithinPartitions("route", "doc_id").mapInArrow(
        packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
