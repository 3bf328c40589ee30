import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from traction.llm import mixing, packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioutnrs") for _ in range(rng.randrange(1, 9)))
    spaces = [" ", " ", " ", " ", "  ", "\n", " \n", "\n ", "\t", " ", ". ", ",", "'s "]
    return ["", None, " ", "a", " a ", "don't  stop", "<|endoftext|> x", "a <|endoftext|><|endoftext|>\n b<|endoftext|>", "été 世界 \U0001f600", "x" * 5000, " " * 50] + [
        "".join(word() + rng.choice(spaces) for _ in range(rng.choice((5, 300, 3000)))) for _ in range(60)] + [
        " ".join(word() for _ in range(400)) for _ in range(60)]


def reference_ids(text):
    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return bpe.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_plain_tokenizer():
    encoder = tokens.Encoder(FOLDER)
    for _ in range(2):  # the second time with the same encoder
        for text in filter(None, texts()):
            assert np.frombuffer(encoder.encode(text), "<u2").tolist() == reference_ids(text), text[:80]


def test_every_id_is_packed_once_and_windows_are_full(spark):
    rows = list(enumerate(texts())) + [(None, "no id"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    pieces = packing.pack_documents(docs).collect()
    sequences, documents = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.length > 0 and p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
        documents.setdefault(p.doc_id, []).append(p)
    sizes = sorted(sequences.values())
    assert sizes[-1] <= packing.WINDOW and all(size == packing.WINDOW for size in sizes[1:])
    for doc_id, text in enumerate(texts()):
        if doc_id == 3:
            continue
        own = sorted(documents[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(reference_ids(text) + [packing.END], "<u4").tobytes()
        assert own[0].start == 0 and all(a.start + a.length == b.start for a, b in zip(own, own[1:]))
        assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}
    assert len(documents[3]) == 2 and sum(p.length for p in documents[None]) == len(reference_ids("no id")) + 1


def test_neighbours_share_rare_terms():
    rng = np.random.default_rng(4)
    topics = [rng.choice(2000, 60, replace=False) + 100 + 2000 * t for t in range(8)]
    documents = [rng.choice(topics[i % 8], 200).astype("<u2") for i in range(80)]
    frequency = np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=packing.VOCABULARY)
    index = packing.Index(documents, np.log1p(80 / (frequency + 0.5)), 200)
    index.unused[11] = False
    near = []
    for i in index.neighbours(3):
        near.append(i)
        index.unused[i] = False
    assert sorted(near) == [i for i in range(80) if i != 11]
    assert {i % 8 for i in near[:9]} == {3}


def test_related_documents_meet_from_anywhere(spark):
    rng = random.Random(9)
    topics = [["".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(5)) for _ in range(12)] for _ in range(40)]
    rows = [(80 * part + t, " ".join(rng.choice(topics[t]) for _ in range(150))) for part in range(2) for t in range(40)]
    docs = spark.createDataFrame(rows[:40], "doc_id long, text string").coalesce(1).union(
        spark.createDataFrame(rows[40:], "doc_id long, text string").coalesce(1))
    held = {}
    for p in packing.pack_documents(docs).collect():
        held.setdefault(p.doc_id, set()).add(p.sequence_id)
    assert sum(bool(held[t] & held[80 + t]) for t in range(40)) >= 30


@pytest.mark.parametrize("mixed", [False, True])
def test_two_related_documents_share_a_shard_of_a_large_corpus(spark, mixed):
    rng = random.Random(6)
    vocabulary = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).get_vocab()
    words = sorted(w[1:] for w in vocabulary if len(w) > 4 and w[0] == "\u0120" and w[1:].isascii() and w[1:].isalpha() and w[1:].islower())
    rng.shuffle(words)
    common, rare = words[:300], words[300:]
    rows = [(i, " ".join(rng.choices(common, k=30))) for i in range(13_000)]
    for t in range(60):
        for i in (t, 12_000 + t):
            rows[i] = (i, " ".join([""] + rng.choices(common, k=30) + rare[14 * t:14 * t + 14]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("web"))
    pieces = corpus_pipeline.pack_sequences(spark, docs, "") if mixed else packing.pack_documents(docs)
    held = {}
    for p in pieces.select("doc_id", "sequence_id").collect():
        held.setdefault(p.doc_id, set()).add(p.sequence_id % (1 << packing.SLOT_AT) >> packing.SEQUENCE_BITS)
    assert len(set.union(*held.values())) == 4
    assert sum(held[t] == held[12_000 + t] for t in range(60)) >= 58


def test_sequences_follow_the_mix_over_several_files(spark, tmp_path):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("aeioutnrs") for _ in range(4))
    rows = [(i, " ".join(word() for _ in range(900)), "small" if i % 5 == 0 else "large") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixing.in_mixed_order(docs).repartition(4).write.parquet(str(tmp_path / "docs"))
    weights = {"small": 1.0, "large": 1.0}
    mixed = mixing.mix(spark.read.parquet(str(tmp_path / "docs")), weights)
    pieces = sorted(packing.pack_documents(mixed).collect(), key=lambda p: (p.sequence_id, p.offset))
    first = pieces[:len(pieces) // 4]
    share = sum(p.length for p in first if p.doc_id % 5 == 0) / sum(p.length for p in first)
    assert share > 0.35  # half by weight, a fifth by size


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
