import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from traction.llm import jobs, language_id, neighbours


def test_languages_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_language(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert len(rows) > 1000 and (rows.lang_pred == rows.lang).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_texts_without_a_language(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language_id.train(known)
    assert model.languages == ["de", "en"]
    rows = [("the dog",), (None,), ("",), ("123 --",), ("и",), ("UND DIE",)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "text string, score string")
    got = language_id.identify(docs, model).collect()
    assert [r.lang_pred for r in got] == ["en", "und", "und", "und", "de", "de"]
    assert [r.score > 0 for r in got] == [True, False, False, False, False, True]
    empty = language_id.train(known.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_more_languages_than_bits_in_a_byte():
    known = {f"l{i:02}": np.arange(1000 * i, 1000 * i + 200, dtype=np.uint32) for i in range(19)}
    model = language_id.build(known)
    assert model.planes.shape[0] == 3 and (model.chance < 0.01).all()
    for i, name in enumerate(model.languages):
        slots = language_id._slots(known[name])
        found = model.planes[i // 8, slots[0]] & model.planes[i // 8, slots[1]] & model.planes[i // 8, slots[2]]
        assert (found >> i % 8 & 1).all()


def brute_force(rows, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(np.float64(rows[q]), np.float64(v))), i) for i, v in rows.items() if i != q)
        out[q] = [i for _, i in scores[:k]]
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 24))
    rows = {i: (centres[i % 30] + 0.6 * rng.standard_normal(24)).astype(np.float32) * (1 + i % 3) for i in range(3000)}
    frame = pd.DataFrame({"id": list(rows), "vector": [v.tolist() for v in rows.values()]})
    got = neighbours.nearest(spark.createDataFrame(frame, "id long, vector array<float>"), F.col("id") % 50 == 0, 10).toPandas()
    expected = brute_force(rows, range(0, 3000, 50), 10)
    found = got.sort_values("rank").groupby("query_id")["id"].apply(list).to_dict()
    assert set(found) == set(expected) and all(len(v) == 10 for v in found.values())
    assert np.mean([len(set(found[q]) & set(expected[q])) / 10 for q in expected]) > 0.95
    r = got.iloc[0]
    assert abs(r.score - np.dot(np.float64(rows[r.query_id]), np.float64(rows[r["id"]]))) < 1e-9


@pytest.mark.parametrize("groups,size", [(400, 50), (200, 100), (200, 200)])
def test_groups_that_no_link_leaves_are_found(groups, size):
    rng = np.random.default_rng(6)
    matrix = np.repeat(rng.standard_normal((groups, 32)), size, axis=0) + 0.05 * rng.standard_normal((groups * size, 32))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype("<f4")
    links = []
    for start in range(0, len(matrix), size):
        scores = matrix[start:start + size] @ matrix[start:start + size].T
        np.fill_diagonal(scores, -1)
        links += [(start + row).astype("<i8").tobytes() for row in np.argsort(-scores, axis=1)[:, :neighbours.LINKS]]
    graph = neighbours.Graph(pa.table({"node": np.arange(len(matrix)), "bytes": [row.tobytes() for row in matrix], "links": links}))
    recall = []
    for query in range(0, len(matrix), 199):
        best = np.argsort(-(matrix @ matrix[query]))[:20]
        recall.append(np.isin(best, graph.search(matrix[query])).mean())
    assert np.mean(recall) > 0.95


def test_vectors_that_take_no_part_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [1.0, 0.0]), (9, [1.0, 0.0]), (10, [0.5, 0.5])]
    docs = spark.createDataFrame(rows, "id long, vector array<double>")
    got = neighbours.nearest(docs, F.col("id") % 2 == 0, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.id) for r in got] == [
        (0, 1, 1), (0, 2, 9), (0, 3, 10), (2, 1, 10), (2, 2, 0), (2, 3, 1), (10, 1, 0), (10, 2, 1), (10, 3, 2)]
    assert neighbours.nearest(docs.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(docs.where("id = 0"), F.lit(True)).count() == 0
