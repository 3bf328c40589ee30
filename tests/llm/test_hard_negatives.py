import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from traction.llm import hard_negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(ids, labels, matrix, anchors):
    whole = np.floor(256 * np.asarray(matrix, np.float64)).astype(np.int64)
    ids, labels, out = np.asarray(ids), np.asarray(labels), []
    for a in anchors:
        scores = whole @ whole[np.flatnonzero(ids == a)[0]]
        order = np.lexsort((ids, -scores))
        label = labels[ids == a][0]
        for p in [i for i in order if labels[i] == label and ids[i] != a][:5]:
            near = [i for i in order if labels[i] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            out += [(a, ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [64, 4096])
def test_all_results_of_a_brute_force_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(hard_negatives, "CHUNK", chunk)
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((1500, 12)) * rng.lognormal(0, 1, 1500)[:, None]
    # A large group of near copies of one row, under all labels, and many ties.
    matrix[:500] = matrix[0] + 0.01 * rng.standard_normal((500, 12))
    matrix[500:560] = np.round(matrix[500:560])
    ids, labels = rng.permutation(1500), rng.integers(0, 4, 1500)
    frame = pd.DataFrame({"id": ids, "label": labels, "vector": matrix.tolist()})
    rows = spark.createDataFrame(frame, "id long, label int, vector array<double>")
    got = hard_negatives.mine(rows, F.col("id") % 20 == 0).select(COLUMNS).collect()
    expected = brute_force(ids, labels, matrix, range(0, 1500, 20))
    assert len(expected) > 1000 and sorted(map(tuple, got)) == expected


def test_sorted_lists_leave_out_only_rows_that_cannot_reach_the_score():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 6))
    # As in a bucket, lengths are similar.
    matrix = np.floor(1000 * rng.uniform(0.9, 1, (3000, 1)) * matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    chunk = hard_negatives.Chunk(np.arange(3000), np.zeros(3000), matrix)
    fewer = 0
    for anchor in matrix[:100]:
        scores = matrix @ anchor
        least = np.sort(scores)[-5]
        places = chunk.feasible(anchor, least)
        fewer += len(places) < 1500
        assert set(np.flatnonzero(scores >= least)) <= set(places)
    assert fewer > 50


def test_rows_that_take_no_part_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.5, 0.0]), (3, 2, [0.5, 0.5]), (3, 2, [0.5, 0.5]), (4, None, [0.5, 0.0]),
            (5, 2, None), (6, 2, [nan, 0.5]), (7, 2, [inf, 0.0]), (8, 2, [None, 0.5]), (9, 2, [0.5]), (None, 2, [0.5, 0.0]),
            (10, 2, [0.0, 0.0]), (11, 2, [1e9, 0.0]), (12, 2, [0.95, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, chunk string")
    got = hard_negatives.mine(frame, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got] == [(0, 1, 1, 2), (0, 1, 2, 3)]
    assert (got[0].positive_score, got[0].negative_score) == (256 * 256, 256 * 128)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(frame.where("id = 0"), F.lit(True)).count() == 0
