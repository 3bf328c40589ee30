import numpy as np
import pytest

from traction.llm import vector_dedup


def brute_force(ids, matrix, similarity=0.95):
    unit = matrix.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= similarity
    component = np.array(ids)
    while True:
        smallest = np.where(near, component, np.iinfo(np.int64).max).min(1)
        if (smallest == component).all():
            return dict(zip(ids, zip(near.sum(1) - 1, component)))
        component = smallest


@pytest.mark.parametrize("part", [100, 4096])
def test_links_and_classes_of_a_brute_force_comparison(spark, monkeypatch, part):
    monkeypatch.setattr(vector_dedup, "PART", part)
    rng = np.random.default_rng(4)
    groups = [1] * 1500 + [2] * 60 + [5] * 40 + [60] * 3 + [700]
    centres = np.repeat(rng.standard_normal((len(groups), 24)), groups, axis=0)
    # Within a group some pairs are linked only through others.
    matrix = (centres + 0.13 * rng.standard_normal(centres.shape)).astype(np.float32)
    matrix[-50:] = matrix[-1]
    matrix *= rng.uniform(0.1, 10, (len(matrix), 1)).astype(np.float32).round(1)
    ids = rng.permutation(len(matrix)).tolist()
    expected = brute_force(ids, matrix)
    rows = spark.createDataFrame(list(zip(ids, matrix.tolist())), "id long, vector array<float>")
    got = {r.id: (r.links, r.component) for r in vector_dedup.duplicate_vectors(rows).collect()}
    assert set(got) == set(expected)
    total, found = (sum(r[0] for r in some.values()) for some in (expected, got))
    assert 0.99 * total <= found <= total and found % 2 == 0
    assert all(got[i][0] <= expected[i][0] for i in ids)
    assert np.mean([got[i] == expected[i] for i in ids]) > 0.9
    assert np.mean([got[i][1] == expected[i][1] for i in ids]) > 0.99


def test_visits_are_all_cells_within_reach():
    rng = np.random.default_rng(2)
    sample = rng.standard_normal((2000, 10))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    books = vector_dedup.fit(sample, 3000)
    rows, cells = books.visits(sample[:50])
    every = np.arange(len(books.halves[0]) * len(books.halves[1]))
    for i in range(50):
        near = every[books.beyond(np.repeat(sample[i:i + 1], len(every), axis=0), every) <= books.reach]
        assert sorted(cells[rows == i]) == sorted(near) and books.home(sample[i:i + 1])[0] in near


def test_copies_and_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [2.0, 0.1]), (1, [0.0, 1.0]), (6, None), (7, [0.0, 0.0]),
            (8, [nan, 1.0]), (9, [inf, 0.0]), (10, [None, 1.0]), (11, [1.0]), (12, []), (None, [1.0, 0.0]), (13, [1e30, 0.0]), (14, [1e-30, 0.0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "id long, vector array<float>, links int")
    got = {r.id: tuple(r)[1:] for r in vector_dedup.duplicate_vectors(docs).collect()}
    assert len(got) == 14 and got[3] == (4, 3, True) and got[None] == (0, None, True)
    assert [got[i] for i in (4, 5, 13, 14)] == [(4, 3, False)] * 4
    assert all(got[i] == (0, i, True) for i in (1, 6, 7, 8, 9, 10, 11, 12))
    assert vector_dedup.duplicate_vectors(docs.limit(0)).count() == 0
    assert [tuple(r) for r in vector_dedup.duplicate_vectors(docs.where("id = 5")).collect()] == [(5, 0, 5, True)]
