import random
from collections import Counter

import numpy as np

from traction.llm import groups, near_dedup as n


def shingles(text):
    words = text.split()
    width = min(5, len(words))
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def similar(a, b):
    x, y = shingles(a), shingles(b)
    both = sum((x & y).values())
    return both / max(1, sum((x | y).values()))


def classes(texts, linked):
    """Smallest member of each connected class, by plain search."""
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and linked(texts[a], texts[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return label


def corpus():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = []
    for size in (30, 80, 300):
        for _ in range(6):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (1, 2, size // 40 + 1, size // 4):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
    return texts


def test_classes_equal_brute_force(spark):
    texts = dict(enumerate(corpus() + ["one", "one", "one two", "", "", " \n", "a b c d e " * 300, "a b c d e " * 290]))
    got = n.duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    expected = classes(texts, lambda a, b: a == b or bool(a.split()) and similar(a, b) >= 0.8)
    assert {r.doc_id: r.class_id for r in got.collect()} == expected


def test_units_are_weighted_shingles():
    for a, b in (("a b c d e f", "a b c d e g"), ("x " * 20, "x " * 12), ("a b", "a b"), ("a", "b"), ("é ü", "é\tü")):
        assert abs(n.similarity(n.shingle_units(a), n.shingle_units(b)) - similar(a, b)) < 1e-12
    assert len(n.shingle_units(" \n")) == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for size in (4, 60, 3000):
        agree, truth = [], []
        for _ in range(40):
            both, a, b = (rng.integers(0, 2**63, size=k).astype(np.uint64) for k in (size, size // 4, size // 4))
            x, y = n.signature(np.append(both, a)), n.signature(np.append(both, b))
            agree.append((x == y).mean())
            truth.append(size / (size + 2 * (size // 4)))
        assert abs(np.mean(agree) - np.mean(truth)) < 0.02


def test_odd_rows(spark):
    rows = [(None, "p q r s t u", 1), (5, "p q r s t u", 2), (7, None, 3), (7, None, 3), (None, None, 4), (9, "x", 5), (9, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = [tuple(r) for r in n.duplicate_classes(docs).select("doc_id", "keep").collect()]
    assert len(got) == len(rows) and got.count((7, True)) == 2 and got.count((9, True)) == 2
    left = n.without_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == ["", "", "", "p q r s t u", "x"]
    assert n.duplicate_classes(docs.limit(0)).count() == 0 == n.without_duplicates(docs.limit(0)).count()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_different_texts_under_one_id_are_no_duplicates(spark):
    rows = [(1, "one text"), (1, "a text of its own"), (2, "one text"), (0, "third"), (3, "third"), (3, "fourth"), (3, "fourth")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = n.without_duplicates(docs).collect()
    assert sorted(r.text for r in left) == ["a text of its own", "fourth", "one text", "third"]
