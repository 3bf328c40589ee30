import re
from itertools import permutations

from traction.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")


def fails(rows, i):
    """The failed filters of row ``i``, by the plain definitions."""
    doc_id, text = rows[i][0], rows[i][1] or ""
    words = WORD.findall(text)
    copied = doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
    return {name for name, bad in zip("ABCDE", [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(re.search("[#$%&*|]", text)), copied]) if bad}


def expected(rows, marks):
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], fails(rows, i)) for i, r in enumerate(rows) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[1] for d in mine) - len(gone), sum(d[1] == {name} for d in mine),
                    sum(marks.get(d[0], (0, 0))[0] == 1 for d in gone), sum(marks.get(d[0], (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_every_order_against_filtering_step_by_step(spark):
    long_text = " ".join(f"word{i}" for i in range(250))
    rows = [(1, long_text, "en"), (2, long_text, "en"), (3, long_text, None), (4, None, "en"), (5, "", ""), (6, "A B C", "de"),
            (7, "a " * 300, "de"), (8, long_text + " | ", "de"), (8, long_text + " | ", "de"), (None, long_text, "en"),
            (9, "x\x0by z\x0c" * 150, "en"), (10, long_text.upper() + "#", "en"), (11, "Ä" * 5, "en"), (12, long_text, "de")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, lang string, part string")
    marks = {1: (1, 0), 2: (1, None), 6: (0, 1), 7: (None, 1), 12: (1, 1), 99: (1, 1)}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()] + [(12, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failed_filters(docs), labels).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected(rows, marks)
    assert len(got) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failed_filters(docs), labels).count() == 0


def test_shapley_weights_of_two_filters():
    # Each filter gets half of what it removes alone and half of what it adds to the other.
    assert filter_audit.shapley_weights(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
