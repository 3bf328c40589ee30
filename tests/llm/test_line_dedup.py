import random

from pyspark.sql import functions as F

from traction.llm import line_dedup


def run(spark, rows, schema="doc_id long, text string"):
    return line_dedup.dedup_lines(spark.createDataFrame(rows, schema))


def test_first_occurrence_of_equal_lines_stays(spark):
    rows = [(1, "Keep me here.\nunique one"), (2, "keep ME here\n\nunique two\n--\n"), (3, "--\nKEEP: me, here!\nkeep me here"),
            (4, None), (5, ""), (6, "\n\n")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in run(spark, rows).collect()}
    assert got == {1: ("Keep me here.\nunique one", 0), 2: ("\nunique two\n--\n", 1), 3: ("--", 2), 4: (None, 0), 5: ("", 0), 6: ("\n\n", 0)}


def test_near_copies_of_long_lines_go_and_others_stay(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    rows, copies = [], 0
    for i in range(60):
        words = [word() for _ in range(50)]
        rows.append((3 * i, " ".join(words)))
        words[rng.randrange(50)] = word()
        rows.append((3 * i + 1, " ".join(words)))
        rows.append((3 * i + 2, " ".join(words[:25] + [word() for _ in range(25)])))
    got = {r.doc_id: r.lines_removed for r in run(spark, rows).collect()}
    assert all(got[3 * i] == 0 and got[3 * i + 2] == 0 for i in range(60))
    assert sum(got[3 * i + 1] for i in range(60)) >= 58


def test_near_copies_are_found_at_every_length(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    rows, sizes = [], (6, 8, 10, 14, 20, 27, 80)
    for size in sizes:
        for _ in range(40):
            words = [word() for _ in range(size)]
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(size)] = word()
            rows.append((len(rows), " ".join(words)))
    got = {r.doc_id: r.lines_removed for r in run(spark, rows).collect()}
    assert not any(got[i] for i in range(0, len(rows), 2))
    for n, size in enumerate(sizes):
        assert sum(got[80 * n + i] for i in range(1, 80, 2)) >= 34, size


def distance(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_added_dropped_and_replaced_words_against_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7)))
    lines = []
    for size in (8, 15, 27):
        for edit in ("add", "drop", "replace") * 3:
            words = [word() for _ in range(size)]
            at = rng.randrange(size)
            lines += [" ".join(words), " ".join(words[:at] + [word()] * (edit != "drop") + words[at + (edit != "add"):])]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            most = int(line_dedup.EDITS * max(len(lines[i]), len(lines[j])))
            if abs(len(lines[i]) - len(lines[j])) <= most and distance(lines[i], lines[j]) <= most:
                group = [group[j] if g == group[i] else g for g in group]
    got = {r.doc_id: r.lines_removed for r in run(spark, list(enumerate(lines))).collect()}
    assert got == {i: int(group.index(group[i]) != i) for i in range(len(lines))}


def test_pairs_are_similar_by_their_edit_distance(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 6)))
    pairs = [("a b", "a b c"), ("c a b", "a b"), ("a a a a a a", "a a a a a"), ("one", "two")]
    for _ in range(200):
        x = [word() for _ in range(rng.randint(3, 15))]
        y = [w for v in x for w in rng.choice([[v]] * 9 + [[], [word()], [v, word()]])]
        pairs.append((" ".join(x), " ".join(y)))
    pairs = [(i, x, y) for i, (x, y) in enumerate(pairs) if x != y]
    near = {i for i, x, y in pairs if distance(x, y) <= int(line_dedup.EDITS * max(len(x), len(y)))}
    assert 20 < len(near) < len(pairs) - 20
    assert {r.i for r in line_dedup._similar(spark.createDataFrame(pairs, "i int, x string, y string")).collect()} == near


def test_long_lines_are_similar_by_their_edit_distance(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 6)))
    pairs = []
    for i in range(40):
        x = [word() for _ in range(120)]
        at = rng.randrange(20, 80)
        y = x[:at] + [word() for _ in range(i % 20)] + [w for v in x[at:] for w in rng.choice([[v]] * (3 + i % 9) + [[], [word()], [v, word()]])]
        pairs.append((i, " ".join(x), " ".join(y)))
    near = {i for i, x, y in pairs if distance(x, y) <= int(line_dedup.EDITS * max(len(x), len(y)))}
    assert 5 < len(near) < len(pairs) - 5
    assert {r.i for r in line_dedup._similar(spark.createDataFrame(pairs, "i int, x string, y string")).collect()} == near


def test_pieces_are_enough_for_a_near_copy_of_a_very_long_line(spark):
    # Ten thousand words with a word added after every fiftieth.
    x = [f"w{i}" for i in range(10_000)]
    y = [w for i, v in enumerate(x) for w in ([v, "more"] if i % 50 == 0 else [v])]
    pairs = spark.createDataFrame([(" ".join(x), " ".join(y))], "v string, w string").selectExpr(
        "struct(v, w, length(v) as v_size, length(w) as w_size) as p")
    edits = pairs.select(line_dedup._edits_by_piece(F.col("p"))).first()[0]
    assert 200 * len("more ") <= edits <= line_dedup.EDITS * len(" ".join(y))


def test_unrelated_sketches_rarely_share_a_key(spark):
    sketches = spark.range(300_000).select(F.xxhash64("id").bitwiseAND(F.lit((1 << 63) - 1)).alias("sketch"))
    keys = sketches.select(F.explode(line_dedup._block_keys(F.col("sketch"))).alias("key"))
    assert keys.groupBy("key").count().where("count > 1").count() < 3000


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "same line", 1, "x"), (2, "same line", 2, "y"), (2, "same line", 2, "y"), (3, "other", None, None)]
    got = run(spark, rows, "doc_id long, text string, line int, lines_removed string")
    assert got.columns == ["doc_id", "text", "line", "lines_removed"]
    assert sorted((r.doc_id or 0, r.text, r.lines_removed) for r in got.collect()) == [
        (0, "same line", 0), (2, "", 1), (2, "", 1), (3, "other", 0)]
    assert run(spark, []).count() == 0


def test_a_very_long_line(spark):
    line = " ".join(f"w{i}" for i in range(30_000))
    got = {r.doc_id: r.lines_removed for r in run(spark, [(1, line), (2, line + " more"), (3, "short")]).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
