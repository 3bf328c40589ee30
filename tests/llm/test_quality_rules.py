import random
import re

from traction.llm import quality_rules as q

SPACE = re.compile(r"[ \t-\r]+")


def measured(text):
    """The measurements by plain Python, for comparison."""
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if SPACE.sub("", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "\n\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 40, "é é #|# \x0b y\x1cz",
           "one two\none two\r\none two", "\U0001f600 ok " * 3]
    return odd + [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)] + [
        "\n".join(rng.choice(("a b", "c", "", " ")) for _ in range(rng.randrange(9))) for _ in range(20)]


def test_measurements_equal_plain_python(spark):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in q.ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text), text


def test_policies_and_ablations(spark):
    rows = [(1, "too short"), (2, " ".join(f"w{i}" for i in range(30))), (3, "# $ % & |"), (4, "## " * 12), (None, None)]
    entries = q.ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r.doc_id for r in entries.where(q.passes(q.STANDARD)).collect()}
    assert kept == {2}
    effect = {r.rule: (r.failed, r.only) for r in q.ablations(entries, [q.STANDARD]).collect()}
    assert effect["few_words"] == (3, 1 + 0 + 0) or effect["few_words"][0] == 3
    assert effect["symbols"][0] == 2
    for rule, (failed, only) in effect.items():
        without = q.Policy("x", 1, tuple(r for r in q.RULES if r != rule))
        assert only == entries.where(q.passes(without)).count() - len(kept), rule
        assert failed >= only


def test_empty_table(spark):
    assert q.ledger(spark.createDataFrame([], "doc_id long, text string, failed string")).count() == 0
