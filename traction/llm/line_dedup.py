"""Removal of lines that repeat, word for word or nearly, across a corpus.

Lines are compared in lower case without punctuation. Two lines become a
candidate pair if they share one of two kinds of blocks, and a pair is similar
if its edit distance is small:

- Of the six parts of a line, five are equal in order. So a changed, added or
  dropped word is always found, and so is any edit within one part.
- Three of the six blocks of their SimHash over words are equal. This finds long
  lines with a few edits in different places.

Of each connected group of similar lines, the first occurrence stays.
Everything is declared with Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.llm.columns import having, let
from traction.llm.groups import cut, link_groups
from traction.session import new_output_dir

#: Lines are similar if at most this share of the longer one has to be edited.
EDITS = 0.2
#: Parts of a line, of which a key leaves out one. A line of fewer words is parted by characters.
PARTS = 6
#: SimHash counts words of so many letters, as shorter ones are alike in all lines of a language, and needs so many of them.
LETTERS, SKETCHED_WORDS = 4, 12
#: Three counters share a number, with room for two million words each. So a SimHash has 63 bits.
LANES, ROOM = 3, 21
#: Blocks of a SimHash, bits of each, and equal blocks that make a pair. Equal blocks of 30 bits
#: in all are rare among unrelated lines, also if there are hundreds of millions.
BLOCKS, BITS, EQUAL = 6, 10, 3
_BLOCKS = [((1 << BITS) - 1) << i * BITS for i in range(BLOCKS)]
#: Differing bits from which two lines with a common part are not compared, and two with enough equal blocks.
#: Unrelated bits differ in half of all cases, those of similar lines in a fifth at most.
MOST_BITS, MOST_BITS_BESIDE = 23, 13
#: Letters of the pieces in which two lines are compared first.
PIECE = 128
#: What separates words besides spaces, for a character class: all of ASCII and
#: Latin-1 but letters and digits, and the punctuation blocks. Single characters
#: are matched by one look into a table, ranges by a call for each.
MARKS = "".join(f"\\x{c:02X}" for c in range(0xC0) if c != 0x20 and not (c < 0x80 and chr(c).isalnum())) + r"\u2000-\u206F\u3000-\u303F"
#: Removed lines that a join may broadcast.
BROADCAST_LINES = 2_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with a word of ``docs`` (``doc_id``, ``text_hash``, ``text``), by place from 0.

    ``bare`` has a line's words in lower case, joined by single spaces.
    """
    spaced = F.regexp_replace("raw", f"[{MARKS}]+ *", " ")
    bare = F.trim(F.when(F.contains("spaced", F.lit("  ")), F.regexp_replace("spaced", "  +", " ")).otherwise(F.col("spaced")))
    return (docs.select("doc_id", "text_hash", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "raw"))
            .where(F.col("raw").rlike(f"[^ {MARKS}]"))
            .select("doc_id", "text_hash", "line", spaced.alias("spaced"))
            .select("doc_id", "text_hash", "line", bare.alias("bare")).withColumn("node", F.xxhash64("bare")))


def _parts(lines: DataFrame) -> DataFrame:
    """``node``, ``length`` and ``keys``: hashes of lines without one of their parts.

    The parts are laid out for the number of units rounded down to ``grain``,
    and also for a line with one unit less, so that an added word leaves the
    others in place: what follows the gap is counted from the line's end.
    """
    start, after = f"cast(size * i div {PARTS} as int)", f"cast(size - size * (i + 1) div {PARTS} as int)"
    # A larger gap would bring lines together that have little in common.
    keys = f"""flatten(transform(filter(array(n - n % grain, if(n % grain = 0, n - grain, 0)), size -> size > 0), size ->
        transform(filter(sequence(0, {PARTS - 1}), i -> 5 * (n - {start} - {after}) <= 2 * n), i -> if(words < {PARTS},
            xxhash64(i, size, left(bare, {start}), right(bare, {after})),
            xxhash64(i, size, substring_index(bare, ' ', {start}), substring_index(bare, ' ', -{after}))))))"""
    return (lines.withColumn("length", F.length("bare").cast("long"))
            .withColumn("n", F.when(F.col("words") < PARTS, F.col("length")).otherwise(F.col("words")))
            .withColumn("grain", F.greatest(F.lit(1), F.pow(2, F.floor(F.log2(F.col("n") / 8)))).cast("int"))
            .select("node", "length", F.expr(keys).alias("keys")))


def _sketches(lines: DataFrame) -> DataFrame:
    """``node`` and SimHash (``sketch``) over the words of lines with enough words.

    A bit is set if most words' hashes have it.
    """
    mask, half = sum(1 << ROOM * k for k in range(LANES)), ROOM - 1
    sketched = F.col("words").between(SKETCHED_WORDS, (1 << ROOM) - 1)
    words = (lines.select("node", F.explode_outer(F.when(sketched, F.split("bare", " "))).alias("word"))
             .where(F.length("word") >= LETTERS).select("node", F.xxhash64("word").alias("hash")))
    sums = words.groupBy("node").agg(F.count("*").alias("n"), *[
        F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(mask))).alias(f"s{i}") for i in range(ROOM)])
    # With this added, a counter's highest bit tells whether it has more than half of the words.
    sums = sums.where(F.col("n") >= SKETCHED_WORDS).withColumn("more", ((1 << half) - 1 - F.floor(F.col("n") / 2)) * mask)
    bits = F.lit(0).cast("long")
    for i in range(ROOM):
        bits = bits.bitwiseOR(F.shiftright((F.col(f"s{i}") + F.col("more")).bitwiseAND(F.lit(mask << half)), half - i))
    return sums.select("node", bits.alias("sketch"))


def _block_keys(sketch: Column) -> Column:
    """A key for every ``EQUAL`` blocks of a SimHash."""
    masks = [sum(blocks) for blocks in combinations(_BLOCKS, EQUAL)]
    return F.array(*[F.xxhash64(F.lit(mask), sketch.bitwiseAND(F.lit(mask))) for mask in masks])


def _near(a: Column, b: Column) -> Column:
    """Whether length and SimHash of two lines leave room for similarity."""
    other = a[1].bitwiseXOR(b[1])
    same = sum(((other.bitwiseAND(F.lit(block)) == 0).cast("int") for block in _BLOCKS), F.lit(0))
    return (F.abs(a[0] - b[0]) <= EDITS * F.greatest(a[0], b[0])) & F.coalesce(
        F.bit_count(other) < F.when(same < EQUAL, MOST_BITS).otherwise(MOST_BITS_BESIDE), F.lit(True))


def _unlike(v: Column, w: Column) -> Column:
    """Two different lists of words (``v``, ``w``), each from the first difference on."""
    same = F.zip_with(v, w, lambda s, t: s.eqNullSafe(t))
    return let(F.array_position(same, False).cast("int"), lambda at: F.struct(
        F.slice(v, at, F.size(v)).alias("v"), F.slice(w, at, F.size(w)).alias("w")))


def _edits_by_piece(p: Column) -> Column:
    """Edits that lead from ``v`` to ``w`` piece by piece: as many as their distance, or more."""
    n = F.ceil(F.greatest(p["v_size"], p["w_size"]) / PIECE)
    at = lambda c, i: F.floor(i * p[f"{c}_size"] / n).cast("int")
    piece = lambda c, i: F.substring(p[c], at(c, i) + 1, at(c, i + 1) - at(c, i))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), n - 1), F.lit(0), lambda edits, i: edits + F.levenshtein(piece("v", i), piece("w", i)))


def _within(v: Column, w: Column, most: Column) -> Column:
    """Whether at most ``most`` edits lead from the words ``v`` to the words ``w``."""
    edits = F.zip_with(v, w, lambda s, t: F.when(s == t, 0).otherwise(F.levenshtein(s, t)))
    replaced = (F.size(v) == F.size(w)) & (F.aggregate(edits, F.lit(0), lambda n, d: n + d) <= most)
    text = lambda words: F.concat(F.array_join(words, " "), F.when(F.size(words) > 0, " ").otherwise(""))
    sized = lambda p: F.struct(*[p[c].alias(c) for c in "vw"], *[F.length(p[c]).alias(f"{c}_size") for c in "vw"])
    return replaced | let(let(F.struct(text(v).alias("v"), text(w).alias("w")), sized), lambda p: (
        _edits_by_piece(p) <= most) | (F.call_function("levenshtein", p["v"], p["w"], most) >= 0))


def _similar(pairs: DataFrame) -> DataFrame:
    """The ``pairs`` whose lines ``x`` and ``y`` are within the edit limit.

    Words that both begin or end with are left out first: the distance stays
    the same, and its cost grows with the square of what is compared. Edits
    word by word are enough for a yes if words were only replaced, and so are
    edits piece by piece, which spare most long lines the full comparison. All
    of it is one expression, as Spark would compute columns anew wherever a
    filter names them.
    """
    turned = lambda p: F.struct(F.reverse(p["v"]).alias("v"), F.reverse(p["w"]).alias("w"))
    words = F.struct(F.split("x", " ").alias("v"), F.split("y", " ").alias("w"))
    heads = let(let(words, turned), lambda p: _unlike(p["v"], p["w"]))
    middles = let(let(heads, turned), lambda p: _unlike(p["v"], p["w"]))
    return (pairs.withColumn("most", F.floor(EDITS * F.greatest(F.length("x"), F.length("y"))).cast("int"))
            .where("x <> y and abs(length(x) - length(y)) <= most")
            .where(let(middles, lambda p: _within(p["v"], p["w"], F.col("most")))))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with repeated lines taken out of ``text``.

    Adds ``lines_removed``. Occurrences are ordered by ``doc_id`` (null
    first), a hash of the text, and place in the text. Lines without a letter
    or digit always stay. Null texts stay null. Rows that repeat both id and
    text count as one document, and all lose the same lines.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Lines are read several times, and Parquet keeps them as small as the documents are.
    folder = new_output_dir(docs.sparkSession, "lines")
    _lines(texts).write.option("compression", "zstd").parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    lines = found.select("node", "bare").distinct().withColumn("words", F.length("bare") - F.length(F.replace("bare", F.lit(" "), F.lit(""))) + 1)
    place = F.struct("doc_id", "text_hash", "line")
    keyed = cut(_parts(lines).unionByName(_sketches(lines), allowMissingColumns=True))
    # Most keys occur in one line only; the others go on.
    members = keyed.select("node", F.explode(F.coalesce("keys", _block_keys(F.col("sketch")))).alias("key"))
    shared = cut(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    keys = having(members, shared, "key").groupBy("node").agg(F.collect_set("key").alias("keys"))
    named = cut(keys)
    prints = having(keyed.select("node", "length", "sketch"), named.select("node"), "node").groupBy("node").agg(
        F.array(F.max("length"), F.max("sketch")).alias("print"))
    known = cut(having(found, named.select("node"), "node").groupBy("node").agg(F.min("bare").alias("bare")))

    def confirm(pairs: DataFrame) -> DataFrame:
        return _similar(pairs.join(known.select(F.col("node").alias("a"), F.col("bare").alias("x")), "a")
                        .join(known.select(F.col("node").alias("b"), F.col("bare").alias("y")), "b")).select("a", "b")

    linked = link_groups(named.join(prints, "node"), _near, confirm)
    # Most lines occur once and resemble no other; places are compared for the rest only.
    repeated = found.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    classed = cut(repeated.join(linked, "node", "full").select("node", F.coalesce("component", "node").alias("component")))
    places = found.select("doc_id", "text_hash", "line", "node")
    firsts = places.join(classed, "node").groupBy("component").agg(F.min(place).alias("kept"))
    kept = classed.join(firsts, "component").select("node", "kept")
    gone = (places.join(kept, "node").where(place != F.col("kept"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("gone")))

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    gone = cut(gone)
    size = gone.agg(F.sum(F.size("gone"))).first()[0] or 0
    joined = rows.join(F.broadcast(gone) if size <= BROADCAST_LINES else gone, F.expr("id <=> doc_id and hash = text_hash and row.text is not null"), "left")
    rest = let(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: lines[i]), "\n"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(rest)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "lines_removed"],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
