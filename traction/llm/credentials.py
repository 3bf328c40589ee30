"""Secret scans that link the parts of a credential.

Some secrets show by their form alone. Others, a random string or an
endpoint, mean little by themselves but much beside their complement. A scan
of the texts finds both kinds of parts; an interval join then pairs access
identifiers, secrets and endpoints that lie within one scope of each other,
and only weak parts that found a partner are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.llm.groups import cut

#: Parts within so many characters of each other belong together.
SCOPE = 400

#: Kinds that are reported wherever they occur, in the order in which spans
#: with the same start are listed; weak kinds follow.
STRONG = ("assign", "access", "hex")
WEAK = ("identifier", "random", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""\b(?:client|account|user|tenant)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", re.I | re.A)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}", re.A)
_ENDPOINT = re.compile(r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}", re.I | re.A)

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_RUNS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_WORDS = bytes(120 if chr(b).isalnum() and b < 128 or chr(b) in "+/_-" else 32 for b in range(256))


def find(text: str) -> list[tuple[str, int, int]]:
    """All parts in a text as kind, start and end in characters, unordered.

    Cheap tests for what a pattern can't do without come first, since few
    texts have any part.
    """
    out, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        out += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    raw = text.encode("utf-8", "replace")
    if b"x" * 20 in raw.translate(_WORDS):
        if b"x" * 24 in raw.translate(_RUNS):
            out += [("hex", *m.span()) for m in _HEX.finditer(text)]
        out += [("random", *m.span()) for m in _RANDOM.finditer(text)]
    if "://" in text:
        out += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    if "id" in lower or "name" in lower:
        if ":" in text or "=" in text:
            out += [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
    return out


_PARTS = "array<struct<kind:string,start:long,end:long>>"


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        parts = [find(text) if text else [] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
            [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in parts], kind)], ["doc_id", "parts"])


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``strong`` and ``linked``.

    ``strong`` has the parts that are secrets by their form. ``linked`` has the
    weak parts with a complement within ``scope`` characters: a secret
    (``assign``, ``hex`` or ``random``) and an identifier (``access`` or
    ``identifier``) or ``endpoint``. Parts that overlap are not complements,
    and a weak part inside a strong one is left out. Both are arrays of
    ``kind``, ``start`` and ``end`` in code points. A null text has no part.
    """
    found = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _scanned(batches), f"doc_id long, parts {_PARTS}").withColumn("row", F.monotonically_increasing_id()))
    strong = F.filter("parts", lambda p: p.kind.isin(*STRONG))
    # A weak part needs company, and parts of strong kinds alone add nothing.
    mixed = found.where((F.size("parts") > 1) & (F.size(strong) < F.size("parts")))
    parts = mixed.select("row", F.explode("parts").alias("p")).select(
        "row", "p.*", F.col("p.kind").isin("assign", "hex", "random").alias("secret"))
    # Parts of a kind don't overlap, so a cell and its neighbours hold a bounded number of them.
    left = parts.where(F.col("kind").isin(*WEAK)).withColumn("cell", F.explode(F.sequence(
        F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope)))).alias("x")
    right = parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)))).alias("y")
    paired = left.join(right, F.expr(
        f"x.row = y.row and x.cell = y.cell and x.secret <> y.secret and (x.end <= y.start and y.start - x.end <= {scope} "
        f"or y.end <= x.start and x.start - y.end <= {scope})")).select("x.row", "x.kind", "x.start", "x.end").distinct()
    inside = parts.where(F.col("kind").isin(*STRONG)).alias("s")
    paired = paired.alias("x").join(inside, F.expr("x.row = s.row and x.start < s.end and s.start < x.end"), "left_anti")
    links = paired.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    return found.join(links, "row", "left").select(
        "doc_id", strong.alias("strong"), F.coalesce("linked", F.array().cast(_PARTS)).alias("linked"))


def span_list(parts: Column) -> Column:
    """``kind:start:end`` of each part, by start and then in the order of kinds, joined by commas."""
    order = F.array(*[F.lit(kind) for kind in STRONG + WEAK])
    ordered = F.array_sort(F.transform(parts, lambda p: F.struct(
        p.start.alias("start"), F.array_position(order, p.kind).alias("place"), p.end.alias("end"), p.kind.alias("kind"))))
    return F.array_join(F.transform(ordered, lambda p: F.concat_ws(":", p.kind, p.start.cast("string"), p.end.cast("string"))), ",")


def report(scanned: DataFrame) -> DataFrame:
    """Counts, the digest of the strong spans, and the list of all spans of each document."""
    count = lambda kind: F.size(F.filter("strong", lambda p: p.kind == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id", *[count(kind) for kind in STRONG], F.sha2(span_list(F.col("strong")), 256).alias("base_sha256"),
        span_list(F.concat("strong", "linked")).alias("spans"))
