"""Language identification with language-bitmask n-gram filters.

One Bloom filter serves all languages: a slot holds one bit per language
instead of one bit. Looking up an n-gram of four bytes combines the slots of
its hashes and so gives all languages that contain the n-gram at once. A text's
hits are counted per language, corrected for the share that the filter's fill
lets through by chance, and the language with the most hits wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Slots of the filter (a power of two), odd multipliers of its hashes.
SLOT_BITS = 18
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: The most frequent n-grams of a language that its filter holds.
GRAMS = 6000
#: About so many labelled texts of each language are learned from.
SAMPLE = 4000
UNKNOWN = "und"

_ASCII_LETTER = re.compile("[A-Za-z]")


class Model(NamedTuple):
    """``planes[l // 8]`` holds bit ``l % 8`` of language ``l`` for each slot."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray


def grams(text: str) -> np.ndarray:
    """The n-grams of a text in lower case, one for each place, as 32-bit numbers."""
    raw = np.frombuffer(f"\n{text.lower()}\n".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.empty(0, np.uint32)
    return raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    return [codes * np.uint32(factor) >> np.uint32(32 - SLOT_BITS) for factor in HASHES]


def build(known: dict[str, np.ndarray]) -> Model:
    """The filter of the n-grams ``known`` for each language."""
    languages = sorted(known)
    planes = np.zeros(((len(languages) + 7) // 8, 1 << SLOT_BITS), np.uint8)
    for i, language in enumerate(languages):
        for slots in _slots(known[language]):
            planes[i // 8, slots] |= np.uint8(1 << i % 8)
    fill = [np.mean(planes[i // 8] >> np.uint8(i % 8) & 1) for i in range(len(languages))]
    return Model(languages, planes, np.array(fill) ** len(HASHES))


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def predict(model: Model, text: str | None) -> tuple[str, float]:
    """The language of a text, and the corrected share of its n-grams that the language has.

    ``und`` with score 0 stands for a null text, a text without a letter, and
    any text if no language was learned. Equal hits go to the language that
    comes first in the alphabet.
    """
    if text is None or not model.languages or not has_letter(text):
        return UNKNOWN, 0.0
    codes = grams(text)
    if not len(codes):
        return model.languages[0], 0.0
    slots = _slots(codes)
    hits = np.zeros(8 * len(model.planes))
    for p, plane in enumerate(model.planes):
        found = plane[slots[0]]
        for more in slots[1:]:
            found &= plane[more]
        masks = np.bincount(found, minlength=256)
        hits[8 * p:8 * p + 8] = [masks[_WITH_BIT[bit]].sum() for bit in range(8)]
    share = np.maximum((hits[:len(model.languages)] / len(codes) - model.chance) / (1 - model.chance), 0)
    best = int(share.argmax())
    return model.languages[best], float(min(share[best], 1.0))


_WITH_BIT = [np.flatnonzero(np.arange(256) >> bit & 1) for bit in range(8)]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            codes, n = np.unique(np.concatenate([grams(text) for text in texts]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": n})


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn the languages of ``labelled`` (``text``, ``lang``); null texts and labels are left out.

    About ``sample`` texts of each language are read, chosen by a hash of the
    text; the model's size is fixed by the number of languages and ``GRAMS``.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return build({})
    parts = 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(parts, parts * sample // n + 1))])
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share[F.col("lang")])
    found = some.mapInPandas(lambda batches: _counted(batches), "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= GRAMS).select("lang", "gram").toPandas())
    return build({lang: own["gram"].to_numpy().astype(np.uint32) for lang, own in top.groupby("lang")})


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (with a column ``text``) with ``lang_pred`` and ``score`` for each row.

    Only the text is read. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "lang_pred string, score double"

    @F.pandas_udf(kind)
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(shared.value, text) for text in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_guess", guess("text")).withColumns(
        {"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")
