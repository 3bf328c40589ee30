"""Chat formatting of typed content parts.

A message is a list of parts: text, image, audio or document. Each part is
rendered by its type; what is not text becomes a placeholder, and its
reference and the number of tokens that it expands to go to the conversation's
attachments, in the order of the placeholders.

The template marks a turn as ``<|turn|>role<|text|>...<|end|>``. In roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can end a
turn or fake one, and ``unescape`` gives every text back exactly. A ``|`` that
starts a text has a backslash too, as the part before may end in ``<``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Types of parts whose placeholder has their name: words other than the template's own marks.
NAMED = r"^(?!(turn|text|end)$)[A-Za-z0-9_]+\z"

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

#: Tokens of an image tile of 28 x 28 pixels, a second of audio, a page.
TILE_PIXELS, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _joined(text: Column) -> Column:
    """``escape(text)``, safe after any other part."""
    return F.regexp_replace(escape(text), r"^\|", r"\\|")


def text_part(text: Column) -> Column:
    """A single part that holds ``text``."""
    return F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]).cast(PART)


def _tokens(part: Column) -> Column:
    """Tokens that a part other than text expands to; none if its size is unknown."""
    tiles = F.ceil(part.width / TILE_PIXELS) * F.ceil(part.height / TILE_PIXELS)
    return F.coalesce(F.when(part.type == "image", tiles).when(part.type == "audio", F.ceil(part.seconds * AUDIO_TOKENS))
                      .when(part.type == "document", part.pages * PAGE_TOKENS), F.lit(0)).cast("long")


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``: array of ``PART``).

    * ``formatted``: all turns in order of ``turn``; turns that share a number
      follow each other by role and text, repeated ones stay.
    * ``loss``: for each turn the ``start`` and ``length``, in characters of
      the turn's own string, of what the model learns; zero unless the
      assistant speaks. A turn's string ends before ``<|end|>``.
    * ``attachments``: ``turn``, ``type``, ``ref`` and ``tokens`` of each
      placeholder in order; ``expanded_tokens`` is their sum.

    A null role, text or list of parts is empty; a part of unknown type is a
    placeholder without tokens, named ``unknown`` unless its type is a plain word. Rows with a null ``conv_id`` form one
    conversation.
    """
    is_text = lambda p: F.coalesce(p.type == "text", F.lit(False))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = F.array_join(F.transform(parts, lambda p: F.when(is_text(p), _joined(F.coalesce(p.text, F.lit(""))))
                                    .when(p.type.rlike(NAMED), F.concat(F.lit("<|"), p.type, F.lit("|>")))
                                    .otherwise(F.lit("<|unknown|>"))), "")
    files = F.transform(F.filter(parts, lambda p: ~is_text(p)), lambda p: F.struct(
        p.type.alias("type"), p.ref.alias("ref"), _tokens(p).alias("tokens")))
    turns = messages.select("conv_id", "turn", "role", head.alias("head"), body.alias("body"), files.alias("files"))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    row = F.struct("turn", F.concat("head", "body").alias("string"),
                   F.when(learned, F.length("head")).otherwise(0).alias("start"),
                   F.when(learned, F.length("body")).otherwise(0).alias("length"), "files")
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(t.files, lambda f: F.struct(
        t.turn.alias("turn"), f.type.alias("type"), f.ref.alias("ref"), f.tokens.alias("tokens")))))
    return chats.select(
        "conv_id", F.concat(F.array_join("turns.string", END), F.lit(END)).alias("formatted"),
        F.transform("turns", lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss"),
        attachments.alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))


def read_back(chats: DataFrame) -> DataFrame:
    """The turns in the strings of ``format_chats``: ``conv_id``, ``formatted``,
    ``turns`` (array of ``role`` and ``text``, unescaped, placeholders as they
    stand) and ``learned`` (all text under the loss mask, joined)."""
    strings = F.split("formatted", r"<\|end\|>")
    strings = F.slice(strings, 1, F.size(strings) - 1)
    halves = F.transform(strings, lambda s: F.split(s, r"<\|text\|>", 2))
    return chats.select(
        "conv_id", "formatted",
        F.transform(halves, lambda h: F.struct(
            unescape(F.substring(h[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(h[1]).alias("text"))).alias("turns"),
        F.array_join(F.zip_with(strings, "loss", lambda s, m: unescape(F.substring(s, m.start + 1, m.length))), "").alias("learned"))


def digests(chats: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what can be read back from formatted conversations.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` the text that the model learns.
    """
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_back(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
