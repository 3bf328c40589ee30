"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: Ranks of the vocabulary, and the pattern that splits texts for it.
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = 50_257
#: The one string that has an id of its own wherever it stands in a text.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50_256


class Encoder:
    """Encodes texts."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, two bytes each, lower byte first."""
        if SPECIAL in text:
            return SPECIAL_ID.to_bytes(2, "little").join(self.encode(part) if part else b"" for part in text.split(SPECIAL))
        return self._ids(text)


@lru_cache(1)
def encoder(folder: str) -> Encoder:
    """The encoder of this Python process."""
    return Encoder(folder)
