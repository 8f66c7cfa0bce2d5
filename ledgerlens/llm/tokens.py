"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
_MOST_KNOWN = 100_000
_LONE_SPACE = re.compile(r" (?=\S)")
_SPACES = re.compile(r" (?:\s|\Z)")


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Ids as little-endian unsigned 32-bit numbers.

    No token reaches over a single blank before a word, so texts are cut there and
    the ids of pieces seen before are looked up.  Tokens that were added to the vocabulary
    are single ids wherever they stand, and part the text before all else.
    """

    def __init__(self, folder: str, ranks: str = RANKS, tokenizer: str = TOKENIZER):
        import tiktoken
        with open(os.path.join(folder, ranks), "rb") as lines:
            table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(ranks, pat_str=SPLIT, mergeable_ranks=table,
                                         special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        with open(os.path.join(folder, tokenizer), encoding="utf-8") as file:
            added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self._added = {content: np.array([i], "<u4").tobytes() for content, i in added.items()}
        longest = sorted(map(re.escape, added), key=len, reverse=True)
        self._parted = re.compile(f"({'|'.join(longest)})" if longest else r"(?!)")

    def _ids(self, text: str) -> bytes:
        return np.asarray(self._encode(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(content in text for content in self._added):
            return b"".join(self._added.get(part) or self._words(part) for part in self._parted.split(text) if part)
        return self._words(text)

    def _words(self, text: str) -> bytes:
        first, *rest = _LONE_SPACE.split(text) if _SPACES.search(text) else text.split(" ")
        out = list(map(self._known.get, rest))
        if None in out:
            if len(self._known) > _MOST_KNOWN:
                self._known.clear()
            for i, ids in enumerate(out):
                if ids is None:
                    piece = rest[i]
                    ids = self._known.get(piece)
                    if ids is None:
                        ids = self._ids(" " + piece)
                        if len(piece) < 40:
                            self._known[piece] = ids
                    out[i] = ids
        return self._ids(first) + b"".join(out)


_encoders: dict[str, Encoder] = {}


def encoder(folder: str) -> Encoder:
    """This process's encoder for the vocabulary in ``folder``."""
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]
