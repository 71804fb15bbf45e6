"""Byte-level BPE token ids as packed little-endian bytes, fast enough for whole corpora.

A byte-level BPE vocabulary never merges across the pieces its split pattern
cuts a text into, so a piece's ids can be computed once and remembered. Common
texts are split with the standard library's regular expressions, and new pieces
are merged by tiktoken with the same vocabulary; a text with a character that
those classify differently, or with the name of a special token, goes through the
tokenizer itself as a whole. Ids are the same either way.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

# The pieces a text is cut into before merging, for texts without unusual characters.
_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
# Characters whose class is the same in both pattern languages: Latin letters, ASCII, common
# punctuation. Left out are the separators U+001C-U+001F and the digits and fractions above ASCII.
_UNUSUAL = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧€]")
_REMEMBERED = 400_000
_LONGEST_REMEMBERED = 40


class _PieceIds(dict):
    """Piece of text -> its ids as bytes; forgets everything when full, to bound its memory."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def _merge_ranks(tokenizer_file: str) -> tuple[dict[bytes, int], list[str]]:
    """The vocabulary by bytes, whose ids are in merge order, and the names of special tokens.

    Vocabulary files write a byte as one printable character: printable
    Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}
    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return ranks, sorted(special)


class TokenPacker:
    """Text -> token ids as unsigned little-endian 32-bit integers; no special tokens are added to the text's own."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        ranks, special = _merge_ranks(tokenizer_file)
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        # Its pattern keeps a piece whole: the pieces are already cut.
        merges = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._known = _PieceIds(lambda piece: np.array(merges.encode_ordinary(piece), dtype="<u4").tobytes())

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if _UNUSUAL.search(text) or self._special.search(text):
            return self._encode(text)
        return b"".join(map(self._known.__getitem__, _PIECES.findall(text)))


@lru_cache(maxsize=2)
def token_packer(tokenizer_file: str) -> TokenPacker:
    """One packer per file and worker process, so its memory of pieces serves every batch."""
    return TokenPacker(tokenizer_file)
