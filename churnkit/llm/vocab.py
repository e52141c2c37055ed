"""Public BPE vocabulary files as fast, exact encoders.

Both encoders read the JSON file of a Hugging Face tokenizer and give the ids
that library gives with ``add_special_tokens=False``. The merge loop runs in
``tiktoken``, whose ranks are the vocabulary's ids; this needs merges whose
ids ascend in merge order, which is checked on loading.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _load(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """The vocabulary without special tokens, and the special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: ids do not follow merge order")
    return vocab, special


@lru_cache(maxsize=None)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary; its special tokens keep their meaning where a text spells them."""
    vocab, special = _load(path)
    byte = _byte_of_symbol()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """A lower-casing BPE vocabulary whose last symbol of a word carries an end mark.

    Words of common Latin characters are joined with a mark byte that stands
    for the end of a word, so one call encodes a whole text. A text with any
    other character, or with a special token's spelling, goes to the reference
    library itself.
    """

    END = "</w>"
    MARK = "\x00"
    #: Anything but ASCII text, Latin letters with one-letter lower case, and typographic punctuation.
    UNUSUAL = re.compile("[^\t\n\r -~¡-¬®-±´-¸º»¿-įı-ňŊ-ž–—‘-”…]")
    WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")

    def __init__(self, path: str):
        vocab, special = _load(path)
        byte = _byte_of_symbol()
        ranks = {}
        for token, i in vocab.items():
            word = token.removesuffix(self.END) if token != self.END else token
            ranks[bytes(byte[c] for c in word) + self.MARK.encode() * (word != token)] = i
        self.special = tuple(special)
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(path)
        self.exact.no_padding()
        self.exact.no_truncation()
        self.known = _Known(self)

    def encode(self, text: str) -> np.ndarray:
        if self.UNUSUAL.search(text) or any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        chunks = unicodedata.normalize("NFC", text).lower().split()
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.uint32)


class _Known(dict):
    """Ids (as bytes) of space-delimited chunks met before; spaces always part words, so a chunk's ids never depend on its text."""

    #: Bounds memory only: a chunk beyond it is encoded again each time.
    SIZE = 1_000_000

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        words = self.encoder.WORDS.findall(chunk)
        ids = array("I", self.encoder.fast.encode_ordinary(self.encoder.MARK.join(words) + self.encoder.MARK)).tobytes()
        if len(self) < self.SIZE:
            self[chunk] = ids
        return ids


@lru_cache(maxsize=None)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
