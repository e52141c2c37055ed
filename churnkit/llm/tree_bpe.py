"""Byte-pair encoding of long texts by halves, and decoding.

The merge loop runs over whole pieces of text, and a text without spaces is
one piece, so encoding in one go takes long and uses one core. Here a long
piece is halved until the parts are short, the parts are encoded in parallel,
and the results are joined pairwise: the tokens next to a join are encoded
again in a growing window until the window starts with the left side's own
token and ends with the right side's own token. Within a piece, byte-pair
encodings are right exactly when every neighbouring pair of tokens is, so the
joined ids equal those of the whole text. Texts are never cut inside a piece
otherwise: where white space ends, the split depends on what follows.

Null texts encode as no ids and decode as an empty text. Special tokens that a
text spells out keep their ids and are never cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.vocab import BYTE_SPLIT, byte_encoding

#: Texts up to this many characters are encoded in one go.
LEAF_CHARS = 16_384
PIECES = regex.compile(BYTE_SPLIT)


def _join(encoding: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    """The ids of two neighbouring texts as one text."""
    size = 4
    while left and right:
        before, after = left[-size:], right[:size]
        whole = len(before) == len(left), len(after) == len(right)
        size *= 2
        try:
            text = encoding.decode_bytes(before + after).decode()
        except UnicodeDecodeError:  # the window cuts a character
            continue
        window = encoding.encode_ordinary(text)
        if (whole[0] or window[0] == before[0]) and (whole[1] or window[-1] == after[-1]):
            return left[: len(left) - len(before)] + window + right[len(after) :]
    return left + right


def _encode_piece(encoding: tiktoken.Encoding, piece: str, leaf: int, threads: int) -> list[int]:
    """Encode one long piece by halves."""
    cuts = [0, len(piece)]
    while cuts[1] - cuts[0] > leaf:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    parts = encoding.encode_ordinary_batch([piece[a:b] for a, b in zip(cuts, cuts[1:])], num_threads=threads)
    while len(parts) > 1:
        pairs = [_join(encoding, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def _encode_plain(encoding: tiktoken.Encoding, text: str, leaf: int, threads: int) -> list[int]:
    """Encode a text without special tokens; only its long pieces are halved."""
    ids: list[int] = []
    start = solid = 0
    spaces: list[str] = []  # pieces of white space since the last other piece; they are encoded one by one
    for piece in PIECES.finditer(text):
        if len(piece[0]) > leaf:
            for part in (text[start:solid], *spaces):
                ids += encoding.encode_ordinary(part)
            ids += _encode_piece(encoding, piece[0], leaf, threads)
            start = solid = piece.end()
            spaces = []
        elif piece[0].isspace():
            spaces.append(piece[0])
        else:
            solid, spaces = piece.end(), []
    return ids + encoding.encode_ordinary(text[start:])


def encode_text(encoding: tiktoken.Encoding, text: str | None, leaf: int = LEAF_CHARS, threads: int = 2) -> np.ndarray:
    """The ids of one text as unsigned 32-bit integers."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    special = {t: encoding.encode_single_token(t) for t in encoding.special_tokens_set}
    if len(text) <= leaf and not any(t in text for t in special):
        return np.asarray(encoding.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)
    ids: list[int] = []
    for part in re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]:
        ids += [special[part]] if part in special else _encode_plain(encoding, part, leaf, threads) if part else []
    return np.array(ids, dtype=np.uint32)


def id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of ids as one Arrow column of array<int>."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).astype(np.int32) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def encode_column(text: Column, path: str, leaf: int = LEAF_CHARS) -> Column:
    """A text column's token ids, ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = byte_encoding(path)
        return id_lists([encode_text(encoding, t.as_py(), leaf) for t in texts])

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """The text that token ids stand for, special tokens included; broken UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        encoding = byte_encoding(path)
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy(zero_copy_only=False)
        return pa.array([encoding.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(ids)


def encode_and_decode(documents: DataFrame, path: str, leaf: int = LEAF_CHARS) -> DataFrame:
    """``doc_id``, the ids of every whole text, and the text decoded from them."""
    encoded = documents.select("doc_id", encode_column(F.col("text"), path, leaf).alias("ids"))
    return encoded.withColumn("decoded", decode_column(F.col("ids"), path))


def round_trip_digests(documents: DataFrame, path: str) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids and of the decoded text."""
    return encode_and_decode(documents, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
