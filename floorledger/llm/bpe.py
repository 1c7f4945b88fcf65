"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short; the parts are encoded by themselves and
then joined upwards. Cutting a text changes tokens only near the cut, so a join encodes a window
around the cut again and keeps the tokens outside it. The window ends where the split
pattern always ends a match, whatever surrounds it: before white space that follows another
character, and where letters or digits end. Tokens never cross such a place, so those
outside the window are final. Where there is none, the window doubles until it covers both
parts. Decoding joins the bytes of the two halves of the ids in the same way.

Null texts encode as empty ones; empty texts have no tokens.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.tables import read

#: Split pattern: each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Vocabulary file looked up in the tokenizer folder unless a caller names another.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_SURE_END = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")
_LEAF_CHARS = 4096
_LEAF_IDS = 1 << 16
_WINDOW = 32


class TreeCodec:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = _LEAF_CHARS):
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._bytes = {i: token for token, i in ranks.items()}
        self._leaf = max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._encode(text)
        cut = len(text) // 2
        return self._join(text[:cut], self.encode(text[:cut]), text[cut:], self.encode(text[cut:]))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        start, width = 0, _WINDOW
        while width < len(left):
            ends = [m.start() for m in _SURE_END.finditer(left, len(left) - width)]
            if ends:
                start = ends[0]
                break
            width *= 2
        end, width = len(right), _WINDOW
        while width < len(right):
            found = _SURE_END.search(right, 1, width)
            if found and found.start() < width:
                end = found.start()
                break
            width *= 2
        kept = len(left_ids) - self._tokens_of(reversed(left_ids), len(left[start:].encode()))
        dropped = self._tokens_of(right_ids, len(right[:end].encode()))
        return left_ids[:kept] + self._encode(left[start:] + right[:end]) + right_ids[dropped:]

    def _tokens_of(self, ids, size: int) -> int:
        """How many of the first ``ids`` make up ``size`` bytes."""
        n = 0
        for i in ids:
            if size <= 0:
                break
            size -= len(self._bytes[i])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._bytes.__getitem__, ids))
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


@lru_cache(maxsize=2)
def load_codec(path: str) -> TreeCodec:
    """The codec of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return TreeCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of each text, as little-endian unsigned 32-bit integers in one binary value."""
    path = vocabulary_path(path)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = load_codec(path)
        return pa.array([np.array(codec.encode(t.as_py() or ""), "<u4").tobytes() for t in texts], pa.binary())

    return token_ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """UTF-8 bytes of the text that each binary value of ``encode`` stands for."""
    path = vocabulary_path(path)

    @F.arrow_udf("binary")
    def token_bytes(values: pa.Array) -> pa.Array:
        codec = load_codec(path)
        return pa.array([codec.decode(np.frombuffer(v.as_py() or b"", "<u4").tolist()) for v in values], pa.binary())

    return token_bytes(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, token ids and decoded bytes of every document."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    return encode_documents(read(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
