"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts arrive as Arrow string arrays; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Python regular expression and Spark (Java) pattern for one word.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are taken in pieces of about this many bytes, which bounds the working arrays.
PIECE_BYTES = 2 << 20
_LONG_WORD = 256
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of the texts ``first .. first + len(counts)`` of an array, in order."""

    first: int
    counts: np.ndarray  # words per text
    hashes: np.ndarray  # one per word
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    @property
    def owners(self) -> np.ndarray:
        """For each word, the text it belongs to, counted from ``first``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; the result has ``length - 1`` fewer entries."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mix(out)


def split_words(texts: pa.Array) -> Iterator[Words]:
    """Words of an Arrow string array, in pieces of whole texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield _words(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def _words(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_GAP[data]
    before, after = edge.copy(), edge.copy()
    before[1:] |= ~inside
    after[:-1] |= ~inside
    starts = np.flatnonzero(inside & before[:-1])
    ends = np.flatnonzero(inside & after[1:]) + 1
    return Words(first, np.diff(np.searchsorted(starts, offsets)), _hash(data, starts, ends), starts, ends, data)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    sizes = ends - starts
    out = sizes.astype(np.uint64) * _STEP
    live, at = np.flatnonzero(sizes <= _LONG_WORD), 0
    while len(live):
        left = np.minimum(sizes[live] - at, 8).astype(np.uint64)
        chunk = eights[starts[live] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        out[live] = mix(out[live] ^ chunk) + _STEP
        at += 8
        live = live[sizes[live] > at]
    for i in np.flatnonzero(sizes > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out
