"""Removing passages that occur more than once, by a prefix-partitioned suffix tree over words.

The tree of all suffixes is built from the top, and only where it can still branch. A node is a
group of suffixes that share a prefix; it is named by the prefix's hash, which also deals it
out to tasks, so no group ever has to fit into one of them. A node with a single suffix is a
leaf and is not followed further. Prefixes are lengthened in two steps:

1. Six words. Of each window (35 words) only the suffix with the smallest six-word hash stands
   for it. Equal windows choose alike, so a window whose choice is a leaf occurs once.
2. The whole window, for those windows whose choice is an inner node. Inner nodes at this
   depth are the repeats; windows that overlap join to maximal ones.

Every word of a repeated window is removed. Texts with fewer words than a window keep all; null
texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.tables import keep, read
from floorledger.llm.words import Words, shingles, split_words

WINDOW = 35
PREFIX = 6


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _choices(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest prefix hash in each window, and whether the window lies in one text."""
    owners = words.owners
    if len(words.hashes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    smallest = _sliding(shingles(words.hashes, PREFIX), window - PREFIX + 1, np.minimum)
    return smallest, owners[: len(smallest)] == owners[window - 1 :]


def _nodes(ids: pa.Array, first: int, owners: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each text and hash, with the number of its suffixes there."""
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(hashes)))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owners[starts] + first)), pa.array(hashes[starts].view(np.int64)), pa.array(counts > 1)], ["key", "node", "again"]
    )


def _sampled_suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Nodes at the depth of PREFIX words: the chosen suffixes of every text."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                smallest, whole = _choices(words, window)
                if whole.any():
                    prefixes = shingles(words.hashes, PREFIX)
                    reach = window - PREFIX
                    valid = np.where(whole, smallest, np.uint64(0))
                    padded = np.concatenate([np.zeros(reach, np.uint64), valid, np.zeros(reach, np.uint64)])
                    chosen = np.flatnonzero(_sliding(padded, reach + 1, np.maximum)[: len(prefixes)] == prefixes)
                    yield _nodes(batch.column(0), words.first, words.owners[chosen], prefixes[chosen])

    return docs.select("key", "text").mapInArrow(choose, "key long, node long, again boolean")


def _window_suffixes(suspects: DataFrame, window: int) -> DataFrame:
    """Nodes at the depth of a window, below the inner nodes listed in column nodes."""

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for words in split_words(batch.column(1)):
                smallest, whole = _choices(words, window)
                offsets, below = words.offsets, np.zeros(len(whole), bool)
                for i in range(len(words.counts)):
                    at, to = offsets[i], max(offsets[i], offsets[i + 1] - window + 1)
                    if to > at:
                        inner = lists[words.first + i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                        below[at:to] = np.isin(smallest[at:to], inner)
                at = np.flatnonzero(below & whole)
                if len(at):
                    yield _nodes(batch.column(0), words.first, words.owners[at], shingles(words.hashes, window)[at])

    return suspects.select("key", "text", "nodes").mapInArrow(lengthen, "key long, node long, again boolean")


def _inner_nodes(suffixes: DataFrame) -> DataFrame:
    """For each text, those of its nodes that hold more than one suffix."""
    counts = suffixes.groupBy("node").agg((F.max("again") | (F.count("*") > 1)).alias("inner")).where("inner").select("node")
    return suffixes.join(keep(counts, "nodes"), "node").groupBy("key").agg(F.collect_list("node").alias("nodes"))


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Remove the words of the windows listed in column nodes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for words in split_words(batch.column(1)):
                offsets, rows = words.offsets, []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    gone = np.zeros(b - a + 1, np.int64)
                    if lists[words.first + i].is_valid and b - a >= window:
                        repeats = lists[words.first + i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                        starts = np.flatnonzero(np.isin(shingles(words.hashes[a:b], window), repeats))
                        gone[starts] += 1
                        gone[starts + window] -= 1
                    left = np.flatnonzero(np.cumsum(gone)[:-1] == 0) + a
                    if len(left):
                        data = words.data[words.starts[a] : words.ends[b - 1]].tobytes()
                        parts = data.split()  # bytes split at the same six characters
                        rows.append((int(b - a), int(b - a - len(left)), b" ".join(parts if len(left) == b - a else [parts[k] for k in (left - a).tolist()])))
                    else:
                        rows.append((int(b - a), int(b - a), b""))
                ids = batch.column(0).slice(words.first, len(words.counts))
                n, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.select("doc_id", "text", "nodes").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words (UTF-8, joined by spaces) of every row."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Equal rows share a key; they then count as repeats of each other.
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    inner = _inner_nodes(keep(_sampled_suffixes(docs, window), "suffixes"))
    suspects = keep(docs.join(inner, "key"), "suspects")
    repeats = _inner_nodes(_window_suffixes(suspects, window))
    return _cut(docs.join(repeats, "key", "left"), window)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to repeated passages, and a digest of the others."""
    kept = remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
