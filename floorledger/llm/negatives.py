"""Hard negatives: for an anchor and each of its closest rows of the same label, close rows of other labels.

Scores are inner products of vectors whose components are scaled and rounded down to whole numbers, so
they are exact and ties are real. Anchors and rows meet in tiles, whose products are worked out by
Strassen's method: seven products of half the size instead of eight, on 64-bit integers padded with
zeros. Every cell keeps the best few rows of each anchor, and these lists are merged at the end.

A first search finds each anchor's positives. Each positive's score sets a window, and a second search
finds the best rows of other labels in every window.

Rows without id, label or vector, or with a component that is null or not finite, take no part. Nor do
vectors longer than a million, whose scores could leave 64 bits. Of rows with one id, that with the
smallest label and vector counts. Shorter vectors are taken as if they ended in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorledger.llm.cells import stretches
from floorledger.llm.tables import keep

_NONE = np.iinfo(np.int64).min
_LEAF = 16
#: Anchors and rows of a tile, anchors that a cell keeps, and rows that pass through a cell of a large table.
_TILE_ANCHORS, _TILE_ROWS = 512, 2048
_CELL_ANCHORS, _CELL_ROWS = 8192, 500_000
_MOST_TASKS = 50_000


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers. Sums that leave 64 bits on the way wrap around and come back."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return a @ b
    p, q, r = (rows + 1) // 2, (inner + 1) // 2, (columns + 1) // 2
    if (rows | inner | columns) & 1:
        a = np.pad(a, ((0, 2 * p - rows), (0, 2 * q - inner)))
        b = np.pad(b, ((0, 2 * q - inner), (0, 2 * r - columns)))
    a11, a12, a21, a22 = a[:p, :q], a[:p, q:], a[p:, :q], a[p:, q:]
    b11, b12, b21, b22 = b[:q, :r], b[:q, r:], b[q:, :r], b[q:, r:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Scaled components as a matrix with one row a vector, padded with zeros."""
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    return out


class _Best:
    """The highest scores of each anchor and window, best first; earlier rows win ties."""

    def __init__(self, anchors: int, windows: int, most: int):
        self.scores = np.full((anchors, windows, most), _NONE)
        self.ids = np.zeros((anchors, windows, most), np.int64)

    def add(self, first: int, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile's scores for the anchors from ``first`` on; _NONE marks rows outside the window."""
        kept, kept_ids = self.scores[first : first + len(scores), window], self.ids[first : first + len(scores), window]
        better = np.flatnonzero(scores.max(axis=1) > kept[:, -1])
        if not len(better):
            return
        all_scores = np.concatenate([kept[better], scores[better]], axis=1)
        lines = np.arange(len(better))
        picked = []
        for _ in range(kept.shape[1]):
            at = all_scores.argmax(axis=1)
            known = kept_ids[better, np.minimum(at, kept.shape[1] - 1)]
            picked.append((all_scores[lines, at], np.where(at < kept.shape[1], known, ids[np.maximum(at - kept.shape[1], 0)])))
            all_scores[lines, at] = _NONE
        kept[better], kept_ids[better] = (np.stack(column, axis=1) for column in zip(*picked))


class _Cell:
    """Anchors of one cell and the best rows found for them so far."""

    def __init__(self, parts: list[pa.RecordBatch], scale: int, most: int):
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows[name].combine_chunks()
        self.ids, self.labels = np.asarray(column("vec_id")), column("label").to_numpy(zero_copy_only=False)
        self.vectors = _whole_numbers(column("embedding"), scale)
        sizes = np.asarray(column("windows").value_lengths())
        bounds = column("windows").flatten()
        self.low, self.high = (np.full((len(self.ids), sizes.max()), fill) for fill in (0, -1))  # no score fits
        there = np.arange(sizes.max()) < sizes[:, None]
        self.low[there], self.high[there] = (np.asarray(bounds.field(k)) for k in (0, 1))
        self.best = _Best(*self.low.shape, most)

    def compare(self, rows: pa.RecordBatch, scale: int, same_label: bool) -> None:
        ids, labels = np.asarray(rows.column("vec_id")), rows.column("label").to_numpy(zero_copy_only=False)
        vectors = _whole_numbers(rows.column("embedding"), scale)
        width = min(vectors.shape[1], self.vectors.shape[1])  # further components meet zeros
        across = np.ascontiguousarray(vectors[:, :width].T)
        for at in range(0, len(self.ids), _TILE_ANCHORS):
            some = slice(at, at + _TILE_ANCHORS)
            scores = strassen(self.vectors[some, :width], across)
            fits = (self.labels[some, None] == labels) == same_label
            fits &= self.ids[some, None] != ids
            for window in range(self.low.shape[1]):
                inside = fits & (scores >= self.low[some, window, None]) & (scores <= self.high[some, window, None])
                self.best.add(at, window, np.where(inside, scores, _NONE), ids)

    def found(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.best.scores != _NONE)
        columns = [self.ids[anchor], window + 1, self.best.ids[anchor, window, place], self.best.scores[anchor, window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "vec_id", "score"])


def _best_rows(anchors: DataFrame, vectors: DataFrame, same_label: bool, most: int, scale: int) -> DataFrame:
    """For each anchor and score window, the rows with the highest scores: anchor_id, window, rank, vec_id, score."""
    spark = vectors.sparkSession
    tiles = -(-anchors.count() // _CELL_ANCHORS) or 1
    parts = max(-(-4 * spark.sparkContext.defaultParallelism // tiles), -(-vectors.count() // _CELL_ROWS))
    deal = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    kept = anchors.withColumn("part", every(parts)).withColumns({"cell": deal(tiles, "tile") * parts + F.col("part"), "passes": F.lit(False)})
    passing = vectors.withColumn("tile", every(tiles)).withColumns(
        {"cell": F.col("tile") * parts + deal(parts, "part"), "passes": F.lit(True), "windows": F.lit(None).cast(anchors.schema["windows"].dataType)}
    )
    columns = ["cell", "passes", "vec_id", "label", "embedding", "windows"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, cell, number = [], None, None
        for at, passes, rows in stretches(batches, _TILE_ROWS):
            if at != number:
                if cell:
                    yield cell.found()
                waiting, cell, number = [], None, at
            if not passes:
                waiting.append(rows)
            elif waiting:
                cell = cell or _Cell(waiting, scale, most)
                cell.compare(rows, scale, same_label)
        if cell:
            yield cell.found()

    cells = kept.select(*columns).unionByName(passing.select(*columns)).repartition(min(tiles * parts, _MOST_TASKS), "cell")
    found = cells.sortWithinPartitions("cell", "passes", "vec_id").mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Rows of other labels that score at least ``least_percent`` of a positive's score, but not more than it.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` chooses anchors among them. For each anchor
    and each of its best ``positives``, the best ``negatives`` rows are returned, ties by smaller id.
    """
    squares = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares <= 1e12))
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = keep(one.select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)

    windows = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    any_score = F.array(windows(F.lit(int(_NONE) + 1), F.lit(int(np.iinfo(np.int64).max))))
    close = keep(_best_rows(anchors.withColumn("windows", any_score), rows, True, positives, scale), "positives")

    least = F.expr(f"(score * {least_percent} + 99) div 100")
    by_rank = F.array_sort(F.collect_list(F.struct("rank", windows(least, F.col("score")).alias("window"))))
    of_anchor = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(by_rank, lambda w: w["window"]).alias("windows"))
    found = _best_rows(anchors.join(of_anchor, "vec_id"), rows, False, negatives, scale)
    chosen = close.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
