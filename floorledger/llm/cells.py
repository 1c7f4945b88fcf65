"""Comparing rows in cells: each task reads what a cell keeps in memory first, then the rows it is compared with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def stretches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Cell, whether rows pass through it, and at most so many of its rows at a time.

    Batches are sorted by the columns ``cell`` and ``passes``, false first.
    """
    for batch in batches:
        cells, passes = batch.column("cell"), batch.column("passes")
        changes = np.zeros(len(batch), bool)
        for column in (cells, passes):
            changes[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        bounds = [0, *np.flatnonzero(changes).tolist(), len(batch)]
        for first, end in zip(bounds, bounds[1:]):
            for at in range(first, end, most):
                yield cells[at].as_py(), passes[at].as_py(), batch.slice(at, min(most, end - at))
