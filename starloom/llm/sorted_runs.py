"""Arrow batches of sorted rows, cut where their key columns change."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Each batch in slices within which its first ``keys`` columns, integers without nulls, stay the same.

    A run that spans several batches comes in as many slices, one after the other.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        changed = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield tuple(int(c[a]) for c in columns), batch.slice(a, b - a)
