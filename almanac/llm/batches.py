"""Arrow batches of texts, cut to what a task should hold at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cut(batches: Iterable[pa.RecordBatch], column: int, rows: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows and ``size`` bytes of text in ``column``.

    A text longer than that comes alone. All rows are kept, in order.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start, before = 0, 0
        while start < len(batch):
            fitting = int(np.searchsorted(ends, before + size, side="right"))
            stop = max(start + 1, min(start + rows, fitting))
            yield batch.slice(start, stop - start)
            start, before = stop, ends[stop - 1]
