"""Reading sorted rows inside a task, group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, pa.RecordBatch]]:
    """Cut batches where their first column, a number, changes.

    Yields its value, whether it differs from that of the rows before, and the rows.  A
    group that spans several batches comes in as many runs, so none is ever held whole.
    """
    last = ()
    for batch in batches:
        keys = batch.column(0)
        value = keys.fill_null(0).to_numpy()
        null = keys.is_null().to_numpy(zero_copy_only=False)
        cuts = (np.flatnonzero((value[1:] != value[:-1]) | (null[1:] != null[:-1])) + 1).tolist()
        for first, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if end > first:
                key = keys[first].as_py()
                yield key, last != (key,), batch.slice(first, end - first)
                last = (key,)
