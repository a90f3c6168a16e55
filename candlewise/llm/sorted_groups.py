"""Whole groups of sorted Arrow rows, for NumPy work on many small groups at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Rows that are in work at once, unless one group has more.
ROWS = 1 << 18


def whole_groups(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.Table]:
    """The same rows in tables that end between two groups.

    Rows must come sorted by the first column, an integer that names the group.
    """
    held, n, wanted = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < wanted:
            continue
        table = pa.Table.from_batches(held)
        group = table.column(0).to_numpy()
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield table.slice(0, last).combine_chunks()
        held, n = table.slice(last).to_batches(), n - last
        wanted = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and count: the range that each element is of, and the element."""
    owner = np.repeat(np.arange(len(count)), count)
    before = np.cumsum(count) - count
    return owner, np.arange(len(owner)) - np.repeat(before - start, count)


def portions(work: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose ``work`` adds up to about ``most``, or of one entry with more."""
    total = np.cumsum(work)
    cuts = np.unique([0, *np.searchsorted(total, np.arange(most, int(total[-1]) if len(total) else 0, most)), len(work)])
    yield from zip(cuts.tolist(), cuts[1:].tolist())
