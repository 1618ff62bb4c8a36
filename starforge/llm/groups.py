"""Reading whole groups of rows from a partition that is sorted by its group columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and where each group begins (with the end as last entry). Many
    small groups come together, which is much faster than one call for each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.column_stack([batch.column(k).to_numpy() for k in keys])
        others = np.flatnonzero((key != key[-1]).any(axis=1))
        cut = int(others[-1]) + 1 if len(others) else 0  # the last group may go on in the next batch
        if held and (np.array([held[-1].column(k)[-1].as_py() for k in keys]) != key[0]).any():
            yield _bounded(held, keys)
            held = []
        if cut:
            yield _bounded([*held, batch.slice(0, cut)], keys)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _bounded(held, keys)


def _bounded(parts: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts)
    key = np.column_stack([table[k].to_numpy() for k in keys])
    return table, np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, [len(key)]])
