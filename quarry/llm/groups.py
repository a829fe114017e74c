"""Whole groups of consecutive rows out of a stream of Arrow batches.

For tasks whose rows are sorted by a key: groups that span batches are put
together, and many small groups come in one batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def starts_of(batch: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where the rows of each key begin; keys are integer columns without nulls."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that cut no group in two, each with the bounds of its groups."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([batch])
        starts = starts_of(batch, keys)
        if waiting and any(waiting[0][k][0].as_py() != batch[k][0].as_py() for k in keys):
            yield _with_bounds(pa.concat_tables(waiting), keys)
            waiting = []
        if len(starts) > 1:
            yield _with_bounds(pa.concat_tables([*waiting, batch.slice(0, starts[-1])]), keys)
            waiting = []
        waiting.append(batch.slice(starts[-1]))
    if waiting:
        yield _with_bounds(pa.concat_tables(waiting), keys)


def _with_bounds(table: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    return table, np.append(starts_of(table, keys), table.num_rows)
