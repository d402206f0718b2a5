"""Sorted Arrow batches cut at key changes, so that vectorised steps see whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of equal ``keys`` (number columns) starts."""
    if not table.num_rows:
        return np.zeros(0, dtype=np.int64)
    columns = [table[k].to_numpy() for k in keys]
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(change)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no run is split; memory is a batch and a run."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest and any(rest[-1][k][-1] != table[k][0] for k in keys):
            yield pa.concat_tables(rest).combine_chunks()
            rest = []
        last = int(run_starts(table, keys)[-1])
        if last:
            yield pa.concat_tables([*rest, table.slice(0, last)]).combine_chunks()
            rest = []
        rest.append(table.slice(last))
    if rest:
        yield pa.concat_tables(rest).combine_chunks()
