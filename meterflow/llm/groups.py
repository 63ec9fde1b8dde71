"""Reading the groups of a sorted partition from Arrow batches, many groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key_columns: int, single: bool = False) -> Iterator[pa.Table]:
    """Tables that hold all rows of their groups; the first ``key_columns`` columns are the (numeric) group key.

    The rows of a group must follow each other. Groups of one row are left out, unless ``single``.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(k).to_numpy() for k in range(key_columns)]
        last = int(np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))[-1])
        same = bool(rest) and all(rest[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in range(key_columns))
        if last or not same:
            yield from _several(rest + [batch.slice(0, last)] if last else rest, key_columns, single)
            rest = []
        rest.append(batch.slice(last))
    yield from _several(rest, key_columns, single)


def _several(batches: list[pa.RecordBatch], key_columns: int, single: bool) -> Iterator[pa.Table]:
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    if single:
        yield table
        return
    keys = [table.column(k).to_numpy() for k in range(key_columns)]
    begins = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
    alone = begins & np.append(begins[1:], True)
    if not alone.all():
        yield table.filter(pa.array(~alone)).combine_chunks()
