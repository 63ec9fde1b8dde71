"""Running a text function over document rows in Arrow batches, with the other columns carried along."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

#: Takes the input columns of a batch and returns one array a result column, each with a value a row.
TextFunction = Callable[..., Sequence[pa.Array]]


def map_texts(docs: DataFrame, function: TextFunction, results: str, keep: Sequence[str], inputs: Sequence[str] = ("text",)) -> DataFrame:
    """Add the ``results`` columns (a DDL string) that ``function`` derives from each row's ``inputs``.

    The ``keep`` columns of ``docs`` come back inside one struct column, ``document``, so none of them
    can clash with a result. No row is dropped or moved: the step needs no shuffle.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), *inputs)
    added = StructType.fromDDL(results)
    schema = StructType([StructField("document", packed.schema["document"].dataType), *added.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *function(*batch.columns[1:])], names=names)

    return packed.mapInArrow(run, schema)


def list_array(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """A list a row from flat values and the (ascending) row that each belongs to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def span_array(start: np.ndarray, end: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """Lists of ``struct<start: int, end: int>``, one a row."""
    pairs = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32())], names=["start", "end"])
    return list_array(pairs, owner, rows)


def covered_runs(first: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge word ranges that overlap or touch within a text: text, and bounds counted from its first word.

    ``first`` has the index of each text's first word and, last, the number of words.
    """
    depth = np.bincount(start, minlength=first[-1] + 1) - np.bincount(end, minlength=first[-1] + 1)
    covered = np.cumsum(depth[: first[-1]]) > 0
    edge = np.zeros(first[-1] + 1, dtype=bool)
    edge[first] = True
    before = np.append(False, covered[:-1]) if len(covered) else covered
    after = np.append(covered[1:], False) if len(covered) else covered
    begins = np.flatnonzero(covered & (~before | edge[:-1]))
    ends = np.flatnonzero(covered & (~after | edge[1:])) + 1
    owner = np.searchsorted(first, begins, side="right") - 1
    return owner, begins - first[owner], ends - first[owner]
