"""Combining monthly batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping every row including repeats.

    A union is a narrow operation: the result has the partitions of all
    inputs and no shuffle is planned.
    """
    if not frames:
        raise ValueError("union_batches needs at least one batch")
    return reduce(DataFrame.unionByName, frames)
