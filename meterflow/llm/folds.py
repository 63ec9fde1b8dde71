"""Deterministic splits of documents into training and held-out rows by their id."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id's decimal text leaves remainder ``fold``; a null id is in no fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
