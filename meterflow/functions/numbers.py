"""Numeric helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero; NULL stays NULL."""
    return F.round(col, scale)


def percentage(part: Column, total: Column, scale: int = 2) -> Column:
    """``part * 100 / total`` rounded half up; NULL when total is 0 or NULL."""
    return round_half_up(F.try_divide(part.cast("double") * F.lit(100.0), total), scale)
