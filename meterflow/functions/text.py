"""String helpers for file names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, an underscore and two digits: the year and month in a
# landing file name such as trips_2023_04.parquet.
FILE_MONTH_PATTERN = r"([0-9]{4})_([0-9]{2})"


def file_month_label(name: Column, pattern: str = FILE_MONTH_PATTERN) -> Column:
    """The first year_month run in a file name as 'yyyy-MM', or NULL.

    NULL when the name has no such run or the run is not a real month
    (for example 2023_13). Another ``pattern`` must capture the year and the month.
    """
    year = F.regexp_extract(name, pattern, 1)
    month = F.regexp_extract(name, pattern, 2)
    parsed = F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd")
    return F.when(year != "", F.date_format(parsed, "yyyy-MM"))


def two_digit(col: Column) -> Column:
    """An integer written with at least two digits, left-padded with '0'."""
    return F.lpad(col.cast("string"), 2, "0")


def first_path_component(path: Column) -> Column:
    """The part of a '/'-separated path before its first '/', or the whole path."""
    return F.substring_index(path, "/", 1)
