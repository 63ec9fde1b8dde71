"""A record of the Silver months that changed, so that tables built from Silver renew only these.

Every change is noted under an id before Silver is touched, and noted again as done when the tables that depend on
it are up to date. Rows are only ever added, so a stop at any point leaves a change open and never loses one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import month_bounds
from meterflow.sources.tables import TableLocation, append, read_table
from meterflow.sources.values import values_frame

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.StringType()),
        T.StructField("pickup_month", T.DateType()),
        T.StructField("done", T.BooleanType()),
    ]
)


def note_changes(spark: SparkSession, changes: TableLocation, months: Iterable[date]) -> None:
    """Note that these months of Silver are about to change."""
    rows = [(uuid.uuid4().hex, month_bounds(m)[0].date().isoformat(), False) for m in months]
    append(values_frame(spark, rows, CHANGE_SCHEMA), changes)


def open_changes(spark: SparkSession, changes: TableLocation) -> list[tuple[str, date]]:
    """Ids and months of the changes that aren't done: a few rows, since each update closes all before it."""
    rows = read_table(spark, changes, CHANGE_SCHEMA).groupBy("change_id", "pickup_month").agg(F.bool_or("done").alias("done"))
    return [(r.change_id, r.pickup_month) for r in rows.where("NOT done").collect()]


def close_changes(spark: SparkSession, changes: TableLocation, closed: Iterable[tuple[str, date]]) -> None:
    rows = [(change_id, month.isoformat(), True) for change_id, month in closed]
    append(values_frame(spark, rows, CHANGE_SCHEMA), changes)
