"""Valid trips that a load drops because they came in another month's file."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import first_day_of_month, hour_of_day, month_bounds, ntz_literal
from meterflow.operators.validation import (
    converted_batch,
    has_required_values,
    in_batch_month,
    in_time_order,
    load_time_literal,
)
from meterflow.schema import PICKUP, SILVER_COLUMNS, TRIP_VALUE_COLUMNS


def late_trips(df: DataFrame, source_file: str, *, own_month: date, first: date, last: date) -> DataFrame:
    """The file's valid rows with a pickup in months ``first`` to ``last`` but outside its own month."""
    in_range = (F.col(PICKUP) >= ntz_literal(month_bounds(first)[0])) & (F.col(PICKUP) < ntz_literal(month_bounds(last)[1]))
    rows = converted_batch(df).where(in_range & ~in_batch_month(own_month) & in_time_order() & has_required_values())
    return rows.withColumn("source_file", F.lit(source_file))


def trips_not_in(silver: DataFrame, late: DataFrame, ingested_at: datetime) -> DataFrame:
    """Each different late trip that Silver does not hold, as a Silver row.

    Trips are the same if all five values are (NULL equals NULL). Silver is
    first reduced to the trips that are also among the late ones: Spark
    broadcasts these if their stored size allows, and Silver then is not shuffled.
    """
    trips = late.groupBy(*TRIP_VALUE_COLUMNS).agg(F.min("source_file").alias("source_file"))

    def same(left: str, right: str):
        return reduce(
            lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in TRIP_VALUE_COLUMNS]
        )

    held = silver.select(*TRIP_VALUE_COLUMNS).alias("s").join(late.alias("l"), same("s", "l"), "left_semi")
    return (
        trips.alias("t")
        .join(held.alias("h"), same("t", "h"), "left_anti")
        .withColumns(
            {
                "pickup_month": first_day_of_month(F.col(PICKUP)),
                "pickup_hour": hour_of_day(F.col(PICKUP)),
                "ingested_at": load_time_literal(ingested_at),
            }
        )
        .select(*SILVER_COLUMNS)
    )
