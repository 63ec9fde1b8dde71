"""Trips that were delivered twice with slightly different times or amounts.

Exact copies are easy to count; a trip sent again after its clock or its total was corrected is not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import ntz_literal
from meterflow.schema import DROPOFF, PICKUP

#: How far the pickups, the dropoffs and the amounts of one trip may lie apart.
MAX_SECONDS = 5
MAX_CENTS = 5

_TRIP = ("pickup_month", "VendorID", "pickup_zone", "dropoff_zone")


def _cell(at: str) -> Column:
    """The number of the MAX_SECONDS long cell that a time lies in."""
    return F.floor(F.timestamp_diff("SECOND", ntz_literal(datetime(2000, 1, 1)), F.col(at)) / MAX_SECONDS)


def _apart(unit: str, at: str) -> Column:
    return F.abs(F.timestamp_diff(unit, F.col(f"first.{at}"), F.col(f"second.{at}")))


def near_repeated_trips(trips: DataFrame) -> DataFrame:
    """Pairs of trips of one month, vendor and route that differ by seconds or cents only.

    Of each pair, the first has the earlier pickup, then dropoff, then the smaller
    amount. Copies count as one trip, so they neither pair up nor multiply pairs.
    Each trip stands in the cell of its pickup and in the next one, so two trips close in
    time share the cell of the later. Trips are dealt by route and cell once; copies
    are dropped and both sides of the join are read there.
    """
    values = F.struct(PICKUP, DROPOFF, "total_amount")
    place = [*_TRIP, "cell"]
    dealt = trips.select(*_TRIP, PICKUP, DROPOFF, "total_amount", F.explode(F.sequence(_cell(PICKUP), _cell(PICKUP) + 1)).alias("cell"))
    different = dealt.dropna(subset=[*place, DROPOFF, "total_amount"]).repartition(*place).distinct()
    first, second = (different.select(*place, values.alias(side)) for side in ("first", "second"))
    # Half a cent more than allowed, as amounts of whole cents aren't exact.
    cents = F.abs(F.col("first.total_amount") - F.col("second.total_amount")) * 100 < MAX_CENTS + 0.5
    near = (_apart("MICROSECOND", PICKUP) <= MAX_SECONDS * 1_000_000) & (_apart("MICROSECOND", DROPOFF) <= MAX_SECONDS * 1_000_000) & cents
    later = F.greatest(_cell(f"first.{PICKUP}"), _cell(f"second.{PICKUP}"))
    pairs = first.join(second, place).where((F.col("first") < F.col("second")) & near & (F.col("cell") == later))
    return pairs.select(
        *_TRIP,
        *[F.col(f"{side}.{column}").alias(f"{side}_{name}") for column, name in
          ((PICKUP, "pickup"), (DROPOFF, "dropoff"), ("total_amount", "amount")) for side in ("first", "second")],
    )
