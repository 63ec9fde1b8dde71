"""Pickup zones over time: where cars gather, and when a zone's volume moves to a new level.

Trips are first counted per pair of zones or per zone and day. What a task then handles at once depends on the number of zones
or days, never on how many trips there are.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schema import PICKUP

# How often a car takes one of the trips from its zone instead of going to any zone.
FOLLOWED_SHARE = 0.85


def zone_flow_ranking(trips: DataFrame) -> DataFrame:
    """Per pickup month and zone: trips from and to it, and its share of cars in the long run.

    A car takes, with FOLLOWED_SHARE, one of the trips from its zone, each equally likely; otherwise, and where no
    trip begins, it goes to any zone of the month.
    """
    flows = trips.groupBy("pickup_month", "pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    return flows.groupBy("pickup_month").applyInPandas(
        _rank_zones, "pickup_month date, zone int, trips_from bigint, trips_to bigint, score double")


def _rank_zones(flows: pd.DataFrame) -> pd.DataFrame:
    zones, place = np.unique(flows[["pickup_zone", "dropoff_zone"]].to_numpy(), return_inverse=True)
    origin, destination = place.reshape(-1, 2).T
    count = len(zones)
    trips = flows["trips"].to_numpy()
    begins, ends = (np.bincount(side, trips, count) for side in (origin, destination))
    share = np.full(count, 1 / count)
    moved = 1.0
    # Each round shrinks what is left to move to FOLLOWED_SHARE of it at most.
    while moved > 1e-13:
        following = FOLLOWED_SHARE * np.bincount(destination, share[origin] * trips / begins[origin], count)
        following += (1 - following.sum()) / count
        share, moved = following, np.abs(following - share).sum()
    return pd.DataFrame({
        "pickup_month": flows["pickup_month"].iloc[0], "zone": zones, "trips_from": begins.astype(np.int64),
        "trips_to": ends.astype(np.int64), "score": share})


def zone_volume_shifts(trips: DataFrame, first: date, last: date) -> DataFrame:
    """Per pickup zone: runs of days from ``first`` to ``last`` at one level of daily trips, and the change to each.

    The division into runs has the least sum of squared differences to the runs' means plus a price a run, which
    grows with how much successive days differ. Days without trips count as 0.
    """
    days = (last - first).days + 1
    daily = trips.groupBy("pickup_zone", F.date_diff(F.to_date(PICKUP), F.lit(first)).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))

    def divide(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[zone["day"]] = zone["trips"]
        begins = np.array(level_runs(counts))
        ends = np.append(begins[1:], days)
        means = np.add.reduceat(counts, begins) / (ends - begins)
        start = pd.Timestamp(first)
        return pd.DataFrame({
            "pickup_zone": zone["pickup_zone"].iloc[0], "first_day": (start + pd.to_timedelta(begins, "D")).date,
            "last_day": (start + pd.to_timedelta(ends - 1, "D")).date, "mean_count": means,
            "level_change": pd.Series(means).diff()})

    return daily.where(F.col("day").between(0, days - 1)).groupBy("pickup_zone").applyInPandas(
        divide, "pickup_zone int, first_day date, last_day date, mean_count double, level_change double")


def level_runs(counts: np.ndarray) -> list[int]:
    """Where the runs of the cheapest division of a series begin."""
    days = len(counts)
    price = 3 * math.log(days) * np.mean(np.diff(counts) ** 2) / 2 if days > 1 else 0.0
    if not price:
        return [0]
    level = counts - counts.mean()
    total, squares = (np.append(0, np.cumsum(x)) for x in (level, level**2))
    cost, begin = np.zeros(days + 1), np.zeros(days + 1, dtype=int)
    for end in range(1, days + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = cost[start] + spread + price
        begin[end] = np.argmin(whole)
        cost[end] = whole[begin[end]]
    runs = [int(begin[days])]
    while runs[-1]:
        runs.append(int(begin[runs[-1]]))
    return runs[::-1]
