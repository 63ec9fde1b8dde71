"""Forecast of hourly trips per pickup zone from the weekly pattern of the months before."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import month_bounds, ntz_literal
from meterflow.schema import PICKUP

_WEEK = 7 * 24
# The latest weeks tell the current level of demand, and alone make the plain forecast.
RECENT_WEEKS = 4
# With so many trips in an hour of the week, a zone's own pattern counts as much as that of all zones.
PATTERN_TRIPS = 30


def hourly_zone_trips(trips: DataFrame, first_day: date) -> DataFrame:
    """Trips per pickup zone and hour since ``first_day``."""
    start = ntz_literal(datetime.combine(first_day, time()))
    return trips.groupBy("pickup_zone", F.timestamp_diff("HOUR", start, F.col(PICKUP)).alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"))


def zone_demand_forecast(hourly: DataFrame, first_day: date, month: date) -> DataFrame:
    """Per hour of ``month`` and zone with earlier trips: actual, expected and plainly forecast trips.

    Only hours from ``first_day`` to the month's start are learned from. A zone's expected hour is its mean for that
    hour of the week, drawn towards the pattern of all zones the fewer trips it has, at the level of the last weeks.
    The plain forecast is the zone's mean for that hour of the week in these weeks.
    """
    start = datetime.combine(first_day, time())
    begin, end = (int((bound - start).total_seconds()) // 3600 for bound in month_bounds(month))
    recent_from = begin - RECENT_WEEKS * _WEEK
    learned = hourly.where(F.col("hour") < begin)
    recent = F.sum(F.when(F.col("hour") >= recent_from, F.col("trip_count")).otherwise(0))
    known = learned.agg(F.sum("trip_count").alias("trips"), recent.alias("recent")).first()
    if not known.trips:
        level, mean = 0.0, 1.0
    else:
        mean = known.trips / begin
        level = known.recent / (begin - max(recent_from, 0)) / mean
    # An hour of the week comes once more in the learned period if it lies in the week that is cut off.
    weeks = F.floor((F.lit(begin - 1) - F.col("week_hour")) / _WEEK) + 1
    own = learned.groupBy("pickup_zone", (F.col("hour") % _WEEK).alias("week_hour")).agg(
        F.sum("trip_count").alias("own"), recent.alias("recent"))
    all_zones = own.groupBy("week_hour").agg(F.sum("own").alias("all_zones"))
    zone = own.groupBy("pickup_zone").agg((F.sum("own") / begin).alias("zone_mean"))
    grid = zone.select("*", F.explode(F.expr(f"sequence(0L, {_WEEK - 1}L)")).alias("week_hour"))
    profile = grid.join(own, ["pickup_zone", "week_hour"], "left").join(all_zones, "week_hour", "left").na.fill(0)
    common = F.col("zone_mean") * F.col("all_zones") / weeks / mean
    rates = profile.withColumn("common", common).withColumn("weight", PATTERN_TRIPS / (PATTERN_TRIPS + F.col("common") * weeks))
    expected = level * (F.col("weight") * F.col("common") + (1 - F.col("weight")) * F.col("own") / weeks)
    first_hour = begin + F.pmod(F.col("week_hour") - begin, F.lit(_WEEK))
    hours = rates.select(
        "pickup_zone", F.explode(F.sequence(first_hour, F.lit(end - 1).cast("bigint"), F.lit(_WEEK).cast("bigint"))).alias("hour"),
        expected.alias("expected_count"), (F.col("recent") / RECENT_WEEKS).alias("plain_count"))
    return hours.join(hourly, ["pickup_zone", "hour"], "left").select(
        F.timestamp_add("HOUR", F.col("hour"), ntz_literal(start)).alias("hour_start"), "pickup_zone",
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"), "expected_count", "plain_count")


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: squared error of the forecast and of the plain one, summed over all hours and zones, and their ratio."""
    errors = [F.sum((F.col(c) - F.col("trip_count")) ** 2).alias(name)
              for c, name in (("expected_count", "squared_error"), ("plain_count", "plain_squared_error"))]
    return forecast.agg(*errors).withColumn("ratio", F.try_divide("squared_error", "plain_squared_error"))
