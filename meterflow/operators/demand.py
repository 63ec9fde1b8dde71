"""Trip volume over time: each hour beside its usual level, and each day's peak of trips under way.

Both count trips per hour or instant before anything else, so all ordering is over
rows whose number depends on the period, not on how many trips it has.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import ntz_literal
from meterflow.schema import DROPOFF, PICKUP

_HOUR = 3_600_000_000
# The usual level of an hour is its mean over so many weeks before.
BASELINE_WEEKS = 4


def _since(start: Column, unit: str, at: str) -> Column:
    return F.timestamp_diff(unit, start, F.col(at))


def hourly_demand_baseline(silver: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """One row per hour from ``first_day`` to ``last_day``: trips, the usual number, and their ratio.

    Usual is the mean of the same hour 7, 14, 21 and 28 days earlier, as far
    as these lie in the period; hours without trips count as 0. With a row for
    every hour, the rows before one of the same weekday and hour are exactly those.
    """
    start = ntz_literal(datetime.combine(first_day, time()))
    hours = ((last_day - first_day).days + 1) * 24
    every_hour = silver.sparkSession.range(hours).select(F.col("id").alias("hour"), F.lit(0).alias("trip"))
    trips = silver.select(_since(start, "HOUR", PICKUP).alias("hour"), F.lit(1).alias("trip"))
    counts = every_hour.unionByName(trips).groupBy("hour").agg(F.sum("trip").alias("trip_count"))
    same_hour = Window.partitionBy(F.col("hour") % (7 * 24)).orderBy("hour").rowsBetween(-BASELINE_WEEKS, -1)
    return counts.withColumn("usual_count", F.avg("trip_count").over(same_hour)).select(
        F.timestamp_add("HOUR", F.col("hour"), start).alias("hour_start"), "trip_count", "usual_count",
        F.try_divide("trip_count", "usual_count").alias("ratio"),
    )


def daily_peak_trips_in_progress(silver: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """One row per day: the largest number of trips under way at once, and when it was first reached.

    A trip is under way from its pickup to just before its dropoff, on every
    day it touches. Changes are summed per instant, then each hour finds its
    own peak relative to its start; only hours are added up in one sequence.
    """
    start = ntz_literal(datetime.combine(first_day, time()))
    days = (last_day - first_day).days + 1
    changes = silver.select(_since(start, "MICROSECOND", PICKUP).alias("at"), F.lit(1).alias("change")).unionByName(
        silver.select(_since(start, "MICROSECOND", DROPOFF).alias("at"), F.lit(-1).alias("change"))
    )
    # Each day's first instant, at which trips may go on from the day before.
    midnights = silver.sparkSession.range(days).select((F.col("id") * 24 * _HOUR).alias("at"), F.lit(0).alias("change"))
    instants = (
        changes.where(F.col("at") < days * 24 * _HOUR).unionByName(midnights)
        .groupBy("at").agg(F.sum("change").alias("change"))
        .withColumn("hour", F.floor(F.col("at") / _HOUR))
    )
    in_hour = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The greatest of these is the highest level and, among equals, the earliest.
    peak = F.max(F.struct("level", (-F.col("at")).alias("earliness")))
    hours = instants.withColumn("level", F.sum("change").over(in_hour)).groupBy("hour").agg(
        F.sum("change").alias("change"), peak.alias("peak"))
    before = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    levels = hours.withColumn("before", F.coalesce(before, F.lit(0))).select(
        F.floor(F.col("hour") / 24).cast("int").alias("day"),
        (F.col("before") + F.col("peak.level")).alias("level"), (-F.col("peak.earliness")).alias("at"))
    return levels.groupBy("day").agg(peak.alias("peak")).select(
        F.date_add(F.lit(first_day), F.col("day")).alias("trip_day"), F.col("peak.level").alias("peak_trips"),
        F.timestamp_add("MICROSECOND", -F.col("peak.earliness"), start).alias("peak_at"),
    )
