"""Small daily summaries of trip amounts that answer what trips cost in any run of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import PICKUP

# Steps in a day's summary, at most. An amount read from any number of summaries
# lies within one step of its day's trips each, 0.2 % of all trips in the period.
SUMMARY_STEPS = 500

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_day", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("pickup_month", T.DateType()),
    ]
)
QUANTILES = {"median": 0.5, "p95": 0.95, "p99": 0.99}


def daily_amount_summaries(silver: DataFrame) -> DataFrame:
    """Per pickup day at most SUMMARY_STEPS amounts, each with the trips that cost as much or, within a step, less."""
    counted = silver.groupBy("pickup_month", F.to_date(PICKUP).alias("pickup_day"), "total_amount").agg(
        F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("pickup_month", "pickup_day")
    up_to = day.orderBy("total_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.ceil(F.sum("n").over(up_to) * SUMMARY_STEPS / F.sum("n").over(day))
    return counted.withColumn("step", step).groupBy("pickup_month", "pickup_day", "step").agg(
        F.max("total_amount").alias("amount"), F.sum("n").alias("trip_count")).select(*SUMMARY_SCHEMA.names)


def period_amount_quantiles(summaries: DataFrame, first: date, last: date, day_counts: tuple[int, ...]) -> DataFrame:
    """Trips and amounts at fixed shares of them for the days up to each ``last_day`` from ``first`` to ``last``.

    Periods without trips have a count of 0 and no amounts. Only summaries are read.
    """
    days = summaries.sparkSession.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("last_day"))
    periods = days.select("last_day", F.explode(F.array(*map(F.lit, day_counts))).alias("day_count"))
    covered = periods.select("*", F.explode(F.sequence(F.date_sub("last_day", F.col("day_count") - 1), "last_day")).alias("pickup_day"))
    period = Window.partitionBy("last_day", "day_count")
    up_to = period.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = covered.join(summaries, "pickup_day", "left").withColumns(
        {"reached": F.sum("trip_count").over(up_to), "trips": F.sum("trip_count").over(period)})
    return ranked.groupBy("last_day", "day_count").agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trip_count"),
        *[F.min(F.when(F.col("reached") >= share * F.col("trips"), F.col("amount"))).alias(name) for name, share in QUANTILES.items()])
