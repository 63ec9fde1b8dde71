"""Gold aggregates and table audits.

Every aggregate groups on one low-cardinality key (month, hour, file), so
Spark's partial aggregation collapses each input partition to a handful of
rows before the shuffle: the exchange carries at most keys x partitions
rows whatever the data volume, and a hot key (one month or zone holding a
third of the rows) costs nothing extra.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import file_month_label
from meterflow.functions.text import FILE_MONTH_PATTERN
from meterflow.schema import REPORT_MONTH


def monthly_average_amount(silver: DataFrame) -> DataFrame:
    """Per pickup month: mean amount per trip, trip count, count of negative amounts.

    The mean includes negative and zero amounts (a NaN amount makes it NaN);
    zero is not negative. Unrounded, in no particular order.
    """
    return silver.groupBy("pickup_month").agg(
        F.avg("total_amount").alias("average_total_amount"),
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amount_count"),
    )


def filter_report_month(silver: DataFrame, report_month: date = REPORT_MONTH) -> DataFrame:
    """Silver rows of one month; on month-partitioned Silver this prunes to one directory."""
    first_day = date(report_month.year, report_month.month, 1)
    return silver.where(F.col("pickup_month") == F.lit(first_day))


def _passenger_stats():
    return [
        F.avg("passenger_count").alias("average_passenger_count"),
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
    ]


def hourly_average_passengers(silver: DataFrame, report_month: date = REPORT_MONTH) -> DataFrame:
    """Per hour of the report month: mean of non-NULL passenger counts (zero counts),
    all trips, and trips with no passenger count. Hours without trips have no row."""
    return filter_report_month(silver, report_month).groupBy("pickup_hour").agg(*_passenger_stats())


def hourly_passengers_all_months(silver: DataFrame) -> DataFrame:
    """The hourly passenger statistics for every (month, hour) present."""
    return silver.groupBy("pickup_month", "pickup_hour").agg(*_passenger_stats())


def source_file_counts(silver: DataFrame, month_pattern: str = FILE_MONTH_PATTERN) -> DataFrame:
    """Silver rows per landing file, with the month read from the file name, sorted by file."""
    return (
        silver.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select("source_file", "trip_count", file_month_label(F.col("source_file"), month_pattern).alias("pickup_month"))
        .orderBy("source_file")
    )


def daily_trip_volume(silver: DataFrame) -> DataFrame:
    """Per pickup day: trips, mean amount per trip and negative amounts, sorted by day.

    The daily series behind the monthly volume dashboard (weekly cycle,
    holidays, partial deliveries). At most a few hundred days, so the final
    sort is over a tiny table.
    """
    return (
        silver.groupBy(F.to_date(F.col("tpep_pickup_datetime")).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("total_amount").alias("average_total_amount"),
            F.count_if(F.col("total_amount") < 0).alias("negative_amount_count"),
        )
        .orderBy("pickup_date")
    )


def monthly_vendor_volume(silver: DataFrame) -> DataFrame:
    """Per pickup month and meter vendor: trips, mean amount per trip and negative amounts.

    Vendors are few, so this is one partial-then-final aggregate like the
    monthly Gold table, sorted by month and vendor.
    """
    return (
        silver.groupBy("pickup_month", "VendorID")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("total_amount").alias("average_total_amount"),
            F.count_if(F.col("total_amount") < 0).alias("negative_amount_count"),
        )
        .orderBy("pickup_month", "VendorID")
    )


def monthly_zone_volume(zoned: DataFrame) -> DataFrame:
    """Per pickup month and pickup zone: trips and the zone's share of the month's trips.

    ``zoned`` holds (pickup_month, PULocationID) of every valid trip. A hot
    zone costs nothing extra: the partial aggregate collapses each task to
    one row per zone before the exchange, and the share is a window over the
    aggregated table (at most months x zones rows).
    """
    counts = zoned.groupBy("pickup_month", F.col("PULocationID").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    month_total = F.sum("trip_count").over(Window.partitionBy("pickup_month"))
    return counts.select(
        "pickup_month",
        "pickup_zone",
        "trip_count",
        F.round(F.col("trip_count") * F.lit(100.0) / month_total, 2).alias("month_share_pct"),
    ).orderBy("pickup_month", "pickup_zone")


# Trips longer than this are reported separately by the duration profile.
LONG_TRIP_MICROS = 3 * 60 * 60 * 1_000_000


def monthly_trip_duration(silver: DataFrame) -> DataFrame:
    """Per pickup month: trips, mean duration in minutes, zero-length trips and trips over three hours.

    Silver keeps zero-length trips and trips lasting up to days; this profile
    shows how many there are. Durations are exact microsecond differences of
    the wall-clock times.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return (
        silver.select("pickup_month", micros.alias("micros"))
        .groupBy("pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            (F.avg("micros") / F.lit(60_000_000.0)).alias("average_duration_minutes"),
            F.count_if(F.col("micros") == 0).alias("zero_length_trips"),
            F.count_if(F.col("micros") > F.lit(LONG_TRIP_MICROS)).alias("over_three_hours_trips"),
        )
        .orderBy("pickup_month")
    )


def total_rows(df: DataFrame, name: str = "total_trips") -> DataFrame:
    """One row holding the number of rows of ``df`` (repeats counted)."""
    return df.agg(F.count(F.lit(1)).alias(name))
