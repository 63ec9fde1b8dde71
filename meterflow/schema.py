"""Declared table contracts of the trip pipeline.

Landing files arrive with drifting types; everything downstream of the
Silver step relies on the column names, order and types declared here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import types as T

# Columns every landing file must carry, checked by exact (case-sensitive)
# name. The order is the order used in the missing-columns error message.
REQUIRED_COLUMNS = (
    "VendorID",
    "passenger_count",
    "total_amount",
    "tpep_dropoff_datetime",
    "tpep_pickup_datetime",
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The five required values in the order the row-level outputs show them.
TRIP_VALUE_COLUMNS = (
    "VendorID",
    "passenger_count",
    "total_amount",
    PICKUP,
    DROPOFF,
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("pickup_month", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
# Silver of deliveries whose trips have an id, which lets single trips be corrected.
KEYED_SILVER_SCHEMA = T.StructType([T.StructField("trip_id", T.LongType()), *SILVER_SCHEMA.fields])

# Silver is stored partitioned by month, then by landing file. Every row of
# a landing file lies in that file's month, so each file owns exactly one
# leaf partition: a month report prunes to one directory, and re-loading a
# file replaces only its own partition.
SILVER_PARTITION_COLUMNS = ("pickup_month", "source_file")

MONTHLY_GOLD_SCHEMA = T.StructType(
    [
        T.StructField("pickup_month", T.DateType()),
        T.StructField("average_total_amount", T.DoubleType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("negative_amount_count", T.LongType()),
    ]
)

# Monthly Gold that is updated month by month.
DATED_GOLD_SCHEMA = T.StructType([*MONTHLY_GOLD_SCHEMA.fields, T.StructField("refreshed_at", T.TimestampType())])

HOURLY_GOLD_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("average_passenger_count", T.DoubleType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("null_passenger_count", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Hourly trips per pickup zone, kept apart by the landing file they came in.
ZONE_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("pickup_zone", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("late_count", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Named tables of the layered catalog.
LAYER_NAMESPACES = ("landing", "silver", "gold")
SILVER_TABLE = "silver.yellow_trips"
MONTHLY_GOLD_TABLE = "gold.monthly_average_total_amount"
HOURLY_GOLD_TABLE = "gold.may_hourly_average_passengers"
QUARANTINE_TABLE = "silver.yellow_trips_quarantine"
MONTHLY_VIEW = "gold.vw_monthly_amount"
HOURLY_VIEW = "gold.vw_may_hourly_passengers"

# The month the hourly Gold table reports on.
REPORT_MONTH = date(2023, 5, 1)

# Validation outcomes, in the order the rules are applied.
OUTCOMES = ("wrong_month", "bad_time_order", "missing_value", "kept")
