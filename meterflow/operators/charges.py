"""Checks of the amounts behind the published monthly average."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.validation import validated_columns
from meterflow.schema import DROPOFF, PICKUP

# Shares of the trips, in thousandths, at which the distribution states an amount.
_SHARES = {"p25": 250, "median": 500, "p75": 750, "p99": 990, "p999": 999}


def monthly_amount_distribution(silver: DataFrame) -> DataFrame:
    """Per pickup month: trips, the smallest and largest amount, and the amounts at fixed shares of the trips.

    An amount at a share is the smallest that at least this share of the
    trips does not exceed, so it always occurs. Amounts are counted first:
    the running total then goes over a month's different amounts, not its trips.
    """
    counted = silver.groupBy("pickup_month", "total_amount").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("pickup_month")
    up_to = month.orderBy("total_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"reached": F.sum("n").over(up_to), "trips": F.sum("n").over(month)})
    shares = [
        F.min(F.when(F.col("reached") * 1000 >= F.col("trips") * share, F.col("total_amount"))).alias(name)
        for name, share in _SHARES.items()
    ]
    return ranked.groupBy("pickup_month").agg(
        F.sum("n").alias("trip_count"), F.min("total_amount").alias("minimum"), *shares,
        F.max("total_amount").alias("maximum"),
    )


CHARGE_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                "congestion_surcharge", "airport_fee")


def charged_trips(df: DataFrame, expected_month: date) -> DataFrame:
    """Rows of one landing batch that Silver keeps, with payment type, total and its parts."""
    # Column names resolve in any case, so this gives the fee the same name in every month.
    named = df.withColumnRenamed("airport_fee", "airport_fee")
    return validated_columns(named, expected_month=expected_month, columns=("payment_type", "total_amount", *CHARGE_PARTS))


def charge_reconciliation(charged: DataFrame) -> DataFrame:
    """Per pickup month and payment type: trips whose total is not the sum of its parts, and by how much.

    A missing part counts as 0. Total and sum are compared in whole cents; NaN always differs.
    """
    total = F.col("total_amount")
    parts = reduce(add, [F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_PARTS])
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CHARGE_PARTS])
    differs = F.isnan(total) | F.isnan("parts") | (F.round(total, 2) != F.round("parts", 2))
    return (
        charged.select("pickup_month", "payment_type", "total_amount", parts.alias("parts"), missing.alias("missing"))
        .groupBy("pickup_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if("missing").alias("missing_part_count"),
            F.count_if(differs).alias("mismatch_count"),
            F.round(F.sum(F.when(differs, total - F.col("parts")).otherwise(0.0)), 2).alias("mismatch_amount"),
        )
    )


def counted_copies(df: DataFrame, expected_month: date) -> DataFrame:
    """Each different row of one landing batch that Silver keeps: month, amount and number of copies.

    Rows are copies only if all columns the file stores are equal. They are
    told apart by 128 bits of hashes, so that no whole row is shuffled.
    """
    stored = [df[c] for c in df.columns]
    # Hashes pass over NULLs, so they also take in which columns are NULL.
    nulls = F.concat(*[c.isNull().cast("int").cast("string") for c in stored])
    hashed = df.withColumns({"low": F.xxhash64(nulls, *stored), "high": F.xxhash64(*stored, nulls)})
    kept = validated_columns(hashed, expected_month=expected_month, columns=("total_amount", "low", "high"))
    return kept.groupBy("pickup_month", "total_amount", "low", "high").agg(F.count(F.lit(1)).alias("copies")).drop("low", "high")


def repeated_trip_impact(counted: DataFrame) -> DataFrame:
    """Per pickup month: trips, copies beyond the first, and the mean amount with and without them."""
    return counted.groupBy("pickup_month").agg(
        F.sum("copies").alias("trip_count"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
        (F.sum(F.col("total_amount") * F.col("copies")) / F.sum("copies")).alias("average_total_amount"),
        (F.sum("total_amount") / F.count(F.lit(1))).alias("average_without_copies"),
    )


# A trip is charged implausibly if it costs more than so many times the usual amount of its route.
IMPLAUSIBLE_TIMES = 10
_ROUTE = ("pickup_zone", "dropoff_zone")


def routed_trips(df: DataFrame, expected_month: date) -> DataFrame:
    """Rows of one landing batch that Silver keeps, with pickup and dropoff zone."""
    kept = validated_columns(
        df, expected_month=expected_month,
        columns=("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "total_amount"))
    return kept.withColumnsRenamed({"PULocationID": "pickup_zone", "DOLocationID": "dropoff_zone"})


def usual_amounts(trips: DataFrame) -> DataFrame:
    """Per route with a usual amount above 0: the smallest amount that at least half of its trips don't exceed.

    Amounts are counted first, so a busy route costs its different amounts, not its trips.
    """
    counted = trips.groupBy(*_ROUTE, "total_amount").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*_ROUTE)
    up_to = route.orderBy("total_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"reached": F.sum("n").over(up_to), "trips": F.sum("n").over(route)})
    middle = F.min(F.when(F.col("reached") * 2 >= F.col("trips"), F.col("total_amount")))
    return ranked.groupBy(*_ROUTE).agg(middle.alias("usual_amount")).where("usual_amount > 0")


def implausible_amounts(trips: DataFrame, usual: DataFrame) -> DataFrame:
    """Trips charged more than IMPLAUSIBLE_TIMES the ``usual`` amount of their route, and what each adds to its month's mean.

    ``usual`` should be stored, so that Spark knows its size: one row a route,
    which it sends to all tasks if that is small enough.
    """
    months = trips.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("trips"))
    found = trips.join(usual, list(_ROUTE)).where(F.col("total_amount") > IMPLAUSIBLE_TIMES * F.col("usual_amount"))
    effect = (F.col("total_amount") - F.col("usual_amount")) / F.col("trips")
    return found.join(months, "pickup_month").select(
        "pickup_month", "VendorID", PICKUP, DROPOFF, *_ROUTE, "total_amount", "usual_amount", effect.alias("average_effect"))
