"""Reports, serving views and dashboard series over the Gold tables.

Gold stays unrounded and unordered; rounding, labels and sorting happen
only here. Every input is a Gold table of at most (months x 24) rows, so
the final sorts are over a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import month_label, percentage, round_half_up, two_digit
from meterflow.schema import HOURLY_VIEW, MONTHLY_VIEW


def monthly_report(monthly_gold: DataFrame) -> DataFrame:
    """Month as 'yyyy-MM', rounded mean amount, counts and the negative-amount percentage."""
    return monthly_gold.select(
        month_label(F.col("pickup_month")).alias("pickup_month"),
        round_half_up(F.col("average_total_amount")).alias("average_total_amount"),
        "trip_count",
        "negative_amount_count",
        percentage(F.col("negative_amount_count"), F.col("trip_count")).alias("negative_amount_pct"),
    ).orderBy("pickup_month")


def hourly_report(hourly_gold: DataFrame) -> DataFrame:
    """Two-digit hour, rounded mean passengers, counts and the NULL-passenger percentage."""
    return hourly_gold.select(
        two_digit(F.col("pickup_hour")).alias("pickup_hour"),
        round_half_up(F.col("average_passenger_count")).alias("average_passenger_count"),
        "trip_count",
        "null_passenger_count",
        percentage(F.col("null_passenger_count"), F.col("trip_count")).alias("null_passenger_pct"),
    ).orderBy("pickup_hour")


def _relation(table: str) -> str:
    """SQL relation text for a table name or a Parquet path."""
    if "/" in table or ":" in table:
        return "parquet.`" + table.replace("`", "``") + "`"
    return table


def create_monthly_view(spark: SparkSession, monthly_gold_table: str, view: str = MONTHLY_VIEW) -> DataFrame:
    """Create or replace the monthly serving view and return its rows.

    A view stores only its query, so it follows the Gold table after every refresh.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT date_format(pickup_month, 'yyyy-MM') AS pickup_month,
               round(average_total_amount, 2) AS average_total_amount,
               trip_count,
               negative_amount_count
        FROM {_relation(monthly_gold_table)}
        """
    )
    return spark.table(view)


def create_hourly_view(spark: SparkSession, hourly_gold_table: str, view: str = HOURLY_VIEW) -> DataFrame:
    """Create or replace the hourly serving view and return its rows."""
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT CAST(pickup_hour AS INT) AS pickup_hour,
               round(average_passenger_count, 2) AS average_passenger_count,
               trip_count,
               null_passenger_count
        FROM {_relation(hourly_gold_table)}
        """
    )
    return spark.table(view)


def trips_by_month(monthly_view: DataFrame) -> DataFrame:
    """Dashboard series: trip volume per month."""
    return monthly_view.select("pickup_month", "trip_count").orderBy("pickup_month")


def amount_by_month(monthly_view: DataFrame) -> DataFrame:
    """Dashboard series: rounded mean amount per trip per month."""
    return monthly_view.select("pickup_month", "average_total_amount").orderBy("pickup_month")


def passengers_by_hour(hourly_view: DataFrame) -> DataFrame:
    """Dashboard series: rounded mean passengers per trip per hour of the report month."""
    return hourly_view.select("pickup_hour", "average_passenger_count").orderBy("pickup_hour")
