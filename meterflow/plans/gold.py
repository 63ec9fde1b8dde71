"""The Gold job: both aggregates rebuilt from the published Silver table.

Each aggregate is one scan of the columns it needs (column pruning), a
partial aggregate per task, one small exchange and a final aggregate; the
hourly table reads only the report month's partition of Silver.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.aggregates import filter_report_month, hourly_average_passengers, monthly_average_amount
from meterflow.operators.validation import load_time_literal
from meterflow.plans.changes import close_changes, open_changes
from meterflow.plans.silver import read_silver
from meterflow.schema import (
    HOURLY_GOLD_SCHEMA,
    HOURLY_GOLD_TABLE,
    MONTHLY_GOLD_SCHEMA,
    MONTHLY_GOLD_TABLE,
    REPORT_MONTH,
)
from meterflow.sources.landing import utc_now
from meterflow.sources.tables import TableLocation, overwrite, read_table, replace_partition


def monthly_gold_named(table_format: str = "parquet") -> TableLocation:
    return TableLocation(name=MONTHLY_GOLD_TABLE, format=table_format)


def hourly_gold_named(table_format: str = "parquet") -> TableLocation:
    return TableLocation(name=HOURLY_GOLD_TABLE, format=table_format)


def read_monthly_gold(spark: SparkSession, table: TableLocation) -> DataFrame:
    return read_table(spark, table, MONTHLY_GOLD_SCHEMA)


def read_hourly_gold(spark: SparkSession, table: TableLocation) -> DataFrame:
    return read_table(spark, table, HOURLY_GOLD_SCHEMA)


def gold_refresh(
    spark: SparkSession,
    silver: TableLocation,
    monthly: TableLocation,
    hourly: TableLocation,
    *,
    report_month: date = REPORT_MONTH,
    namespace_root: str | None = None,
) -> DataFrame:
    """Overwrite both Gold tables from Silver as published; return monthly Gold as stored."""
    rows = read_silver(spark, silver)
    overwrite(monthly_average_amount(rows), monthly, namespace_root)
    overwrite(hourly_average_passengers(rows, report_month), hourly, namespace_root)
    return read_monthly_gold(spark, monthly)


def dated_gold_table(path: str, table_format: str = "parquet") -> TableLocation:
    """Monthly Gold with the time when each month was last computed; every month is a partition."""
    return TableLocation(path=path, partition_by=("pickup_month",), format=table_format)


def refresh_changed_months(
    spark: SparkSession, silver: TableLocation, monthly: TableLocation, changes: TableLocation,
    refreshed_at: datetime | None = None,
) -> list[date]:
    """Bring monthly Gold up to date with the Silver months noted as changed, and return these months.

    Only their partitions of Silver are read and only their rows of Gold replaced; a month that has no trips left
    loses its row. A rerun after a stop repeats what isn't noted as done. Without changes nothing is written.
    """
    pending = open_changes(spark, changes)
    months = sorted({month for _, month in pending})
    rows = read_silver(spark, silver)
    computed = load_time_literal(refreshed_at or utc_now())
    for month in months:
        renewed = monthly_average_amount(filter_report_month(rows, month)).withColumn("refreshed_at", computed)
        replace_partition(renewed, monthly, {"pickup_month": month.isoformat()})
    if pending:
        close_changes(spark, changes, pending)
    return months
