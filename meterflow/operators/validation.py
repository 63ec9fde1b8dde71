"""Row-level validation of one landing batch into Silver rows.

A batch is one monthly landing file. Every rule here is a narrow
transformation (filter or projection), so validating a batch is a single
pipelined stage with no shuffle, however large the file is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import (
    first_day_of_month,
    hour_of_day,
    month_bounds,
    ntz_literal,
    utc_instant_literal,
)
from meterflow.operators.contract import MissingColumnsError, converted_columns, require_columns
from meterflow.schema import DROPOFF, PICKUP, TRIP_VALUE_COLUMNS


def load_time_literal(ingested_at: datetime) -> Column:
    """The load time as an instant literal; a naive value is read as UTC."""
    if ingested_at.tzinfo is None:
        ingested_at = ingested_at.replace(tzinfo=timezone.utc)
    return F.lit(ingested_at).cast(T.TimestampType())


def in_batch_month(expected_month: date) -> Column:
    """TRUE iff the zone-less pickup lies in the month window; FALSE for NULL."""
    start, end = month_bounds(expected_month)
    pickup = F.col(PICKUP)
    return F.coalesce((pickup >= ntz_literal(start)) & (pickup < ntz_literal(end)), F.lit(False))


def in_time_order() -> Column:
    """TRUE iff dropoff is at or after pickup; FALSE when either is NULL."""
    return F.coalesce(F.col(DROPOFF) >= F.col(PICKUP), F.lit(False))


def has_required_values() -> Column:
    """TRUE iff vendor and amount are both present (NaN is a value)."""
    return F.col("VendorID").isNotNull() & F.col("total_amount").isNotNull()


def filter_batch_month(df: DataFrame, expected_month: date) -> DataFrame:
    """Rows whose pickup lies in the batch's own month; others are dropped, never moved."""
    return df.where(in_batch_month(expected_month))


def filter_time_order(df: DataFrame) -> DataFrame:
    """Rows whose dropoff is not before their pickup; zero-length trips are kept."""
    return df.where(in_time_order())


def filter_required_values(df: DataFrame) -> DataFrame:
    """Rows with a vendor and a total amount."""
    return df.where(has_required_values())


def calendar_columns(df: DataFrame) -> DataFrame:
    """Add pickup_month (first day, date) and pickup_hour (0-23) from the wall-clock pickup."""
    return df.withColumns(
        {
            "pickup_month": first_day_of_month(F.col(PICKUP)),
            "pickup_hour": hour_of_day(F.col(PICKUP)),
        }
    )


def lineage_columns(df: DataFrame, source_file: str, ingested_at: datetime) -> DataFrame:
    """Stamp the landing file's base name and the load's single load time."""
    return df.withColumns(
        {"source_file": F.lit(source_file), "ingested_at": load_time_literal(ingested_at)}
    )


def stored_month_prefilter(df: DataFrame, expected_month: date) -> Column:
    """The month window on the pickup column as stored, so that it reaches the Parquet scan.

    The window on the converted column is still applied afterwards; this one
    is an exact equivalent on the raw column, stated in its own type, that
    lets row groups outside the month be skipped.
    """
    start, end = month_bounds(expected_month)
    dtype = df.schema[PICKUP].dataType
    if isinstance(dtype, T.TimestampNTZType):
        lo, hi = ntz_literal(start), ntz_literal(end)
    elif isinstance(dtype, T.TimestampType):
        lo, hi = utc_instant_literal(start), utc_instant_literal(end)
    else:
        return F.lit(True)
    return (F.col(PICKUP) >= lo) & (F.col(PICKUP) < hi)


def converted_batch(df: DataFrame) -> DataFrame:
    """The five required values of every row in Silver types (checks required columns first)."""
    return df.select(*converted_columns(df))


def silver_batch(
    df: DataFrame,
    *,
    expected_month: date,
    source_file: str,
    ingested_at: datetime,
) -> DataFrame:
    """Validate one landing batch into Silver rows.

    Column check, type conversion, wall-clock timestamps, the month window,
    time order, required values, calendar and lineage columns, then the
    projection onto the nine Silver columns. Raises before any data is read
    if a required column is missing. The plan is one filter over the scan,
    one projection, one filter and the final projection, all fused into a
    single generated stage.
    """
    require_columns(df)
    rows = df.where(stored_month_prefilter(df, expected_month)).select(*converted_columns(df))
    kept = rows.where(in_batch_month(expected_month) & in_time_order() & has_required_values())
    return kept.select(
        *[F.col(c) for c in TRIP_VALUE_COLUMNS],
        batch_month_literal(expected_month).alias("pickup_month"),
        hour_of_day(F.col(PICKUP)).alias("pickup_hour"),
        F.lit(source_file).alias("source_file"),
        load_time_literal(ingested_at).alias("ingested_at"),
    )


def batch_month_literal(expected_month: date) -> Column:
    """The pickup month of every row a batch keeps, as a literal.

    A kept row's pickup lies in the batch's month window, so its first day of
    month is the window's start. Stating it as a literal lets the optimizer
    drop whole batches from a plan that filters on pickup_month (for example
    the report month), the way partition pruning drops directories.
    """
    start, _ = month_bounds(expected_month)
    return F.lit(start.date())


def validated_columns(df: DataFrame, *, expected_month: date, columns: Sequence[str]) -> DataFrame:
    """Rows of one landing batch that pass the Silver rules, with ``columns`` kept as stored.

    The same checks, conversions and filters as ``silver_batch``, for reports
    that need landing columns Silver does not keep (such as the pickup zone).
    """
    require_columns(df)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    rows = df.where(stored_month_prefilter(df, expected_month)).select(
        *converted_columns(df), *[F.col(c) for c in columns if c not in TRIP_VALUE_COLUMNS]
    )
    kept = rows.where(in_batch_month(expected_month) & in_time_order() & has_required_values())
    return kept.select(batch_month_literal(expected_month).alias("pickup_month"), *[F.col(c) for c in columns])


def outcome_column(expected_month: date) -> Column:
    """The first validation rule a converted row fails, or 'kept'."""
    return (
        F.when(~in_batch_month(expected_month), F.lit("wrong_month"))
        .when(~in_time_order(), F.lit("bad_time_order"))
        .when(~has_required_values(), F.lit("missing_value"))
        .otherwise(F.lit("kept"))
    )


def classified_batch(df: DataFrame, *, expected_month: date, source_file: str) -> DataFrame:
    """Every converted row of a batch with its validation outcome (no row dropped)."""
    rows = df.select(*converted_columns(df))
    return rows.select(
        F.lit(source_file).alias("source_file"),
        *[rows[c] for c in TRIP_VALUE_COLUMNS],
        outcome_column(expected_month).alias("outcome"),
    )
