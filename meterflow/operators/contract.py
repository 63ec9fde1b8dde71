"""Schema-level operators: the required-column check, type normalisation,
wall-clock timestamps and the projection onto the Silver contract.

All of them only rewrite the logical plan; none reads data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from meterflow.functions import to_double, to_long, to_wall_clock
from meterflow.schema import DROPOFF, PICKUP, REQUIRED_COLUMNS, SILVER_SCHEMA, TRIP_VALUE_COLUMNS


class MissingColumnsError(ValueError):
    """A landing batch lacks required columns."""


def missing_columns(columns: Iterable[str], required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, compared exactly (case counts)."""
    present = set(columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing required column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    return df


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def normalized_columns(types: Mapping[str, DataType]) -> dict[str, Column]:
    """Expressions for vendor (bigint), passenger count and amount (double)."""
    return {
        "VendorID": to_long(F.col("VendorID"), types["VendorID"]),
        "passenger_count": to_double(F.col("passenger_count"), types["passenger_count"]),
        "total_amount": to_double(F.col("total_amount"), types["total_amount"]),
    }


def wall_clock_columns(types: Mapping[str, DataType], columns: Sequence[str] = (PICKUP, DROPOFF)) -> dict[str, Column]:
    """Expressions for pickup and dropoff as zone-less wall-clock timestamps."""
    return {c: to_wall_clock(F.col(c), types[c]) for c in columns}


def normalize_types(df: DataFrame) -> DataFrame:
    """Vendor to bigint, passenger count and amount to double.

    Integer values convert exactly, NULL stays NULL and a value that cannot
    be converted becomes NULL. Other columns are left untouched.
    """
    return df.withColumns(normalized_columns(_types(df)))


def wall_clock_timestamps(df: DataFrame, columns: Sequence[str] = (PICKUP, DROPOFF)) -> DataFrame:
    """Pickup and dropoff as zone-less wall-clock timestamps (instants take their UTC clock)."""
    return df.withColumns(wall_clock_columns(_types(df), columns))


def converted_columns(df: DataFrame) -> list[Column]:
    """The five required values in Silver types, after the required-column check."""
    require_columns(df)
    types = _types(df)
    exprs = {**normalized_columns(types), **wall_clock_columns(types)}
    return [exprs[c].alias(c) for c in TRIP_VALUE_COLUMNS]


def contract_projection(df: DataFrame, schema=SILVER_SCHEMA) -> DataFrame:
    """Exactly the contract's columns, in its order and types; all others dropped."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
