"""The schema reports compared with Parquet footers read independently by pyarrow."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow import runs

REQUIRED = ("VendorID", "passenger_count", "total_amount", "tpep_dropoff_datetime", "tpep_pickup_datetime")
FILES = [f"trips_2023_{m:02d}.parquet" for m in range(1, 7)]


def spark_type(t: pa.DataType) -> str:
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    raise AssertionError(f"unexpected type {t}")


def footers(folder):
    return {name: pq.read_schema(os.path.join(folder, name)) for name in FILES}


def test_schema_drift_matches_footers(spark, sf001):
    schemas = footers(sf001)
    stored = {(f, field.name): spark_type(field.type) for f, s in schemas.items() for field in s}
    by_column = {}
    for (_, column), t in stored.items():
        by_column.setdefault(column, set()).add(t)
    want = {(f, c): (t, len(by_column[c]) > 1) for (f, c), t in stored.items()}
    got = {(r.source_file, r.column_name): (r.data_type, r.drifted) for r in runs.landing_schema_drift(spark, sf001).collect()}
    assert got == want
    assert got[("trips_2023_03.parquet", "tpep_pickup_datetime")] == ("timestamp", True)


def test_required_columns_match_footers(spark, sf001):
    schemas = footers(sf001)
    want = {(f, c): c in set(s.names) for f, s in schemas.items() for c in REQUIRED}
    got = {(r.source_file, r.column_name): r.present for r in runs.require_columns(spark, sf001).collect()}
    assert got == want
