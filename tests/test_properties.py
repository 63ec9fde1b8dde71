"""Silver rules checked against a brute-force statement of them on random rows
(all rows are generated for the test)."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow import operators as ops
from meterflow.functions import month_bounds

LOAD = datetime(2023, 6, 1, 12, 0, tzinfo=timezone.utc)
MONTH = date(2023, 5, 1)
START, END = month_bounds(MONTH)

# Times near the month's edges and inside it, to the microsecond.
moments = st.one_of(
    st.none(),
    st.datetimes(min_value=datetime(2023, 4, 30), max_value=datetime(2023, 6, 2)),
    st.sampled_from([START, END, END - timedelta(microseconds=1), START - timedelta(microseconds=1)]),
)
amounts = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64), st.just(0.0))
rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 7)), st.one_of(st.none(), st.floats(0, 9)), amounts, moments, moments),
    max_size=40,
)


def expected(batch):
    keep = []
    for vendor, passengers, amount, pickup, dropoff in batch:
        if pickup is None or dropoff is None or not (START <= pickup < END) or dropoff < pickup:
            continue
        if vendor is None or amount is None:
            continue
        keep.append((vendor, passengers, amount, pickup, dropoff, date(pickup.year, pickup.month, 1), pickup.hour))
    return keep


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else (v is None, str(v)) for v in row)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_silver_batch_matches_the_rules(spark, batch):
    df = spark.createDataFrame(
        batch,
        "VendorID int, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    out = ops.silver_batch(df, expected_month=MONTH, source_file="f.parquet", ingested_at=LOAD).collect()
    got = sorted((tuple(r)[:7] for r in out), key=key)
    assert got == sorted(expected(batch), key=key)
    classified = ops.classified_batch(df, expected_month=MONTH, source_file="f.parquet").collect()
    assert len(classified) == len(batch)
    assert sum(r.outcome == "kept" for r in classified) == len(out)


instants = st.datetimes(min_value=datetime(2001, 1, 1), max_value=datetime(2030, 12, 31)).map(
    lambda d: d.replace(tzinfo=timezone.utc)
)
zones = st.sampled_from(["UTC", "America/Sao_Paulo", "Europe/Berlin", "Asia/Kolkata", "Pacific/Chatham"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(instants, min_size=1, max_size=20), zone=zones)
def test_wall_clock_is_the_utc_clock_in_any_zone(spark, values, zone):
    from pyspark.sql import functions as F

    from meterflow.functions import to_wall_clock

    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.w for r in df.select(to_wall_clock(F.col("ts"), df.schema["ts"].dataType).alias("w")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [v.replace(tzinfo=None) for v in values]


names = st.one_of(st.text(alphabet="ab_-.0123456789 ", max_size=24), st.sampled_from(["x_0000_01", "2023_00", "9999_12"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(names, min_size=1, max_size=20))
def test_file_month_label_matches_a_plain_statement(spark, values):
    import re

    from pyspark.sql import functions as F

    from meterflow.functions import file_month_label

    def label(name):
        found = re.search(r"([0-9]{4})_([0-9]{2})", name)
        if not found:
            return None
        month = int(found.group(2))
        return f"{found.group(1)}-{found.group(2)}" if 1 <= month <= 12 else None

    df = spark.createDataFrame([(v,) for v in values], "f string")
    got = [r.m for r in df.select(file_month_label(F.col("f")).alias("m")).collect()]
    assert got == [label(v) for v in values]
