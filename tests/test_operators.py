"""Operator behaviour on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from meterflow import operators as ops
from meterflow.functions import file_month_label, month_bounds, to_wall_clock
from meterflow.schema import SILVER_COLUMNS

LOAD = datetime(2023, 6, 1, 12, 0, tzinfo=timezone.utc)
RAW = "VendorID {v}, passenger_count {p}, total_amount double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def raw(spark, rows, vendor="bigint", passengers="double", extra=""):
    return spark.createDataFrame(rows, RAW.format(v=vendor, p=passengers) + extra)


def may(day, h, m=0, s=0):
    return datetime(2023, 5, day, h, m, s)


def validate(df, month=date(2023, 5, 1)):
    return ops.silver_batch(df, expected_month=month, source_file="trips_2023_05.parquet", ingested_at=LOAD)


def test_types_are_normalized(spark):
    df = raw(spark, [(7, 4, 61.2, may(23, 17, 5), may(23, 17, 48))], vendor="int", passengers="int")
    out = validate(df)
    types = dict(out.dtypes)
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "double"
    row = out.collect()[0]
    assert row.VendorID == 7 and row.passenger_count == 4.0


def test_contract_row_has_nine_columns(spark):
    df = raw(spark, [(6, None, -3.4, may(31, 22, 59), may(31, 23, 41), "x")], extra=", extra_col string")
    out = validate(df)
    assert tuple(out.columns) == SILVER_COLUMNS
    row = out.collect()[0]
    assert row.pickup_month == date(2023, 5, 1) and row.pickup_hour == 22
    assert row.source_file == "trips_2023_05.parquet"
    assert row.ingested_at.replace(tzinfo=None) == datetime(2023, 6, 1, 12, 0)


def test_month_window_is_half_open(spark):
    # A leap-year February: its last day belongs to it, the instants around the month do not.
    rows = [
        (11, 2.0, 8.1, datetime(2024, 1, 31, 23, 59, 59, 999999), datetime(2024, 2, 1, 0, 20)),
        (12, 2.0, 8.2, datetime(2024, 2, 1), datetime(2024, 2, 1)),
        (13, 2.0, 8.3, datetime(2024, 2, 29, 18, 45), datetime(2024, 3, 2)),
        (14, 2.0, 8.4, datetime(2024, 3, 1), datetime(2024, 3, 1, 0, 5)),
    ]
    kept = sorted(r.VendorID for r in validate(raw(spark, rows), date(2024, 2, 1)).collect())
    assert kept == [12, 13]


def test_any_day_selects_the_month_and_december_rolls_over():
    assert month_bounds(date(2023, 12, 15)) == (datetime(2023, 12, 1), datetime(2024, 1, 1))
    assert month_bounds(date(2023, 5, 31)) == (datetime(2023, 5, 1), datetime(2023, 6, 1))


def test_time_order(spark):
    rows = [
        (21, 5.0, 3.5, may(4, 12, 30), may(4, 12, 29, 59)),
        (22, 5.0, 3.5, may(4, 12, 30), may(4, 12, 30)),
        (23, 5.0, 3.5, may(17, 6), may(19, 1)),
        (24, 5.0, 3.5, may(17, 6), may(14, 6)),
        (25, 5.0, 3.5, None, may(17, 6)),
        (26, 5.0, 3.5, may(17, 6), None),
    ]
    kept = sorted(r.VendorID for r in validate(raw(spark, rows)).collect())
    assert kept == [22, 23]


def test_only_vendor_and_amount_must_be_there(spark):
    rows = [(*values, may(18, 21), may(18, 21, 40)) for values in product((9, None), (2.0, None), (5.5, math.nan, None))]
    out = validate(raw(spark, rows)).collect()
    assert sorted((r.VendorID, str(r.passenger_count), str(r.total_amount)) for r in out) == [
        (9, "2.0", "5.5"), (9, "2.0", "nan"), (9, "None", "5.5"), (9, "None", "nan")]


def test_missing_columns_are_named_in_order(spark):
    df = spark.createDataFrame([(1, 1.0)], "VendorID long, passenger_count double")
    with pytest.raises(ValueError, match="^Missing required columns: total_amount, tpep_dropoff_datetime, tpep_pickup_datetime$"):
        validate(df)


def test_column_check_is_case_sensitive(spark):
    df = raw(spark, [(1, 1.0, 1.0, may(1, 1), may(1, 2))]).withColumnRenamed("VendorID", "vendorid")
    with pytest.raises(ValueError, match="Missing required columns: VendorID"):
        validate(df)


def test_repeats_zero_and_nan_amounts_are_kept(spark):
    rows = [(1, 1.0, 0.0, may(10, 8), may(10, 9))] * 2 + [(1, 1.0, float("nan"), may(10, 8), may(10, 9))]
    out = validate(raw(spark, rows))
    assert out.count() == 3
    gold = ops.monthly_average_amount(out).collect()[0]
    assert gold.negative_amount_count == 0 and gold.trip_count == 3
    assert gold.average_total_amount != gold.average_total_amount


def test_unparseable_strings(spark):
    df = spark.createDataFrame(
        [("x", "2", "1.5", "2023-05-10 08:00:00", "2023-05-10 08:10:00"),
         ("1", "two", "1.5", "2023-05-10 08:00:00", "2023-05-10 08:10:00"),
         ("1", "2", "abc", "2023-05-10 08:00:00", "2023-05-10 08:10:00"),
         ("1", "2", "1.5", "not a time", "2023-05-10 08:10:00")],
        "VendorID string, passenger_count string, total_amount string, tpep_pickup_datetime string, tpep_dropoff_datetime string",
    )
    out = validate(df).collect()
    assert [(r.VendorID, r.passenger_count) for r in out] == [(1, None)]


def test_instants_take_their_utc_wall_clock_in_any_session_zone(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 3, 12, 6, 30, tzinfo=timezone.utc),)], "ts timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            value = df.select(to_wall_clock(F.col("ts"), df.schema["ts"].dataType).alias("w")).collect()[0].w
            assert value == datetime(2023, 3, 12, 6, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_gold_monthly_example(spark):
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    amounts = [(march, 12.5), (march, -0.5), (march, -3.0), (march, 31.0), (april, 0.0), (april, 7.0)]
    silver = spark.createDataFrame(amounts, "pickup_month date, total_amount double")
    out = sorted(tuple(r) for r in ops.monthly_average_amount(silver).collect())
    assert out == [(march, 10.0, 4, 2), (april, 3.5, 2, 0)]


def test_gold_hourly_example(spark):
    may_first = date(2023, 5, 1)
    silver = spark.createDataFrame(
        [(6.0, may_first, 0), (1.0, may_first, 0), (None, may_first, 0), (None, may_first, 0), (3.0, may_first, 17), (9.0, date(2023, 4, 1), 17)],
        "passenger_count double, pickup_month date, pickup_hour int",
    )
    assert sorted(tuple(r) for r in ops.hourly_average_passengers(silver).collect()) == [(0, 3.5, 4, 2), (17, 3.0, 1, 0)]


def test_hourly_all_null_hour_and_empty_month(spark):
    silver = spark.createDataFrame(
        [(None, date(2023, 5, 1), 3), (None, date(2023, 5, 1), 3)], "passenger_count double, pickup_month date, pickup_hour int"
    )
    gold = ops.hourly_average_passengers(silver)
    assert [tuple(r) for r in gold.collect()] == [(3, None, 2, 2)]
    report = ops.hourly_report(gold).collect()
    assert tuple(report[0]) == ("03", None, 2, 2, 100.0)
    empty = ops.hourly_average_passengers(silver.where("false"))
    assert empty.count() == 0 and empty.columns == ["pickup_hour", "average_passenger_count", "trip_count", "null_passenger_count"]


def test_reports_round_half_up_and_sort(spark):
    gold = spark.createDataFrame(
        [(date(2023, 2, 1), 1.005, 3, 1), (date(2023, 1, 1), -2.5, 8, 1)],
        "pickup_month date, average_total_amount double, trip_count bigint, negative_amount_count bigint",
    )
    rows = [tuple(r) for r in ops.monthly_report(gold).collect()]
    assert rows == [("2023-01", -2.5, 8, 1, 12.5), ("2023-02", 1.01, 3, 1, 33.33)]


def test_source_file_counts_with_dash_dated_names(spark):
    silver = spark.createDataFrame([("taxi-2023-04.parquet",), ("taxi-2023-04.parquet",)], "source_file string")
    rows = ops.source_file_counts(silver, r"([0-9]{4})-([0-9]{2})").collect()
    assert [tuple(r) for r in rows] == [("taxi-2023-04.parquet", 2, "2023-04")]


def test_file_month_label(spark):
    df = spark.createDataFrame(
        [("trips_2023_04.parquet",), ("trips_2023_13.parquet",), ("notes.txt",), ("a_1999_12_2023_01.parquet",)], "f string"
    )
    out = [r.m for r in df.select(file_month_label(F.col("f")).alias("m")).collect()]
    assert out == ["2023-04", None, None, "1999-12"]


def test_source_file_counts_skip_empty_files(spark):
    silver = spark.createDataFrame([("b_2023_02.parquet",), ("a_2023_01.parquet",), ("b_2023_02.parquet",)], "source_file string")
    assert [tuple(r) for r in ops.source_file_counts(silver).collect()] == [
        ("a_2023_01.parquet", 1, "2023-01"),
        ("b_2023_02.parquet", 2, "2023-02"),
    ]


def test_manifest_reconciliation(spark):
    listing = spark.createDataFrame(
        [("a.parquet/part-0.parquet", 1), ("a.parquet/_SUCCESS", 0), ("A.parquet", 5), (" a.parquet", 5),
         ("notes.txt", 3), ("deep/x.parquet", 1), ("c.parquet/part-1.parquet", None)],
        "path string, size_bytes bigint",
    )
    out = sorted(tuple(r) for r in ops.manifest_reconciliation(spark, listing, ["a.parquet", "b.parquet", "c.parquet"]).collect())
    assert out == [(" a.parquet", "unexpected"), ("A.parquet", "unexpected"), ("b.parquet", "missing")]


def test_rejection_counts_cover_every_file_and_outcome(spark):
    rows = raw(spark, [(1, 1.0, 10.0, may(10, 8), may(10, 9)), (None, 1.0, 10.0, may(10, 8), may(10, 9)),
                       (1, 1.0, 10.0, datetime(2023, 4, 1), may(10, 9)), (1, 1.0, 10.0, may(10, 9), may(10, 8))])
    classified = ops.classified_batch(rows, expected_month=date(2023, 5, 1), source_file="m.parquet")
    out = {(r.source_file, r.outcome): r.row_count for r in ops.rejection_counts(spark, classified, ["m.parquet", "n.parquet"]).collect()}
    assert len(out) == 8
    assert out[("m.parquet", "kept")] == 1 and out[("m.parquet", "missing_value")] == 1
    assert out[("m.parquet", "wrong_month")] == 1 and out[("m.parquet", "bad_time_order")] == 1
    assert sum(v for (f, _), v in out.items() if f == "n.parquet") == 0


def test_schema_drift_is_case_sensitive(spark):
    a = spark.createDataFrame([(1, 1.0)], "VendorID int, airport_fee double")
    b = spark.createDataFrame([(1, 1.0)], "VendorID bigint, Airport_fee double")
    out = {(r.source_file, r.column_name): (r.data_type, r.drifted) for r in ops.schema_drift(spark, {"a": a, "b": b}).collect()}
    assert out[("a", "VendorID")] == ("int", True) and out[("b", "VendorID")] == ("bigint", True)
    assert out[("a", "airport_fee")] == ("double", False) and out[("b", "Airport_fee")] == ("double", False)


def test_union_keeps_repeats_and_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in ops.union_batches([a, b]).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    from meterflow.sources import LandingArea, monthly_ingest

    strings = spark.createDataFrame(
        [("x", "2", "1.5", "2023-05-10 08:00:00", "2023-05-10 08:10:00"),
         ("1", "two", "1.5", "2023-05-10 08:00:00", "2023-05-10 08:10:00"),
         ("1", "2", "1.5", "2023-05-10 08:00:00", "2023-05-10 08:10:00")],
        "VendorID string, passenger_count string, total_amount string, tpep_pickup_datetime string, tpep_dropoff_datetime string",
    )

    def snapshot():
        rows = sorted(((r.VendorID, r.passenger_count, r.total_amount) for r in validate(strings).collect()),
                      key=lambda t: (t[1] is not None, t[1] or 0.0))
        silver = monthly_ingest(spark, LandingArea(sf001), LOAD)
        digest = silver.selectExpr("sum(hash(*)) AS h", "count(*) AS n").collect()[0]
        return rows, tuple(digest)

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = snapshot()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = snapshot()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
    assert on[0] == [(1, None, 1.5), (1, 2.0, 1.5)]


def test_delivery_audit(spark):
    listing = spark.createDataFrame(
        [("m.parquet/part-0.parquet", 10), ("m.parquet/part-1.parquet", None), ("m.parquet/_SUCCESS", 0),
         ("stray.parquet", 5)],
        "path string, size_bytes bigint",
    )
    rows = raw(spark, [(1, 1.0, 10.0, may(10, 8), may(10, 9)), (None, 1.0, 10.0, may(10, 8), may(10, 9))])
    classified = ops.classified_batch(rows, expected_month=date(2023, 5, 1), source_file="m.parquet")
    out = [tuple(r) for r in ops.delivery_audit(spark, listing, classified, ["m.parquet", "n.parquet"]).collect()]
    assert out == [("m.parquet", 2, 10, 1, 2, 1, 50.0), ("n.parquet", 0, 0, 0, 0, 0, None)]


def test_monthly_trip_duration(spark):
    rows = raw(spark, [(1, 1.0, 1.0, may(10, 8), may(10, 8)), (1, 1.0, 1.0, may(10, 8), may(10, 8, 30)),
                       (1, 1.0, 1.0, may(10, 8), datetime(2023, 5, 11, 9, 30))])
    silver = validate(rows)
    out = tuple(ops.monthly_trip_duration(silver).collect()[0])
    assert out == (date(2023, 5, 1), 3, (0 + 30 + 25.5 * 60) / 3, 1, 1)


def test_validated_columns_keep_exactly_the_silver_rows(spark):
    rows = raw(
        spark,
        [(1, 1.0, 10.0, may(10, 8), may(10, 9), 142), (1, 1.0, 10.0, may(10, 8), may(10, 9), 142),
         (None, 1.0, 10.0, may(10, 8), may(10, 9), 7), (1, 1.0, 10.0, datetime(2023, 4, 1), may(10, 9), 7),
         (2, None, 5.0, may(11, 8), may(11, 9), 7)],
        extra=", PULocationID int",
    )
    zoned = ops.validated_columns(rows, expected_month=date(2023, 5, 1), columns=("PULocationID",))
    assert zoned.count() == validate(rows).count() == 3
    out = [tuple(r) for r in ops.monthly_zone_volume(zoned).collect()]
    assert out == [(date(2023, 5, 1), 7, 1, 33.33), (date(2023, 5, 1), 142, 2, 66.67)]
    with pytest.raises(ValueError, match="PULocationID"):
        ops.validated_columns(rows.drop("PULocationID"), expected_month=date(2023, 5, 1), columns=("PULocationID",))


def test_misplaced_trip_counts(spark):
    rows = raw(spark, [(1, 1.0, 1.0, datetime(2023, 4, 30, 23), may(1, 1)), (1, 1.0, 1.0, datetime(2023, 4, 30, 22), may(1, 1)),
                       (1, 1.0, 1.0, datetime(2009, 1, 1), may(1, 1)), (1, 1.0, 1.0, None, may(1, 1)),
                       (1, 1.0, 1.0, may(2, 1), may(2, 2))])
    classified = ops.classified_batch(rows, expected_month=date(2023, 5, 1), source_file="trips_2023_05.parquet")
    owners = {date(2023, 4, 1): "trips_2023_04.parquet", date(2023, 5, 1): "trips_2023_05.parquet"}
    out = [tuple(r) for r in ops.misplaced_trip_counts(classified, owners).collect()]
    assert out == [("trips_2023_05.parquet", None, None, 1), ("trips_2023_05.parquet", date(2009, 1, 1), None, 1),
                   ("trips_2023_05.parquet", date(2023, 4, 1), "trips_2023_04.parquet", 2)]
