"""Trips delivered twice with small differences; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from meterflow.operators.repeats import near_repeated_trips

SCHEMA = ("pickup_month date, VendorID bigint, pickup_zone int, dropoff_zone int, tpep_pickup_datetime timestamp_ntz, "
          "tpep_dropoff_datetime timestamp_ntz, total_amount double")
NOON = datetime(2023, 4, 9, 12)


def trip(pickup, dropoff, amount, zone=7, vendor=1):
    return date(2023, 4, 1), vendor, zone, 8, NOON + timedelta(seconds=pickup), NOON + timedelta(seconds=dropoff), amount


def pairs(spark, rows):
    return sorted(tuple(r) for r in near_repeated_trips(spark.createDataFrame(rows, SCHEMA)).collect())


def test_pairs_equal_comparing_all_trips(spark):
    rng = random.Random(11)
    rows = [trip(rng.randrange(60) + rng.choice((0, 0.5)), 600 + rng.randrange(40), rng.randrange(1000, 1020) / 100, rng.randrange(2))
            for _ in range(400)]
    want = sorted(
        (*a[:4], a[4], b[4], a[5], b[5], a[6], b[6]) for a in set(rows) for b in set(rows)
        if a[:4] == b[:4] and a[4:] < b[4:] and b[4] - a[4] <= timedelta(seconds=5) and abs(b[5] - a[5]) <= timedelta(seconds=5)
        and abs(round(a[6] * 100) - round(b[6] * 100)) <= 5)
    assert len(want) > 100 and pairs(spark, rows) == want


def test_copies_missing_values_and_limits(spark):
    nan = float("nan")
    rows = [trip(0, 600, 10.0), trip(0, 600, 10.0), trip(5, 595, 10.05), trip(11, 600, 10.0), trip(0, 600, 10.11), trip(0, 600, nan),
            trip(0, 600, 10.0, vendor=2), trip(0, 600, 10.0, zone=None), trip(1, 600, 10.0, zone=None)]
    assert [(r[8], r[9]) for r in pairs(spark, rows)] == [(10.0, 10.05)]
    assert pairs(spark, rows[:2]) == [] and near_repeated_trips(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trips_are_dealt_once(spark, capsys):
    found = near_repeated_trips(spark.createDataFrame([trip(0, 600, 10.0), trip(4, 600, 10.0), trip(5, 604, 10.0)], SCHEMA))
    assert len(found.collect()) == 3
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("- Exchange hashpartitioning") == 1 and "ReusedExchange" in plan
