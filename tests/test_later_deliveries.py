"""Re-delivered months, late trips and volume checks on small cases; all rows are made up for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest

from meterflow.operators.charges import charge_reconciliation, charged_trips, monthly_amount_distribution
from meterflow.operators.contract import MissingColumnsError
from meterflow.operators.demand import daily_peak_trips_in_progress, hourly_demand_baseline
from meterflow.operators.redelivery import change_log, first_load, keyed_trips
from meterflow.plans.redelivery import merge_redelivery
from meterflow.plans.silver import silver_path_table
from meterflow.schema import KEYED_SILVER_SCHEMA
from meterflow.sources.tables import TableLocation, overwrite, read_table

APRIL = date(2023, 4, 1)
FIRST, SECOND = (datetime(2023, 6, day, tzinfo=timezone.utc) for day in (1, 2))
KEYED = ("trip_id bigint, VendorID int, passenger_count double, total_amount double, "
         "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


def trip(trip_id, amount, passengers=1.0, vendor=2, day=9):
    return trip_id, vendor, passengers, amount, datetime(2023, 4, day, 7), datetime(2023, 4, day, 8)


SENT = [trip(1, 5.0), trip(2, 6.0, None), trip(3, 7.0), trip(4, 8.0), trip(5, math.nan), trip(9, None)]
SENT_AGAIN = [trip(1, 5.0), trip(1, 5.0), trip(2, 6.5, None), trip(4, 8.0), trip(4, 8.5), trip(5, math.nan),
              trip(6, 1.0), trip(7, 1.0), trip(7, 2.0), trip(8, 1.0, vendor=None)]


def merge(spark, silver, merged, quarantine, delivery):
    merge_redelivery(spark, silver, delivery, merged, quarantine,
                     expected_month=APRIL, source_file="again", ingested_at=SECOND)
    rows = read_table(spark, merged, KEYED_SILVER_SCHEMA).collect()
    return sorted((r.trip_id, str(r.total_amount), r.source_file) for r in rows)


def test_merge_keeps_conflicts_removes_gone_trips_and_can_be_repeated(spark, scratch):
    silver, merged, twice = (silver_path_table(f"{scratch}/{name}") for name in ("silver", "merged", "twice"))
    quarantine = TableLocation(path=f"{scratch}/conflicts")
    overwrite(first_load(keyed_trips(spark.createDataFrame(SENT, KEYED), APRIL), "first", FIRST), silver)
    again = spark.createDataFrame(SENT_AGAIN, KEYED)
    want = [(1, "5.0", "first"), (2, "6.5", "again"), (4, "8.0", "first"), (5, "nan", "first"), (6, "1.0", "again")]
    assert merge(spark, silver, merged, quarantine, again) == want
    assert merge(spark, silver, merged, quarantine, again) == want  # a rerun after a stop
    assert merge(spark, merged, twice, quarantine, again) == want
    conflicts = read_table(spark, quarantine).collect()
    assert sorted((r.trip_id, r.total_amount) for r in conflicts) == [(4, 8.0), (4, 8.5), (7, 1.0), (7, 2.0)]
    with pytest.raises(ValueError, match="another place"):
        merge(spark, silver, silver, quarantine, again)
    with pytest.raises(MissingColumnsError, match="trip_id"):
        merge(spark, silver, merged, quarantine, again.drop("trip_id"))


def test_merging_april_leaves_march_as_it_was(spark, scratch):
    silver, merged = (silver_path_table(f"{scratch}/{name}") for name in ("silver", "merged"))
    march = [(t[0], *t[1:4], *(at.replace(month=3) for at in t[4:])) for t in (trip(1, 4.0), trip(20, 5.0), trip(21, None))]
    loads = [first_load(keyed_trips(spark.createDataFrame(rows, KEYED), month), name, FIRST)
             for rows, month, name in ((march, date(2023, 3, 1), "march"), (SENT, APRIL, "first"))]
    overwrite(loads[0].union(loads[1]), silver)
    got = merge(spark, silver, merged, TableLocation(path=f"{scratch}/conflicts"), spark.createDataFrame([trip(2, 6.0, None)], KEYED))
    assert got == [(1, "4.0", "march"), (2, "6.0", "first"), (20, "5.0", "march")]


def test_change_log_names_each_change_and_mirrors_when_swapped(spark):
    first, second = (keyed_trips(spark.createDataFrame(rows, KEYED), APRIL) for rows in (SENT, SENT_AGAIN))
    log = {r.trip_id: r for r in change_log(first, second).collect()}
    assert {k: r.change for k, r in log.items()} == {
        2: "changed", 3: "removed", 4: "conflict", 6: "added", 7: "conflict"}
    assert (log[4].old_total_amount, log[4].new_total_amount) == (8.0, None)
    single = second.where("trip_id NOT IN (4, 7)")
    forth = {(r.trip_id, r.change, r.old_total_amount, r.new_total_amount) for r in change_log(first, single).collect()}
    back = {(r.trip_id, r.change, r.new_total_amount, r.old_total_amount) for r in change_log(single, first).collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert forth == {(i, swapped[change], old, new) for i, change, old, new in back}


def silver_of(spark, times):
    return spark.createDataFrame(times, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


def test_peak_counts_touching_trips_apart_and_carries_over_midnight(spark):
    at = lambda day, hour, minute=0: datetime(2023, 1, day, hour, minute)
    silver = silver_of(spark, [
        (at(1, 9), at(1, 10)), (at(1, 10), at(1, 11)),  # touch, never together
        (at(1, 12), at(1, 12)),                         # no time at all
        (at(1, 22), at(3, 1)), (at(1, 23), at(2, 0)),   # one goes on for two nights, one ends at midnight
    ])
    rows = sorted(tuple(r) for r in daily_peak_trips_in_progress(silver, date(2023, 1, 1), date(2023, 1, 4)).collect())
    assert rows == [(date(2023, 1, 1), 2, at(1, 23)), (date(2023, 1, 2), 1, at(2, 0)),
                    (date(2023, 1, 3), 1, at(3, 0)), (date(2023, 1, 4), 0, at(4, 0))]


def test_usual_demand_is_the_mean_of_the_same_hour_in_earlier_weeks(spark):
    trips = [(datetime(2023, 1, day, 5, 59), datetime(2023, 1, day, 6)) for day, n in ((2, 4), (9, 1), (16, 3)) for _ in range(n)]
    rows = {r.hour_start: r for r in hourly_demand_baseline(silver_of(spark, trips), date(2023, 1, 1), date(2023, 1, 31)).collect()}
    assert len(rows) == 31 * 24
    seen = [tuple(rows[datetime(2023, 1, day, 5)])[1:] for day in (2, 9, 16, 23, 30)]
    assert seen == [(4, None, None), (1, 4.0, 0.25), (3, 2.5, 1.2), (0, 8 / 3, 0.0), (0, 2.0, 0.0)]
    assert rows[datetime(2023, 1, 10, 5)].ratio is None


def test_shares_are_amounts_that_occur_and_nan_is_the_largest(spark):
    rows = [(APRIL, float(amount)) for amount in (4, 1, 3, 2)] + [(date(2023, 5, 1), math.nan), (date(2023, 5, 1), -1.0)]
    got = {r.pickup_month: tuple(r)[1:] for r in monthly_amount_distribution(
        spark.createDataFrame(rows, "pickup_month date, total_amount double")).collect()}
    assert got[APRIL] == (4, 1.0, 1.0, 2.0, 3.0, 4.0, 4.0, 4.0)
    assert got[date(2023, 5, 1)][:4] == (2, -1.0, -1.0, -1.0) and all(map(math.isnan, got[date(2023, 5, 1)][4:]))


def test_charges_differ_by_whole_cents_and_missing_parts_count_as_nothing(spark):
    def charged(total, fare, fee=0.0):
        return (*trip(1, total)[1:], 1, fare, 0.1, 0.2, 0.0, 0.0, 0.0, None if fee is None else 0.0, fee)

    columns = (KEYED.split(", ", 1)[1] + ", payment_type bigint, fare_amount double, extra double, mta_tax double, "
               "tip_amount double, tolls_amount double, improvement_surcharge double, congestion_surcharge double, Airport_fee double")
    rows = spark.createDataFrame([charged(5.3, 5.0), charged(5.3, 5.0, None), charged(5.31, 5.0), charged(5.0, 5.0)], columns)
    assert [tuple(r) for r in charge_reconciliation(charged_trips(rows, APRIL)).collect()] == [(APRIL, 1, 4, 1, 2, -0.29)]
