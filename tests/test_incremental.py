"""Tables kept up to date piece by piece: Gold by changed months, zone counts by arriving files. All rows are made up."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime, timezone

import pytest

from meterflow.operators import silver_batch
from meterflow.plans import silver_path_table
from meterflow.plans import gold as gold_jobs
from meterflow.plans.changes import note_changes, open_changes
from meterflow.plans.gold import dated_gold_table, refresh_changed_months
from meterflow.plans.silver import replace_silver_month
from meterflow.schema import DATED_GOLD_SCHEMA
from meterflow.sources import LandingArea, TableLocation, overwrite, read_table
from meterflow.streaming import demand_table, start_zone_demand_stream, zone_demand

COLUMNS = ("VendorID int, passenger_count double, total_amount double, tpep_pickup_datetime timestamp_ntz, "
           "tpep_dropoff_datetime timestamp_ntz, PULocationID int")
FIRST, SECOND, THIRD = (datetime(2023, 6, day, tzinfo=timezone.utc) for day in (1, 2, 3))


def trip(month, day, amount=10.0, zone=3, hour=8, vendor=1):
    return vendor, 1.0, amount, datetime(2023, month, day, hour, 59), datetime(2023, month, day, hour + 1), zone


def batch(spark, month, amounts, name, at):
    rows = spark.createDataFrame([trip(month, 5, a) for a in amounts], COLUMNS)
    return silver_batch(rows, expected_month=date(2023, month, 1), source_file=name, ingested_at=at)


def test_gold_renews_changed_months_only_and_survives_stops(spark, scratch, monkeypatch):
    silver, gold, changes = silver_path_table(f"{scratch}/silver"), dated_gold_table(f"{scratch}/gold"), TableLocation(path=f"{scratch}/changes")

    def rows():
        return sorted((r.pickup_month.month, r.average_total_amount, r.trip_count, r.refreshed_at.astimezone(timezone.utc).day)
                      for r in read_table(spark, gold, DATED_GOLD_SCHEMA).collect())

    months = {3: [4.0, 6.0], 4: [1.0], 5: [9.0]}
    note_changes(spark, changes, [date(2023, m, 20) for m in months])
    loads = [batch(spark, m, amounts, f"{m}", FIRST) for m, amounts in months.items()]
    overwrite(loads[0].union(loads[1]).union(loads[2]), silver)
    assert refresh_changed_months(spark, silver, gold, changes, FIRST) == [date(2023, m, 1) for m in months]
    assert rows() == [(3, 5.0, 2, 1), (4, 1.0, 1, 1), (5, 9.0, 1, 1)]
    assert refresh_changed_months(spark, silver, gold, changes, SECOND) == []

    april = date(2023, 4, 1)
    replace_silver_month(spark, silver, batch(spark, 4, [2.0, 4.0], "again", SECOND), april, changes)
    # The update stops before it can note that it is done; the next one repeats it.
    with monkeypatch.context() as stopped:
        stopped.setattr(gold_jobs, "close_changes", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_changed_months(spark, silver, gold, changes, SECOND)
    # Only April is read: other months could even be gone from storage.
    other = glob.glob(f"{scratch}/silver/pickup_month=2023-03-01")[0]
    os.rename(other, f"{scratch}/aside")
    assert refresh_changed_months(spark, silver, gold, changes, SECOND) == [april]
    assert rows() == [(3, 5.0, 2, 1), (4, 3.0, 2, 2), (5, 9.0, 1, 1)]

    replace_silver_month(spark, silver, batch(spark, 4, [], "empty", THIRD), april, changes)
    assert refresh_changed_months(spark, silver, gold, changes, THIRD) == [april]
    assert rows() == [(3, 5.0, 2, 1), (5, 9.0, 1, 1)] and open_changes(spark, changes) == []


FILES = {
    1: [trip(1, 9), trip(1, 9), trip(1, 9, zone=4), trip(2, 9), trip(1, 9, vendor=None)],
    2: [trip(2, 9), trip(1, 9), trip(1, 31, hour=22), trip(3, 1)],
    3: [trip(1, 9), trip(3, 1, amount=None), trip(4, 1)],
}
COUNTS = [(1, 9, 8, 3, 2, 2), (1, 9, 8, 4, 1, 0), (1, 31, 22, 3, 0, 1), (2, 9, 8, 3, 1, 0)]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1)])
def test_zone_counts_depend_on_neither_order_nor_restarts(spark, scratch, order):
    landing = LandingArea(f"{scratch}/landing", tuple(date(2023, m, 1) for m in FILES))
    counts, late = demand_table(f"{scratch}/counts"), demand_table(f"{scratch}/late")

    def run(checkpoint):
        start_zone_demand_stream(spark, landing, counts, late, f"{scratch}/{checkpoint}",
                                 first=date(2023, 1, 1), last=date(2023, 2, 28)).awaitTermination()
        return sorted((r.hour_start.month, r.hour_start.day, r.hour_start.hour, r.pickup_zone, r.trip_count, r.late_count)
                      for r in zone_demand(spark, counts).collect())

    for month in order:
        spark.createDataFrame(FILES[month], COLUMNS).write.parquet(f"{landing.base}/{landing.file_name(date(2023, month, 1))}")
        so_far = run("progress")
        assert so_far
    assert so_far == COUNTS == run("progress")
    # Without its progress the stream counts all files again, and still none twice.
    assert run("lost") == COUNTS
    assert read_table(spark, late).count() == 3
