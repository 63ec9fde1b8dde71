"""Jobs on landing folders written here: refreshes, reruns, failures,
re-loads, views and the arrival stream (all rows are made up for the tests)."""

from __future__ import annotations

import glob
import os
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest

from meterflow.operators import create_hourly_view, create_monthly_view
from meterflow.plans import (
    full_refresh,
    gold_refresh,
    read_silver,
    reload_landing_file,
    silver_named_table,
    silver_path_table,
    silver_refresh,
)
from meterflow.plans.gold import hourly_gold_named, monthly_gold_named, read_hourly_gold
from meterflow.sources import LandingArea, MissingLandingFilesError, TableLocation, overwrite, read_table
from meterflow.streaming import start_silver_stream

LOAD = datetime(2023, 6, 1, 12, 0, tzinfo=timezone.utc)

# What each month's file brings: a ride into the next month, one trip sent twice, a free ride next to one that
# belongs to April, a trip without duration, and in May a refund, a late ride of an unknown party and a clock error.
LANDED = {
    1: [(1, 4.0, 28.5, "01-31 23:48", "02-01 00:17")],
    2: [(6, 2, 13.75, "02-14 12:05", "02-14 12:31")] * 2,
    3: [(2, 1, 0.0, "03-26 02:30", "03-26 02:44"), (2, 1, 19.0, "04-01 00:00", "04-01 00:09")],
    4: [(1, 3, 54.25, "04-09 07:15", "04-09 07:15")],
    5: [(2, 0.0, -88.0, "05-01 00:00", "05-01 00:25"), (7, None, 22.5, "05-31 23:59", "06-01 00:30"),
        (7, 1.0, 9.0, "05-12 10:00", "05-12 09:59")],
}
KEPT_ROWS = [1, 2, 1, 1, 2]
MONTHLY = [(1, 28.5, 1, 0), (2, 13.75, 2, 0), (3, 0.0, 1, 0), (4, 54.25, 1, 0), (5, -32.75, 2, 1)]
MAY_HOURS = [(0, 0.0, 1, 0), (23, None, 1, 1)]


def at(text):
    return datetime.strptime(f"2023-{text}", "%Y-%m-%d %H:%M")


def write_landing(spark, root, months=tuple(LANDED), extra=()):
    """Monthly files with types that drift: a bigint vendor in January only, bigint passengers from February to April."""
    for month in months:
        rows = [(*values, at(start), at(end)) for *values, start, end in LANDED[month]]
        vendor, passengers = "bigint" if month == 1 else "int", "bigint" if 2 <= month <= 4 else "double"
        spark.createDataFrame(
            rows, f"VendorID {vendor}, passenger_count {passengers}, total_amount double, "
                  "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
        ).write.parquet(f"{root}/trips_2023_{month:02d}.parquet")
    for name in extra:
        with open(os.path.join(root, name), "w") as fh:
            fh.write("made-up note for the tests\n")
    return LandingArea(root)


def test_pipeline_twice_by_path(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing", extra=("notes.txt",))
    silver = silver_path_table(f"{scratch}/silver")
    monthly, hourly = TableLocation(path=f"{scratch}/gm"), TableLocation(path=f"{scratch}/gh")
    for _ in range(2):
        silver_refresh(spark, landing, silver, ingested_at=LOAD)
        gold = gold_refresh(spark, silver, monthly, hourly)
    per_file = sorted((r.source_file, r["count"]) for r in read_silver(spark, silver).groupBy("source_file").count().collect())
    assert [n for _, n in per_file] == KEPT_ROWS
    assert sorted(tuple(r) for r in gold.collect()) == [(date(2023, m, 1), *rest) for m, *rest in MONTHLY]
    assert sorted(tuple(r) for r in read_hourly_gold(spark, hourly).collect()) == MAY_HOURS


def test_full_refresh_by_name_and_views_follow(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    args = (spark, landing, silver_named_table(), monthly_gold_named(), hourly_gold_named())
    first = sorted(tuple(r) for r in full_refresh(*args, ingested_at=LOAD, namespace_root=scratch).collect())
    view = create_monthly_view(spark, "gold.monthly_average_total_amount")
    hview = create_hourly_view(spark, "gold.may_hourly_average_passengers")
    assert view.count() == 5 and sorted(r.pickup_hour for r in hview.collect()) == [0, 23]
    second = sorted(tuple(r) for r in full_refresh(*args, ingested_at=LOAD).collect())
    assert first == second == [
        ("gold.may_hourly_average_passengers", 2),
        ("gold.monthly_average_total_amount", 5),
        ("silver.yellow_trips", 7),
    ]
    # After a refresh of the first two months alone, the view shows the new Gold.
    silver_refresh(spark, replace(landing, months=landing.months[:2]), silver_named_table(), ingested_at=LOAD)
    gold_refresh(spark, silver_named_table(), monthly_gold_named(), hourly_gold_named())
    assert spark.table("gold.vw_monthly_amount").count() == 2


def test_named_refresh_over_the_files_of_a_stopped_write(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS stopped LOCATION '{scratch}/stopped.db'")
    spark.range(3).write.parquet(f"{scratch}/stopped.db/yellow_trips")
    silver = silver_named_table("stopped.yellow_trips")
    for _ in range(2):
        silver_refresh(spark, landing, silver, ingested_at=LOAD)
        assert read_silver(spark, silver).count() == 7


def test_missing_file_fails_before_writing(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_path_table(f"{scratch}/silver")
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    partial = write_landing(spark, f"{scratch}/partial", months=(1, 2, 4, 5))
    with pytest.raises(MissingLandingFilesError, match="trips_2023_03.parquet"):
        silver_refresh(spark, partial, silver, ingested_at=LOAD)
    assert read_silver(spark, silver).count() == 7


def test_missing_columns_fail_before_writing(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_path_table(f"{scratch}/silver")
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    bad = f"{scratch}/bad"
    write_landing(spark, bad, months=(1, 2, 3, 4))
    spark.createDataFrame([(1, 1.0)], "VendorID int, passenger_count double").write.parquet(f"{bad}/trips_2023_05.parquet")
    with pytest.raises(ValueError, match="Missing required columns: total_amount, tpep_dropoff_datetime, tpep_pickup_datetime"):
        silver_refresh(spark, LandingArea(bad), silver, ingested_at=LOAD)
    assert read_silver(spark, silver).count() == 7


def test_overwrite_replaces_schema(spark, scratch):
    target = f"{scratch}/t"
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(target)
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_path_table(target)
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    back = spark.read.parquet(target)
    assert "a" not in back.columns and back.count() == 7


def test_reload_replaces_only_that_file_and_is_idempotent(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_path_table(f"{scratch}/silver")
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    later = datetime(2023, 6, 2, 8, 0, tzinfo=timezone.utc)
    for _ in range(2):
        reload_landing_file(spark, landing, silver, "trips_2023_04.parquet", ingested_at=later)
        rows = read_silver(spark, silver).collect()
        assert len(rows) == 7
        stamps = {(r.source_file, r.ingested_at.replace(tzinfo=None)) for r in rows}
        assert ("trips_2023_04.parquet", datetime(2023, 6, 2, 8, 0)) in stamps
        assert ("trips_2023_03.parquet", datetime(2023, 6, 1, 12, 0)) in stamps


@pytest.mark.parametrize("named", [False, True])
def test_reload_of_a_file_that_keeps_no_rows(spark, scratch, named):
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_named_table("emptied.yellow_trips") if named else silver_path_table(f"{scratch}/emptied.db/yellow_trips")
    silver_refresh(spark, landing, silver, ingested_at=LOAD, namespace_root=scratch)

    def other_files():
        found = glob.glob(f"{scratch}/emptied.db/yellow_trips/*/*/*.parquet")
        return {f: os.stat(f).st_mtime_ns for f in found if "trips_2023_04" not in f}

    before = other_files()
    redelivered = f"{scratch}/redelivered"
    spark.createDataFrame([(4, 1.0, 1.0, datetime(2023, 3, 1), datetime(2023, 3, 1, 1))],
                          "VendorID int, passenger_count double, total_amount double, "
                          "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
                          ).write.parquet(f"{redelivered}/trips_2023_04.parquet")
    reload_landing_file(spark, LandingArea(redelivered), silver, "trips_2023_04.parquet")
    files = sorted(r.source_file for r in read_silver(spark, silver).collect())
    assert "trips_2023_04.parquet" not in files and len(files) == 6
    assert len(before) >= 4 and other_files() == before
    # The original file brings the month back.
    reload_landing_file(spark, landing, silver, "trips_2023_04.parquet")
    assert read_silver(spark, silver).count() == 7


def test_reload_finds_the_partition_of_an_odd_file_name(spark, scratch):
    landing = replace(write_landing(spark, f"{scratch}/landing"), name_format="trips {year}'s #{month:02d}=a%.parquet")
    for month in range(1, 6):
        os.rename(f"{scratch}/landing/trips_2023_{month:02d}.parquet", landing.path_of(f"trips 2023's #{month:02d}=a%.parquet"))
    for silver in (silver_path_table(f"{scratch}/silver"), silver_named_table("odd_names.yellow_trips")):
        silver_refresh(spark, landing, silver, ingested_at=LOAD, namespace_root=scratch)
        reload_landing_file(spark, landing, silver, landing.file_name(date(2023, 4, 1)))
        assert read_silver(spark, silver).count() == 7


def test_empty_dataset_folder_is_named_as_missing(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing", months=(1, 2, 3, 4))
    os.makedirs(f"{scratch}/landing/trips_2023_05.parquet")
    with pytest.raises(MissingLandingFilesError, match="trips_2023_05.parquet"):
        silver_refresh(spark, landing, silver_path_table(f"{scratch}/silver"), ingested_at=LOAD)


def test_silver_is_the_same_in_any_session_zone(spark, sf001):
    landing = LandingArea(sf001)
    from meterflow.sources import monthly_ingest

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        other = monthly_ingest(spark, landing, LOAD).selectExpr("hash(*) AS h").groupBy().sum("h").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = monthly_ingest(spark, landing, LOAD).selectExpr("hash(*) AS h").groupBy().sum("h").collect()
    assert other == utc


def test_stream_resumes_and_ignores_other_months(spark, scratch):
    root = f"{scratch}/landing"
    write_landing(spark, root, months=(1, 2))
    landing = LandingArea(root)
    out, ckpt = f"{scratch}/silver", f"{scratch}/ckpt"
    spark.createDataFrame([(9, 1.0, 1.0, datetime(2023, 6, 3), datetime(2023, 6, 3, 1))],
                          "VendorID int, passenger_count double, total_amount double, "
                          "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
                          ).write.parquet(f"{root}/trips_2023_06.parquet")
    q = start_silver_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert read_silver(spark, silver_path_table(out)).count() == 3
    # The rest arrives after a stop; the restarted stream picks up only new files.
    write_landing(spark, f"{scratch}/later", months=(3, 4, 5))
    for m in (3, 4, 5):
        os.rename(f"{scratch}/later/trips_2023_{m:02d}.parquet", f"{root}/trips_2023_{m:02d}.parquet")
    # Some storage copies keep no modification time; such files must not count as too old.
    for part in os.listdir(f"{root}/trips_2023_03.parquet"):
        os.utime(f"{root}/trips_2023_03.parquet/{part}", (0, 0))
    q = start_silver_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    rows = read_silver(spark, silver_path_table(out)).collect()
    assert sorted(r.VendorID for r in rows) == [1, 1, 2, 2, 6, 6, 7]
    per_file = {}
    for r in rows:
        per_file.setdefault(r.source_file, set()).add(r.ingested_at)
    assert all(len(v) == 1 for v in per_file.values())
    # Replaying the same files changes nothing.
    q = start_silver_stream(spark, landing, out, f"{scratch}/ckpt-replay")
    q.awaitTermination()
    assert read_silver(spark, silver_path_table(out)).count() == 7


def test_named_table_read_keeps_types(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_named_table("silver.typed_trips")
    silver_refresh(spark, landing, silver, ingested_at=LOAD, namespace_root=scratch)
    back = read_table(spark, silver)
    assert dict(back.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    assert read_silver(spark, silver).columns[:3] == ["VendorID", "passenger_count", "total_amount"]


def test_stream_part_files_arriving_later_are_not_duplicated(spark, scratch):
    root = f"{scratch}/landing"
    landing = write_landing(spark, root)
    out, ckpt = f"{scratch}/silver", f"{scratch}/ckpt"
    q = start_silver_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    assert read_silver(spark, silver_path_table(out)).count() == 7
    # A second part file of the May dataset lands after the first run.
    extra = spark.createDataFrame(
        [(6, 1.0, 7.0, datetime(2023, 5, 20, 9), datetime(2023, 5, 20, 9, 30))],
        "VendorID int, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    extra.coalesce(1).write.parquet(f"{scratch}/part")
    part = [f for f in os.listdir(f"{scratch}/part") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/part/{part}", f"{root}/trips_2023_05.parquet/part-late.parquet")
    q = start_silver_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    rows = read_silver(spark, silver_path_table(out)).collect()
    assert sorted(r.VendorID for r in rows) == [1, 1, 2, 2, 6, 6, 6, 7]


def test_one_load_time_per_load_when_none_is_given(spark, scratch):
    from meterflow.sources import monthly_ingest

    landing = write_landing(spark, f"{scratch}/landing")
    stamps = monthly_ingest(spark, landing).select("ingested_at").distinct().collect()
    assert len(stamps) == 1
    assert abs((datetime.now(timezone.utc) - stamps[0].ingested_at.astimezone(timezone.utc)).total_seconds()) < 600


def test_stream_removes_rows_of_a_dataset_that_now_keeps_none(spark, scratch):
    # Silver as a batch refresh left it, then a corrected May delivery whose rows all fail.
    landing = write_landing(spark, f"{scratch}/first")
    out = f"{scratch}/silver"
    silver_refresh(spark, landing, silver_path_table(out), ingested_at=LOAD)
    root = f"{scratch}/landing"
    spark.createDataFrame(
        [(5, 1.0, 7.0, datetime(2023, 4, 20, 9), datetime(2023, 4, 20, 9, 30))],
        "VendorID int, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    ).coalesce(1).write.parquet(f"{root}/trips_2023_05.parquet")
    q = start_silver_stream(spark, LandingArea(root), out, f"{scratch}/ckpt")
    q.awaitTermination()
    files = sorted({r.source_file for r in read_silver(spark, silver_path_table(out)).collect()})
    assert files == [f"trips_2023_0{m}.parquet" for m in (1, 2, 3, 4)]


def test_batch_order_does_not_change_the_rows(spark, sf001):
    from meterflow.sources import monthly_ingest

    forward = LandingArea(sf001)
    backward = LandingArea(sf001, months=tuple(reversed(forward.months)))
    digest = "sum(hash(*)) AS h", "count(*) AS n"
    a = monthly_ingest(spark, forward, LOAD).selectExpr(*digest).collect()
    b = monthly_ingest(spark, backward, LOAD).selectExpr(*digest).collect()
    assert a == b


def test_named_overwrite_replaces_a_table_of_another_shape(spark, scratch):
    from meterflow.sources import ensure_namespaces, monthly_ingest

    ensure_namespaces(spark, ["shapes"], scratch)
    spark.range(5).selectExpr("id AS other", "'x' AS label").write.saveAsTable("shapes.yellow_trips")
    landing = write_landing(spark, f"{scratch}/landing")
    table = silver_named_table("shapes.yellow_trips")
    overwrite(monthly_ingest(spark, landing, LOAD), table)
    back = read_silver(spark, table)
    assert back.count() == 7
    assert "other" not in spark.table("shapes.yellow_trips").columns


def test_report_month_is_a_parameter(spark, scratch):
    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_path_table(f"{scratch}/silver")
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    hourly = TableLocation(path=f"{scratch}/gh")
    gold_refresh(spark, silver, TableLocation(path=f"{scratch}/gm"), hourly, report_month=date(2023, 4, 9))
    assert [tuple(r) for r in read_hourly_gold(spark, hourly).collect()] == [(7, 3.0, 1, 0)]


def test_views_over_gold_stored_at_paths(spark, scratch):
    from meterflow.sources import ensure_namespaces

    landing = write_landing(spark, f"{scratch}/landing")
    silver = silver_path_table(f"{scratch}/silver")
    silver_refresh(spark, landing, silver, ingested_at=LOAD)
    gold_refresh(spark, silver, TableLocation(path=f"{scratch}/gm"), TableLocation(path=f"{scratch}/gh"))
    ensure_namespaces(spark, ["gold"], scratch)
    assert create_monthly_view(spark, f"{scratch}/gm", "gold.vw_path_monthly").count() == 5
    assert sorted(tuple(r) for r in create_hourly_view(spark, f"{scratch}/gh", "gold.vw_path_hourly").collect()) == MAY_HOURS
