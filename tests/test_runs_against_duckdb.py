"""Every run compared with an independent DuckDB statement of its result.

The runs read the landing tables of a scale folder; DuckDB reads the same
files. Rounded report values may differ in the last place between the two
engines at exact halves, so floats are compared to 6 places and the
rounded columns within one cent.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from meterflow import runs, runs_sql
from tests.conftest import normalized

TABLES = [f"trips_2023_{m:02d}" for m in range(1, 7)] + [
    "landing_files", "keyed_trips_2023_04", "resent_trips_2023_04"]

CASES = {
    "monthly_average_amount": runs_sql.MONTHLY_AVERAGE_AMOUNT,
    "hourly_average_passengers": runs_sql.MAY_HOURLY_AVERAGE_PASSENGERS,
    "hourly_passengers_all_months": runs_sql.HOURLY_PASSENGERS_ALL_MONTHS,
    "total_trips": runs_sql.SILVER_ROW_COUNT,
    "daily_trip_volume": runs_sql.DAILY_TRIP_VOLUME,
    "monthly_vendor_volume": runs_sql.MONTHLY_VENDOR_VOLUME,
    "monthly_trip_duration": runs_sql.MONTHLY_TRIP_DURATION,
    "monthly_zone_volume": runs_sql.MONTHLY_ZONE_VOLUME,
    "misplaced_trip_counts": runs_sql.MISPLACED_TRIP_COUNTS,
    "landing_delivery_audit": runs_sql.DELIVERY_AUDIT,
    "monthly_report": runs_sql.MONTHLY_REPORT,
    "hourly_report": runs_sql.HOURLY_REPORT,
    "monthly_view": runs_sql.MONTHLY_VIEW_ROWS,
    "hourly_view": runs_sql.HOURLY_VIEW_ROWS,
    "trips_by_month": runs_sql.TRIPS_BY_MONTH,
    "amount_by_month": runs_sql.AMOUNT_BY_MONTH,
    "passengers_by_hour": runs_sql.PASSENGERS_BY_HOUR,
    "parquet_scan": runs_sql.JANUARY_AS_STORED,
    "monthly_ingest": runs_sql.SILVER_ROWS,
    "silver_refresh": runs_sql.SILVER_ROWS,
    "path_table_scan": runs_sql.SILVER_ROWS,
    "catalog_table_scan": runs_sql.SILVER_ROWS,
    "overwrite_table": runs_sql.SILVER_ROWS,
    "normalize_types": runs_sql.NORMALIZED_TYPES,
    "wall_clock_timestamps": runs_sql.WALL_CLOCK_TIMES,
    "union_batches": runs_sql.CONVERTED_TRIP_VALUES,
    "filter_batch_month": runs_sql.ROWS_IN_BATCH_MONTH,
    "filter_time_order": runs_sql.ROWS_IN_TIME_ORDER,
    "filter_required_values": runs_sql.ROWS_WITH_REQUIRED_VALUES,
    "calendar_columns": runs_sql.CALENDAR_PARTS,
    "lineage_columns": runs_sql.LINEAGE_STAMPED,
    "contract_projection": runs_sql.MAY_PROJECTED_UNFILTERED,
    "silver_batch": runs_sql.MAY_SILVER_ROWS,
    "filter_report_month": runs_sql.REPORT_MONTH_ROWS,
    "gold_refresh": runs_sql.MONTHLY_AVERAGE_AMOUNT,
    "full_refresh": runs_sql.FULL_REFRESH_COUNTS,
    "silver_publish_audit": runs_sql.SOURCE_FILE_COUNTS,
    "source_file_counts": runs_sql.SOURCE_FILE_COUNTS,
    "silver_rejection_counts": runs_sql.REJECTION_COUNTS,
    "silver_quarantine": runs_sql.QUARANTINED_ROWS,
    "silver_month_reload": runs_sql.SILVER_AFTER_APRIL_RELOAD,
    "manifest_reconciliation": runs_sql.MANIFEST_DIFFERENCES,
    "landing_setup_check": runs_sql.MANIFEST_DIFFERENCES,
    "silver_trip_merge": runs_sql.SILVER_AFTER_TRIP_MERGE,
    "redelivery_change_log": runs_sql.REDELIVERY_CHANGES,
    "late_trip_recovery": runs_sql.LATE_TRIPS_RECOVERED,
    "landing_month_claims": runs_sql.LANDING_MONTH_CLAIMS,
    "monthly_amount_distribution": runs_sql.MONTHLY_AMOUNT_DISTRIBUTION,
    "charge_reconciliation": runs_sql.CHARGE_RECONCILIATION,
    "repeated_trip_impact": runs_sql.REPEATED_TRIP_IMPACT,
    "hourly_demand_baseline": runs_sql.HOURLY_DEMAND_BASELINE,
    "daily_peak_trips_in_progress": runs_sql.DAILY_PEAK_TRIPS_IN_PROGRESS,
    "overwrite_path": runs_sql.SILVER_ROWS,
    "gold_incremental_refresh": runs_sql.GOLD_AFTER_APRIL_UPDATE,
    "zone_demand_stream": runs_sql.ZONE_DEMAND,
    "redelivery_changes_without_ids": runs_sql.CHANGES_WITHOUT_IDS,
    "near_repeated_trips": runs_sql.NEAR_REPEATED_TRIPS,
    "implausible_amounts": runs_sql.IMPLAUSIBLE_AMOUNTS,
}
# Runs whose output order is part of the result.
ORDERED = {"monthly_report", "hourly_report", "trips_by_month", "amount_by_month", "passengers_by_hour",
           "source_file_counts", "silver_publish_audit", "daily_trip_volume",
           "landing_delivery_audit", "monthly_vendor_volume", "monthly_trip_duration"}
ROUNDED_SHARE = {"monthly_zone_volume"}
ROUNDED = {"monthly_report", "hourly_report", "monthly_view", "hourly_view", "amount_by_month", "passengers_by_hour"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=tol, rel_tol=1e-9)
    return a == b


def _same(got, want, tol):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(x, y, tol) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("name", sorted(CASES))
def test_run_matches_duckdb(spark, duck, folder, name):
    df = getattr(runs, name)(spark, folder)
    got_rows = df.collect()
    want_rows = duck.execute(CASES[name]).fetchall()
    want_cols = [d[0] for d in duck.description]
    assert df.columns == want_cols
    tol = 0.0100001 if name in ROUNDED | ROUNDED_SHARE else 1e-6
    if name in ORDERED:
        key = [r[0] for r in got_rows]
        assert key == sorted(key)
    _same(normalized(got_rows), normalized(want_rows), tol)


def test_laws(spark, folder):
    silver = runs.monthly_ingest(spark, folder)
    total = silver.count()
    monthly = runs.monthly_average_amount(spark, folder).collect()
    assert sum(r.trip_count for r in monthly) == total
    counts = runs.silver_rejection_counts(spark, folder).collect()
    kept = {r.source_file: r.row_count for r in counts if r.outcome == "kept"}
    per_file = {r.source_file: r.trip_count for r in runs.source_file_counts(spark, folder).collect()}
    assert {f: n for f, n in kept.items() if n} == per_file
    landed = {r.source_file: r["count"] for r in runs.union_batches(spark, folder).groupBy("source_file").count().collect()}
    summed = {}
    for r in counts:
        summed[r.source_file] = summed.get(r.source_file, 0) + r.row_count
    assert summed == landed
    dropped = runs.silver_quarantine(spark, folder).count()
    assert dropped + total == sum(landed.values())
