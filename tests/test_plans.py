"""Physical plan shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from datetime import datetime, timezone

from meterflow.operators import hourly_average_passengers, monthly_average_amount
from meterflow.plans import read_silver, silver_path_table, silver_refresh
from meterflow.sources import LandingArea, monthly_ingest

LOAD = datetime(2023, 6, 1, 12, 0, tzinfo=timezone.utc)


def formatted(df) -> str:
    """The formatted physical plan, with scan metadata printed in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        return df._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_silver_load_has_no_shuffle_and_pushes_the_month_window(spark, sf001):
    rows = monthly_ingest(spark, LandingArea(sf001), LOAD)
    text = formatted(rows)
    assert "Exchange" not in text
    assert text.count("Scan parquet") >= 5
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 5
    assert all("GreaterThanOrEqual(tpep_pickup_datetime" in p and "LessThan(tpep_pickup_datetime" in p for p in pushed)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(read) == 5 and all(line.split("struct<", 1)[1].count(":") == 5 for line in read), read


def test_monthly_gold_is_one_small_exchange(spark, sf001):
    gold = monthly_average_amount(monthly_ingest(spark, LandingArea(sf001), LOAD))
    text = formatted(gold)
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") >= 1
    assert "partial_avg" in text and "partial_count" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert all("passenger_count" not in line for line in read)


def test_report_month_prunes_silver_partitions(spark, sf001, scratch):
    silver = silver_path_table(f"{scratch}/silver")
    silver_refresh(spark, LandingArea(sf001), silver, ingested_at=LOAD)
    hourly = hourly_average_passengers(read_silver(spark, silver))
    text = formatted(hourly)
    assert "PartitionFilters: [isnotnull(pickup_month" in text and "2023-05-01" in text
    assert len(hourly.collect()) == 24


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastExchange", "BroadcastHashJoin",
             "SortMergeJoin", "ShuffledHashJoin", "CartesianProduct", "BroadcastNestedLoopJoin", "ExistingRDD")

RUN_NAMES = [
    "parquet_scan", "monthly_ingest", "silver_refresh", "path_table_scan", "catalog_table_scan", "overwrite_table",
    "silver_month_reload", "require_columns", "landing_schema_drift", "normalize_types", "wall_clock_timestamps",
    "union_batches", "filter_batch_month", "filter_time_order", "filter_required_values", "calendar_columns",
    "lineage_columns", "contract_projection", "silver_batch", "filter_report_month", "monthly_average_amount",
    "hourly_average_passengers", "hourly_passengers_all_months", "daily_trip_volume", "monthly_vendor_volume",
    "monthly_trip_duration", "monthly_zone_volume", "total_trips", "source_file_counts", "silver_publish_audit",
    "silver_rejection_counts", "silver_quarantine", "landing_delivery_audit", "gold_refresh", "full_refresh",
    "monthly_report", "hourly_report", "monthly_view", "hourly_view", "trips_by_month", "amount_by_month",
    "passengers_by_hour", "manifest_reconciliation", "landing_setup_check", "misplaced_trip_counts",
]


def test_runs_stay_in_the_jvm_and_join_nothing(spark, data_root):
    from meterflow import runs

    folder = f"{data_root}/sf0.001"
    for name in RUN_NAMES:
        text = getattr(runs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        found = [node for node in FORBIDDEN if node in text]
        assert not found, (name, found)


def test_report_month_queries_scan_only_that_month(spark, sf001):
    from meterflow import runs

    for name in ("hourly_average_passengers", "hourly_report", "filter_report_month"):
        text = getattr(runs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert text.count("FileScan parquet") == 1 and "trips_2023_05.parquet" in text, name
