"""Ready-to-run jobs over a landing folder.

Each function takes a session and the landing folder that holds the
monthly datasets (``trips_2023_MM.parquet``) and the landing listing
(``landing_files.parquet``), runs one job of the pipeline and returns its
result as a DataFrame. Jobs that publish tables write them under a new
folder of the session's shared checkpoint directory (see
``meterflow.plans.workspace``); named tables go to the ``landing``,
``silver`` and ``gold`` namespaces.

Runs pin the load time to 2023-06-01 12:00:00 UTC so that results are
reproducible; the library functions they call take the current time when
none is given.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import operators as ops
from meterflow.plans.gold import gold_refresh as run_gold_refresh
from meterflow.plans.changes import note_changes
from meterflow.plans.gold import dated_gold_table, hourly_gold_named, monthly_gold_named, refresh_changed_months
from meterflow.plans.pipeline import full_refresh as run_full_refresh
from meterflow.plans.pipeline import landing_setup_check as run_landing_setup_check
from meterflow.plans.silver import (
    classified_load,
    read_silver,
    reload_landing_file,
    replace_silver_month,
    silver_named_table,
    silver_path_table,
)
from meterflow.plans.silver import silver_refresh as run_silver_refresh
from meterflow.plans.silver import silver_rejection_counts as run_rejection_counts
from meterflow.plans.workspace import new_run_dir
from meterflow.operators import charges, demand, forecast, redelivery, repeats, summaries, zones
from meterflow.operators.keys import KEY_SCHEMA, smallest_keys
from meterflow.operators.manifest import landing_month_claims as month_claims
from meterflow.operators.validation import stored_month_prefilter
from meterflow.plans.redelivery import merge_redelivery, recover_late_trips
from meterflow.schema import (
    DATED_GOLD_SCHEMA,
    HOURLY_GOLD_TABLE,
    KEYED_SILVER_SCHEMA,
    MONTHLY_GOLD_TABLE,
    QUARANTINE_SCHEMA,
    REPORT_MONTH,
    SILVER_SCHEMA,
    TRIP_VALUE_COLUMNS,
)
from meterflow.sources.landing import LandingArea, months_between
from meterflow.sources.landing import monthly_ingest as run_monthly_ingest
from meterflow.sources.landing import parquet_scan as scan
from meterflow.sources.listing import read_listing
from meterflow.sources.tables import TableLocation, materialize, overwrite, read_table
from meterflow.sources.values import values_frame
from meterflow.streaming import demand_table, start_silver_stream, start_zone_demand_stream, zone_demand

# Load times of the reproducible runs.
LOAD_TIME = datetime(2023, 6, 1, 12, 0, 0, tzinfo=timezone.utc)
RELOAD_TIME = datetime(2023, 6, 2, 8, 0, 0, tzinfo=timezone.utc)
# The re-delivered file of the reload run.
RELOAD_MONTH = date(2023, 4, 1)
# Every landing delivery, including the early, unexpected June file.
ALL_DELIVERED_MONTHS = months_between(date(2023, 1, 1), date(2023, 6, 1))
LISTING_TABLE = "landing_files.parquet"
# The reload month's two deliveries whose trips have an id.
FIRST_DELIVERY = "keyed_trips_2023_04.parquet"
SECOND_DELIVERY = "resent_trips_2023_04.parquet"
# The period that the expected files cover.
FIRST_DAY, LAST_DAY = date(2023, 1, 1), date(2023, 5, 31)


def _landing(landing_dir: str) -> LandingArea:
    return LandingArea(landing_dir)


def _silver_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return run_monthly_ingest(spark, _landing(landing_dir), LOAD_TIME)


def _converted_rows(spark: SparkSession, landing: LandingArea, columns=TRIP_VALUE_COLUMNS) -> DataFrame:
    """Every landing row converted to Silver types, with its file name; no filter."""
    return _per_file(
        spark, landing, lambda name, df: ops.converted_batch(df).select(F.lit(name).alias("source_file"), *columns)
    )


def _per_file(spark: SparkSession, landing: LandingArea, build) -> DataFrame:
    """Union of ``build(file_name, dataset)`` over the expected datasets."""
    return ops.union_batches(list(landing.read_all(spark, build).values()))


def _published_silver(spark: SparkSession, landing_dir: str, label: str) -> TableLocation:
    silver = silver_path_table(new_run_dir(spark, label) + "/silver")
    run_silver_refresh(spark, _landing(landing_dir), silver, ingested_at=LOAD_TIME)
    return silver


def _named_gold(spark: SparkSession, rows: DataFrame, table: TableLocation) -> None:
    """One Gold table published under its name."""
    overwrite(rows, table, new_run_dir(spark, "catalog"))


# Sources and sinks


def parquet_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The January landing file as stored."""
    landing = _landing(landing_dir)
    return scan(spark, landing.path_of(landing.file_names()[0]))


def monthly_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The validated, combined load of the five expected files, without writing."""
    return _silver_rows(spark, landing_dir)


def silver_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver rebuilt at a storage path, read back."""
    silver = _published_silver(spark, landing_dir, "silver")
    return read_silver(spark, silver)


def path_table_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver read back from the path it was published to."""
    silver = _published_silver(spark, landing_dir, "path-scan")
    return read_table(spark, silver, SILVER_SCHEMA)


def catalog_table_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver published as silver.yellow_trips, read back by name."""
    silver = silver_named_table()
    run_silver_refresh(
        spark, _landing(landing_dir), silver, ingested_at=LOAD_TIME, namespace_root=new_run_dir(spark, "catalog")
    )
    return read_silver(spark, silver)


def overwrite_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """silver.yellow_trips replaced twice in a row with the Silver rows, read back by name."""
    silver = silver_named_table()
    rows = _silver_rows(spark, landing_dir)
    root = new_run_dir(spark, "catalog")
    overwrite(rows, silver, root)
    overwrite(rows, silver, root)
    return read_silver(spark, silver)


def overwrite_path(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver written twice over a path that held the January file as landed, read back."""
    silver = silver_path_table(new_run_dir(spark, "overwrite") + "/silver")
    overwrite(parquet_scan(spark, landing_dir), TableLocation(path=silver.path))
    rows = _silver_rows(spark, landing_dir)
    overwrite(rows, silver)
    overwrite(rows, silver)
    return read_silver(spark, silver)


def silver_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver filled by the arrival stream from all files landed so far, read back."""
    run = new_run_dir(spark, "stream")
    query = start_silver_stream(spark, _landing(landing_dir), f"{run}/silver", f"{run}/checkpoint")
    query.awaitTermination()
    return read_silver(spark, silver_path_table(f"{run}/silver"))


def silver_month_reload(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver after the April file is re-loaded with a later load time."""
    run = new_run_dir(spark, "reload")
    landing = _landing(landing_dir)
    silver = silver_path_table(run + "/silver")
    run_silver_refresh(spark, landing, silver, ingested_at=LOAD_TIME)
    reload_landing_file(spark, landing, silver, landing.file_name(RELOAD_MONTH), ingested_at=RELOAD_TIME)
    return read_silver(spark, silver)


# Schema checks and conversions


def require_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Presence of each required column in each of the six delivered files."""
    return ops.required_columns_report(spark, LandingArea(landing_dir, ALL_DELIVERED_MONTHS).read_all(spark))


def landing_schema_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored column types of the six delivered files and the columns whose type drifts."""
    return ops.schema_drift(spark, LandingArea(landing_dir, ALL_DELIVERED_MONTHS).read_all(spark))


def normalize_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Vendor, passenger count and amount of every landing row in Silver types."""
    return _per_file(
        spark,
        _landing(landing_dir),
        lambda name, df: ops.normalize_types(df).select(
            F.lit(name).alias("source_file"), "VendorID", "passenger_count", "total_amount"
        ),
    )


def wall_clock_timestamps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pickup and dropoff of every landing row as zone-less wall-clock times."""
    return _per_file(
        spark,
        _landing(landing_dir),
        lambda name, df: ops.wall_clock_timestamps(df).select(
            F.lit(name).alias("source_file"), "tpep_pickup_datetime", "tpep_dropoff_datetime"
        ),
    )


def union_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All converted landing rows of the five files, concatenated by name."""
    return _converted_rows(spark, _landing(landing_dir))


# Row rules and derived columns


def filter_batch_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Converted rows whose pickup lies in their own file's month."""
    landing = _landing(landing_dir)
    return _per_file(
        spark,
        landing,
        lambda name, df: ops.filter_batch_month(
            ops.converted_batch(df.where(stored_month_prefilter(df, landing.month_of(name)))), landing.month_of(name)
        ).select(
            F.lit(name).alias("source_file"), *TRIP_VALUE_COLUMNS
        ),
    )


def filter_time_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Converted rows whose dropoff is not before their pickup."""
    return ops.filter_time_order(_converted_rows(spark, _landing(landing_dir)))


def filter_required_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Converted rows with a vendor and a total amount."""
    return ops.filter_required_values(_converted_rows(spark, _landing(landing_dir)))


def calendar_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pickup month and hour of every converted landing row."""
    rows = ops.calendar_columns(_converted_rows(spark, _landing(landing_dir)))
    return rows.select("source_file", "tpep_pickup_datetime", "pickup_month", "pickup_hour")


def lineage_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every converted landing row stamped with its file name and the load time."""
    return _per_file(
        spark,
        _landing(landing_dir),
        lambda name, df: ops.lineage_columns(ops.converted_batch(df), name, LOAD_TIME).select(
            *TRIP_VALUE_COLUMNS, "source_file", "ingested_at"
        ),
    )


def contract_projection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The May file, converted and stamped, projected onto the nine Silver columns (no filter)."""
    landing = _landing(landing_dir)
    name = landing.file_name(date(2023, 5, 1))
    rows = ops.converted_batch(landing.read(spark, name))
    return ops.contract_projection(ops.lineage_columns(ops.calendar_columns(rows), name, LOAD_TIME))


def silver_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The May file validated alone; the expected month is given as a mid-May day."""
    landing = _landing(landing_dir)
    name = landing.file_name(date(2023, 5, 1))
    return ops.silver_batch(
        landing.read(spark, name), expected_month=date(2023, 5, 17), source_file=name, ingested_at=LOAD_TIME
    )


def filter_report_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver rows of May 2023."""
    return ops.filter_report_month(_silver_rows(spark, landing_dir))


# Aggregates and audits


def monthly_average_amount(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly Gold over the Silver rows."""
    return ops.monthly_average_amount(_silver_rows(spark, landing_dir))


def hourly_average_passengers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly Gold of May 2023 over the Silver rows."""
    return ops.hourly_average_passengers(_silver_rows(spark, landing_dir))


def hourly_passengers_all_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly passenger statistics for every month."""
    return ops.hourly_passengers_all_months(_silver_rows(spark, landing_dir))


def daily_trip_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips, mean amount and negative amounts per pickup day over the Silver rows."""
    return ops.daily_trip_volume(_silver_rows(spark, landing_dir))


def monthly_vendor_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips, mean amount and negative amounts per month and meter vendor over the Silver rows."""
    return ops.monthly_vendor_volume(_silver_rows(spark, landing_dir))


def monthly_trip_duration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trip duration profile per month over the Silver rows."""
    return ops.monthly_trip_duration(_silver_rows(spark, landing_dir))


def monthly_zone_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips per month and pickup zone over the rows Silver keeps, with each zone's share."""
    landing = _landing(landing_dir)
    zoned = _per_file(
        spark,
        landing,
        lambda name, df: ops.validated_columns(df, expected_month=landing.month_of(name), columns=("PULocationID",)),
    )
    return ops.monthly_zone_volume(zoned)


def total_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number of Silver rows."""
    return ops.total_rows(_silver_rows(spark, landing_dir), "total_trips")


def source_file_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver rows per landing file with the month from the file name."""
    return ops.source_file_counts(_silver_rows(spark, landing_dir))


def silver_publish_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver published as silver.yellow_trips and its per-file audit, read from the table."""
    silver = silver_named_table()
    run_silver_refresh(
        spark, _landing(landing_dir), silver, ingested_at=LOAD_TIME, namespace_root=new_run_dir(spark, "catalog")
    )
    return ops.source_file_counts(read_silver(spark, silver))


def silver_rejection_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows kept and dropped by each rule, per expected file."""
    return run_rejection_counts(spark, _landing(landing_dir))


def misplaced_trip_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows each expected file drops for lying outside its month, by the month they fall in."""
    landing = _landing(landing_dir)
    owners = {m: landing.file_name(m) for m in landing.months}
    return ops.misplaced_trip_counts(classified_load(spark, landing), owners)


def silver_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The rows a Silver load drops, written beside Silver in the same load, read back."""
    run = new_run_dir(spark, "quarantine")
    dropped = TableLocation(path=run + "/quarantine")
    run_silver_refresh(
        spark, _landing(landing_dir), silver_path_table(run + "/silver"), ingested_at=LOAD_TIME, quarantine_table=dropped
    )
    return read_table(spark, dropped, QUARANTINE_SCHEMA)


# Jobs, reports and views


def gold_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Both Gold tables rebuilt from Silver published at a path; monthly Gold as stored."""
    run = new_run_dir(spark, "gold")
    silver = silver_path_table(run + "/silver")
    run_silver_refresh(spark, _landing(landing_dir), silver, ingested_at=LOAD_TIME)
    return run_gold_refresh(
        spark, silver, TableLocation(path=run + "/gold_monthly"), TableLocation(path=run + "/gold_hourly")
    )


def full_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver, then Gold, as named tables; the three tables' row counts."""
    return run_full_refresh(
        spark,
        _landing(landing_dir),
        silver_named_table(),
        monthly_gold_named(),
        hourly_gold_named(),
        ingested_at=LOAD_TIME,
        namespace_root=new_run_dir(spark, "catalog"),
    )


def monthly_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The monthly report over monthly Gold."""
    return ops.monthly_report(ops.monthly_average_amount(_silver_rows(spark, landing_dir)))


def hourly_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The May hourly report over hourly Gold."""
    return ops.hourly_report(ops.hourly_average_passengers(_silver_rows(spark, landing_dir)))


def monthly_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The monthly serving view over the newly published monthly Gold table."""
    _named_gold(spark, ops.monthly_average_amount(_silver_rows(spark, landing_dir)), monthly_gold_named())
    return ops.create_monthly_view(spark, MONTHLY_GOLD_TABLE)


def hourly_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The hourly serving view over the newly published hourly Gold table; reads the report month's file only."""
    _named_gold(spark, ops.hourly_average_passengers(_silver_rows(spark, landing_dir)), hourly_gold_named())
    return ops.create_hourly_view(spark, HOURLY_GOLD_TABLE)


def trips_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard series of trip volume per month."""
    return ops.trips_by_month(monthly_view(spark, landing_dir))


def amount_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard series of the rounded mean amount per month."""
    return ops.amount_by_month(monthly_view(spark, landing_dir))


def passengers_by_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard series of rounded mean passengers per hour of May."""
    return ops.passengers_by_hour(hourly_view(spark, landing_dir))


# Landing area checks


def manifest_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expected landing files against the landing listing."""
    landing = _landing(landing_dir)
    listing = read_listing(spark, f"{landing.base}/{LISTING_TABLE}")
    return ops.manifest_reconciliation(spark, listing, landing.file_names())


def landing_delivery_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per expected landing file: listed part files and bytes next to rows landed and kept."""
    landing = _landing(landing_dir)
    listing = read_listing(spark, f"{landing.base}/{LISTING_TABLE}")
    return ops.delivery_audit(spark, listing, classified_load(spark, landing), landing.file_names())


def landing_setup_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Layer namespaces created if absent, and the landing reconciliation."""
    landing = _landing(landing_dir)
    listing = read_listing(spark, f"{landing.base}/{LISTING_TABLE}")
    return run_landing_setup_check(spark, landing, listing, namespace_root=new_run_dir(spark, "catalog"))


def landing_month_claims(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The month that each delivered dataset's name claims, and how many datasets claim it."""
    return month_claims(read_listing(spark, f"{_landing(landing_dir).base}/{LISTING_TABLE}"))


# Later deliveries


def _keyed_trips(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return redelivery.keyed_trips(_landing(landing_dir).read(spark, name), RELOAD_MONTH)


def silver_trip_merge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver of April's first delivery after its complete second one is merged in, trip by trip."""
    run = new_run_dir(spark, "merge")
    silver, merged = silver_path_table(f"{run}/silver"), silver_path_table(f"{run}/merged")
    overwrite(redelivery.first_load(_keyed_trips(spark, landing_dir, FIRST_DELIVERY), FIRST_DELIVERY, LOAD_TIME), silver)
    merge_redelivery(
        spark, silver, _landing(landing_dir).read(spark, SECOND_DELIVERY), merged, TableLocation(path=f"{run}/conflicts"),
        expected_month=RELOAD_MONTH, source_file=SECOND_DELIVERY, ingested_at=RELOAD_TIME,
    )
    return read_table(spark, merged, KEYED_SILVER_SCHEMA)


def redelivery_change_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What April's second delivery changes, trip by trip."""
    return redelivery.change_log(*(_keyed_trips(spark, landing_dir, name) for name in (FIRST_DELIVERY, SECOND_DELIVERY)))


def late_trip_recovery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid trips that Silver lacks because they came in another month's file, written as a side table."""
    recovered = TableLocation(path=new_run_dir(spark, "recovered"))
    recover_late_trips(
        spark, LandingArea(landing_dir, ALL_DELIVERED_MONTHS), _silver_rows(spark, landing_dir), recovered, RELOAD_TIME,
        FIRST_DAY, LAST_DAY,
    )
    return read_table(spark, recovered, SILVER_SCHEMA)


def redelivery_changes_without_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What April's second delivery changes, as far as it can be told without trip ids."""
    return redelivery.changes_without_ids(
        *(_keyed_trips(spark, landing_dir, name) for name in (FIRST_DELIVERY, SECOND_DELIVERY)))


def gold_incremental_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly Gold brought up to date after April's second delivery replaced its first one in Silver."""
    run = new_run_dir(spark, "gold-update")
    silver, gold = silver_path_table(f"{run}/silver"), dated_gold_table(f"{run}/gold")
    changes = TableLocation(path=f"{run}/changes")
    landing = _landing(landing_dir)

    def april(name: str, load_time: datetime) -> DataFrame:
        return ops.silver_batch(landing.read(spark, name), expected_month=RELOAD_MONTH, source_file=name, ingested_at=load_time)

    others = replace(landing, months=tuple(m for m in landing.months if m != RELOAD_MONTH))
    note_changes(spark, changes, landing.months)
    overwrite(ops.union_batches([run_monthly_ingest(spark, others, LOAD_TIME), april(FIRST_DELIVERY, LOAD_TIME)]), silver)
    refresh_changed_months(spark, silver, gold, changes, LOAD_TIME)
    replace_silver_month(spark, silver, april(SECOND_DELIVERY, RELOAD_TIME), RELOAD_MONTH, changes)
    refresh_changed_months(spark, silver, gold, changes, RELOAD_TIME)
    return read_table(spark, gold, DATED_GOLD_SCHEMA)


def zone_demand_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly trips per pickup zone, on time and late, counted by the arrival stream from all files landed so far."""
    run = new_run_dir(spark, "zone-demand")
    counts = demand_table(f"{run}/counts")
    start_zone_demand_stream(
        spark, LandingArea(landing_dir, ALL_DELIVERED_MONTHS), counts, demand_table(f"{run}/late"), f"{run}/checkpoint",
        first=FIRST_DAY, last=LAST_DAY,
    ).awaitTermination()
    return zone_demand(spark, counts)


# Checks of amounts and volume


def monthly_amount_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How trip amounts spread in each month."""
    return charges.monthly_amount_distribution(_silver_rows(spark, landing_dir))


def charge_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Charged totals against the sum of their parts, by month and payment type."""
    landing = _landing(landing_dir)
    return charges.charge_reconciliation(
        _per_file(spark, landing, lambda name, df: charges.charged_trips(df, landing.month_of(name)))
    )


def repeated_trip_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips delivered more than once, and how far they move the monthly average."""
    landing = _landing(landing_dir)
    return charges.repeated_trip_impact(
        _per_file(spark, landing, lambda name, df: charges.counted_copies(df, landing.month_of(name)))
    )


def hourly_demand_baseline(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each hour's trips beside the mean of the same hour in the four weeks before."""
    return demand.hourly_demand_baseline(_silver_rows(spark, landing_dir), FIRST_DAY, LAST_DAY)


def daily_peak_trips_in_progress(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each day's largest number of trips under way at once, and when it was reached."""
    return demand.daily_peak_trips_in_progress(_silver_rows(spark, landing_dir), FIRST_DAY, LAST_DAY)


def _routed_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = _landing(landing_dir)
    return _per_file(spark, landing, lambda name, df: charges.routed_trips(df, landing.month_of(name)))


def near_repeated_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips of one file delivered twice with times a few seconds or amounts a few cents apart."""
    return repeats.near_repeated_trips(_routed_trips(spark, landing_dir))


def implausible_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips charged far more than usual for their route, and what each adds to the monthly average."""
    trips = _routed_trips(spark, landing_dir)
    return charges.implausible_amounts(trips, materialize(charges.usual_amounts(trips), new_run_dir(spark, "usual")))


def period_amount_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What trips cost in the 7 and 28 days up to each day, from stored daily summaries."""
    stored = TableLocation(path=new_run_dir(spark, "summaries"), partition_by=("pickup_month",))
    overwrite(summaries.daily_amount_summaries(_silver_rows(spark, landing_dir)), stored)
    return summaries.period_amount_quantiles(
        read_table(spark, stored, summaries.SUMMARY_SCHEMA), FIRST_DAY, LAST_DAY, day_counts=(7, 28))


def zone_flow_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Where cars gather in the long run if they follow each month's trips."""
    return zones.zone_flow_ranking(_routed_trips(spark, landing_dir))


def zone_volume_shifts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The days from which a pickup zone's daily trips run at a new level."""
    return zones.zone_volume_shifts(_routed_trips(spark, landing_dir), FIRST_DAY, LAST_DAY)


def zone_demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """May's hourly trips per pickup zone as forecast from the months before, stored with a table of the errors."""
    run = new_run_dir(spark, "forecast")
    hourly = materialize(forecast.hourly_zone_trips(_routed_trips(spark, landing_dir), FIRST_DAY), f"{run}/hourly")
    stored = materialize(forecast.zone_demand_forecast(hourly, FIRST_DAY, REPORT_MONTH), f"{run}/forecast")
    overwrite(forecast.forecast_error(stored), TableLocation(path=f"{run}/errors"))
    return stored.drop("plain_count")


def trip_key_discovery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The smallest sets of columns that tell all trips of each file apart."""
    landing = _landing(landing_dir)
    found = landing.read_all(spark, lambda name, df: smallest_keys(df))
    rows = [(name, ", ".join(sorted(key)), len(key)) for name, keys in found.items() for key in keys]
    return values_frame(spark, rows, KEY_SCHEMA)
