"""The Silver job: landing datasets to the validated trip table.

The load is a union of per-month narrow stages (scan, convert, filter,
project) written straight to storage: no shuffle, one task per input
split, so it scales with the number of executors. Every input is checked
(presence and required columns) while the plan is built, before the first
write starts.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions import month_bounds
from meterflow.operators.combine import union_batches
from meterflow.operators.quality import quarantine, rejection_counts
from meterflow.operators.validation import classified_batch, silver_batch
from meterflow.plans.changes import note_changes
from meterflow.plans.workspace import temporary_run_dir
from meterflow.schema import SILVER_PARTITION_COLUMNS, SILVER_SCHEMA, SILVER_TABLE
from meterflow.sources.landing import LandingArea, monthly_ingest, utc_now
from meterflow.sources.tables import (
    TableLocation,
    materialize,
    overwrite,
    read_table,
    replace_partition,
)


def silver_path_table(path: str, table_format: str = "parquet") -> TableLocation:
    return TableLocation(path=path, partition_by=SILVER_PARTITION_COLUMNS, format=table_format)


def silver_named_table(name: str = SILVER_TABLE, table_format: str = "parquet") -> TableLocation:
    return TableLocation(name=name, partition_by=SILVER_PARTITION_COLUMNS, format=table_format)


def silver_partition(landing: LandingArea, file_name: str) -> dict[str, str]:
    """The partition that holds all Silver rows of a landing file."""
    month = landing.month_of(file_name).replace(day=1)
    return dict(zip(SILVER_PARTITION_COLUMNS, (month.isoformat(), file_name)))


def read_silver(spark: SparkSession, silver: TableLocation) -> DataFrame:
    """Silver as published, in Silver column order and types."""
    return read_table(spark, silver, SILVER_SCHEMA)


def classified_load(spark: SparkSession, landing: LandingArea) -> DataFrame:
    """Every converted landing row of the load with its validation outcome."""
    batches = landing.read_all(
        spark,
        lambda name, df: classified_batch(df, expected_month=landing.month_of(name), source_file=name),
    )
    return union_batches(list(batches.values()))


def silver_refresh(
    spark: SparkSession,
    landing: LandingArea,
    silver: TableLocation,
    *,
    ingested_at: datetime | None = None,
    quarantine_table: TableLocation | None = None,
    namespace_root: str | None = None,
) -> None:
    """Rebuild Silver from the expected landing datasets by full overwrite.

    With ``quarantine_table``, the rows the load drops are written next to
    it, with the rule that dropped them, in the same load (same load time).
    """
    load_time = ingested_at or utc_now()
    rows = monthly_ingest(spark, landing, load_time)
    dropped = quarantine(classified_load(spark, landing), load_time) if quarantine_table else None
    overwrite(rows, silver, namespace_root)
    if dropped is not None:
        overwrite(dropped, quarantine_table, namespace_root)


def silver_rejection_counts(spark: SparkSession, landing: LandingArea) -> DataFrame:
    """Rows per expected file and validation outcome, zeros included."""
    return rejection_counts(spark, classified_load(spark, landing), landing.file_names())


def reload_landing_file(
    spark: SparkSession,
    landing: LandingArea,
    silver: TableLocation,
    file_name: str,
    *,
    ingested_at: datetime | None = None,
) -> None:
    """Replace one landing file's rows in Silver with a re-delivered copy of the file.

    The new file is validated and written to a staging folder first, so
    nothing in Silver changes unless the whole file was read and validated.
    Only the file's own (month, file) partition is overwritten, also when the
    new file keeps no rows. Running the reload twice gives the same table.
    """
    load_time = ingested_at or utc_now()
    batch = silver_batch(
        landing.read(spark, file_name),
        expected_month=landing.month_of(file_name),
        source_file=file_name,
        ingested_at=load_time,
    )
    with temporary_run_dir(spark, "staging") as staging_dir:
        replace_partition(materialize(batch, staging_dir), silver, silver_partition(landing, file_name))


def replace_silver_month(
    spark: SparkSession, silver: TableLocation, batch: DataFrame, month: date, changes: TableLocation
) -> None:
    """Replace all Silver rows of a month, whichever file they came from, and note the change.

    ``batch`` is validated into a staging folder first. The change is noted
    before the month is touched, so a rerun after a stop completes both.
    """
    first_day = month_bounds(month)[0].date()
    with temporary_run_dir(spark, "staging") as staging_dir:
        staged = materialize(batch, staging_dir)
        note_changes(spark, changes, [first_day])
        replace_partition(staged, silver, {SILVER_PARTITION_COLUMNS[0]: first_day.isoformat()})
