"""Jobs that correct or complete Silver from later deliveries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.combine import union_batches
from meterflow.operators.recovery import late_trips, trips_not_in
from meterflow.operators.redelivery import conflicting_rows, keyed_trips, merged_trips
from meterflow.plans.workspace import new_run_dir
from meterflow.schema import KEYED_SILVER_SCHEMA
from meterflow.sources.landing import LandingArea
from meterflow.sources.tables import TableLocation, materialize, overwrite, read_table


def merge_redelivery(
    spark: SparkSession,
    silver: TableLocation,
    delivery: DataFrame,
    merged: TableLocation,
    quarantine_table: TableLocation,
    *,
    expected_month: date,
    source_file: str,
    ingested_at: datetime,
) -> None:
    """Write Silver as corrected by a month's complete re-delivery to ``merged``, and its conflicting rows beside it.

    ``silver`` is only read and stays valid until its readers move on to
    ``merged``, so a stop at any point loses no trip; a rerun replaces what a
    stopped one left. The delivery's columns are checked before anything is written.
    """
    if merged.label == silver.label:
        raise ValueError(f"{silver.label} can't be read and replaced at once; give the merged table another place")
    trips = keyed_trips(delivery, expected_month)
    current = read_table(spark, silver, KEYED_SILVER_SCHEMA)
    overwrite(conflicting_rows(trips, source_file, ingested_at), quarantine_table)
    overwrite(merged_trips(current, trips, expected_month, source_file, ingested_at), merged)


def recover_late_trips(
    spark: SparkSession, landing: LandingArea, silver: DataFrame, recovered: TableLocation, ingested_at: datetime,
    first: date, last: date,
) -> None:
    """Write the valid trips of months ``first`` to ``last`` that came in another month's file and that Silver lacks.

    The few late trips are stored first: every landing file is read for them
    once, and Spark knows their size when it plans the comparison with Silver.
    """
    batches = landing.read_all(
        spark, lambda name, df: late_trips(df, name, own_month=landing.month_of(name), first=first, last=last)
    )
    late = materialize(union_batches(list(batches.values())), new_run_dir(spark, "late"))
    overwrite(trips_not_in(silver, late, ingested_at), recovered)
