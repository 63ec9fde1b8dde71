"""The end-to-end refresh and the landing set-up check."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.aggregates import total_rows
from meterflow.operators.manifest import manifest_reconciliation
from meterflow.plans.gold import gold_refresh, read_hourly_gold
from meterflow.plans.silver import read_silver, silver_refresh
from meterflow.schema import LAYER_NAMESPACES
from meterflow.sources.landing import LandingArea
from meterflow.sources.tables import TableLocation, ensure_namespaces


def full_refresh(
    spark: SparkSession,
    landing: LandingArea,
    silver: TableLocation,
    monthly: TableLocation,
    hourly: TableLocation,
    *,
    ingested_at: datetime | None = None,
    namespace_root: str | None = None,
) -> DataFrame:
    """Silver refresh, then Gold refresh, then the row counts of the three tables as re-read.

    The tables are written one after another with no transaction across
    them; a failed Silver step raises before Gold is touched, and a rerun
    restores all three.
    """
    silver_refresh(spark, landing, silver, ingested_at=ingested_at, namespace_root=namespace_root)
    monthly_rows = gold_refresh(spark, silver, monthly, hourly, namespace_root=namespace_root)
    counts = [
        (silver.label, read_silver(spark, silver)),
        (monthly.label, monthly_rows),
        (hourly.label, read_hourly_gold(spark, hourly)),
    ]
    return reduce(
        DataFrame.unionByName,
        [
            total_rows(df, "row_count").select(F.lit(label).alias("table_name"), "row_count")
            for label, df in counts
        ],
    )


def landing_setup_check(
    spark: SparkSession,
    landing: LandingArea,
    listing: DataFrame,
    *,
    namespace_root: str | None = None,
) -> DataFrame:
    """Create the layer namespaces if absent and report missing and unexpected landing files.

    It only reports; it never fails the run.
    """
    ensure_namespaces(spark, LAYER_NAMESPACES, namespace_root)
    return manifest_reconciliation(spark, listing, landing.file_names())
