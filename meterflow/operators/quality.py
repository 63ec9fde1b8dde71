"""Data-quality outputs of the Silver load: per-rule counts and the quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from meterflow.operators.validation import load_time_literal
from meterflow.schema import OUTCOMES, TRIP_VALUE_COLUMNS
from meterflow.sources.values import values_frame


def rejection_counts(spark: SparkSession, classified: DataFrame, files: Sequence[str]) -> DataFrame:
    """Rows per (file, outcome) for every expected file and every outcome, zeros included.

    Each row counts 1 and each cell of a files x outcomes grid counts 0;
    the grid is as small as the file list and is unioned in rather than
    joined, so the plan is one partial-then-final aggregate with a single
    small exchange and no join.
    """
    ones = classified.select("source_file", "outcome", F.lit(1).alias("n"))
    grid = values_frame(
        spark,
        [(f, o, 0) for f in files for o in OUTCOMES],
        StructType([StructField("source_file", StringType()), StructField("outcome", StringType()), StructField("n", IntegerType())]),
    )
    return (
        ones.unionByName(grid)
        .groupBy("source_file", "outcome")
        .agg(F.sum("n").cast("bigint").alias("row_count"))
    )


def quarantine(classified: DataFrame, ingested_at: datetime) -> DataFrame:
    """Every dropped row with the first rule it failed and the load time."""
    return classified.where(F.col("outcome") != "kept").select(
        "source_file",
        *TRIP_VALUE_COLUMNS,
        F.col("outcome").alias("reason"),
        load_time_literal(ingested_at).alias("ingested_at"),
    )


def misplaced_trip_counts(classified: DataFrame, month_files: dict) -> DataFrame:
    """Rows each file drops as 'wrong_month', counted by the month their pickup falls in.

    ``month_files`` maps the first day of each expected month to its landing
    file; belongs_to names the file whose month the pickup lies in, or is
    NULL when that month is not expected (or the pickup is NULL). The keys are
    (file, month), so the aggregate stays small whatever the volume.
    """
    pickup_month = F.trunc(F.col("tpep_pickup_datetime"), "month")
    owner = F.create_map(*[item for m, name in sorted(month_files.items()) for item in (F.lit(m), F.lit(name))])
    counted = (
        classified.where(F.col("outcome") == "wrong_month")
        .groupBy("source_file", pickup_month.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counted.select(
        "source_file", "pickup_month", owner[F.col("pickup_month")].alias("belongs_to"), "row_count"
    ).orderBy("source_file", "pickup_month")
