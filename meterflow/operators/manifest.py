"""Reconcile the expected landing files with a listing of the landing area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from meterflow.functions import first_path_component
from meterflow.sources.values import values_frame


def present_dataset_names(listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Distinct top-level names in a listing that end with ``suffix``.

    ``listing.path`` is relative to the landing root and '/'-separated, so a
    directory dataset with many part files contributes one name.
    """
    name = first_path_component(F.col("path"))
    return listing.select(name.alias("file_name")).where(F.col("file_name").endswith(suffix)).distinct()


def manifest_reconciliation(spark: SparkSession, listing: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per expected name not present ('missing') and per present name not expected ('unexpected').

    Matching is exact. Both sides are tagged and grouped by name instead of
    anti-joined both ways: one aggregate, no join, and the listing may hold
    any number of part files.
    """
    present = present_dataset_names(listing).select(
        "file_name", F.lit(False).alias("is_expected"), F.lit(True).alias("is_present")
    )
    wanted = values_frame(
        spark,
        [(n, True, False) for n in expected],
        StructType([StructField("file_name", StringType()), StructField("is_expected", BooleanType()),
                    StructField("is_present", BooleanType())]),
    )
    flags = present.unionByName(wanted).groupBy("file_name").agg(
        F.max("is_expected").alias("is_expected"), F.max("is_present").alias("is_present")
    )
    status = F.when(F.col("is_expected") & ~F.col("is_present"), F.lit("missing")).when(
        F.col("is_present") & ~F.col("is_expected"), F.lit("unexpected")
    )
    return flags.select("file_name", status.alias("status")).where(F.col("status").isNotNull())


def delivery_audit(spark: SparkSession, listing: DataFrame, classified: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per expected landing file: what the listing says was delivered and what the load kept.

    ``listing`` gives part files and bytes per dataset; ``classified`` (every
    landing row with its validation outcome) gives rows landed and kept. The
    two sides are tagged and summed in one aggregate keyed by file name, so
    no join is planned; each side is pre-aggregated by its own partial step.
    Expected files missing from both sides still get a row, with zeros.
    """
    name = first_path_component(F.col("path"))
    is_data_file = F.col("path").endswith(".parquet")
    listed = listing.select(
        name.alias("file_name"),
        F.when(is_data_file, 1).otherwise(0).alias("part_files"),
        F.when(is_data_file, F.coalesce(F.col("size_bytes"), F.lit(0))).otherwise(0).cast("bigint").alias("listed_bytes"),
        F.when(is_data_file & F.col("size_bytes").isNull(), 1).otherwise(0).alias("unsized_part_files"),
        F.lit(0).alias("landed_rows"),
        F.lit(0).alias("kept_rows"),
    )
    loaded = classified.select(
        F.col("source_file").alias("file_name"),
        F.lit(0).alias("part_files"),
        F.lit(0).cast("bigint").alias("listed_bytes"),
        F.lit(0).alias("unsized_part_files"),
        F.lit(1).alias("landed_rows"),
        F.when(F.col("outcome") == "kept", 1).otherwise(0).alias("kept_rows"),
    )
    zeros = values_frame(
        spark,
        [(n, 0, 0, 0, 0, 0) for n in expected],
        StructType(
            [StructField("file_name", StringType())]
            + [StructField(c, LongType()) for c in ("part_files", "listed_bytes", "unsized_part_files", "landed_rows", "kept_rows")]
        ),
    )
    wanted = set(expected)
    totals = (
        listed.unionByName(loaded, allowMissingColumns=False)
        .unionByName(zeros)
        .where(F.col("file_name").isin(*wanted))
        .groupBy("file_name")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("part_files", "listed_bytes", "unsized_part_files", "landed_rows", "kept_rows")])
    )
    return totals.select(
        "file_name", "part_files", "listed_bytes", "unsized_part_files", "landed_rows", "kept_rows",
        F.round(F.try_divide(F.col("kept_rows") * F.lit(100.0), F.col("landed_rows")), 2).alias("kept_pct"),
    ).orderBy("file_name")


# A year and a month in a dataset name, in either name style.
_CLAIMED_MONTH = r"([0-9]{4})[_-]([0-9]{2})"


def landing_month_claims(listing: DataFrame) -> DataFrame:
    """Per delivered dataset: the month its name claims, its data files and bytes, and how many claim that month.

    The month is NULL if the name has none or it isn't 01 to 12; unknown sizes count as 0.
    """
    is_data_file = F.col("path").endswith(".parquet")
    datasets = (
        listing.select(
            first_path_component(F.col("path")).alias("dataset"),
            F.when(is_data_file, 1).otherwise(0).alias("files"),
            F.when(is_data_file, F.coalesce("size_bytes", F.lit(0))).otherwise(0).alias("bytes"),
        )
        .where(F.col("dataset").endswith(".parquet"))
        .groupBy("dataset")
        .agg(F.sum("files").alias("file_count"), F.sum("bytes").alias("total_bytes"))
    )
    year, month = (F.regexp_extract("dataset", _CLAIMED_MONTH, group) for group in (1, 2))
    claimed = datasets.withColumn("pickup_month", F.when(month.between("01", "12"), F.concat_ws("-", year, month)))
    rivals = F.count("pickup_month").over(Window.partitionBy("pickup_month"))
    return claimed.select(
        "dataset", "pickup_month", "file_count", "total_bytes",
        F.when(F.col("pickup_month").isNotNull(), rivals).alias("candidate_count"),
    )
