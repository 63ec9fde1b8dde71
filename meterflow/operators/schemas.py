"""Reports on the schemas stored in landing files.

They read Parquet footers only, through Spark's schema resolution; the
resulting tables have one row per file and column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from meterflow.schema import REQUIRED_COLUMNS
from meterflow.sources.values import values_frame


def required_columns_report(
    spark: SparkSession, batches: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Per file and required column: whether the file has a column of exactly that name."""
    rows = [(name, col, col in set(df.columns)) for name, df in batches.items() for col in required]
    return values_frame(
        spark,
        rows,
        StructType([StructField("source_file", StringType()), StructField("column_name", StringType()),
                    StructField("present", BooleanType())]),
    )


def schema_drift(spark: SparkSession, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Per file and stored column: its Spark SQL type and whether files disagree on it.

    Column names are compared exactly, so names differing only in case are
    different columns.
    """
    rows = [
        (name, field.name, field.dataType.simpleString())
        for name, df in batches.items()
        for field in df.schema.fields
    ]
    stored = values_frame(
        spark,
        rows,
        StructType([StructField("source_file", StringType()), StructField("column_name", StringType()),
                    StructField("data_type", StringType())]),
    )
    by_column = Window.partitionBy("column_name")
    return stored.withColumn(
        "drifted", F.min("data_type").over(by_column) != F.max("data_type").over(by_column)
    )
