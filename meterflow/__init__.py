"""meterflow: batch analytics of monthly taxi-trip deliveries on Spark.

Landing Parquet files with drifting types are validated into a Silver
table with lineage columns, from which monthly and hourly Gold aggregates,
data-quality counts, reports and SQL views are built by repeatable full
refreshes. Everything is expressed with Spark's DataFrame and SQL APIs.
"""

__version__ = "0.1.0"
