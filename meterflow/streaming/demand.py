"""Hourly trips per pickup zone, kept up to date while landing files arrive.

Every arrived dataset has its own partition of counts and of late trips, which a batch replaces as a whole. Replays
and restarts therefore never count a trip twice, the order of arrival doesn't matter, and the stream keeps no state
in memory however long it runs. The counts can be read at any time by adding up the partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions import month_bounds, ntz_literal
from meterflow.operators.contract import converted_columns
from meterflow.operators.validation import has_required_values, in_time_order
from meterflow.schema import PICKUP, TRIP_VALUE_COLUMNS, ZONE_DEMAND_SCHEMA
from meterflow.sources.landing import LandingArea
from meterflow.sources.tables import TableLocation, read_table, replace_partition
from meterflow.streaming.ingest import start_arrivals, touched_landing


def demand_table(path: str, table_format: str = "parquet") -> TableLocation:
    return TableLocation(path=path, partition_by=("source_file",), format=table_format)


def arrived_trips(df: DataFrame, file_month: date, first: date, last: date) -> DataFrame:
    """A dataset's valid trips of its own month and of earlier ones, from month ``first`` to ``last``.

    Those of earlier months are ``late``. Trips that came before their month began are left out, as in Silver.
    """
    own_start, own_end = month_bounds(file_month)
    until = min(own_end, month_bounds(last)[1])
    trips = df.select(*converted_columns(df), F.col("PULocationID").cast("int").alias("pickup_zone"))
    in_period = (F.col(PICKUP) >= ntz_literal(month_bounds(first)[0])) & (F.col(PICKUP) < ntz_literal(until))
    return trips.where(in_period & in_time_order() & has_required_values()).withColumn(
        "late", F.col(PICKUP) < ntz_literal(own_start))


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    hour = F.timestamp_add("HOUR", F.hour(PICKUP), F.to_date(PICKUP).cast("timestamp_ntz"))
    return trips.groupBy(hour.alias("hour_start"), "pickup_zone").agg(
        F.count_if(~F.col("late")).alias("trip_count"), F.count_if("late").alias("late_count"))


def count_arrivals(
    spark: SparkSession, landing: LandingArea, counts: TableLocation, late_trips: TableLocation, arrived: DataFrame,
    first: date, last: date,
) -> None:
    """Replace the counts and late trips of the datasets that a batch of arrived files belongs to."""
    touched = touched_landing(landing, arrived)
    batches = touched.read_all(spark, lambda name, df: arrived_trips(df, landing.month_of(name), first, last))
    for name, trips in batches.items():
        partition = {"source_file": name}
        late = trips.where("late").select(*TRIP_VALUE_COLUMNS, "pickup_zone")
        replace_partition(late, late_trips, partition)
        replace_partition(hourly_zone_counts(trips), counts, partition)


def start_zone_demand_stream(
    spark: SparkSession, landing: LandingArea, counts: TableLocation, late_trips: TableLocation, checkpoint: str,
    *, first: date, last: date, **triggers,
) -> StreamingQuery:
    """Start counting arriving trips of months ``first`` to ``last``; ``triggers`` are those of ``start_arrivals``."""
    return start_arrivals(
        spark, landing, checkpoint,
        lambda arrived: count_arrivals(arrived.sparkSession, landing, counts, late_trips, arrived, first, last), **triggers)


def zone_demand(spark: SparkSession, counts: TableLocation) -> DataFrame:
    """Trips on time and late per hour and pickup zone, over all files counted so far."""
    return read_table(spark, counts, ZONE_DEMAND_SCHEMA).groupBy("hour_start", "pickup_zone").agg(
        F.sum("trip_count").alias("trip_count"), F.sum("late_count").alias("late_count"))
