"""Stream landing datasets into Silver as they arrive.

The stream watches the landing root with Spark's file source in
``binaryFile`` format, selecting only paths, so file contents are never
read by the stream itself and each new file is seen exactly once (the
source records seen files in the checkpoint). Every micro-batch:

1. maps its new files to the landing datasets they belong to, in Spark, and
   keeps the expected ones (other months and stray files are ignored);
2. reads each such dataset whole, with its own stored schema, and validates
   it against its own month, stamped with the batch's processing time;
3. overwrites exactly those datasets' (pickup_month, source_file) partitions
   of Silver, also when a dataset keeps no rows.

Step 3 is idempotent: when a micro-batch is replayed after a failure (the
sink side of ``foreachBatch`` is at-least-once), it rewrites the same
partitions instead of appending the rows a second time. Restarting with
the same checkpoint resumes from the first batch that was not committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.validation import silver_batch
from meterflow.plans.silver import silver_partition, silver_path_table
from meterflow.sources.landing import LandingArea, utc_now
from meterflow.sources.listing import BINARY_FILE_SCHEMA, path_below
from meterflow.sources.tables import TableLocation, replace_partition


def dataset_of(path: Column, root: str) -> Column:
    """The top-level landing entry a listed file belongs to (its first component under the root)."""
    return F.substring_index(path_below(path, root), "/", 1)


# How far back a file's modification time may lie behind the newest file
# seen and still count as new. Spark's default (7 days) would silently skip
# a late dataset copied with its original times, or without any; no file is this old.
DEFAULT_MAX_FILE_AGE = "100000d"


def arrival_stream(
    spark: SparkSession,
    landing: LandingArea,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Newly arrived Parquet files under the landing root, as paths only."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing.base).select("path")


def touched_landing(landing: LandingArea, arrived: DataFrame) -> LandingArea:
    """The expected datasets that a batch of arrived files belongs to.

    The new files are mapped to their dataset names in Spark; only the
    distinct expected names (at most one per dataset) reach the driver.
    """
    expected = set(landing.file_names())
    names = arrived.select(dataset_of(F.col("path"), landing.base).alias("name")).where(F.col("name").isin(*expected))
    return replace(landing, months=tuple(sorted(landing.month_of(row.name) for row in names.distinct().collect())))


def ingest_arrivals(
    spark: SparkSession, landing: LandingArea, silver: TableLocation, arrived: DataFrame
) -> list[str]:
    """Validate and publish the expected datasets touched by one batch of arrived files.

    All datasets are checked before the first partition is overwritten.
    """
    touched = touched_landing(landing, arrived)
    if not touched.months:
        return []
    batch_time = utc_now()
    batches = touched.read_all(
        spark,
        lambda name, df: silver_batch(
            df, expected_month=landing.month_of(name), source_file=name, ingested_at=batch_time
        ),
    )
    for name, batch in batches.items():
        replace_partition(batch, silver, silver_partition(landing, name))
    return touched.file_names()


def start_silver_stream(
    spark: SparkSession,
    landing: LandingArea,
    silver_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    table_format: str = "parquet",
) -> StreamingQuery:
    """Start the arrival stream into Silver at ``silver_path``.

    ``available_now`` processes everything that has arrived and stops;
    otherwise the stream keeps running with ``processing_time`` triggers.
    A dataset is re-read whole by every batch that sees new part files of
    it, so by default a batch takes all files that have arrived
    (the files are mapped to dataset names in Spark; only those names reach the driver).
    """
    silver = silver_path_table(silver_path, table_format)
    return start_arrivals(
        spark, landing, checkpoint, lambda arrived: ingest_arrivals(arrived.sparkSession, landing, silver, arrived),
        available_now=available_now, processing_time=processing_time, max_files_per_trigger=max_files_per_trigger,
    )


def start_arrivals(
    spark: SparkSession,
    landing: LandingArea,
    checkpoint: str,
    handle: Callable[[DataFrame], object],
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Call ``handle`` with every batch of arrived files; after a stop, the last batch may come again."""
    def each_batch(arrived: DataFrame, batch_id: int) -> None:
        handle(arrived)

    writer = (
        arrival_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
