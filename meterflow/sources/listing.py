"""Listings of the landing area."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The fixed schema of Spark's binaryFile source; only path, length and
# modification time are ever selected, so file contents are not read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def path_below(path: Column, root: str) -> Column:
    """A listed file's path relative to ``root``, which may be a URI, an absolute or a relative path."""
    parsed = urlparse(root)
    listed_root = parsed.netloc + parsed.path if parsed.scheme else os.path.abspath(root)
    return F.regexp_extract(path, "^.*?\\Q" + listed_root.rstrip("/") + "\\E/(.*)$", 1)


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of ``root`` as (path relative to root, size_bytes, modified_at).

    The listing is distributed: Spark lists leaf files in parallel for large
    directory trees. Hidden and zero-byte files are not listed by Spark.
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        path_below(F.col("path"), base).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A stored listing table (path, size_bytes, modified_at)."""
    return spark.read.parquet(path)
