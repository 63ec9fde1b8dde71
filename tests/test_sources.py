"""Landing listings, dataset names and table locations (files written here are made up)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterflow.operators import manifest_reconciliation
from meterflow.sources import LandingArea, TableLocation, list_landing
from meterflow.streaming import dataset_of


def test_listing_is_relative_to_the_root_and_feeds_the_reconciliation(spark, scratch):
    root = f"{scratch}/land ing"
    spark.range(3).write.parquet(f"{root}/trips_2023_01.parquet")
    os.makedirs(f"{root}/deep/er", exist_ok=True)
    with open(f"{root}/deep/er/notes.txt", "w") as fh:
        fh.write("made-up note")
    with open(f"{root}/TRIPS_2023_02.parquet", "w") as fh:
        fh.write("not really parquet")
    listing = list_landing(spark, root)
    paths = sorted(r.path for r in listing.collect())
    assert "deep/er/notes.txt" in paths and "TRIPS_2023_02.parquet" in paths
    assert any(p.startswith("trips_2023_01.parquet/part-") for p in paths)
    landing = LandingArea(root, months=LandingArea(root).months[:2])
    out = sorted(tuple(r) for r in manifest_reconciliation(spark, listing, landing.file_names()).collect())
    assert out == [("TRIPS_2023_02.parquet", "unexpected"), ("trips_2023_02.parquet", "missing")]


def test_listing_of_a_relative_root(spark, scratch):
    spark.range(1).coalesce(1).write.parquet(f"{scratch}/land/a.parquet")
    rows = list_landing(spark, os.path.relpath(f"{scratch}/land")).collect()
    assert rows and all(r.path.startswith("a.parquet/") for r in rows)


def test_dataset_of(spark):
    paths = spark.createDataFrame(
        [("file:/x/land/trips_2023_01.parquet/part-0.parquet",), ("file:/x/land/trips_2023_02.parquet",),
         ("file:/elsewhere/a.parquet",)],
        "path string",
    )
    names = [r.n for r in paths.select(dataset_of(F.col("path"), "/x/land").alias("n")).collect()]
    assert names[:2] == ["trips_2023_01.parquet", "trips_2023_02.parquet"]
    assert names[2] not in ("a.parquet", "trips_2023_01.parquet")


def test_landing_names_and_months():
    landing = LandingArea("/data/landing/")
    assert landing.file_names()[0] == "trips_2023_01.parquet" and len(landing.file_names()) == 5
    assert landing.path_of("trips_2023_03.parquet") == "/data/landing/trips_2023_03.parquet"
    assert landing.month_of("trips_2023_05.parquet").month == 5
    with pytest.raises(KeyError):
        landing.month_of("trips_2023_06.parquet")


def test_table_location_needs_one_target():
    with pytest.raises(ValueError):
        TableLocation()
    with pytest.raises(ValueError):
        TableLocation(path="/a", name="b.c")
    assert TableLocation(name="silver.t").namespace == "silver"


def test_values_frame_keeps_odd_values(spark):
    from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

    from meterflow.sources.values import values_frame

    schema = StructType([StructField("s", StringType()), StructField("n", LongType()),
                         StructField("x", DoubleType()), StructField("b", BooleanType())])
    rows = [("it's \\ 'quoted' ünïcode", 1, 1.5, True), (None, None, None, None), ("", -3, float("nan"), False)]
    out = values_frame(spark, rows, schema).collect()
    assert out[0] == ("it's \\ 'quoted' ünïcode", 1, 1.5, True)
    assert tuple(out[1]) == (None, None, None, None)
    assert out[2].s == "" and out[2].n == -3 and out[2].x != out[2].x and out[2].b is False
    assert values_frame(spark, [], schema).count() == 0
