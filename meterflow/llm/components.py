"""Connected components of a link table by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterflow.plans.workspace import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """From undirected links (a, b) of numbers: for every linked node but the smallest of each component, that smallest.

    Alternates two star operations (Kiveris et al., 2014): nodes hand their larger neighbours, then
    their smaller ones, to the smallest neighbour, until only stars around the smallest nodes are left.
    A hub costs one row a neighbour in each round, and no node's neighbours are gathered.
    """
    stars = cut_lineage(_oriented(links))
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()) != before:
        before = now
        stars = cut_lineage(_small_star(_large_star(stars)))
    return stars.select("node", F.col("near").alias("component"))


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("near", "node"))
    smallest = both.groupBy("node").agg(F.min("near").alias("nearest"))
    joined = both.join(smallest, "node").where("near > node")
    return _oriented(joined.select(F.col("near").alias("a"), F.least("node", "nearest").alias("b")))


def _small_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("node").agg(F.min("near").alias("nearest"))
    joined = stars.join(smallest, "node")
    return _oriented(joined.select(F.col("near").alias("a"), F.col("nearest").alias("b")).union(smallest.select("node", "nearest")))
