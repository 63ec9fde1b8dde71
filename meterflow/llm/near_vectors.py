"""Near-duplicate embeddings by p-stable hashing, followed by exact cosine checks.

A table's bucket is made of random projections of the normalised vector, each shifted and cut into
steps of a fixed width (Datar et al., 2004). Vectors that share a bucket in any table are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.components import cut_lineage, smallest_reachable
from meterflow.llm.groups import whole_groups
from meterflow.llm.word_arrays import mixed

MIN_COSINE = 0.93
#: With these a pair at the limit meets in some table with a chance of 95 %, a closer one with more.
TABLES = 20
PROJECTIONS = 12
STEP_WIDTH = 2.0
#: A larger bucket is compared block by block, by as many tasks as it has pairs of blocks.
BLOCK_VECTORS = 1024


@lru_cache(maxsize=8)
def _projections(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(dimensions)
    shape = (TABLES * PROJECTIONS, dimensions)
    return random.standard_normal(shape), random.uniform(0, STEP_WIDTH, shape[0])


def bucket_keys(units: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A 64-bit bucket key for each unit vector and table; equal only for equal labels, lengths and steps."""
    directions, shifts = _projections(units.shape[1])
    steps = np.floor((units @ directions.T + shifts) / STEP_WIDTH).astype(np.int64).view(np.uint64)
    steps = steps.reshape(len(units), TABLES, PROJECTIONS)
    labels = mixed(labels + np.uint64(units.shape[1]))
    keys = mixed(labels[:, None] + np.arange(1, TABLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for k in range(PROJECTIONS):
        keys = mixed(keys * np.uint64(31) + steps[:, :, k])
    return keys


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, vec_id, label key, embedding) to (row, vec_id, unit vector, bucket keys); unusable vectors get nulls."""
    for batch in batches:
        column, labels = batch.column(3), batch.column(2)
        lengths = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy()
        units, keys = np.full(batch.num_rows, None, dtype=object), np.full(batch.num_rows, None, dtype=object)
        for size in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero((lengths == size) & labels.is_valid().to_numpy(zero_copy_only=False))
            flat = column.take(pa.array(own)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            largest = np.abs(flat).max(axis=1, initial=0)
            usable = np.isfinite(largest) & (largest > 0)
            own, flat = own[usable], flat[usable] / largest[usable, None]
            flat /= np.linalg.norm(flat, axis=1, keepdims=True)
            found = bucket_keys(flat, labels.take(pa.array(own)).to_numpy().view(np.uint64))
            units[own] = [v.tobytes() for v in flat]
            keys[own] = [k.view(np.int64) for k in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(units, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["row", "vec_id", "unit", "keys"])


def _local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items, the first item that the links (a, b) reach."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _linked_pairs(units: list[bytes], group: np.ndarray, block: np.ndarray, mixed_cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group with vectors of one length that reach MIN_COSINE; in a cell of two blocks, only those with one vector of each."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    for begin, end in zip(begins, np.append(begins[1:], len(group))):
        sizes = np.fromiter(map(len, units[begin:end]), np.int64, end - begin)
        for size in np.unique(sizes):
            own = begin + np.flatnonzero(sizes == size)
            matrix = np.frombuffer(b"".join([units[i] for i in own]), dtype=np.float64).reshape(len(own), -1)
            near = np.triu(matrix @ matrix.T >= MIN_COSINE, 1)
            if mixed_cell[begin]:
                near &= block[own, None] != block[None, own]
            a, b = np.nonzero(near)
            left.append(own[a])
            right.append(own[b])
    return np.concatenate(left), np.concatenate(right)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (bucket, cell, row, vec_id, number of the table, block, unit, keys) rows: new links of each row."""
    for table in whole_groups(batches, 2):
        bucket, cell, row, number, block = (table.column(k).to_numpy() for k in (0, 1, 2, 4, 5))
        group = np.cumsum(np.append(True, (bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1])))
        keys = table.column(7).combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        a, b = _linked_pairs(table.column(6).to_pylist(), group, block, cell >> 32 != cell & 0xFFFFFFFF)
        met_before = ((keys[a] == keys[b]) & (np.arange(TABLES) < number[a, None])).any(axis=1)
        a, b = a[~met_before], b[~met_before]
        links = np.bincount(a, minlength=len(row)) + np.bincount(b, minlength=len(row))
        some = np.flatnonzero(links)
        vec_id = table.column(3).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[some]), pa.array(links[some]), vec_id.take(pa.array(some)),
             vec_id.take(pa.array(_local_roots(len(row), a, b)[some]))], names=["row", "links", "a", "b"])


def link_near_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, ``n_links`` and ``component_id``.

    Rows link if their labels are equal and their cosine is MIN_COSINE or more. Null labels, and
    vectors that are null, zero or hold a null or non-finite number, link with nothing. Repeated rows
    are vectors of their own that share a vec_id. ``component_id`` is the smallest vec_id that links
    reach, the row's own included.
    """
    labelled = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label"),
        F.when(~F.exists("embedding", lambda x: x.isNull()), F.col("embedding")).alias("embedding"))
    hashed = cut_lineage(labelled.mapInArrow(_hash_vectors, "row bigint, vec_id bigint, unit binary, keys array<bigint>"))
    slots = hashed.select("row", F.posexplode("keys").alias("number", "bucket"))
    shared = slots.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = slots.join(shared, "bucket").groupBy("row").agg(F.collect_list(F.struct("number", "bucket", "size")).alias("met"))
    blocks = F.ceil(F.col("size") / BLOCK_VECTORS).cast("bigint")
    dealt = (
        hashed.join(met, "row").select("row", "vec_id", "unit", "keys", F.inline("met"))
        .withColumn("block", F.pmod(F.xxhash64("row"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumn("cell", F.shiftleft(F.least("block", "other"), 32) + F.greatest("block", "other"))
        .select("bucket", "cell", "row", "vec_id", "number", "block", "unit", "keys")
    )
    links = cut_lineage(
        dealt.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
        .mapInArrow(_compare, "row bigint, links bigint, a bigint, b bigint"))
    components = smallest_reachable(links.select("a", "b"))
    return (
        hashed.select("row", "vec_id").join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one that its group keeps."""
    linked = link_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
