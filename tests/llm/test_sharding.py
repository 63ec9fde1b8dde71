"""Shards of equal row counts that keep equal texts together; small texts are made up for the tests."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from meterflow.llm.sharding import assign_shards, document_shards


def _check(docs, rows, shards) -> dict:
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted(
        (d or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(docs) and max(counts) - min(counts) <= 1
    together = defaultdict(list)
    for r in rows:
        together[r.text_crc32, r.size].append(r.shard)
    return together


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_texts_share_a_shard(spark, data_root, folder):
    at = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{at}/documents.parquet").select("doc_id", "text").collect()
    together = _check(docs, document_shards(spark, at).collect(), 40)
    assert all(len(set(shards)) == 1 for shards in together.values())


def test_a_group_larger_than_a_shard(spark):
    texts = [(i, "same") for i in range(50)] + [(None, None), (None, ""), (100, "x"), (100, "x")] + [(200 + i, f"t{i}") for i in range(47)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "'z' AS shard")
    together = _check(texts, assign_shards(docs, 10).collect(), 10)
    assert sum(len(set(s)) > 1 for s in together.values()) <= 2
    assert assign_shards(docs.limit(0), 10).count() == 0
