"""Fingerprints and groups against a plain computation; small texts are made up for the tests."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from meterflow.llm.simhash import (
    covering_masks, document_fingerprints, fingerprints, link_fingerprints, near_duplicate_groups,
)


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: root(i) for i in prints}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_groups_equal_plain_computation(spark, request, folder):
    at = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{at}/documents.parquet").collect()}
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    groups = _plain_groups(prints)
    got = sorted(map(tuple, document_fingerprints(spark, at).collect()))
    assert got == sorted((i, f"{prints[i]:016x}", groups[i]) for i in texts)


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_links_in_a_large_group(spark):
    rng = np.random.default_rng(5)
    base = int(rng.integers(1 << 62))
    near = {base ^ sum(1 << int(k) for k in rng.choice(64, 3, replace=False)) for _ in range(300)}
    near |= {p ^ 1 << k for p in list(near)[:150] for k in range(0, 64, 9)}
    prints = [p - (1 << 64) if p >> 63 else p for p in sorted(near)]
    links = link_fingerprints(spark.createDataFrame(list(enumerate(prints)), "node bigint, print bigint")).collect()
    got = {(min(r), max(r)) for r in links}
    assert got == {(a, b) for a, b in combinations(range(len(prints)), 2)
                   if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2}


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (5, None), (6, ""), (None, "x")],
                                 "doc_id int, text string").selectExpr("*", "'y' AS print")
    rows = near_duplicate_groups(docs)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows.collect()) == [(-1, -1), (-1, 2), (2, 2), (2, 2), (5, 5), (6, 5)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_text_beside_short_ones_has_the_bits_of_all_its_shingles():
    texts = ["one two three four", " ".join(f"w{k % 7919}" for k in range(40_000)), "", "last"]
    assert fingerprints(pa.array(texts)).tolist() == [_plain_fingerprint(t) for t in texts]
