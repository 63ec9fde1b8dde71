"""Removed repeats against a plain window search; small texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from meterflow.llm import substring_dedup
from meterflow.llm.substring_dedup import drop_repeated_passages, remove_repeats, substring_duplicates

W = substring_dedup.WINDOW_WORDS


def _plain(docs) -> dict:
    words = [(d, re.findall("[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first: dict[tuple, int] = {}
    for d, own in words:
        for i in range(len(own) - W + 1):
            key = tuple(own[i : i + W])
            first[key] = min(first.get(key, d), d)
    out = {}
    for d, own in words:
        gone = {k for i in range(len(own) - W + 1) if first[tuple(own[i : i + W])] < d for k in range(i, i + W)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[d] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("most_indexed", [100_000, 3])
def test_repeats_equal_plain_search(spark, data_root, monkeypatch, folder, most_indexed):
    monkeypatch.setattr(substring_dedup, "MAX_INDEXED_PASSAGES", most_indexed)
    at = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{at}/documents.parquet").select("doc_id", "text").collect()
    got = {r[0]: tuple(r)[1:] for r in substring_duplicates(spark, at).collect()}
    assert got == _plain(docs)


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [(1, f"a {passage} b"), (2, f"c\n{passage}  d"), (2, f"c\n{passage}  d"), (2, passage), (3, None), (4, ""), (None, passage),
             (5, passage), (6, "x " * 20000), (7, " ".join(f"p{i}" for i in range(49)))]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "7 AS n_words")
    got = sorted((r.document.doc_id or 0, r.document.n_words, r.n_words, r.n_removed) for r in remove_repeats(docs, ["doc_id", "n_words"]).collect())
    assert got == [(0, 7, 60, 0), (1, 7, 62, 0), (2, 7, 60, 60), (2, 7, 62, 60), (2, 7, 62, 60), (3, 7, 0, 0), (4, 7, 0, 0),
                   (5, 7, 60, 60), (6, 7, 20000, 0), (7, 7, 49, 0)]
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(d or 0, "c d" if d == 2 else t or "") for d, t in texts if d != 5 and (d, t) != (2, passage)])
    assert remove_repeats(docs.limit(0), ["doc_id"]).count() == 0


def test_texts_with_other_columns_are_dealt_once(spark, scratch, capsys):
    passage = " ".join(f"p{i}" for i in range(60))
    spark.createDataFrame([(1, f"a {passage}", "x"), (2, f"b {passage}", "y")], "doc_id bigint, text string, source string").write.parquet(f"{scratch}/docs")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_repeated_passages(spark.read.parquet(f"{scratch}/docs"))
        assert sorted(tuple(r) for r in kept.collect()) == [(1, f"a {passage}", "x"), (2, "b", "y")]
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "ReusedExchange" in capsys.readouterr().out.split("== Initial Plan ==")[0]
