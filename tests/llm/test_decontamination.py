"""Contamination findings against a plain search; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from meterflow.llm.decontamination import contamination_report, drop_contaminated, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_report(docs, items) -> list[tuple]:
    windows = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_equals_plain_search(spark, request, folder):
    at = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{at}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{at}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, contamination_report(spark, at).collect())) == _plain_report(docs, items)


PASSAGE = " ".join(f"w{i}" for i in range(20))
DOCS = [(1, f"Before {PASSAGE.upper()}! after", "x"), (2, None, "x"), (3, "", "x"), (4, "short one", "x"),
        (4, "short one", "x"), (5, "a w1 w2 é-Short, ONE", None), (6, PASSAGE + " " + "pad " * 900, "x")]
ITEMS = [(7, PASSAGE), (8, "Short one"), (8, "Short one"), (9, None), (10, "...")]


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_spans_items_and_blocks(spark, block_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, n_words string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = find_benchmark_passages(docs, items, ["doc_id", "n_words"], block_bytes=block_bytes)
    got = sorted((r.document.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found.collect())
    assert got == [(1, 22, [(1, 21)], ["7"]), (2, 0, [], []), (3, 0, [], []), (4, 2, [(0, 2)], ["8"]),
                   (4, 2, [(0, 2)], ["8"]), (5, 6, [(4, 6)], ["8"]), (6, 920, [(0, 20)], ["7"])]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, n_words string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert find_benchmark_passages(docs.limit(0), items, ["doc_id"]).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == len(DOCS)
