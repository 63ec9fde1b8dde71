"""Collocations against a plain count of all phrases; small texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from meterflow.llm.collocations import TwoWayIndex, document_collocations, mine_collocations


def expected(docs, min_count, best):
    """Rows (lang, rank, phrase, a, l, r, n, score) by counting all phrases in Python."""
    counts, total = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {q[i : i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if own[q[i : i + k]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(rows)


def test_all_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "text").collect()
        got = sorted(map(tuple, document_collocations(spark, f"{data_root}/{folder}").collect()))
        assert got and got == expected(docs, 100, 2000)


def test_odd_texts(spark):
    made = random.Random(11)
    signs = ["a", "B", "b", "é", "ab", "a b c d e f", "\t", ".", "\n", "?", " ", "　x"]
    docs = [(made.choice(["en", "und", None]), " ".join(made.choices(signs, k=made.randint(0, 60)))) for _ in range(300)]
    docs += [("en", None), (None, ""), ("xx", "..."), ("en", "one two three four five six seven " * 4000)] * 2
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, text string, phrase string")
    for min_count, best in ((1, 10**6), (7, 10**6), (40, 5)):
        assert sorted(map(tuple, mine_collocations(rows, min_count, best).collect())) == expected(docs, min_count, best)
    assert mine_collocations(rows.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    from meterflow.llm import collocations

    big = 3 * 10**12
    counts = spark.createDataFrame(
        [("x", 0, "", big), ("x", 1, "a", big // 3), ("x", 1, "b", big // 3 + 1), ("x", 2, "a b", big // 3 - 7)],
        "lang string, words int, phrase string, n bigint")
    whole = collocations.phrase_counts
    collocations.phrase_counts = lambda docs, min_count: counts
    try:
        row = mine_collocations(counts).first()
    finally:
        collocations.phrase_counts = whole
    assert row.score == 1000 * (big // 3 - 7) * big // (big // 3 * (big // 3 + 1))


def test_two_way_index_lists_every_phrase():
    made = np.random.default_rng(2)
    symbols = np.append(made.integers(0, 4, 500), 0)
    index = TwoWayIndex(symbols, 4)
    for length, at, count in index.phrases(6, lambda length, at: at >= 0):
        found = {tuple(symbols[i : i + length].tolist()): n for i, n in zip(at.tolist(), count.tolist())}
        all_ = Counter(tuple(symbols[i : i + length].tolist()) for i in range(len(symbols) - length + 1))
        assert len(found) == len(at) and found == {p: n for p, n in all_.items() if 0 not in p}
