"""Licence texts and notices found in documents; small texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from meterflow.llm.licences import MIN_DICE, NOTICES, LicenceScanner, document_licences, find_licences, licence_texts


def _bigrams(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return list(zip(words, words[1:]))


def _best_window(text: str, notice: str) -> float:
    """The coefficient of the likest window that begins and ends with a pair of the notice and isn't longer."""
    pairs, own = _bigrams(text), _bigrams(notice)
    best, bag = 0.0, Counter(own)
    for i in (i for i, pair in enumerate(pairs) if pair in bag):
        window = pairs[i : i + len(own)]
        while window[-1] not in bag:
            window.pop()
        best = max(best, 2 * (Counter(window) & bag).total() / (len(own) + len(window)))
    return best


def _found(*texts: str) -> list[list[tuple[str, int]]]:
    return [[(m["licence"], m["line"]) for m in row] for row in LicenceScanner(licence_texts())(pa.array(texts))[0].to_pylist()]


def test_coefficients_equal_comparing_every_window():
    rng = random.Random(3)
    notice = "a b a b c a b d a a"
    texts = [" ".join(rng.choice("aaabbcdx") for _ in range(rng.randrange(40))) for _ in range(300)]
    got = LicenceScanner([("n", notice)], 0.7)(pa.array(texts))[0].to_pylist()
    best = [_best_window(text, notice) for text in texts]
    assert [bool(row) for row in got] == [b >= 0.7 for b in best]
    assert sum(b >= 0.7 for b in best) > 20
    # The first of several windows that overlap in a chain may hide a likest one, never raise it.
    assert all(m["dice"] <= b for row, b in zip(got, best) for m in row)


@pytest.mark.parametrize("name, text", [t for t in licence_texts() if t not in NOTICES])
def test_full_texts_are_found_wrapped_and_inside_other_text(name, text):
    filled = re.sub(r"<year> *<copyright holders>", "2021 Some Invented Company and its friends", text)
    around = "An invented introduction.\n\n{}\nAnd invented words that follow it."
    wrapped = "\n * ".join(re.findall(r"(?s).{1,60}(?:\s|$)", filled))
    found = _found(around.format(filled), around.format(wrapped), "word " * 5000 + " ".join(filled.split()))
    assert [[licence for licence, _ in row] for row in found] == [[name]] * 3


def test_notices_are_found_across_and_inside_lines():
    assert _found("Copyright 2020 Foo Inc. All rights reserved.", "x\nLicensed under the Apache License,\nVersion 2.0. And more.",
                  "Permission is hereby granted to enter. The licence of the bar was not reserved.",
                  "Released under the MIT License. " * 3) == [
        [("reserved", 0)], [("Apache-2.0", 1)], [], [("MIT", 0)] * 3]


def test_documents_with_notices_are_those_of_a_plain_search(spark, data_root):
    at = f"{data_root}/sf0.01"
    got = {r.doc_id: r.n_notices > 0 for r in document_licences(spark, at).collect()}
    docs = spark.read.parquet(f"{at}/documents.parquet").collect()
    short = [text for _, text in NOTICES]
    assert got == {d.doc_id: any(_best_window(d.text, n) >= MIN_DICE for n in short) for d in docs}
    assert sum(got.values()) > 5


def test_odd_texts(spark):
    texts = [(1, "text\nreleased UNDER the mit licence"), (2, "Released under the MIT License."), (3, None), (4, ""),
             (4, "\n\n"), (5, "All rights\nreserved"), (6, "Released under the MIT License.\n" + "word " * 30000)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "0 AS matches")
    rows = find_licences(docs, ["doc_id", "matches"], min_dice=0.7).orderBy("document.doc_id").collect()
    assert [[(m.licence, m.line) for m in r.matches] for r in rows] == [
        [("MIT", 1)], [("MIT", 0)], [], [], [], [("reserved", 0)], [("MIT", 0)]]
    assert find_licences(docs.limit(0), ["doc_id"]).count() == 0
    assert all(not r.matches for r in find_licences(docs, ["doc_id"], []).collect())
