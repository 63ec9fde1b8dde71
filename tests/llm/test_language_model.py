"""Text scores: counts and base scores against a plain computation, and the model against the base on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import language_model
from meterflow.llm.language_model import LogBilinear, document_scores, score_texts


def _words(text: str | None) -> list[str]:
    return [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


@pytest.mark.parametrize(("folder", "shared"), [("sf0.01", 2_000), ("odd", 200_000)])
def test_counts_and_scores(spark, data_root, monkeypatch, folder, shared):
    monkeypatch.setattr(language_model, "SHARED_COUNTS", shared)
    at = f"{data_root}/{folder}"
    docs = {r.doc_id: _words(r.text) for r in spark.read.parquet(f"{at}/documents.parquet").collect()}
    held_out = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in docs}
    count = Counter(w for d, words in docs.items() if not held_out[d] for w in words)
    total = count.total()
    rows = document_scores(spark, at).collect()
    assert len(rows) == len(docs)
    for r in rows:
        words = docs[r.doc_id]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(base, abs=1e-6 * len(words)) and r.score < 0
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0.05 * sum(r.n_tokens for r in rows if r.held_out)


def test_probabilities_add_up_to_one():
    outputs = language_model._OUTPUTS
    token = np.random.default_rng(1).integers(0, 9, 4000)
    before = language_model._contexts(token, np.array([0, 4000]))
    share = np.full(outputs, 1 / outputs)
    model = LogBilinear.start(share)
    for _ in range(3):
        model.fit(before, token, np.full(len(token), -1), share)
    kinds = language_model._CONTEXTS
    context, totals = np.repeat([[kinds - 1, 3]], outputs, axis=0), np.full(kinds**2, np.nan, dtype=np.float32)
    for _ in range(2):  # the second time from the totals that were kept
        assert np.exp(model.log_probabilities(context, np.arange(outputs), totals)).sum() == pytest.approx(1, abs=1e-3)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (None, None), (3, ""), (4, "new " * 9000)], "doc_id int, text string")
    docs = docs.selectExpr("*", "'k' AS score")
    rows = score_texts(docs, docs.where("doc_id = 1"), ["doc_id", "score"]).collect()
    assert sorted((r.document.doc_id or 0, r.document.score, r.n_tokens, r.n_known) for r in rows) == [
        (0, "k", 1, 1), (1, "k", 4, 4), (1, "k", 4, 4), (3, "k", 1, 1), (4, "k", 9001, 1)]
    assert all(r.n_known == 0 and r.base_score == pytest.approx(0, abs=1e-6) for r in score_texts(docs, docs.limit(0), ["doc_id"]).collect())
    assert score_texts(docs.limit(0), docs, ["doc_id"]).count() == 0


def test_rare_words_depend_on_their_context(spark):
    """Two words of one class and count, each after a word of its own."""
    names = [f"qa{k}" for k in range(5000)]
    text = np.frombuffer(" ".join(names).encode(), dtype=np.uint8)
    classes = language_model._classes(language_model._tokens(text, np.array([0, len(text)]))[0])
    one, other = (names[i] for i in np.flatnonzero(classes[:-1] == classes[0])[:2])
    common = " ".join(f"w{k}" for k in range(language_model.OWN_OUTPUTS))
    training = spark.createDataFrame([(common,)] * 510 + [(f"red {one}",), (f"blue {other}",)] * 500, "text string")
    docs = spark.createDataFrame([(f"{color} {name}",) for color in ("red", "blue") for name in (one, other)], "text string")
    score = {r.document.text: r.score for r in score_texts(docs, training, ["text"]).collect()}
    assert score[f"red {one}"] > score[f"red {other}"] + 0.1 and score[f"blue {other}"] > score[f"blue {one}"] + 0.1


def test_every_text_is_trained_on(spark):
    """Each of 5,000 texts has a word that no other has, and the outputs of all these words are trained."""
    training = spark.range(5000).selectExpr("concat('word', id) AS text")
    scorer = language_model.train_scorer(training, language_model.count_words(training))
    assert (scorer.model.squares[scorer.own_output, 0] > np.float32(1e-8)).all()
