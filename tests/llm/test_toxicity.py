"""Toxicity scores: held-out quality on the given tables, and small texts made up for the tests."""

from __future__ import annotations

from meterflow.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity


def test_held_out_quality(spark, data_root):
    at = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{at}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, at).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == 1 == r.toxic for r in rows)
    assert right / sum(r.predicted for r in rows) > 0.95
    assert right / sum(r.toxic for r in rows) > 0.8


DOCS = [(i, f"a calm remark number {i}" + (", you dreadful oaf" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(60)]


def test_odd_texts(spark):
    learned = spark.createDataFrame([*DOCS, (70, "unlabelled", None), (71, None, 0)], "doc_id int, text string, toxic int")
    texts = [(1, "What a DREADFUL OAF"), (2, "a calm remark"), (3, None), (4, ""), (4, ""), (5, "calm words " * 20000)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "'kept' AS score")
    rows = score_toxicity(docs, learn_toxicity(learned), ["doc_id", "score"]).orderBy("document.doc_id").collect()
    assert rows[0].score > 0.7 and max(r.score for r in rows[1:]) < 0.5
    assert rows[2].score == rows[3].score == rows[4].score and rows[0].document.score == "kept"


def test_one_label_or_none(spark):
    learned = spark.createDataFrame(DOCS, "doc_id int, text string, toxic int")
    docs = learned.select("doc_id", "text")
    assert {r.score for r in score_toxicity(docs, learn_toxicity(learned.limit(0)), ["doc_id"]).collect()} == {0.5}
    clean = learn_toxicity(learned.where("toxic = 0"))
    assert all(r.score < 0.1 for r in score_toxicity(docs, clean, ["doc_id"]).collect())
    assert score_toxicity(docs.limit(0), clean, ["doc_id"]).count() == 0
