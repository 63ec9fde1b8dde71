"""Language identification: held-out accuracy on the given tables, and small texts made up for the tests."""

from __future__ import annotations

from meterflow.llm.folds import in_fold
from meterflow.llm.language_id import document_languages, identify_languages, keep_known_languages, learn_languages


def test_held_out_accuracy(spark, data_root):
    at = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{at}/documents.parquet").selectExpr("doc_id", "lang")
    rows = document_languages(spark, at).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


DOCS = [
    (1, "the cat and the dog and the bird", "en"), (2, "the dog and the cat", "en"), (3, "der Hund und die Katze", "de"),
    (4, "die Katze und der Hund und der Vogel", "de"), (5, None, "de"), (None, "the", "en"), (7, "the x", None),
]


def test_odd_texts(spark):
    model = learn_languages(spark.createDataFrame(DOCS, "doc_id int, text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = [(1, "The bird and the cat. " * 5000), (2, "und der Vogel"), (3, None), (4, ""), (5, "12 — 34!"), (6, "中"), (6, "中"), (7, "A.")]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "'kept' AS score")
    rows = identify_languages(docs, model, ["doc_id", "score"]).orderBy("document.doc_id").collect()
    assert [r.lang_pred for r in rows][:5] == ["en", "de", "und", "und", "und"]
    assert {r.lang_pred for r in rows[5:]} <= {"de", "en"} and len(rows) == 8
    assert rows[0].document.score == "kept" and rows[0].score > 0.5 and rows[2].score == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, lang string")
    nothing_learned = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing_learned, ["doc_id"]).collect()} == {"und"}
    assert identify_languages(docs.limit(0), learn_languages(docs), ["doc_id"]).count() == 0
    assert docs.where(in_fold("doc_id", 5, 0) | ~in_fold("doc_id", 5, 0)).count() == len(DOCS)


def test_languages_with_many_labels_are_kept(spark):
    """Four labels for one language, a short text of unknown words, and a long one in no language; all made up."""
    text = "the cat and the dog and the bird and the fish are in the house"
    rows = [(k, text, label) for k, label in enumerate(["en", "en-US", "eng", "English"] * 5)]
    rows += [(20, "Zyx.", None), (21, "qwrtz plkjh " * 20, None), (22, text, None), (23, "12!", None)]
    kept = {r.doc_id: r.lang for r in keep_known_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert sorted(kept) == [*range(21), 22]
    assert kept[20] is None and kept[22] is not None
