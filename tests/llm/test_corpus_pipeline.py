"""The stages in a row: what each keeps, and the columns it returns."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from meterflow.llm.decontamination import contamination_report
from meterflow.llm.language_id import keep_known_languages
from meterflow.llm.simhash import keep_first_of_groups, near_duplicate_groups


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stages_in_a_row(spark, request, folder):
    at = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{at}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, at).collect(), docs.schema)
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] >= kept[1] > kept[2] >= kept[3] > kept[4] > 0.5 * kept[0]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, at).select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in docs.collect()}


def test_clean_documents_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert keep_known_languages(docs).count() == docs.count()
    groups = near_duplicate_groups(docs).select("component_id").distinct().count()
    assert keep_first_of_groups(docs).count() == groups
    contaminated = contamination_report(spark, small).where("contaminated").count()
    assert corpus_pipeline.decontaminate(spark, docs, small).count() == docs.count() - contaminated


def test_unlabelled_and_short_documents_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    unlabelled = docs.selectExpr("doc_id", "text", "cast(NULL AS string) AS lang", "source", "n_chars")
    assert keep_known_languages(unlabelled).count() == docs.where("text RLIKE '[a-zA-Z]'").count()
    short = docs.selectExpr("doc_id + 1000000 AS doc_id", "left(text, 60) AS text", "cast(NULL AS string) AS lang", "source", "n_chars")
    assert keep_known_languages(docs.unionByName(short)).where("doc_id >= 1000000").count() >= 0.995 * docs.count()


def test_texts_that_share_an_id_stay_apart(spark):
    """Two merged corpora that number their documents alike; the texts are made up."""
    one, other = "a grey cat sat on the mat and slept", "prices of wheat rose sharply over the whole summer"
    rows = [(1, one), (1, other), (1, other), (2, other), (3, one), (None, one), (None, one), (4, None), (5, "")]
    kept = keep_first_of_groups(spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'clash' AS print")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, one), (0, one), (1, one), (1, other), (4, "")])


def test_a_table_without_documents(spark, small, scratch):
    for table, rows in (("documents", 0), ("benchmark", 5)):
        spark.read.parquet(f"{small}/{table}.parquet").limit(rows).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
