"""From raw documents to packed training sequences: language, near duplicates, repeated passages, benchmark text, packing.

Run it with ``run(spark, folder)``; the folder holds the documents and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.decontamination import drop_contaminated
from meterflow.llm.language_id import keep_known_languages
from meterflow.llm.packing import packed_pieces
from meterflow.llm.simhash import keep_first_of_groups
from meterflow.llm.substring_dedup import drop_repeated_passages
from meterflow.plans.workspace import new_run_dir
from meterflow.sources.tables import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_of_groups(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return drop_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the tokens of all documents to training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeats),
    ("benchmark", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each is written to the shared folder, so a lost executor repeats at most its own stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_run_dir(spark, name))
    return docs
