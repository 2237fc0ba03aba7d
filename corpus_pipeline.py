"""From raw documents to training sequences: quality, language, near-duplicates, packing.

Each stage takes the session, the documents left by the stage before it and the folder of
raw tables, and returns a table that is written before the next stage reads it. All but the
last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelake.llm import language_id, near_duplicates, packing, quality_rules
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize

# Documents that share this much of their word runs are copies of each other for training.
LEAST_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good_texts(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach."""
    return language_id.keep_known_languages(docs, language_id.fit(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, LEAST_PERCENT)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the remaining documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each stage's table is written to the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
