"""From raw documents to token files: the corpus pipeline and its stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. All but the last return rows with the columns of ``docs``.
Nulls, empty texts, extra columns and an empty table pass through every stage.
Rows are judged by their texts: ids may be missing or shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import decontamination, language_id, simhash, source_mix, token_files
from estatelens.llm.common import table, written


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents' own labels teach; texts without letters go."""
    texts = docs.select("text", F.xxhash64("text").alias("_key"))
    found = language_id.identify(texts, language_id.fit(docs), ["_key"]).where(F.col("lang_pred") == language_id.UNDETERMINED)
    rejected = written(found.select("_key").distinct(), "rejected")
    return docs.withColumn("_key", F.xxhash64("text")).join(rejected, "_key", "left_anti").select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return simhash.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return decontamination.without_items(docs, table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come to their target shares."""
    return source_mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; returns each document's place in them."""
    return token_files.token_files(spark, docs)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mix", mixed_sources),
    ("token_files", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written as a table that the next one reads."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
