"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns them with the same
columns; the last returns the place of every piece of text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorica.llm import jobs, language_id, near_copies, packing, similar_lines, source_mixing
from meteorica.operators.joins import join_small
from meteorica.session import new_version_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those between two languages."""
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), language_id.fit(docs))
    return found.where("not ambiguous").select("row.*")


def without_similar_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that resemble an earlier one, and documents of which nothing is left."""
    left = similar_lines.remove_similar_lines(docs)
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(jobs.WORD))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    groups = near_copies.group_near_copies(docs)
    return join_small(docs, groups.where("doc_id != group_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources meet their target weights."""
    return source_mixing.repeat(source_mixing.mix(docs, jobs.word_count(), jobs.source_weights(docs)))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_similar_lines),
    ("near-copy dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is a table of its own."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = new_version_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
