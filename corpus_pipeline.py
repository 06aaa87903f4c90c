"""Prepares a corpus for training: cleaned, without near-copies and personal data, mixed and encoded.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)`` and returns a table that is
written before the next one reads it; all but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import mixing, pieces, privacy, quality, simhash
from paylens.llm.texts import write_once


def _measured(docs: DataFrame) -> DataFrame:
    """Brings the length in line with the text that a stage changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops bad lines, then documents that are too short, too repetitive or lose too much."""
    return _measured(quality.good_documents(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_first(docs, shingle=3, max_bits=3)


def private_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _measured(privacy.redacted(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes documents from all sources at weights 5, 2 and 1, some up to three times, as a row each time."""
    return mixing.mixed(docs, weights=(5, 2, 1), max_repeats=3)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encodes the texts with a public SentencePiece vocabulary."""
    return pieces.encode(docs, pieces.Vocabulary.load(pieces.default_model())).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
