"""Prepares a text corpus for language-model training.

Toxic documents and documents of poor quality go, one document of each class
of near copies stays, and what remains is packed into training sequences.
Every stage is written as Parquet before the next one reads it, so a lost
executor repeats at most one stage.

``documents`` has the columns doc_id, text, lang, source and n_chars;
``labels`` (doc_id, quality, toxic) marks some of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.config import new_work_dir
from mailsift.llm.ngram_join import keep_one_of_each_class
from mailsift.llm.packing import pack_documents
from mailsift.llm.quality_rules import keep_good
from mailsift.llm.queries import TOXICITY_CATEGORIES
from mailsift.llm.toxicity import drop_toxic, fit_chain


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that a classifier chain finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, fit_chain(docs, labels, TOXICITY_CATEGORIES), "toxic")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that break a quality rule."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_one_of_each_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("quality_rules", drop_poor_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
