"""Prepares `documents` for training a language model, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder of the tables.
All but the last return documents with all their columns; the last returns the encoded texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import benchmark_passages, bpe, exact_copies, language, near_copies
from shopstream.llm.tables import saved
from shopstream.sources.lines import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter."""
    return language.keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return benchmark_passages.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: `doc_id` and `ids`, little-endian unsigned 32-bit integers."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table, each written as Parquet and read by the next."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
