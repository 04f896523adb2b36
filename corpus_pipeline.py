"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), with docs in the columns of the documents
table, and returns what it keeps; the last one returns the packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import crf_quality, decontaminate, ngram_join, packing, queries, surrogates
from armazem.llm.frames import stored


def _beside(docs: DataFrame, column: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """step(docs) in the columns of docs; a column that has the name of the step's result comes through unchanged."""
    own = f"_own_{column}"
    out = step(docs.withColumnRenamed(column, own))
    return out.select(*[F.col(own).alias(c) if c == column else F.col(c) for c in docs.columns])


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _beside(docs, "score", lambda d: crf_quality.score_quality(d, model).where(F.col("score") >= queries.GOOD_QUALITY))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def texts_without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def texts_without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return _beside(docs, "n_replaced", lambda d: surrogates.with_surrogates(d, queries.surrogate_key(spark)))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", texts_without_benchmarks),
    ("private data", texts_without_private_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
