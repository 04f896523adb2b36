"""The operators over whole tables of a folder, as functions of (spark, folder).

The folder holds documents, labels, benchmark, embeddings and pages as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import (centroids, crf_quality, decontaminate, lang_mixture, log_bilinear, ngram_join, packing, style_tree, surrogates,
                         token_files, topk_search, warc, whitening)
from armazem.llm.frames import scratch

#: Texts that score less are of bad quality.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int, one: int) -> Column:
    """Whether a document is in one of several folds dealt by its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == one, F.lit(False))


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the surrogates, from the setting armazem.surrogates.key; a public one serves for trials."""
    return spark.conf.get("armazem.surrogates.key", "trial")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return ngram_join.ngram_jaccard_join(_table(spark, folder, "documents"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, surrogate_key(spark))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return style_tree.extract_main_text(_table(spark, folder, "pages"))


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model learnt from four fifths of them."""
    scores = log_bilinear.score_texts(_table(spark, folder, "documents").withColumn("training", ~_fold(5, 1)))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = topk_search.quantised(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of documents that repeat a benchmark item."""
    return decontaminate.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document, learnt from two thirds of them."""
    docs = _table(spark, folder, "documents")
    counts = lang_mixture.profiles(docs.where(~_fold(3, 1)))
    return lang_mixture.identify(docs, counts).select("doc_id", _fold(3, 1).alias("held_out"), "lang_pred", "score", "languages")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives that hold each payload once."""
    path = scratch(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.archived_pages(spark, path)


def _word_tokenizer() -> str:
    """A tokenizer file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.packed_sequences(_table(spark, folder, "documents"), _word_tokenizer())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along its eight greatest principal components, each of unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of sixteen centroids for every vector, after three rounds."""
    return centroids.cluster(_table(spark, folder, "embeddings"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from files of its token ids."""
    path = scratch(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _word_tokenizer())
    return token_files.read_token_files(spark, path)


def quality_model(docs: DataFrame, labels: DataFrame) -> crf_quality.LineQuality:
    """Learnt from the labels of four fifths of the documents."""
    return crf_quality.fit_quality(docs, labels.where(~_fold(5, 0)))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is good."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = crf_quality.score_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", _fold(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))
