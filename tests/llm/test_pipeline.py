"""Stages of the corpus pipeline keep columns of the user that are named like their own results."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_columns_of_the_user_come_through(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"score": F.col("doc_id") * 2, "n_replaced": F.lit("own")})
    good = corpus_pipeline.good_texts(spark, docs, folder)
    clean = corpus_pipeline.texts_without_private_data(spark, docs, folder)
    assert good.columns == clean.columns == docs.columns
    assert 0 < good.count() < docs.count() == clean.count()
    for kept in (good, clean):
        assert kept.where("score != doc_id * 2 or n_replaced != 'own'").count() == 0
    assert clean.join(docs, ["doc_id", "text"], "left_anti").count() > 0  # some texts hold personal data
