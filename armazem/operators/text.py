"""Review-text features (a learned sentiment score and learned topics) and category levels.

The sentiment model is a Spark ML pipeline (tokens and word pairs, hashed
term frequencies, IDF, logistic regression) trained on reviews whose score
gives a clear label; scoring is a distributed `transform`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE_MIN, NEGATIVE_MAX = 4, 2


def normalized_text(msg: Column) -> Column:
    return F.lower(F.trim(msg))


def has_message() -> Column:
    return F.col("review_comment_message").isNotNull() & (F.trim("review_comment_message") != "")


def with_messages(reviews: DataFrame) -> DataFrame:
    """Reviews with a non-blank message, text normalised for case and surrounding spaces."""
    return reviews.filter(has_message()).withColumn("text", normalized_text(F.col("review_comment_message")))


def with_prediction(model: PipelineModel, reviews: DataFrame, name: str, value: Column) -> DataFrame:
    """All reviews with a column taken from what the model says of their messages; NULL for those without one.

    Each review is scored where it is read, so that a filled table needs no join and moves no row.
    """
    texts = reviews.withColumn("text", F.coalesce(normalized_text(F.col("review_comment_message")), F.lit("")))
    return model.transform(texts).select(*[c for c in reviews.columns if c != name], F.when(has_message(), value).alias(name))


def sentiment_label(score: Column) -> Column:
    return F.when(score >= POSITIVE_MIN, 1.0).when(score <= NEGATIVE_MAX, 0.0)


def sentiment_pipeline(features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
    ])


def train_sentiment(train: DataFrame, model_path: str):
    """Fit on reviews with a clear label (score 3 carries none); save the model to `model_path`.

    The returned model is the saved one loaded back: a loaded model has no
    training summary, which holds the session and cannot be shipped to
    executors inside the scoring function.
    """
    labelled = with_messages(train).withColumn("label", sentiment_label(F.col("review_score"))).filter(
        F.col("label").isNotNull())
    sentiment_pipeline().fit(labelled).write().save(model_path)
    return PipelineModel.load(model_path)


def with_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """All reviews with sentiment_score in [0, 1], the probability of a positive review."""
    return with_prediction(model, reviews, "sentiment_score", vector_to_array("probability")[1])


def train_topics(reviews: DataFrame, topics: DataFrame, model_path: str) -> tuple[PipelineModel, list[str]]:
    """A model of review topics from the topics that readers gave to some reviews, and the topics it knows.

    Saved and loaded back for the same reason as the sentiment model.
    """
    names = [r.topic for r in topics.select("topic").distinct().orderBy("topic").collect()]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("topic")) - 1
    labelled = with_messages(reviews).join(topics, "review_id").withColumn("label", number.cast("double"))
    sentiment_pipeline(1 << 13).fit(labelled).write().save(model_path)
    return PipelineModel.load(model_path), names


def with_topics(model: PipelineModel, names: list[str], reviews: DataFrame) -> DataFrame:
    """All reviews with rdl_review_category."""
    topic = F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1)
    return with_prediction(model, reviews, "rdl_review_category", topic)


def review_topics(model: PipelineModel, names: list[str], reviews: DataFrame) -> DataFrame:
    """review_id and rdl_review_category of every review with a message."""
    return with_topics(model, names, reviews.filter(has_message())).select("review_id", "rdl_review_category")


def category_hierarchy(products: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The two category levels of each product by a taxonomy of category names.

    Names are compared in lower case without spaces around them; of names that are then equal, the one written exactly
    so counts. The second level is the first where the taxonomy has none. Categories that it lacks have the English name
    on both levels; products without a category have NULL.
    """
    def name():
        return F.lower(F.trim("product_category_name"))

    exact = F.struct(F.col("product_category_name") != name(), "product_category_name")
    levels = taxonomy.groupBy(name().alias("_name")).agg(F.min_by(F.struct("main_category", "subcategory"), exact).alias("_level"))
    own = F.col("rdl_category_english")
    return products.select("product_id", "rdl_category_english", name().alias("_name")).join(levels, "_name", "left").select(
        "product_id", F.coalesce("_level.main_category", own).alias("rdl_category_hierarchy_1"),
        F.coalesce("_level.subcategory", "_level.main_category", own).alias("rdl_category_hierarchy_2"))
