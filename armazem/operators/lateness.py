"""The risk that an order arrives late, from what is known when it is placed.

A logistic regression learns from past deliveries. Its weights are applied as a
column expression, so that scoring is part of the query's plan.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions import expressions as X

#: What the risk depends on: days until the promised delivery, number of lines, price and freight of the order, share of
#: its lines sold from the buyer's state, and whether it is placed on a weekend or in November.
FEATURES = ["promised_days", "lines", "price", "freight", "local_share", "weekend", "november"]


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """order_id, FEATURES and late (NULL without a delivery) of every valid order with purchase and promised times.

    Orders without lines or a known customer have 0 for what is missing.
    """
    bought, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    placed = (orders.filter(F.col("rdl_is_valid") & bought.isNotNull() & promised.isNotNull())
              .select("order_id", "customer_id", (X.seconds_between(bought, promised) / 86400).alias("promised_days"),
                      F.weekday(bought).isin(5, 6).cast("double").alias("weekend"), (F.month(bought) == 11).cast("double").alias("november"),
                      (F.col("rdl_delivery_delay_days") > 0).cast("double").alias("late"))
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    # One row for each order and seller's state, so that an order's lines never meet its customer one by one.
    sold = (items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").groupBy("order_id", "seller_state")
            .agg(F.count("*").alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
            .groupBy("order_id").agg(F.sum("n").alias("lines"), F.sum("p").alias("price"), F.sum("f").alias("freight"),
                                     F.map_from_entries(F.collect_list(F.when(F.col("seller_state").isNotNull(), F.struct("seller_state", "n"))))
                                     .alias("states")))
    local = F.try_element_at("states", F.col("customer_state")) / F.col("lines")
    return (placed.join(sold, "order_id", "left").withColumn("local_share", local)
            .select("order_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES], "late"))


def late_delivery_risk(features: DataFrame, held_out: Column) -> DataFrame:
    """order_id and late_risk (0 to 1) of every row of `purchase_features`; labels of held-out rows are not learnt from.

    Without any delivery to learn from, the risk is one half.
    """
    past = features.filter(F.col("late").isNotNull() & ~held_out)
    if past.isEmpty():
        return features.select("order_id", F.lit(0.5).alias("late_risk"))
    model = LogisticRegression(labelCol="late", regParam=1e-3).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past))
    score = reduce(add, [F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients, strict=True)], F.lit(float(model.intercept)))
    return features.select("order_id", (1 / (1 + F.exp(-score))).alias("late_risk"))
