"""Order, seller, customer and review analytics over the reconciled layer.

These reports avoid the fact table's payment x review fan-out by reducing
each side to one row per order (or per seller-order pair) before joining.
Means are exact sums divided by counts, so they do not depend on how
partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions import expressions as X


def _delivered(orders: DataFrame) -> DataFrame:
    """Valid orders with status exactly 'delivered' and both purchase and delivery times."""
    return orders.filter(F.col("rdl_is_valid") & (F.col("order_status") == "delivered")
                         & F.col("order_purchase_timestamp").isNotNull()
                         & F.col("order_delivered_customer_date").isNotNull())


def _share(cond: Column) -> Column:
    return F.try_divide(F.count_if(cond).cast("double"), F.count(F.lit(1)).cast("double"))


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame, sellers: DataFrame) -> DataFrame:
    delivered = _delivered(orders).select("order_id", (F.col("rdl_delivery_delay_days") > 0).alias("_late"))
    pairs = (items.select("seller_id", "order_id", "price").join(delivered, "order_id")
             .groupBy("seller_id", "order_id").agg(F.sum("price").alias("_rev"), F.max("_late").alias("_late")))
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("_rev").cast("decimal(20,2)").alias("revenue"),
        F.count_if(F.col("_late")).alias("late_orders"))
    rated = (pairs.select("seller_id", "order_id").join(reviews.select("order_id", "review_score"), "order_id")
             .groupBy("seller_id").agg(X.mean_of(F.col("review_score")).alias("avg_review")))
    return (sellers.select("seller_id", "seller_state").join(per_seller, "seller_id")
            .join(rated, "seller_id", "left")
            .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
            .select("seller_id", "seller_state", "delivered_orders", "revenue", "late_orders", "late_share",
                    "avg_review"))


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    d = _delivered(orders).join(customers.select("customer_id", "customer_state"), "customer_id")
    secs = X.seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    return (d.groupBy("customer_state", X.month_start(F.col("order_purchase_timestamp")).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"), (X.mean_of(secs) / 86400).alias("avg_days"),
                 _share(F.col("rdl_delivery_delay_days") > 0).alias("late_share")))


def _people_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders with a purchase time, tagged with the buyer's person id."""
    return (orders.filter(F.col("rdl_is_valid") & F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))


def customer_repeat_purchases(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    o = _people_orders(orders, customers)
    value = items.groupBy("order_id").agg(F.sum("price").alias("_value"))
    return (o.join(value, "order_id", "left").groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(20,2)").alias("items_value"))
            .withColumn("is_repeat", F.col("orders") > 1))


def _fifth(people: DataFrame, measure: str, score: str) -> DataFrame:
    """(measure, score) of each distinct value: 1 to 5 by the share of people with a smaller one.

    People are counted by value first, then by value range. Only the ranges, a few thousand at any size, are put in order in
    one task.
    """
    x = F.col(measure).cast("double")
    values = (people.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.signum(x) * F.log2(1 + F.abs(x)) * 64)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (values.groupBy("_range").agg(F.sum("_n").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before.orderBy("_range")), F.lit(0)).alias("_below"),
                      F.sum("_n").over(everyone).alias("_people")))
    within = F.coalesce(F.sum("_n").over(before.partitionBy("_range").orderBy(measure)), F.lit(0))
    return (values.withColumn("_within", within).join(ranges, "_range")
            .select(measure, F.expr("1 + (5 * (_below + _within)) div _people").cast("int").alias(score)))


def customer_segments(purchases: DataFrame) -> DataFrame:
    """Scores from 1 to 5 (best) of each person's recency, frequency and value, and the segment that the three make.

    purchases has a row for each person as from customer_repeat_purchases. Equal people score equally.
    """
    latest = purchases.agg(F.max("last_purchase")).scalar()
    people = (purchases.withColumn("recency_days", X.floor_days(X.seconds_between(F.col("last_purchase"), latest)))
              .withColumn("_recency", -F.col("recency_days"))
              .select("customer_unique_id", "recency_days", "_recency", "orders", "items_value"))
    scored = people
    for measure, score in (("_recency", "recency_score"), ("orders", "frequency_score"), ("items_value", "value_score")):
        scored = scored.join(_fifth(people, measure, score), measure)
    scores = ["recency_score", "frequency_score", "value_score"]
    return scored.select("customer_unique_id", "recency_days", "orders", "items_value", *scores, F.concat(*scores).alias("segment"))


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    months = (_people_orders(orders, customers)
              .select("customer_unique_id", X.month_start(F.col("order_purchase_timestamp")).alias("_month"))
              .distinct())
    cohorts = months.groupBy("customer_unique_id").agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "customer_unique_id")
              .withColumn("months_since", F.months_between("_month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_people")))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_people",
                                                     "cohort_size")


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    d = F.col("rdl_delivery_delay_days")
    bucket = (F.when(d.isNull(), "not delivered").when(d < 0, "early").when(d == 0, "on time")
              .when(d <= 7, "late 1-7").otherwise("late 8+"))
    r = reviews.select("order_id", "review_score").join(orders.select("order_id", "rdl_delivery_delay_days"),
                                                        "order_id")
    return (r.groupBy(bucket.alias("delay_bucket"))
            .agg(F.count(F.lit(1)).alias("reviews"), X.mean_of(F.col("review_score")).alias("avg_score"),
                 _share(F.col("review_score") <= 2).alias("low_share")))


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", X.month_start(F.col("order_purchase_timestamp")).alias("purchase_month"))
    p = payments.join(o, "order_id")
    return (p.groupBy("purchase_month", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("decimal(20,2)").alias("amount"),
                 X.mean_of(F.col("payment_installments")).alias("avg_installments"),
                 F.count_distinct("order_id").alias("orders")))


def category_review_quality(items: DataFrame, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category over (line, review of the same order) pairs.

    Reviews are summarised per order first, so pairs are counted without
    being materialised: a line contributes its order's review counts.
    """
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_sum"),
        F.count_if(F.col("review_score") <= 2).alias("_low"), F.count_if(F.col("rdl_has_comment")).alias("_com"))
    lines = items.select("order_id", "product_id").join(
        products.select("product_id", F.col("rdl_category_english").alias("category")), "product_id")
    agg = lines.join(per_order, "order_id").groupBy("category").agg(
        F.sum("_n").alias("pairs"), F.sum("_sum").alias("_sum"), F.sum("_low").alias("_low"),
        F.sum("_com").alias("_com"))
    return agg.select("category", "pairs",
                      (F.col("_sum").cast("double") / F.col("pairs")).alias("avg_score"),
                      (F.col("_low").cast("double") / F.col("pairs")).alias("low_share"),
                      (F.col("_com").cast("double") / F.col("pairs")).alias("comment_share"))


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    o = orders.filter(F.col("order_purchase_timestamp").isNotNull())
    p = F.col("order_purchase_timestamp")

    def span(c):
        return X.mean_of(X.seconds_between(p, F.col(c)))
    return (o.groupBy(X.month_start(p).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 (span("order_approved_at") / 3600).alias("avg_approval_hours"),
                 (span("order_delivered_carrier_date") / 86400).alias("avg_carrier_days"),
                 (span("order_delivered_customer_date") / 86400).alias("avg_delivery_days")))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid for each order against what its lines and their freight cost.

    An order found in any of the three tables has a row. The tables are stacked and summed once, so there is a
    single shuffle, of partial sums.
    """
    nothing = F.lit(None).cast("decimal(11,2)")
    cost = (F.col("price") + F.coalesce("freight_value", F.lit(0))).cast("decimal(11,2)")
    rows = (orders.select("order_id", F.lit(True).alias("known"), nothing.alias("cost"), nothing.alias("paid"))
            .unionAll(items.select("order_id", F.lit(False), cost, nothing))
            .unionAll(payments.select("order_id", F.lit(False), nothing, F.col("payment_value").cast("decimal(11,2)"))))
    items_value, paid_value = (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)") for c in ("cost", "paid"))
    difference = F.col("difference")
    return (rows.groupBy("order_id").agg(F.max("known").alias("in_orders"), items_value.alias("items_value"),
                                         paid_value.alias("paid_value"), F.count("cost").alias("_lines"), F.count("paid").alias("_payments"))
            .withColumn("difference", (F.col("paid_value") - F.col("items_value")).cast("decimal(20,2)"))
            .select("order_id", "in_orders", "items_value", "paid_value", "difference",
                    F.when(F.col("_lines") == 0, "no items").when(F.col("_payments") == 0, "unpaid")
                    .when(difference == 0, "balanced").when(difference > 0, "overpaid").otherwise("underpaid").alias("status")))


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The periods in which each person bought from one zip prefix, in order; a return to an earlier one is a new period.

    All steps work on one partitioning by person, whose orders are sorted but never held together.
    """
    bought = (orders.filter(F.col("rdl_is_valid") & F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp")
              .join(customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
                    "customer_id"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    stayed = F.lag(F.struct("customer_zip_code_prefix")).over(in_order).eqNullSafe(F.struct("customer_zip_code_prefix"))
    periods = (bought.withColumn("_moved", F.when(stayed, 0).otherwise(1))
               .withColumn("period", F.sum("_moved").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
               .groupBy("customer_unique_id", "period")
               .agg(F.min(F.struct("order_purchase_timestamp", "order_id", "customer_zip_code_prefix", "customer_city",
                                   "customer_state")).alias("_first"), F.count("*").alias("orders")))
    until = F.lead("_first.order_purchase_timestamp").over(Window.partitionBy("customer_unique_id").orderBy("period"))
    return (periods.withColumn("valid_to", until)
            .select("customer_unique_id", "period", "_first.customer_zip_code_prefix", "_first.customer_city", "_first.customer_state",
                    F.col("_first.order_purchase_timestamp").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "orders"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance (lift).

    Pairs are formed within orders only and counted before they are shuffled.
    """
    baskets = items.select("order_id", "product_id").distinct()
    baskets_in_all = baskets.select("order_id").distinct().count()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(c)) for c in ("product_a", "product_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("orders_together")))
    return (pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(held.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(float(baskets_in_all))
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


# ------------------------------------------------------------- approximate
def approx_people_by_state(orders: DataFrame, customers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct people per state: one small sketch per group, merged map-side."""
    o = orders.select("customer_id").join(customers.select("customer_id", "customer_state", "customer_unique_id"),
                                          "customer_id")
    return o.groupBy("customer_state").agg(F.approx_count_distinct("customer_unique_id", rsd).alias("people"))


def approx_delivery_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per purchase month: exact n and Greenwald-Khanna quantiles of purchase-to-delivery hours."""
    o = orders.filter(F.col("order_purchase_timestamp").isNotNull()
                      & F.col("order_delivered_customer_date").isNotNull())
    h = X.seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")) / 3600.0
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy(X.month_start(F.col("order_purchase_timestamp")).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("purchase_month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least `min_share` of all lines.

    Per-seller counts are a combinable aggregate (partial counts per task),
    so the shuffle carries one row per seller and task, and the result is
    exact, well inside any heavy-hitter error bound.
    """
    total = items.count()
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"))
    return (counts.filter(F.col("lines") >= F.lit(min_share * total))
            .withColumn("share", F.col("lines") / F.lit(float(total) if total else None))
            .orderBy(F.col("lines").desc(), "seller_id"))
