"""Source -> reconciled layer: validation, cleaning and enrichment.

Bad rows are kept and flagged (`rdl_is_valid`, `rdl_validation_errors`),
never dropped. Every function is a pure DataFrame transform; the load time
and source-system label are arguments so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions import expressions as X
from armazem.operators.dedup import keep_first
from armazem.sources.ingest import SOURCE_ORDER


def stamp(df: DataFrame, load_ts: dt.datetime, source_system: str | None = C.DEFAULT_SOURCE_SYSTEM,
          status: bool = True) -> DataFrame:
    """Add processing status 'new', the load time and the source-system label."""
    cols = {}
    if status:
        cols["rdl_processing_status"] = F.lit(C.STATUS_NEW)
    cols["rdl_load_timestamp"] = X.ntz(load_ts)
    if source_system is not None:
        cols["rdl_source_system"] = F.lit(source_system)
    return df.withColumns(cols)


def _accept_all(df: DataFrame) -> DataFrame:
    return df.withColumns({"rdl_is_valid": F.lit(True), "rdl_validation_errors": F.lit("")})


def round8(c: Column, precision: int) -> Column:
    """Coordinate rounded half away from zero to 8 places."""
    return c.try_cast(f"decimal({precision},8)")


# ---------------------------------------------------------------- orders
ORDER_IDS = ["order_id", "customer_id"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
                 "rdl_validation_errors", "rdl_is_valid", "rdl_delivery_delay_days", "rdl_approval_delay_hours",
                 "rdl_processing_status", "rdl_load_timestamp", "rdl_source_system"]


def _parsed_orders(orders: DataFrame) -> DataFrame:
    """Orders with their five time texts parsed, and whether the purchase time was blank."""
    raw_purchase = F.col("order_purchase_timestamp")
    return orders.withColumns({c: X.parse_time_text(c) for c in
                               ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                                "order_delivered_customer_date", "order_estimated_delivery_date"]}
                              | {"_purchase_blank": raw_purchase.isNull() | (F.trim(raw_purchase) == "")})


def validate_orders(orders: DataFrame) -> DataFrame:
    """Parse the five time texts, flag bad orders and derive delays (no dedup, no stamps)."""
    return _flagged_orders(_parsed_orders(orders))


def _flagged_orders(parsed: DataFrame) -> DataFrame:
    errors = X.rule_errors([
        (F.col("customer_id").isNull(), C.MSG_MISSING.format(field="customer_id")),
        (F.col("_purchase_blank"), C.MSG_MISSING.format(field="order_purchase_timestamp")),
        (F.col("order_approved_at") < F.col("order_purchase_timestamp"), C.MSG_DATE_SEQUENCE),
    ])
    return (parsed.withColumn("rdl_validation_errors", errors)
            .withColumn("rdl_is_valid", F.col("rdl_validation_errors") == "")
            .withColumn("rdl_delivery_delay_days",
                        X.floor_days(X.seconds_between(F.col("order_estimated_delivery_date"),
                                                       F.col("order_delivered_customer_date"))))
            .withColumn("rdl_approval_delay_hours",
                        X.round_hours(X.seconds_between(F.col("order_purchase_timestamp"),
                                                        F.col("order_approved_at"))))
            .drop("_purchase_blank"))


def reconcile_orders(orders: DataFrame, load_ts: dt.datetime,
                     source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """One row per order (repeated rows are exact copies), validated and stamped.

    Rows are shuffled with parsed times and short ids, which take half the room of their texts.
    """
    deduped = X.with_unpacked_ids(X.with_packed_ids(_parsed_orders(orders), ORDER_IDS).dropDuplicates(["order_id"]), ORDER_IDS)
    return stamp(_flagged_orders(deduped), load_ts, source_system).select(*ORDER_COLUMNS)


# ------------------------------------------------------------ geolocation
GEO_COLUMNS = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
               "geolocation_state", "rdl_is_primary", "rdl_confidence_score", "rdl_region", "rdl_load_timestamp"]


def rounded_geolocation(geo: DataFrame) -> DataFrame:
    return geo.withColumns({"geolocation_lat": round8(F.col("geolocation_lat"), 10),
                            "geolocation_lng": round8(F.col("geolocation_lng"), 11)})


def reconcile_geolocation(geo: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One row per distinct (zip, rounded lat, rounded lng): its first row in file order.

    The `_source_order` column is kept so later steps can find each zip's
    reference point; callers drop it before exposing the table.
    """
    first = keep_first(rounded_geolocation(geo), ["geolocation_zip_code_prefix", "geolocation_lat",
                                                  "geolocation_lng"])
    out = first.withColumns({"rdl_is_primary": F.lit(True),
                             "rdl_confidence_score": F.lit(1).cast("decimal(3,2)"),
                             "rdl_region": X.region_of(F.col("geolocation_state"))})
    return stamp(out, load_ts, source_system=None, status=False).select(*GEO_COLUMNS, SOURCE_ORDER)


def reference_points(rdl_geo: DataFrame) -> DataFrame:
    """Each zip's reference point: its first geolocation row in file order.

    Zip prefixes are five-digit numbers, so this table holds at most 100,000
    rows whatever the data volume; joins against it may broadcast it.
    """
    return keep_first(rdl_geo.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                                     "geolocation_city", "geolocation_state", "rdl_region", SOURCE_ORDER),
                      ["geolocation_zip_code_prefix"]).drop(SOURCE_ORDER)


def _geocode(df: DataFrame, zip_col: str, points: DataFrame) -> DataFrame:
    p = points.select(F.col("geolocation_zip_code_prefix").alias(zip_col),
                      F.col("geolocation_lat").alias("rdl_latitude"),
                      F.col("geolocation_lng").alias("rdl_longitude"),
                      F.lit(True).alias("_matched"))
    return (df.join(p, zip_col, "left")
            .withColumns({"rdl_geocoding_status": F.when(F.col("_matched"), "matched").otherwise("not_found"),
                          "rdl_geocoding_confidence": F.when(F.col("_matched"), 1).otherwise(0)
                          .cast("decimal(3,2)")})
            .drop("_matched"))


# -------------------------------------------------------------- customers
CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state", "rdl_validation_errors", "rdl_is_valid", "rdl_latitude", "rdl_longitude",
                    "rdl_geocoding_status", "rdl_geocoding_confidence", "rdl_address_completeness_score",
                    "rdl_data_quality_score", "rdl_processing_status", "rdl_load_timestamp", "rdl_source_system"]


def reconcile_customers(customers: DataFrame, points: DataFrame, load_ts: dt.datetime,
                        source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Validate state codes, geocode by zip and score completeness and quality."""
    present = sum(F.col(c).isNotNull().cast("int") for c in
                  ["customer_city", "customer_state", "customer_zip_code_prefix"])
    flagged = customers.withColumn(
        "rdl_validation_errors",
        X.rule_errors([(~X.is_valid_state(F.col("customer_state")), C.MSG_STATE)])
    ).withColumn("rdl_is_valid", F.col("rdl_validation_errors") == "")
    geo = _geocode(flagged, "customer_zip_code_prefix", points).withColumn("_present", present)
    # completeness = present / 3; quality = 0.4 valid + 0.3 completeness + 0.3 confidence,
    # which is exactly (4 valid + present + 3 confidence) / 10 before the final rounding.
    scored = geo.withColumns({
        "rdl_address_completeness_score":
            X.to_decimal(F.col("_present").cast("decimal(10,0)") / F.lit(3), 3, 2),
        "rdl_data_quality_score":
            X.to_decimal((F.col("rdl_is_valid").cast("int") * 4 + F.col("_present")).cast("decimal(10,0)")
                         / F.lit(10) + F.col("rdl_geocoding_confidence") * F.lit(0.3).cast("decimal(2,1)"), 3, 2),
    })
    return stamp(scored, load_ts, source_system).select(*CUSTOMER_COLUMNS)


# --------------------------------------------------------------- products
PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                   "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                   "product_width_cm", "rdl_category_english", "rdl_validation_errors", "rdl_is_valid",
                   "rdl_volume_cm3", "rdl_weight_category", "rdl_size_category", "rdl_description_quality",
                   "rdl_has_complete_dimensions", "rdl_has_photos", "rdl_processing_status", "rdl_load_timestamp",
                   "rdl_source_system"]


def reconcile_products(products: DataFrame, translations: DataFrame, load_ts: dt.datetime,
                       source_system: str = C.DEFAULT_SOURCE_SYSTEM,
                       measure_limit: int = C.PRODUCT_MEASURE_LIMIT) -> DataFrame:
    """Translate categories, validate sizes and derive classes and flags."""
    names = translations.dropDuplicates(["product_category_name"]).select(
        "product_category_name", F.col("product_category_name_english").alias("_english"))
    joined = products.join(names, "product_category_name", "left")
    rules = [((F.col(c) < 0) | (F.col(c) > measure_limit), C.MSG_INVALID.format(column=c))
             for c in C.PRODUCT_MEASURES]
    volume = (F.col("product_length_cm").cast("long") * F.col("product_height_cm").cast("long")
              * F.col("product_width_cm").cast("long"))
    out = joined.withColumns({
        "rdl_category_english": F.coalesce(F.col("_english"), F.col("product_category_name")),
        "rdl_validation_errors": X.rule_errors(rules),
        "rdl_volume_cm3": volume,
    }).withColumns({
        "rdl_is_valid": F.col("rdl_validation_errors") == "",
        "rdl_weight_category": X.bin_label(F.col("product_weight_g"), C.WEIGHT_BINS, C.WEIGHT_TOP),
        "rdl_size_category": X.bin_label(F.col("rdl_volume_cm3"), C.VOLUME_BINS, C.VOLUME_TOP),
        "rdl_description_quality": X.bin_label(F.col("product_description_lenght"), C.DESCRIPTION_BINS,
                                               C.DESCRIPTION_TOP),
        "rdl_has_complete_dimensions": reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in C.PRODUCT_MEASURES]),
        "rdl_has_photos": F.coalesce(F.col("product_photos_qty") > 0, F.lit(False)),
    })
    return stamp(out, load_ts, source_system).select(*PRODUCT_COLUMNS)


# ------------------------------------------------------------ order items
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value", "rdl_total_item_value", "rdl_freight_percentage", "rdl_item_profit_estimate",
                "rdl_is_valid", "rdl_validation_errors", "rdl_processing_status", "rdl_load_timestamp",
                "rdl_source_system"]


def freight_share(price: Column, freight: Column) -> Column:
    """freight / price x 100 (a zero price read as 0.01), half up to 2 places, wide decimal."""
    base = F.when(price == 0, F.lit(0.01).cast("decimal(10,2)")).otherwise(price)
    return F.round(F.try_divide(freight * F.lit(100), base), 2)


def reconcile_order_items(items: DataFrame, load_ts: dt.datetime,
                          source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Every line is accepted; add line total and the uncapped freight share."""
    out = _accept_all(items).withColumns({
        "rdl_total_item_value": (F.col("price") + F.col("freight_value")).cast("decimal(12,2)"),
        "rdl_freight_percentage": freight_share(F.col("price"), F.col("freight_value")).try_cast("decimal(8,2)"),
        "rdl_item_profit_estimate": F.lit(None).cast("decimal(10,2)"),
    })
    return stamp(out, load_ts, source_system).select(*ITEM_COLUMNS)


def with_profit_estimate(items: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Lines with their profit estimate: the price less what the product cost its seller at the time of purchase.

    Freight is passed on and no part of it. The line's shipping limit stands in for an unknown purchase time. Without a
    cost that was valid then, the estimate is NULL.
    """
    dated = costs.dropDuplicates(["product_id", "valid_from"]).select(
        F.col("product_id").alias("_product"), "unit_cost", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")).alias("_until"))
    bought = orders.select("order_id", F.col("order_purchase_timestamp").alias("_bought"))
    sold = items.join(bought, "order_id", "left").withColumn("_at", F.coalesce("_bought", "shipping_limit_date"))
    held = F.expr("product_id = _product and _at >= valid_from and (_until is null or _at < _until)")
    return (sold.join(dated, held, "left")
            .withColumn("rdl_item_profit_estimate", (F.col("price") - F.col("unit_cost")).try_cast("decimal(10,2)")).select(*ITEM_COLUMNS))


# --------------------------------------------------------------- payments
PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                   "rdl_total_order_value", "rdl_payment_method_count", "rdl_is_multi_payment", "rdl_is_valid",
                   "rdl_validation_errors", "rdl_processing_status", "rdl_load_timestamp", "rdl_source_system"]


def _totals(over=lambda figure: figure) -> list[Column]:
    return [over(F.sum("payment_value")).cast("decimal(20,2)").alias("rdl_total_order_value"),
            F.size(over(F.collect_set("payment_type"))).cast("int").alias("rdl_payment_method_count"),
            (over(F.count(F.lit(1))) > 1).alias("rdl_is_multi_payment")]


def order_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(*_totals())


def with_order_totals(payments: DataFrame) -> DataFrame:
    """Payments of known orders with the totals of their orders."""
    order = Window.partitionBy("order_id")
    return payments.where("order_id is not null").select("*", *_totals(lambda figure: figure.over(order)))


def reconcile_payments(payments: DataFrame, load_ts: dt.datetime,
                       source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """One row per (order, payment number) with order-level totals.

    Payments are shuffled once, by order, for both.
    """
    deduped = X.with_packed_ids(payments, ["order_id"]).repartition("order_id").dropDuplicates(["order_id", "payment_sequential"])
    out = _accept_all(X.with_unpacked_ids(with_order_totals(deduped), ["order_id"]))
    return stamp(out, load_ts, source_system).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------- reviews
REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp", "rdl_has_comment", "rdl_comment_length",
                  "rdl_response_time_hours", "rdl_sentiment_score", "rdl_review_category", "rdl_is_valid",
                  "rdl_validation_errors", "rdl_processing_status", "rdl_load_timestamp", "rdl_source_system"]


def reconcile_reviews(reviews: DataFrame, load_ts: dt.datetime,
                      source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """First row per review id in file order, with comment and response-time features."""
    ids = ["review_id", "order_id"]
    first = X.with_unpacked_ids(keep_first(X.with_packed_ids(reviews, ids), ["review_id"]), ids)
    msg = F.col("review_comment_message")
    out = _accept_all(first).withColumns({
        "rdl_has_comment": msg.isNotNull(),
        "rdl_comment_length": F.coalesce(F.char_length(msg), F.lit(0)).cast("int"),
        "rdl_response_time_hours": X.round_hours(X.seconds_between(F.col("review_creation_date"),
                                                                   F.col("review_answer_timestamp"))),
        "rdl_sentiment_score": F.lit(None).cast("decimal(3,2)"),
        "rdl_review_category": F.lit(None).cast("string"),
    })
    return stamp(out, load_ts, source_system).select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------- sellers
SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "rdl_latitude",
                  "rdl_longitude", "rdl_geocoding_status", "rdl_geocoding_confidence", "rdl_total_orders",
                  "rdl_total_revenue", "rdl_avg_rating", "rdl_active_status", "rdl_is_valid",
                  "rdl_validation_errors", "rdl_processing_status", "rdl_load_timestamp", "rdl_source_system"]


def seller_sums(items: DataFrame, rdl_reviews: DataFrame) -> DataFrame:
    """Per seller: distinct orders, revenue, and the sum and number of the review scores of those orders.

    The figures of disjoint sets of orders add up. Lines and reviews are shuffled once, by order; a seller holding a
    large share of the lines is combined map-side.
    """
    order = X.packed_id(F.col("order_id")).alias("order_id")
    pairs = (items.select(order, X.packed_id(F.col("seller_id")).alias("seller_id"), "price").repartition("order_id")
             .groupBy("seller_id", "order_id").agg(F.sum("price").alias("revenue")))
    # A reconciled review belongs to one order, and (seller, order) pairs are distinct,
    # so each review is counted once per seller.
    scores = rdl_reviews.select(order, "review_score").groupBy("order_id").agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores"))
    sums = pairs.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum("score_sum"), F.lit(0)).cast("long").alias("score_sum"), F.coalesce(F.sum("scores"), F.lit(0)).cast("long").alias("scores"))
    return X.with_unpacked_ids(sums, ["seller_id"])


def with_seller_totals(sellers: DataFrame, sums: DataFrame) -> DataFrame:
    """Sellers with their order count, revenue and mean rating, in place of any that they have."""
    metrics = sums.select("seller_id", F.col("orders").alias("rdl_total_orders"), F.col("revenue").alias("rdl_total_revenue"),
                          X.to_decimal(F.try_divide(F.col("score_sum").cast("decimal(20,0)"), F.col("scores")), 3, 2).alias("rdl_avg_rating"))
    return (sellers.drop(*metrics.columns[1:]).join(metrics, "seller_id", "left")
            .withColumns({"rdl_total_orders": F.coalesce(F.col("rdl_total_orders"), F.lit(0)).cast("int"),
                          "rdl_total_revenue": F.coalesce(F.col("rdl_total_revenue"), F.lit(0)).cast("decimal(20,2)")}))


def reconcile_sellers(sellers: DataFrame, points: DataFrame, items: DataFrame, rdl_reviews: DataFrame,
                      load_ts: dt.datetime, source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Geocode sellers and attach their order, revenue and rating metrics."""
    out = (with_seller_totals(_geocode(_accept_all(sellers), "seller_zip_code_prefix", points), seller_sums(items, rdl_reviews))
           .withColumn("rdl_active_status", F.lit("active")))
    return stamp(out, load_ts, source_system).select(*SELLER_COLUMNS)
