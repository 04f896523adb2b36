"""Declared schemas of the nine raw sources.

Every column is nullable so that validation sees bad rows; there is never an
inference pass. Order times arrive as text and are parsed by the reconcile
rules, so their raw columns are strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D2 = T.StringType(), T.IntegerType(), T.DecimalType(10, 2)
TS, DBL = T.TimestampNTZType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S))
ORDER_TIME_COLUMNS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date"]

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", D2), ("freight_value", D2))

PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D2))

REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS))

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
    ("customer_city", S), ("customer_state", S))

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S))

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I))

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I), ("geolocation_lat", DBL), ("geolocation_lng", DBL),
    ("geolocation_city", S), ("geolocation_state", S))

TRANSLATION = _schema(("product_category_name", S), ("product_category_name_english", S))

# Logical source name -> (stored table name, declared schema).
SOURCES: dict[str, tuple[str, T.StructType]] = {
    "orders": ("order_headers", ORDERS),
    "order_items": ("order_lines", ORDER_ITEMS),
    "payments": ("order_payments", PAYMENTS),
    "reviews": ("order_reviews", REVIEWS),
    "customers": ("customers", CUSTOMERS),
    "sellers": ("sellers", SELLERS),
    "products": ("products", PRODUCTS),
    "geolocation": ("geolocation", GEOLOCATION),
    "translation": ("category_names", TRANSLATION),
}
SOURCE_NAMES = list(SOURCES)

# Sources that fill estimates and classes after a load; a load does not need them.
FURTHER_SOURCES: dict[str, tuple[str, T.StructType]] = {
    "costs": ("product_costs", _schema(("product_id", S), ("valid_from", TS), ("unit_cost", D2))),
    "taxonomy": ("category_taxonomy", _schema(("product_category_name", S), ("main_category", S), ("subcategory", S))),
    "topics": ("review_topics", _schema(("review_id", S), ("topic", S))),
}

# Sources whose rules depend on file order (first row wins).
ORDERED_SOURCES = {"reviews", "geolocation"}
