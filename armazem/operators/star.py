"""Reconciled layer -> star schema.

Dimensions carry a surrogate key plus their natural key; the fact resolves
five surrogate keys and keeps the business keys. Lookups against tables
with a proven size bound (dates) are broadcast; the join strategy of all other
dimensions is left to AQE, which broadcasts by measured size or splits a hot
key with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions import expressions as X
from armazem.operators.keys import add_row_key, add_surrogate_key
from armazem.operators.reconcile import freight_share

GEOGRAPHY_COLUMNS = ["geography_key", "zip_code_prefix", "city", "state", "latitude", "longitude", "region"]
CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix",
                    "customer_latitude", "customer_longitude", "geography_key"]
SELLER_COLUMNS = ["seller_key", "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix",
                  "seller_latitude", "seller_longitude", "geography_key"]
PRODUCT_COLUMNS = ["product_key", "product_id", "product_category_name", "product_category_name_english",
                   "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
                   "product_length_cm", "product_height_cm", "product_width_cm", "weight_category",
                   "size_category"]
TIME_COLUMNS = ["time_key", "full_date", "day_of_week", "day_name", "day_of_month", "month_num", "month_name",
                "quarter", "year", "is_weekend", "is_holiday", "season_brazil"]
PAYMENT_COLUMNS = ["payment_key", "payment_type", "payment_installments", "installment_category"]

# Natural keys of each star table.
NATURAL_KEYS = {
    "dim_geography": ["zip_code_prefix"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_seller": ["seller_id"],
    "dim_time": ["full_date"],
    "dim_payment": ["payment_type", "payment_installments"],
    "fact_sales": ["order_id", "order_item_id", "payment_sequential", "review_id"],
    "fact_sales_items": ["order_id", "order_item_id"],
}
SURROGATE_KEYS = {"dim_geography": "geography_key", "dim_customer": "customer_key", "dim_product": "product_key",
                  "dim_seller": "seller_key", "dim_time": "time_key", "dim_payment": "payment_key",
                  "fact_sales": "sales_key"}


# ------------------------------------------------------------ dimensions
def geography_rows(points: DataFrame) -> DataFrame:
    """Dimension attributes of each zip's reference point (no key yet)."""
    return points.select(F.col("geolocation_zip_code_prefix").cast("string").alias("zip_code_prefix"),
                         F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"),
                         F.col("geolocation_lat").alias("latitude"), F.col("geolocation_lng").alias("longitude"),
                         F.col("rdl_region").alias("region"))


def _geo_link(df: DataFrame, zip_text: str, dim_geography: DataFrame | None) -> DataFrame:
    if dim_geography is None:
        return df.withColumn("geography_key", F.lit(None).cast("long"))
    g = dim_geography.select(F.col("zip_code_prefix").alias(zip_text), "geography_key")
    return df.join(g, zip_text, "left")


def customer_rows(rdl_customers: DataFrame, dim_geography: DataFrame) -> DataFrame:
    c = rdl_customers.filter(F.col("rdl_is_valid")).select(
        "customer_id", "customer_city", "customer_state",
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        F.col("rdl_latitude").alias("customer_latitude"), F.col("rdl_longitude").alias("customer_longitude"))
    return _geo_link(c, "customer_zip_code_prefix", dim_geography).select(*CUSTOMER_COLUMNS[1:])


def seller_rows(rdl_sellers: DataFrame, dim_geography: DataFrame | None) -> DataFrame:
    s = rdl_sellers.filter(F.col("rdl_is_valid")).select(
        "seller_id", "seller_city", "seller_state",
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_code_prefix"),
        F.col("rdl_latitude").alias("seller_latitude"), F.col("rdl_longitude").alias("seller_longitude"))
    return _geo_link(s, "seller_zip_code_prefix", dim_geography).select(*SELLER_COLUMNS[1:])


def product_rows(rdl_products: DataFrame) -> DataFrame:
    return rdl_products.filter(F.col("rdl_is_valid")).select(
        "product_id", "product_category_name",
        F.col("rdl_category_english").alias("product_category_name_english"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        F.col("rdl_weight_category").alias("weight_category"), F.col("rdl_size_category").alias("size_category"))


def time_rows(rdl_orders: DataFrame) -> DataFrame:
    """One row per observed purchase date of any order, valid or not."""
    d = (rdl_orders.select(F.to_date("order_purchase_timestamp").alias("full_date"))
         .filter(F.col("full_date").isNotNull()).distinct())
    return d.select(
        "full_date",
        F.weekday("full_date").cast("int").alias("day_of_week"),          # Monday 0 .. Sunday 6
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").cast("int").alias("day_of_month"),
        F.month("full_date").cast("int").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.year("full_date").cast("int").alias("year"),
        F.weekday("full_date").isin(5, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        X.season_of(F.month("full_date")).alias("season_brazil"))


def payment_rows(rdl_payments: DataFrame) -> DataFrame:
    return (rdl_payments.filter(F.col("payment_type").isNotNull())
            .select("payment_type", "payment_installments").distinct()
            .withColumn("installment_category", X.installment_class(F.col("payment_installments"))))


def with_key(rows: DataFrame, table: str, start_after: int = 0) -> DataFrame:
    return add_surrogate_key(rows, SURROGATE_KEYS[table], NATURAL_KEYS[table], start_after)


# ------------------------------------------------------------------ fact
IDS = ["order_id", "customer_id", "product_id", "seller_id", "review_id"]


def packed(df: DataFrame) -> DataFrame:
    """Ids in their short form: they are most of what the joins of the fact move. Ids that have it already stay as they are."""
    return X.with_packed_ids(df, [c for c in X.id_columns(df) if c in IDS])


def unpacked(df: DataFrame) -> DataFrame:
    return X.with_unpacked_ids(df, [c for c in IDS if c in df.columns])


def _delivered_orders(rdl_orders: DataFrame, pending_only: bool) -> DataFrame:
    cond = F.col("rdl_is_valid") & (F.col("order_status") == "delivered")
    if pending_only:
        cond = cond & (F.col("rdl_processing_status") == C.STATUS_NEW)
    return rdl_orders.filter(cond).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))


def _keyed_orders(rdl_orders: DataFrame, dims: dict[str, DataFrame], pending_only: bool) -> DataFrame:
    """Delivered valid orders with customer and date keys (one row per order)."""
    cust = dims["dim_customer"].select("customer_id", "customer_key", "customer_state", "customer_city",
                                       F.col("customer_latitude").alias("_clat"),
                                       F.col("customer_longitude").alias("_clng"))
    # Dates observed in orders form a small, bounded domain.
    tim = F.broadcast(dims["dim_time"].select(F.col("full_date").alias("purchase_date"), "time_key"))
    return packed(_delivered_orders(rdl_orders, pending_only)).join(packed(cust), "customer_id").join(tim, "purchase_date")


def _keyed_lines(rdl_items: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Order lines with product and seller keys (one row per line)."""
    prod = dims["dim_product"].select("product_id", "product_key", "product_category_name",
                                      "product_category_name_english")
    sell = dims["dim_seller"].select("seller_id", "seller_key", "seller_state",
                                     F.col("seller_latitude").alias("_slat"), F.col("seller_longitude").alias("_slng"))
    lines = rdl_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return packed(lines).join(packed(prod), "product_id").join(packed(sell), "seller_id")


def _keyed_payments(payments: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Payments with their payment key; installments match NULL to NULL."""
    pay = dims["dim_payment"].select(F.col("payment_type").alias("_pt"), F.col("payment_installments").alias("_pi"),
                                     "payment_key")
    return payments.join(pay, (payments["payment_type"] == pay["_pt"])
                         & payments["payment_installments"].eqNullSafe(pay["_pi"])).drop("_pt", "_pi")


def sold_lines(rdl: dict[str, DataFrame], dims: dict[str, DataFrame], pending_only: bool = False, by_order: bool = False) -> DataFrame:
    """Delivered valid lines of paid orders, one row each, with all that both sales facts tell of them.

    `_payments` and `_reviews` hold those of the order, `_first`, `_paid` and `_last` its first payment, their sum and its
    latest review. Orders, lines, payments and reviews are each shuffled once by order, for both facts. Ids are packed.
    Payments and reviews that come from a join `by_order` are not shuffled again.
    """
    def placed(df: DataFrame) -> DataFrame:
        return packed(df) if by_order else packed(df).repartition("order_id")

    kind = ["payment_sequential", "payment_type", "payment_installments"]
    pays = placed(rdl["payments"].select("order_id", *kind, "payment_value")).groupBy("order_id").agg(
        F.collect_list(F.struct(*kind, "payment_value")).alias("_payments"),
        F.min_by(F.struct(*kind), F.col("payment_sequential")).alias("_first"),
        F.sum("payment_value").cast("decimal(20,2)").alias("_paid"))
    review = F.struct("review_id", "review_score")
    revs = placed(rdl["reviews"].select("order_id", "review_id", "review_score", "review_creation_date")).groupBy(
        "order_id").agg(F.collect_list(review).alias("_reviews"),
                        F.max_by(review, F.struct("review_creation_date", X.unpacked_id(F.col("review_id")))).alias("_last"))
    places = [F.col(c) for c in ("_clat", "_clng", "_slat", "_slng")]
    return (_keyed_orders(rdl["orders"], dims, pending_only).join(_keyed_lines(rdl["order_items"], dims), "order_id")
            .withColumn("customer_seller_distance_km", X.to_decimal(X.haversine_km(*places), 10, 2)).drop(*places)
            .join(pays, "order_id").join(revs, "order_id", "left"))


def _measures(df: DataFrame) -> DataFrame:
    cross = ~F.coalesce((F.col("customer_state") == F.col("seller_state")), F.lit(False))
    share = freight_share(F.col("price"), F.col("freight_value"))
    cap = F.lit(C.FREIGHT_PERCENTAGE_CAP).cast("decimal(8,2)")
    return df.withColumns({
        "quantity": F.lit(1),
        "total_item_value": (F.col("price") + F.col("freight_value")).cast("decimal(12,2)"),
        "is_cross_state_sale": cross,
        "shipping_type": F.when(cross, "Interstate").otherwise("Local"),
        "freight_percentage": F.when(share > cap, cap).otherwise(share).try_cast("decimal(8,2)"),
        "net_revenue": (F.col("price") - F.col("freight_value")).cast("decimal(12,2)"),
    })


FACT_COLUMNS = ["sales_key", "customer_key", "product_key", "time_key", "seller_key", "payment_key",
                "order_id", "order_item_id", "payment_sequential", "review_id", "customer_id", "product_id",
                "seller_id", "purchase_date", "payment_type", "payment_installments", "price", "freight_value",
                "quantity", "payment_value", "review_score", "total_item_value", "customer_seller_distance_km",
                "is_cross_state_sale", "shipping_type", "freight_percentage", "net_revenue",
                # Descriptive attributes of the customer, seller and product dimensions, stored with each
                # sale so reports group by them without joining dimensions that grow with the data.
                # Dimension rows are never updated in place, so the copies cannot drift.
                "customer_state", "customer_city", "seller_state", "product_category_name",
                "product_category_name_english"]
REPORT_ATTRIBUTES = FACT_COLUMNS[-5:]


# The fact as reported: business keys and measures (the stored table adds the five dimension keys).
FACT_OUTPUT_COLUMNS = ["sales_key", "order_id", "order_item_id", "payment_sequential", "review_id", "customer_id",
                       "product_id", "seller_id", "purchase_date", "payment_type", "payment_installments", "price",
                       "freight_value", "quantity", "payment_value", "review_score", "total_item_value",
                       "customer_seller_distance_km", "is_cross_state_sale", "shipping_type", "freight_percentage",
                       "net_revenue"]


def fact_rows(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fan-out grain: sold lines x payments x reviews of the order.

    An order without payments yields no rows, one without reviews one row with a NULL review.
    """
    own = [c for c in lines.columns if not c.startswith("_")]
    paid = lines.select(*own, "_reviews", F.explode("_payments").alias("_payment"))
    rows = paid.select(*own, "_payment.*", F.explode_outer("_reviews").alias("_review")).select("*", "_review.*").drop("_review")
    return unpacked(_measures(_keyed_payments(rows, dims)))


FACT_PARTITION = "purchase_month"


def month_of(date: Column | str) -> Column:
    """A date's month directory, as yyyymm."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def by_date(rows: DataFrame) -> DataFrame:
    """Rows range-partitioned by purchase date and order, so that a busy date is shared by several tasks."""
    return rows.repartitionByRange("purchase_date", "order_id")


def fact_layout(rows: DataFrame, start_after: int = 0, placed: bool = False) -> DataFrame:
    """Keyed fact rows in storage layout: range-partitioned by purchase date and order and written
    into month directories (`purchase_month` = yyyymm), sorted by date within each file.

    Each task then covers a contiguous range, so it writes files for one or two months only, a busy
    date is shared by several tasks, and date-filtered reports prune whole directories and skip row
    groups within them. Rows that are `placed` come from files written `by_date` and stay in their
    tasks. Keys are given after the last shuffle: a task that runs again before its
    files are committed replaces its own keys only.
    """
    rows = rows.withColumn(FACT_PARTITION, month_of("purchase_date"))
    return add_row_key((rows if placed else by_date(rows)).sortWithinPartitions("purchase_date"), "sales_key", start_after)


def month_filter(lo_year: int, lo_month: int, hi_year: int, hi_month: int):
    """Predicate on the fact's month directories for an inclusive month range."""
    return F.col(FACT_PARTITION).between(lo_year * 100 + lo_month, hi_year * 100 + hi_month)


def sales_rows(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows of the sales fact, without key."""
    return fact_rows(lines, dims).select(*FACT_COLUMNS[1:])


ITEM_FACT_COLUMNS = ["sales_key", "order_id", "order_item_id", "payment_sequential", "review_id", "customer_id",
                     "product_id", "seller_id", "purchase_date", "payment_type", "payment_installments", "price",
                     "freight_value", "quantity", "review_score", "total_item_value", "customer_seller_distance_km",
                     "is_cross_state_sale", "shipping_type", "freight_percentage", "net_revenue", "payment_value"]


def item_rows(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per sold line, without key: first payment's kind, summed payments, latest review."""
    own = [c for c in lines.columns if not c.startswith("_")]
    rows = lines.select(*own, "_first.*", F.col("_paid").alias("payment_value"), "_last.*")
    return unpacked(_measures(_keyed_payments(rows, dims))).select(*ITEM_FACT_COLUMNS[1:])


def fact_sales_item_grain(rdl: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with one row per order line, in the storage layout of the sales fact."""
    return fact_layout(item_rows(sold_lines(rdl, dims), dims))


PENDING_COLUMNS = ["order_id", "order_item_id", "payment_sequential", "review_id", "customer_id", "product_id",
                   "seller_id", "purchase_date", "price", "freight_value", "payment_value", "review_score",
                   "freight_percentage"]


def pending_sales(rdl: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of orders still pending ('new'), with natural keys and the uncapped share."""
    rows = fact_rows(sold_lines(rdl, dims, pending_only=True), dims)
    return rows.withColumn("freight_percentage",
                           freight_share(F.col("price"), F.col("freight_value")).try_cast("decimal(8,2)")
                           ).select(*PENDING_COLUMNS)


# ------------------------------------------------------- summary views
def mv_geographic_sales(fact: DataFrame) -> DataFrame:
    """Per (customer state, seller state) as stored in the dimensions (copied onto each sale)."""
    return fact.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("total_sales"),
        X.mean_of(F.col("customer_seller_distance_km")).alias("avg_distance"),
        F.count_if(F.col("is_cross_state_sale")).alias("cross_state_sales"),
        F.sum("price").cast("decimal(20,2)").alias("total_revenue"),
        X.mean_of(F.col("freight_value")).alias("avg_freight"))


def mv_category_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_category_name", "product_category_name_english").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("price").cast("decimal(20,2)").alias("total_revenue"),
        X.mean_of(F.col("review_score")).alias("avg_rating"))
