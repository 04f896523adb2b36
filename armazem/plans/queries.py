"""Named queries: each takes (spark, source folder) and returns a DataFrame.

Queries over the reconciled layer or the star read the warehouse loaded
once per application from the folder's raw sources (see `warehouse_for`);
the rest read the raw sources directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions import expressions as X
from armazem.operators import quality, reconcile as R, star
from armazem.operators.dedup import profile_duplicates as _profile
from armazem.plans import olap
from armazem.plans.warehouse import (DEFAULT_LOAD_TS, RDL_TABLES, TableStore, full_load, warehouse_for,
                                     warehouse_root)
from armazem.sources import ingest

AS_OF = dt.datetime(2020, 1, 1, 12, 0, 0)


# ------------------------------------------------------------- ingest / load
def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_report(ingest.read_sources(spark, folder))


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a complete load into a fresh store and report rows written per table."""
    store = TableStore(spark, warehouse_root(spark, folder, f"load-{dt.datetime.now():%H%M%S%f}"))
    return full_load(spark, ingest.read_sources(spark, folder), store, DEFAULT_LOAD_TS, check_ts=AS_OF)


# ---------------------------------------------------------- reconciled layer
def _rdl(table: str, columns: list[str], money: str | None = None):
    """money: a total that the stored table holds with more digits than its declared type; NULL where it doesn't fit."""
    def query(spark: SparkSession, folder: str) -> DataFrame:
        stored = warehouse_for(spark, folder).rdl(table)
        return stored.select(*[F.col(c).try_cast("decimal(12,2)").alias(c) if c == money else c for c in columns])
    query.__name__ = f"rdl_{table}"
    query.__doc__ = f"The reconciled {table} table."
    return query


rdl_orders = _rdl("orders", R.ORDER_COLUMNS)
rdl_customers = _rdl("customers", R.CUSTOMER_COLUMNS)
rdl_products = _rdl("products", R.PRODUCT_COLUMNS)
rdl_order_items = _rdl("order_items", R.ITEM_COLUMNS)
rdl_payments = _rdl("payments", R.PAYMENT_COLUMNS, "rdl_total_order_value")
rdl_reviews = _rdl("reviews", R.REVIEW_COLUMNS)
rdl_sellers = _rdl("sellers", R.SELLER_COLUMNS, "rdl_total_revenue")
rdl_geolocation = _rdl("geolocation", R.GEO_COLUMNS)


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    geo = ingest.read_source(spark, folder, "geolocation", with_order=False)
    return _profile(geo, {"_zip": F.col("geolocation_zip_code_prefix"),
                          "_lat": R.round8(F.col("geolocation_lat"), 10),
                          "_lng": R.round8(F.col("geolocation_lng"), 11)})


def normalize_customers(spark: SparkSession, folder: str) -> DataFrame:
    c = warehouse_for(spark, folder).rdl("customers")
    return (c.filter(F.col("rdl_is_valid") & (F.col("rdl_processing_status") == C.STATUS_NEW))
            .select("customer_id", X.title_words(F.col("customer_city")).alias("customer_city"),
                    F.upper("customer_state").alias("customer_state"), "customer_zip_code_prefix",
                    F.col("rdl_data_quality_score").alias("data_quality_score")))


# -------------------------------------------------------------------- star
def _dw(table: str, columns: list[str]):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return warehouse_for(spark, folder).dw(table).select(*columns)
    query.__name__ = table
    query.__doc__ = f"The stored {table} table."
    return query


dim_geography = _dw("dim_geography", star.GEOGRAPHY_COLUMNS)
dim_customer = _dw("dim_customer", star.CUSTOMER_COLUMNS)
dim_product = _dw("dim_product", star.PRODUCT_COLUMNS)
dim_seller = _dw("dim_seller", star.SELLER_COLUMNS)
dim_time = _dw("dim_time", star.TIME_COLUMNS)
dim_payment = _dw("dim_payment", star.PAYMENT_COLUMNS)
fact_sales = _dw("fact_sales", star.FACT_OUTPUT_COLUMNS)
mv_geographic_sales = _dw("mv_geographic_sales", ["customer_state", "seller_state", "total_sales", "avg_distance",
                                                  "cross_state_sales", "total_revenue", "avg_freight"])
mv_category_performance = _dw("mv_category_performance", ["product_category_name", "product_category_name_english",
                                                          "total_sales", "total_revenue", "avg_rating"])


def fact_sales_item_grain(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact at one row per order line."""
    return warehouse_for(spark, folder).dw("fact_sales_items").select(*star.ITEM_FACT_COLUMNS)


def pending_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return star.pending_sales(wh.rdl_tables(), wh.dims())


# -------------------------------------------------------------------- olap
def _olap(fn):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return fn(warehouse_for(spark, folder))
    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


rollup_month = _olap(olap.rollup_month)
rollup_quarter = _olap(olap.rollup_quarter)
rollup_year = _olap(olap.rollup_year)
drilldown_state = _olap(olap.drilldown_state)
drilldown_city = _olap(olap.drilldown_city)
slice_season = _olap(olap.slice_season)
dice_category_payment = _olap(olap.dice_category_payment)
pivot_category_month = _olap(olap.pivot_category_month)
rank_sellers = _olap(olap.rank_sellers)
cross_state_sales = _olap(olap.cross_state_sales)
monthly_growth = _olap(olap.monthly_growth)
basket_size = _olap(olap.basket_size)
weekend_vs_weekday = _olap(olap.weekend_vs_weekday)


# ----------------------------------------------------------------- quality
def quality_metrics_log(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).store.read("data_quality_log")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(warehouse_for(spark, folder).rdl_tables(), AS_OF)


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete every source column of the reconciled tables is."""
    return quality.column_completeness(warehouse_for(spark, folder).rdl_tables())


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_summary(warehouse_for(spark, folder).rdl_tables())


def geocoding_status(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.geocoding_status(wh.rdl("customers"), wh.rdl("sellers"))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """Quality log of the shared full load, whose checks are stamped at AS_OF."""
    return warehouse_for(spark, folder).store.read("data_quality_log")


def dq_log_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_log_stats(_log(spark, folder), AS_OF)


def dq_log_by_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_log_by_check(_log(spark, folder), AS_OF)


def dq_top_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_top_tables(_log(spark, folder))


def layer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.layer_funnel(ingest.read_source(spark, folder, "orders"),
                                ingest.read_source(spark, folder, "customers"), wh.rdl_tables(),
                                wh.dw("fact_sales"), wh.dw("dim_customer"))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    tables = [("rdl", t, wh.rdl(t)) for t in RDL_TABLES]
    tables += [("dw", t, wh.dw(t)) for t in ["dim_geography", "dim_customer", "dim_product", "dim_seller",
                                             "dim_time", "dim_payment", "fact_sales"]]
    return quality.table_counts(tables)


def geography_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.geography_reconciliation(wh.rdl("geolocation"), wh.dw("dim_geography"))


def geography_coverage(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.geography_coverage(wh.dw("dim_customer"), wh.dw("dim_seller"))


def etl_audit(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).store.read("mv_etl_audit").orderBy(F.col("start_timestamp").desc())


# --------------------------------------------------------------- streaming
def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    root = warehouse_root(spark, folder, f"stream-{name}-{dt.datetime.now():%H%M%S%f}")
    return f"{root}/table", f"{root}/checkpoint"


def _order_files(folder: str) -> str:
    # A glob, so the stream also picks up further order files landing in the folder.
    return f"{folder.rstrip('/')}/{ingest.schemas.SOURCES['orders'][0]}*.parquet"


def stream_orders_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    from armazem.streaming import orders as S
    table, ck = _stream_dirs(spark, folder, "reconcile")
    S.start_reconcile(S.order_stream(spark, _order_files(folder)), table, ck)
    return S.read_reconciled(spark, table).select("order_id", "order_status", "rdl_validation_errors",
                                                  "rdl_is_valid", "rdl_delivery_delay_days",
                                                  "rdl_approval_delay_hours")


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    from armazem.streaming import orders as S
    table, ck = _stream_dirs(spark, folder, "hourly")
    S.start_snapshot(S.hourly_counts(S.order_stream(spark, _order_files(folder))), table, ck)
    return spark.read.parquet(table).orderBy("window_start")


def stream_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    from armazem.streaming import orders as S
    table, ck = _stream_dirs(spark, folder, "rules")
    S.start_snapshot(S.rule_counts(S.order_stream(spark, _order_files(folder))), table, ck)
    return spark.read.parquet(table)


# ------------------------------------------------------------- incremental
INCREMENTAL_TEST_MARK = dt.datetime(2018, 6, 1, 0, 0, 0)


def incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders strictly later than the test mark by parsed purchase time."""
    from armazem.operators.incremental import incremental_filter as keep_later
    raw = ingest.read_source(spark, folder, "orders")
    return keep_later(raw, X.parse_time_text(F.col("order_purchase_timestamp")), INCREMENTAL_TEST_MARK)


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Mark valid delivered orders processed in a new version of the reconciled orders table.

    The new version is written to a store of its own that starts from the
    shared load's table, so the shared warehouse keeps its pending rows.
    """
    from armazem.operators.incremental import mark_table
    wh = warehouse_for(spark, folder)
    store = TableStore(spark, warehouse_root(spark, folder, f"mark-{dt.datetime.now():%H%M%S%f}"))
    store.paths["rdl_orders"] = wh.store.paths["rdl_orders"]
    n = mark_table(store, "rdl_orders", F.col("rdl_is_valid") & (F.col("order_status") == "delivered"))
    return spark.createDataFrame([("orders", n)], "table_name string, rows_marked bigint")


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    from armazem.operators.constraints import constraint_audit as audit
    wh = warehouse_for(spark, folder)
    tables = {f"rdl_{t}": wh.rdl(t) for t in RDL_TABLES}
    tables.update({t: wh.dw(t) for t in ["dim_geography", "dim_customer", "dim_product", "dim_seller", "dim_time",
                                         "dim_payment", "fact_sales"]})
    return audit(tables)


# --------------------------------------------------------------- analytics
def _analytics(build):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return build(warehouse_for(spark, folder))
    query.__doc__ = build.__doc__
    return query


def _a():
    from armazem.plans import analytics as A
    return A


seller_scorecard = _analytics(lambda wh: _a().seller_scorecard(wh.rdl("orders"), wh.rdl("order_items"),
                                                                wh.rdl("reviews"), wh.rdl("sellers")))
delivery_performance_by_state = _analytics(lambda wh: _a().delivery_performance_by_state(wh.rdl("orders"),
                                                                                          wh.rdl("customers")))
customer_repeat_purchases = _analytics(lambda wh: _a().customer_repeat_purchases(wh.rdl("orders"),
                                                                                  wh.rdl("customers"),
                                                                                  wh.rdl("order_items")))
customer_segments = _analytics(lambda wh: _a().customer_segments(_a().customer_repeat_purchases(
    wh.rdl("orders"), wh.rdl("customers"), wh.rdl("order_items"))))
cohort_retention = _analytics(lambda wh: _a().cohort_retention(wh.rdl("orders"), wh.rdl("customers")))
review_score_by_delay = _analytics(lambda wh: _a().review_score_by_delay(wh.rdl("reviews"), wh.rdl("orders")))
payment_mix_by_month = _analytics(lambda wh: _a().payment_mix_by_month(wh.rdl("payments"), wh.rdl("orders")))
category_review_quality = _analytics(lambda wh: _a().category_review_quality(wh.rdl("order_items"),
                                                                              wh.rdl("reviews"), wh.rdl("products")))
order_lifecycle_durations = _analytics(lambda wh: _a().order_lifecycle_durations(wh.rdl("orders")))
approx_people_by_state = _analytics(lambda wh: _a().approx_people_by_state(wh.rdl("orders"), wh.rdl("customers")))
approx_delivery_quantiles = _analytics(lambda wh: _a().approx_delivery_quantiles(wh.rdl("orders")))


payment_reconciliation = _analytics(lambda wh: _a().payment_reconciliation(wh.rdl("orders"), wh.rdl("order_items"), wh.rdl("payments")))
person_address_history = _analytics(lambda wh: _a().person_address_history(wh.rdl("orders"), wh.rdl("customers")))
products_bought_together = _analytics(lambda wh: _a().products_bought_together(wh.rdl("order_items")))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    from armazem.plans import analytics as A
    return A.heavy_sellers(ingest.read_source(spark, folder, "order_items"))


# -------------------------------------------------------------------- text
def _held_out(review_id) -> "F.Column":
    return review_id.endswith("e") | review_id.endswith("f")


def review_sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Learn sentiment from review scores (held-out ids unseen) and fill the reviews' sentiment column."""
    from armazem.operators import text as T
    wh = warehouse_for(spark, folder)
    reviews = wh.rdl("reviews")
    store = TableStore(spark, warehouse_root(spark, folder, f"sentiment-{dt.datetime.now():%H%M%S%f}"))
    model = T.train_sentiment(reviews.filter(~_held_out(F.col("review_id"))), f"{store.root}/model")
    scored = T.with_sentiment(model, reviews)
    store.write("rdl_reviews", scored.withColumn("rdl_sentiment_score", X.to_decimal(F.col("sentiment_score"), 3, 2)).select(*R.REVIEW_COLUMNS))
    return scored.filter(T.has_message()).select("review_id", "sentiment_score")


def review_topic_category(spark: SparkSession, folder: str) -> DataFrame:
    """Learn review topics from the reviews that readers sorted, and write every review's topic into a new version of
    the reconciled reviews; a review without a message has none."""
    from armazem.operators import text as T
    reviews = warehouse_for(spark, folder).rdl("reviews")
    store = TableStore(spark, warehouse_root(spark, folder, f"topics-{dt.datetime.now():%H%M%S%f}"))
    model, names = T.train_topics(reviews, ingest.read_source(spark, folder, "topics"), f"{store.root}/model")
    store.write("rdl_reviews", T.with_topics(model, names, reviews).select(*R.REVIEW_COLUMNS))
    return store.read("rdl_reviews").select("review_id", "rdl_review_category")


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Fill both category levels and write them into a new version of the reconciled products table."""
    from armazem.operators import text as T
    products = warehouse_for(spark, folder).rdl("products")
    store = TableStore(spark, warehouse_root(spark, folder, f"levels-{dt.datetime.now():%H%M%S%f}"))
    levels = T.category_hierarchy(products, ingest.read_source(spark, folder, "taxonomy"))
    store.write("rdl_products", products.join(levels, "product_id", "left"))
    return store.read("rdl_products").select("product_id", "rdl_category_hierarchy_1", "rdl_category_hierarchy_2")


def item_profit_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each line's profit estimate and write it into a new version of the reconciled lines."""
    wh = warehouse_for(spark, folder)
    store = TableStore(spark, warehouse_root(spark, folder, f"profit-{dt.datetime.now():%H%M%S%f}"))
    store.write("rdl_order_items", R.with_profit_estimate(wh.rdl("order_items"), wh.rdl("orders"), ingest.read_source(spark, folder, "costs")))
    return store.read("rdl_order_items").select("order_id", "order_item_id", "rdl_item_profit_estimate")


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of a late delivery of every order, learnt from past ones (held-out ids unseen)."""
    from armazem.operators import lateness
    wh = warehouse_for(spark, folder)
    features = lateness.purchase_features(wh.rdl("orders"), wh.rdl("order_items"), wh.rdl("customers"), wh.rdl("sellers"))
    return lateness.late_delivery_risk(features, _held_out(F.col("order_id")))
