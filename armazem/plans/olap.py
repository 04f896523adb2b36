"""OLAP reports over the sales fact at its order-fan-out grain.

Counts are fact rows (a line counts once per payment and review of its
order) and revenue is the sum of price without freight. Year-filtered
reports also filter the fact's own purchase date, so the predicate reaches
the Parquet scan, where row groups (written sorted by date) are skipped.
Dates come from the broadcast date dimension (a bounded domain); customer,
product and seller attributes are stored on each sale, so no report joins a
dimension that grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions import expressions as X
from armazem.operators import star
from armazem.plans.warehouse import Warehouse

MAIN_STATES = ["SP", "RJ", "MG"]


def _n() -> Column:
    return F.count(F.lit(1))


def _revenue(name: str = "total_sales") -> Column:
    return F.sum("price").cast("decimal(20,2)").alias(name)


def _mean_price(name: str) -> Column:
    return X.mean_of(F.col("price")).alias(name)


def _months(lo_year: int, lo_month: int, hi_year: int, hi_month: int) -> Column:
    """Date range on the fact: month directories are pruned, row groups skipped by date."""
    last = (dt.date(hi_year + (hi_month == 12), hi_month % 12 + 1, 1) - dt.timedelta(days=1))
    return star.month_filter(lo_year, lo_month, hi_year, hi_month) & F.col("purchase_date").between(
        F.lit(dt.date(lo_year, lo_month, 1)), F.lit(last))


def _year_range(year: int) -> Column:
    return _months(year, 1, year, 12)


def _with_time(fact: DataFrame, wh: Warehouse, *cols: str) -> DataFrame:
    t = wh.dw("dim_time").select("time_key", *cols)
    return fact.join(F.broadcast(t), "time_key")


def rollup_month(wh: Warehouse, year: int = 2017) -> DataFrame:
    f = _with_time(wh.dw("fact_sales").filter(_year_range(year)), wh, "year", "quarter", "month_num", "month_name")
    return (f.filter(F.col("year") == year)
            .groupBy("year", "quarter", "month_num", "month_name")
            .agg(_n().alias("num_sales"), _revenue(), _mean_price("avg_price"))
            .orderBy("month_num").drop("month_num"))


def rollup_quarter(wh: Warehouse, year: int = 2017) -> DataFrame:
    f = _with_time(wh.dw("fact_sales").filter(_year_range(year)), wh, "year", "quarter")
    return (f.filter(F.col("year") == year).groupBy("year", "quarter")
            .agg(_n().alias("num_sales"), _revenue(), _mean_price("avg_price")).orderBy("quarter"))


def rollup_year(wh: Warehouse) -> DataFrame:
    f = _with_time(wh.dw("fact_sales"), wh, "year")
    return (f.groupBy("year").agg(_n().alias("num_sales"), _revenue(), _mean_price("avg_price"))
            .orderBy("year"))


def drilldown_state(wh: Warehouse, states: list[str] = MAIN_STATES) -> DataFrame:
    f = wh.dw("fact_sales").filter(F.col("customer_state").isin(states))
    return (f.groupBy(F.col("customer_state").alias("state"))
            .agg(_n().alias("num_sales"), _revenue(), F.count_distinct("customer_key").alias("num_customers"))
            .orderBy(F.col("total_sales").desc(), F.col("state").asc()))


def drilldown_city(wh: Warehouse, state: str = "SP", k: int = 10) -> DataFrame:
    f = wh.dw("fact_sales").filter(F.col("customer_state") == state)
    return (f.groupBy(F.col("customer_city").alias("city"))
            .agg(_n().alias("num_sales"), _revenue(), F.count_distinct("customer_key").alias("num_customers"))
            .orderBy(F.col("total_sales").desc(), F.col("city").asc_nulls_last()).limit(k)
            .select(F.lit(state).alias("state"), "city", "num_sales", "total_sales", "num_customers"))


def _with_category(fact: DataFrame, wh: Warehouse, non_null: bool = True) -> DataFrame:
    """Sales with their English category (stored on each sale from the product dimension)."""
    f = fact.withColumnRenamed("product_category_name_english", "category")
    return f.filter(F.col("category").isNotNull()) if non_null else f


def slice_season(wh: Warehouse, year: int = 2017, season: str = "Verão") -> DataFrame:
    f = _with_time(wh.dw("fact_sales").filter(_year_range(year)), wh, "year", "season_brazil", "month_num",
                   "month_name")
    f = _with_category(f.filter((F.col("year") == year) & (F.col("season_brazil") == season)), wh)
    return (f.groupBy("category", "month_num", "month_name")
            .agg(_n().alias("num_sales"), _revenue("total_revenue"),
                 X.mean_of(F.col("review_score")).alias("avg_rating"))
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc(), F.col("month_num").asc())
            .drop("month_num"))


def top_categories_by_products(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k non-null English categories with the most products (not sales), ties by name."""
    return (wh.dw("dim_product").filter(F.col("product_category_name_english").isNotNull())
            .groupBy(F.col("product_category_name_english").alias("category")).agg(_n().alias("_products"))
            .orderBy(F.col("_products").desc(), F.col("category").asc()).limit(k).select("category"))


def dice_category_payment(wh: Warehouse, payment_types: list[str] = ("credit_card", "boleto"),
                          years: list[int] = (2017, 2018), k: int = 3) -> DataFrame:
    lo, hi = min(years), max(years)
    fact = wh.dw("fact_sales").filter(F.col("payment_type").isin(list(payment_types)) & _months(lo, 1, hi, 12))
    f = _with_category(fact, wh).join(F.broadcast(top_categories_by_products(wh, k)), "category", "left_semi")
    f = _with_time(f, wh, "year", "quarter").filter(F.col("year").isin(list(years)))
    return (f.groupBy("category", "payment_type", "quarter", "year")
            .agg(_n().alias("num_sales"), F.sum("price").cast("decimal(20,2)").alias("total"),
                 X.to_decimal(F.sum("price") / F.count(F.lit(1)), 12, 2).alias("avg_price"))
            .orderBy("category", "year", "quarter", "payment_type"))


MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun"]


def pivot_category_month(wh: Warehouse, year: int = 2017, k: int = 10) -> DataFrame:
    fact = wh.dw("fact_sales").filter(_months(year, 1, year, 6))
    f = _with_time(_with_category(fact, wh), wh, "year", "month_num").filter(
        (F.col("year") == year) & F.col("month_num").between(1, 6))
    months = [F.sum(F.when(F.col("month_num") == i + 1, F.col("price")).otherwise(F.lit(0)))
              .cast("decimal(20,2)").alias(m) for i, m in enumerate(MONTH_COLUMNS)]
    out = f.groupBy("category").agg(*months)
    total = sum((F.col(m) for m in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0])).cast("decimal(20,2)")
    return (out.withColumn("half_year_total", total)
            .orderBy(F.col("half_year_total").desc(), F.col("category").asc()).limit(k))


def rank_sellers(wh: Warehouse, states: list[str] = MAIN_STATES, limit: int = 15,
                 per_state: int | None = None) -> DataFrame:
    per_seller = (wh.dw("fact_sales").filter(F.col("seller_state").isin(states))
                  .groupBy(F.col("seller_state").alias("state"), "seller_id")
                  .agg(_n().alias("num_sales"), _revenue(), X.mean_of(F.col("review_score")).alias("avg_rating")))
    # A row ranked above `limit` has at least `limit` rows of its state before it, so it can never be
    # among the first `limit` rows; the rank filter lets Spark keep only the top ranks per state in each
    # task before the window's shuffle, so a state with most sellers never lands whole in one task.
    keep = min(limit, per_state) if per_state is not None else limit
    ranked = per_seller.withColumn(
        "rank_in_state", F.rank().over(Window.partitionBy("state").orderBy(F.col("total_sales").desc()))
    ).filter(F.col("rank_in_state") <= keep)
    return ranked.orderBy("state", "rank_in_state", "seller_id").limit(limit)


def cross_state_sales(wh: Warehouse) -> DataFrame:
    def mean2(c):
        return X.to_decimal(F.try_divide(F.sum(c), F.count(c)), 12, 2)
    f = wh.dw("fact_sales")
    return (f.groupBy(F.when(F.col("is_cross_state_sale"), "Interstate").otherwise("Local").alias("sale_type"))
            .agg(_n().alias("num_sales"), mean2("freight_value").alias("avg_freight"),
                 mean2("freight_percentage").alias("avg_freight_percentage"),
                 F.sum("price").cast("decimal(20,2)").alias("total_revenue"))
            .orderBy(F.col("num_sales").desc(), F.col("sale_type").asc()))


def monthly_growth(wh: Warehouse) -> DataFrame:
    f = _with_time(wh.dw("fact_sales").select("time_key", "price"), wh, "year", "month_num", "month_name")
    monthly = f.groupBy("year", "month_num", "month_name").agg(_n().alias("num_sales"), _revenue())
    # One row per observed month: the un-partitioned window covers a few dozen rows.
    w = Window.orderBy("year", "month_num")
    prev = F.lag("total_sales", 1).over(w)
    return (monthly.withColumn("prev_month_sales", prev.cast("decimal(20,2)"))
            .withColumn("growth_pct", F.when(F.col("prev_month_sales") != 0, X.to_decimal(
                (F.col("total_sales") - F.col("prev_month_sales")) * 100 / F.col("prev_month_sales"), 12, 2)))
            .orderBy("year", "month_num").drop("month_num"))


def basket_size(wh: Warehouse) -> DataFrame:
    per_order = (wh.dw("fact_sales").groupBy("order_id")
                 .agg(F.count_distinct("product_id").alias("_products"), F.sum("price").alias("_value"),
                      X.mean_of(F.col("price")).alias("_mean_price")))
    n = F.col("_products")
    bucket = (F.when(n == 1, C.BASKET_ONE).when(n.between(2, 3), C.BASKET_FEW)
              .when(n.between(4, 5), C.BASKET_SOME).otherwise(C.BASKET_MANY))
    return (per_order.groupBy(bucket.alias("basket"))
            .agg(_n().alias("num_orders"), X.mean_of(F.col("_value")).alias("avg_order_value"),
                 F.avg("_mean_price").alias("avg_price"))
            .orderBy(F.col("num_orders").desc(), F.col("basket").asc()))


def weekend_vs_weekday(wh: Warehouse) -> DataFrame:
    f = _with_time(wh.dw("fact_sales").select("time_key", "price", "review_score", "customer_key"), wh,
                   "is_weekend")
    return (f.groupBy(F.when(F.col("is_weekend"), C.DAY_WEEKEND).otherwise(C.DAY_WEEKDAY).alias("day_type"))
            .agg(_n().alias("num_sales"), _revenue(), _mean_price("avg_ticket"),
                 X.mean_of(F.col("review_score")).alias("avg_satisfaction"),
                 F.count_distinct("customer_key").alias("unique_customers"))
            .orderBy(F.col("total_sales").desc(), F.col("day_type").asc()))
