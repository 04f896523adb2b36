"""A tiny hand-built set of raw sources (made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from armazem.sources import schemas
from armazem.sources.ingest import SOURCE_ORDER


def _with_order(df):
    return df.withColumn(SOURCE_ORDER, F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"),
                                                F.monotonically_increasing_id().alias("row")))


def mini_sources(spark):
    t = dt.datetime
    orders = [
        ("o1", "c1", "delivered", "2017-01-15 10:00:00", "2017-01-15 11:00:00", None, "2017-01-20 10:00:00",
         "2017-01-25 00:00:00"),
        ("o2", "c2", "delivered", "2017-03-10 10:00:00", None, None, "2017-03-15 10:00:00", "2017-03-25 00:00:00"),
        ("o3", "c1", "delivered", "2017-03-12 10:00:00", None, None, "2017-03-30 10:00:00", "2017-03-25 00:00:00"),
        ("o4", "c2", "Delivered", "2018-02-01 10:00:00", None, None, None, "2018-03-01 00:00:00"),
    ]
    items = [("o1", 1, "p1", "s1", t(2017, 1, 20), D("100.00"), D("10.00")),
             ("o1", 2, "p2", "s1", t(2017, 1, 20), D("50.00"), D("5.00")),
             ("o2", 1, "p1", "s1", t(2017, 3, 12), D("30.00"), D("3.00")),
             ("o3", 1, "p1", "s1", t(2017, 3, 14), D("75.00"), D("7.50")),
             ("o3", 2, "p1", "s1", t(2017, 3, 14), D("75.00"), D("7.50")),
             ("o4", 1, "p2", "s1", t(2018, 2, 2), D("20.00"), D("2.00"))]
    payments = [("o1", 1, "credit_card", 1, D("150.00")), ("o1", 2, "voucher", None, D("15.00")),
                ("o3", 1, "boleto", 1, D("165.00")), ("o4", 1, "boleto", 1, D("22.00"))]
    reviews = [("r1", "o1", 5, None, "otimo", t(2017, 1, 21), t(2017, 1, 22)),
               ("r2", "o1", 3, None, None, t(2017, 1, 23), t(2017, 1, 24)),
               ("r4", "o4", 1, None, "ruim", t(2018, 2, 3), t(2018, 2, 4))]
    customers = [("c1", "u1", 1001, "sao paulo", "SP"), ("c2", "u2", 2002, "rio de janeiro", "RJ")]
    sellers = [("s1", 1001, "sao paulo", "SP")]
    products = [("p1", "cat_a", 10, 50, 1, 300, 10, 10, 10), ("p2", "cat_b", 10, 50, 1, 300, 10, 10, 10)]
    geo = [(1001, -23.5, -46.6, "sao paulo", "SP"), (2002, -22.9, -43.2, "rio de janeiro", "RJ")]
    names = [("cat_a", "a_en"), ("cat_b", "b_en")]
    return {
        "orders": spark.createDataFrame(orders, schemas.ORDERS),
        "order_items": spark.createDataFrame(items, schemas.ORDER_ITEMS),
        "payments": spark.createDataFrame(payments, schemas.PAYMENTS),
        "reviews": _with_order(spark.createDataFrame(reviews, schemas.REVIEWS)),
        "customers": spark.createDataFrame(customers, schemas.CUSTOMERS),
        "sellers": spark.createDataFrame(sellers, schemas.SELLERS),
        "products": spark.createDataFrame(products, schemas.PRODUCTS),
        "geolocation": _with_order(spark.createDataFrame(geo, schemas.GEOLOCATION)),
        "translation": spark.createDataFrame(names, schemas.TRANSLATION),
    }
