"""Changed orders, conformed sources, estimates and reports on hand-built rows; all rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from armazem.operators import lateness, reconcile as R
from armazem.operators.quality import column_completeness
from armazem.operators.text import category_hierarchy
from armazem.plans import analytics as A
from tests.minisources import mini_sources
from tests.test_late_rows import T1, content


def test_completeness_of_named_columns(spark):
    tables = {"sellers": spark.createDataFrame([("s1", ""), ("s2", None)], "seller_id string, seller_city string")}
    got = column_completeness(tables, {"sellers": ["seller_city", "seller_city"]}).collect()
    assert [tuple(r) for r in got] == [("sellers", "seller_city", 2, 1, 50.0)]
    assert column_completeness({"sellers": tables["sellers"].limit(0)}, {"sellers": ["seller_id"]}).first().completeness is None
    for wrong in ({"buyers": ["x"]}, {"sellers": ["x"]}):
        with pytest.raises(ValueError, match="buyers|'x'"):
            column_completeness(tables, wrong)


def test_profit_uses_the_cost_at_purchase(spark):
    sources = mini_sources(spark)
    day = dt.datetime
    costs = spark.createDataFrame([("p1", day(2017, 1, 1), D("60.00")), ("p1", day(2017, 3, 11), D("80.00")), ("p1", day(2017, 3, 11), D("80.00"))],
                                  "product_id string, valid_from timestamp_ntz, unit_cost decimal(10,2)")
    lines = R.with_profit_estimate(R.reconcile_order_items(sources["order_items"], T1), R.reconcile_orders(sources["orders"], T1), costs)
    got = {(r.order_id, r.order_item_id): r.rdl_item_profit_estimate for r in lines.collect()}
    assert got == {("o1", 1): D("40.00"), ("o1", 2): None, ("o2", 1): D("-30.00"), ("o3", 1): D("-5.00"), ("o3", 2): D("-5.00"), ("o4", 1): None}


def test_category_levels(spark):
    products = spark.createDataFrame([("1", " Auto_Som", "car audio"), ("2", "joias", "jewels"), ("3", "new", "new en"), ("4", None, None)],
                                     "product_id string, product_category_name string, rdl_category_english string")
    taxonomy = spark.createDataFrame([("auto_som ", "trade", "wrong"), ("auto_som", "trade", "vehicles"), ("joias", "fashion", None)],
                                     "product_category_name string, main_category string, subcategory string")
    got = sorted(tuple(r) for r in category_hierarchy(products, taxonomy).collect())
    assert got == [("1", "trade", "vehicles"), ("2", "fashion", "fashion"), ("3", "new en", "new en"), ("4", None, None)]


def test_addresses_that_return(spark):
    orders = spark.createDataFrame([(f"o{k}", f"c{k}", dt.datetime(2017, 1, 1 + k), k != 4) for k in range(5)],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, rdl_is_valid boolean")
    buyers = spark.createDataFrame([(f"c{k}", "u", z, "city", "SP") for k, z in enumerate([1, 1, 2, 1, 3])],
                                   "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string")
    got = sorted((r.period, r.customer_zip_code_prefix, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.orders)
                 for r in A.person_address_history(orders, buyers).collect())
    assert got == [(1, 1, 1, 3, False, 2), (2, 2, 3, 4, False, 1), (3, 1, 4, None, True, 1)]


def test_late_risk_separates_short_promises(spark):
    rows = [(f"o{k}", float(k % 40), 1.0, 10.0, 1.0, 0.0, 0.0, 0.0, float(k % 40 + k % 7 < 20)) for k in range(800)]
    features = spark.createDataFrame(rows, ["order_id", *lateness.FEATURES, "late"])
    risk = {r.order_id: r.late_risk for r in lateness.late_delivery_risk(features, F.col("order_id").endswith("9")).collect()}
    assert len(risk) == 800 and risk["o1"] > 0.9 and risk["o39"] < 0.1
    assert {r.late_risk for r in lateness.late_delivery_risk(features, F.lit(True)).collect()} == {0.5}
