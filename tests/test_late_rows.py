"""Rows that arrive later than what they belong to; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from armazem.functions import expressions as X
from armazem.functions.expressions import ratio_pct
from armazem.operators import star
from armazem.operators.incremental import LEDGER, new_rows
from armazem.plans.incremental import load_pending_to_star, reconcile_batch
from armazem.plans.warehouse import StepLog, TableStore, full_load
from armazem.sources.ingest import read_sources
from armazem.sources.storage import scratch_root
from tests.minisources import mini_sources

T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
LATE = {
    "review": {"reviews": "review_id = 'r2'"},
    "only review": {"reviews": "order_id = 'o1'"},
    "product": {"products": "product_id = 'p1'"},
    "lines": {"order_items": "order_id != 'o3'"},
    "seller and customer": {"sellers": "true", "customers": "customer_id = 'c1'"},
}


def new_store(spark, name):
    return TableStore(spark, f"{scratch_root(spark)}/{name}-{dt.datetime.now():%H%M%S%f}")


def content(store):
    fact = store.read("fact_sales").select(*star.NATURAL_KEYS["fact_sales"], "price", "payment_value").collect()
    sellers = store.read("rdl_sellers").select("seller_id", "rdl_total_orders", "rdl_total_revenue", "rdl_avg_rating").collect()
    paid = store.read("rdl_payments").select("order_id", "payment_sequential", "rdl_total_order_value").collect()
    return [sorted(map(str, rows)) for rows in (fact, sellers, paid)]


@pytest.fixture(scope="module")
def whole(spark):
    store = new_store(spark, "whole")
    full_load(spark, mini_sources(spark), store)
    return content(store)


@pytest.mark.parametrize("late", LATE)
def test_late_rows_end_as_a_full_load(spark, whole, late):
    sources, store = mini_sources(spark), new_store(spark, "late")
    first = {n: df.filter(f"not ({LATE[late].get(n, 'false')})") for n, df in sources.items()}
    second = {n: df.filter(LATE[late].get(n, 'false')) for n, df in sources.items()}
    reconcile_batch(store, first, T1, log=StepLog())
    load_pending_to_star(store)
    reconcile_batch(store, second, T2, log=StepLog())
    before = dict(store.paths)
    load_pending_to_star(store)
    assert content(store) == whole
    # Stopped between the append and the marking: the ledger still says that the rows are new.
    store.paths[LEDGER] = before[LEDGER]
    load_pending_to_star(store)
    assert content(store) == whole
    keys = store.read("fact_sales")
    assert keys.select("sales_key").distinct().count() == keys.count()


def test_percentages_are_rounded_once(spark):
    got = spark.createDataFrame([(10002, 20002), (1, 8), (0, 0), (3, 3)], "a long, b long").select(ratio_pct(F.col("a"), F.col("b"))).collect()
    assert [str(r[0]) for r in got] == ["50.00", "12.50", "None", "100.00"]


def test_one_busy_date_fills_several_tasks(spark):
    rows = spark.range(20000).select(F.lit(dt.date(2017, 11, 24)).alias("purchase_date"), F.col("id").cast("string").alias("order_id"))
    laid = star.fact_layout(rows.repartition(4))
    stored = new_store(spark, "busy")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored.write("fact", laid.withColumn("task", F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = stored.read("fact").agg(F.count_distinct("task"), F.count_distinct("sales_key")).first()
    assert got[0] > 1 and got[1] == 20000


def test_absent_sources_and_failed_loads(spark, data_root):
    assert read_sources(spark, "file:///no/such/folder") == {}
    found = read_sources(spark, f"file://{data_root}/sf0.001", names=["orders", "sellers"])
    assert set(found) == {"orders", "sellers"}
    sources, store = mini_sources(spark), new_store(spark, "absent")
    del sources["geolocation"], sources["reviews"]
    full_load(spark, sources, store)
    assert store.has("dim_seller") and not store.has("fact_sales")

    broken, failed = mini_sources(spark), new_store(spark, "failed")
    broken["products"] = broken["products"].withColumn("product_id", F.raise_error(F.lit("x" * 3000)).cast("string"))
    with pytest.raises(Exception):
        full_load(spark, broken, failed)
    log = TableStore.open(spark, failed.root).read("etl_process_log").filter("status = 'failed'").first()
    assert log.process_name == "products" and "x" * 3000 in log.error_message


def test_sales_of_new_orders_are_not_compared_with_stored_ones(spark, whole):
    sources, store = mini_sources(spark), new_store(spark, "new-orders")
    for own, ts in (("order_id != 'o1'", T1), ("order_id = 'o1'", T2)):
        batch = {n: df.filter(own) if "order_id" in df.columns else df for n, df in sources.items()}
        reconcile_batch(store, batch, ts, log=StepLog())
        load_pending_to_star(store)
    assert content(store) == whole
    assert store.read("fact_sales_changes").isEmpty()


def test_ids_are_short_on_the_way_through_a_join(spark, capsys):
    # Made-up ids: digits, capitals, other text, none.
    known = spark.createDataFrame([("00ff", 1), ("00FF", 2), ("pedido-1", 3), (None, 4)], "order_id string, n int")
    wanted = spark.createDataFrame([("00ff",), ("pedido-1",), ("ff",), (None,)], "order_id string")
    kept = X.join_by_id(known, wanted.hint("merge"), ["order_id"], "left_semi")
    assert {tuple(r) for r in kept.collect()} == {("00ff", 1), ("pedido-1", 3)}
    assert {tuple(r) for r in new_rows(known, wanted, ["order_id"]).collect()} == {("00FF", 2)}
    for df in (kept, new_rows(known, wanted.hint("merge"), ["order_id"])):
        df.explain("formatted")
        assert "unhex" in capsys.readouterr().out and df.schema == known.schema


def test_short_ids_stay_as_they_are(spark):
    ids = spark.createDataFrame([("ab12",), ("order 7",), (None,)], "order_id string")
    once, twice = star.packed(ids), star.packed(star.packed(ids))
    assert [r.order_id for r in twice.collect()] == [r.order_id for r in once.collect()]
    assert [r.order_id for r in star.unpacked(twice).collect()] == ["ab12", "order 7", None]


def test_totals_of_first_payments_are_not_compared(spark):
    store = new_store(spark, "first")
    reconcile_batch(store, {"payments": mini_sources(spark)["payments"]}, T1)
    assert not store.has("payments_outdated")
    assert {r.order_id: float(r.rdl_total_order_value) for r in store.read("rdl_payments").collect()} == {"o1": 165.0, "o3": 165.0, "o4": 22.0}
