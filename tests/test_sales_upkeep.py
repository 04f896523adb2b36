"""Batch loads that correct what earlier ones brought to the sales facts; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from armazem.operators import star
from armazem.operators.incremental import LEDGER, pending_rows
from armazem.plans.incremental import load_batch
from armazem.plans.warehouse import TableStore, Warehouse, full_load
from tests.minisources import mini_sources
from tests.test_late_rows import T2, new_store


def files(store, month):
    """The files of the sales fact that hold a month."""
    return {r[0] for r in store.read("fact_sales").filter(F.col(star.FACT_PARTITION) == month).select(F.input_file_name()).distinct().collect()}


def per_order(store, fact="fact_sales"):
    return {(r.order_id, r[star.FACT_PARTITION]): r["count"] for r in store.read(fact).groupBy("order_id", star.FACT_PARTITION).count().collect()}


def test_an_order_that_moves_to_another_month_is_counted_once(spark):
    sources, store = mini_sources(spark), new_store(spark, "moved")
    full_load(spark, sources, store)
    assert Warehouse(store).rdl("orders").filter("rdl_processing_status = 'new'").count() == 4
    march, keys = files(store, 201703), {r.sales_key for r in store.read("fact_sales").filter("order_id = 'o1'").collect()}
    assert per_order(store) == {("o1", 201701): 8, ("o3", 201703): 2} and march

    moved = F.when(F.col("order_id") == "o1", "2017-12-05 10:00:00").otherwise(F.col("order_purchase_timestamp"))
    changed = sources["orders"].withColumns({"order_purchase_timestamp": moved, "order_approved_at": F.lit(None).cast("string")})
    load_batch(store, {"orders": changed.filter("order_id = 'o1'")}, T2, update=("orders",))
    # January holds nothing else and is empty now; March is untouched.
    assert per_order(store) == {("o1", 201712): 8, ("o3", 201703): 2} and files(store, 201703) == march
    assert per_order(store, "fact_sales_items") == {("o1", 201712): 2, ("o3", 201703): 2}
    assert {r.sales_key for r in store.read("fact_sales").filter("order_id = 'o1'").collect()} == keys

    # The ledger alone says that the rows are processed; another process sees the same.
    again = TableStore.open(spark, store.root)
    assert again.read("rdl_orders").filter("rdl_processing_status = 'new'").count() == 4
    assert Warehouse(again).rdl("orders").filter("rdl_processing_status = 'new'").count() == 0
    assert pending_rows(again, "rdl_orders").count() == 0 and again.read(LEDGER).filter("not processed").count() == 0
    log = again.read("data_quality_log").filter(F.col("check_timestamp") == F.lit("2020-02-01").cast("timestamp_ntz"))
    assert log.count() == 11


def test_a_load_that_fails_leaves_its_records(spark):
    sources, store = mini_sources(spark), new_store(spark, "failing")
    sources["products"] = sources["products"].withColumn("product_id", F.raise_error(F.lit("unreadable")).cast("string"))
    try:
        load_batch(store, sources, dt.datetime(2020, 1, 1))
    except Exception as exc:
        assert "unreadable" in str(exc)
    failed = TableStore.open(spark, store.root).read("etl_process_log").filter("status = 'failed'").collect()
    assert [r.process_name for r in failed] == ["products"]
