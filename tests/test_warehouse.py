"""Full and incremental loads over a tiny hand-built source set."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from armazem.functions import expressions as X
from armazem.operators import star
from armazem.plans import olap
from armazem.plans.incremental import incremental_load
from armazem.plans.warehouse import TableStore, Warehouse, full_load
from armazem.sources.storage import scratch_root
from tests.minisources import mini_sources


def _store(spark, tag):
    return TableStore(spark, tempfile.mkdtemp(prefix=f"{tag}-", dir=scratch_root(spark).removeprefix("file:")))


@pytest.fixture(scope="module")
def wh(spark):
    store = _store(spark, "mini")
    counts = {(r.layer, r.table_name): r for r in full_load(spark, mini_sources(spark), store).collect()}
    assert counts[("rdl", "orders")].rows_written == 4
    return Warehouse(store)


def test_fact_fans_out_per_payment_and_review(wh):
    fact = wh.dw("fact_sales").collect()
    per_order = {}
    for r in fact:
        per_order[r.order_id] = per_order.get(r.order_id, 0) + 1
    # o1: 2 lines x 2 payments x 2 reviews; o2 has no payment; o3 has no review; o4's status differs in case.
    assert per_order == {"o1": 8, "o3": 2}
    assert all(r.review_score is None for r in fact if r.order_id == "o3")
    assert {r.payment_installments for r in fact if r.payment_type == "voucher"} == {None}
    assert len({r.sales_key for r in fact}) == len(fact)
    local = [r for r in fact if r.order_id == "o1"][0]
    assert local.is_cross_state_sale is False and local.shipping_type == "Local"
    assert local.customer_seller_distance_km == Decimal("0.00")


def test_item_grain_one_row_per_line(wh):
    rows = star.fact_sales_item_grain(wh.rdl_tables(), wh.dims()).collect()
    got = {(r.order_id, r.order_item_id): r for r in rows}
    assert set(got) == {("o1", 1), ("o1", 2), ("o3", 1), ("o3", 2)}
    assert got[("o1", 1)].payment_type == "credit_card" and got[("o1", 1)].payment_value == Decimal("165.00")
    assert got[("o1", 1)].review_id == "r2"          # latest creation date


def test_basket_and_growth(wh):
    baskets = {r.basket: r.num_orders for r in olap.basket_size(wh).collect()}
    assert baskets == {"1 prodotto": 1, "2-3 prodotti": 1}    # o3 holds one product twice
    growth = olap.monthly_growth(wh).collect()
    assert [r.month_name for r in growth] == ["January", "March"]
    assert growth[0].growth_pct is None
    jan, mar = growth[0].total_sales, growth[1].total_sales
    assert jan == Decimal("600.00") and mar == Decimal("150.00")
    assert growth[1].growth_pct == Decimal("-75.00")


def test_tied_sellers_share_a_rank(spark):
    sources = mini_sources(spark)
    sellers = [(f"s{k}", 1001, "sao paulo", "SP") for k in range(1, 4)]
    sources["sellers"] = spark.createDataFrame(sellers, sources["sellers"].schema)
    # Lines of o3 (75.00 each, one payment) go to s2 and s3, so both sell for less than s1.
    seller = F.when(F.col("order_id") == "o3", F.concat(F.lit("s"), F.col("order_item_id") + 1)).otherwise("s1")
    sources["order_items"] = sources["order_items"].withColumn("seller_id", seller)
    store = _store(spark, "ties")
    full_load(spark, sources, store)
    rows = [r.asDict() for r in olap.rank_sellers(Warehouse(store)).collect()]
    ranks = [next(v for k, v in r.items() if "rank" in k) for r in rows]
    assert ranks == [1, 2, 2]


def test_two_batches_equal_one_full_load(spark, wh):
    src = mini_sources(spark)
    early = F.col("order_purchase_timestamp") < "2017-03-01"
    first = src["orders"].filter(early).select("order_id")
    b1, b2 = dict(src), dict(src)
    b1["orders"], b2["orders"] = src["orders"].filter(early), src["orders"].filter(~early)
    for n in ["order_items", "payments", "reviews"]:
        b1[n] = src[n].join(first, "order_id", "left_semi")
        b2[n] = src[n].join(first, "order_id", "left_anti")
    store = _store(spark, "inc")
    out = {r.table_name: r for r in incremental_load(
        spark, [(b1, dt.datetime(2020, 1, 1)), (b2, dt.datetime(2020, 2, 1))], store).collect()}
    assert out["fact_sales"].rows_after_batch_1 == 8 and out["fact_sales"].rows_after_batch_2 == 10
    inc = Warehouse(store)
    for table, cols in [("fact_sales", star.NATURAL_KEYS["fact_sales"] + ["price", "payment_value"]),
                        ("dim_time", ["full_date", "day_name"]), ("dim_customer", ["customer_id", "customer_city"])]:
        assert sorted(inc.dw(table).select(*cols).collect()) == sorted(wh.dw(table).select(*cols).collect())
    # Every reconciled row is processed, and a rerun of batch 2 appends nothing.
    assert inc.rdl("orders").filter(F.col("rdl_processing_status") != "processed").count() == 0
    again = {r.table_name: r for r in incremental_load(spark, [(b2, dt.datetime(2020, 3, 1))], store).collect()}
    assert again["fact_sales"].rows_after_batch_1 == 10
    keys = inc.dw("dim_customer").select("customer_key").collect()
    assert len(keys) == len(set(keys))


def test_rerun_replaces_tables(spark):
    store = _store(spark, "rerun")
    first = sorted(full_load(spark, mini_sources(spark), store).collect())
    fact_once = sorted(Warehouse(store).dw("fact_sales").drop("sales_key").collect())
    second = sorted(full_load(spark, mini_sources(spark), store).collect())
    assert first == second
    assert sorted(Warehouse(store).dw("fact_sales").drop("sales_key").collect()) == fact_once
    log = store.read("etl_process_log")
    assert log.filter(F.col("status") != "success").count() == 0
    assert log.filter(F.col("end_timestamp") < F.col("start_timestamp")).count() == 0


def test_topics_are_learnt(spark):
    """The messages are made up."""
    from armazem.operators import text as T
    said = {"delivery": "chegou com atraso", "quality": "material de boa qualidade", "price": "preço muito caro"}
    rows = [(f"{t}{k}", f"{m} {k}") for t, m in said.items() for k in range(20)] + [("blank", " "), ("none", None)]
    reviews = spark.createDataFrame(rows, "review_id string, review_comment_message string")
    topics = spark.createDataFrame([(f"{t}{k}", t) for t in said for k in range(10)], "review_id string, topic string")
    model, names = T.train_topics(reviews, topics, f"{_store(spark, 'topics').root}/model")
    got = {r.review_id: r.rdl_review_category for r in T.review_topics(model, names, reviews).collect()}
    assert got == {f"{t}{k}": t for t in said for k in range(20)}


def test_mark_processed_sequence(spark, wh):
    from armazem.operators.incremental import mark_table
    store = _store(spark, "mark")
    store.paths["rdl_orders"] = wh.store.paths["rdl_orders"]
    delivered = F.col("rdl_is_valid") & (F.col("order_status") == "delivered")
    assert mark_table(store, "rdl_orders", delivered) == 3
    assert mark_table(store, "rdl_orders") == 1           # the remaining new order
    assert mark_table(store, "rdl_orders") == 0
    assert store.paths["rdl_orders"] != wh.store.paths["rdl_orders"]
    assert wh.rdl("orders").filter(F.col("rdl_processing_status") == "new").count() == 4


def test_results_do_not_depend_on_partition_count(spark, wh):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        store = _store(spark, "parts")
        full_load(spark, mini_sources(spark), store)
        other = Warehouse(store)
        # Key values are unspecified (their numbering follows the bucket count); everything else must match.
        keys = [*star.SURROGATE_KEYS.values(), "geography_key"]
        for table in ["fact_sales", "dim_customer", "dim_time"]:
            assert sorted(other.dw(table).drop(*keys).collect()) == sorted(wh.dw(table).drop(*keys).collect())
        assert sorted(olap.basket_size(other).collect()) == sorted(olap.basket_size(wh).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_geography_links_resolve_to_the_same_zip(wh):
    geo = wh.dw("dim_geography").select("geography_key", "zip_code_prefix")
    for dim, zip_col in [("dim_customer", "customer_zip_code_prefix"), ("dim_seller", "seller_zip_code_prefix")]:
        linked = wh.dw(dim).filter(F.col("geography_key").isNotNull())
        joined = linked.join(geo, "geography_key")
        assert joined.count() == linked.count()
        assert joined.filter(F.col(zip_col) != F.col("zip_code_prefix")).count() == 0


def test_both_facts_come_from_lines_joined_once(spark, wh, capsys):
    wh.store.write("lines_of_test", star.by_date(star.sold_lines(wh.rdl_tables(), wh.dims())))
    lines = wh.store.read("lines_of_test")
    for rows in (star.sales_rows, star.item_rows):
        star.fact_layout(rows(lines, wh.dims()), placed=True).explain()
        plan = capsys.readouterr().out
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    wh.store.forget("lines_of_test")


def test_packed_ids_are_told_apart_and_come_back(spark):
    # Made-up ids: digits, capitals, an odd number of digits, other text, none.
    ids = ["00ff", "00FF", "0ff", "ff", "", "pedido-1", "çã", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", X.packed_id(F.col("id")))
    got = rows.select("id", "packed", X.unpacked_id(F.col("packed")).alias("back")).collect()
    assert [r.back for r in got] == ids
    assert len({r.packed and bytes(r.packed) for r in got}) == len(ids)
