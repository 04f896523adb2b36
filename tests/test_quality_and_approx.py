"""Quality checks find their planted defects; approximate answers stay within their bounds."""

import pytest
from pyspark.sql import functions as F

from armazem.plans import queries as Q
from armazem.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_quality_log_has_eleven_rows(spark, folder):
    log = Q.quality_metrics_log(spark, folder).collect()
    keys = {(r.table_name, r.check_type) for r in log}
    assert len(log) == 11 and ("geolocation", "validation") in keys and ("order_items", "consistency") in keys
    for r in log:
        assert r.total_records >= r.valid_records + r.invalid_records - 0
    geo = [r for r in log if r.table_name == "geolocation"][0]
    assert float(geo.quality_score) == 100.0 and "distinct_zip_codes" in geo.error_details


def test_quality_report_counts_planted_defects(spark, folder):
    wh = warehouse_for(spark, folder)
    rep = {(r.check_type, r.metric): float(r.value) for r in Q.quality_report(spark, folder).collect()}
    orders, items = wh.rdl("orders"), wh.rdl("order_items")
    orphans = orders.join(wh.rdl("customers"), "customer_id", "left_anti").count()
    assert rep[("consistency", "Orders without customers")] == orphans > 0
    negative = items.filter((F.col("price") < 0) | (F.col("freight_value") < 0)).count()
    assert rep[("accuracy", "Negative prices or freight")] == negative > 0
    assert len({r.report_time for r in Q.quality_report(spark, folder).collect()}) == 1


def test_table_counts_roll_up(spark, folder):
    rows = Q.table_counts(spark, folder).collect()
    for layer in ("rdl", "dw"):
        total = [r.record_count for r in rows if r.layer == layer and r.table_name is None][0]
        assert total == sum(r.record_count for r in rows if r.layer == layer and r.table_name is not None)


def test_constraint_audit_is_clean_on_keys(spark, folder):
    rows = Q.constraint_audit(spark, folder).collect()
    bad = [r for r in rows if r.constraint_type in ("primary_key", "unique", "foreign_key") and r.violations]
    assert not bad


def test_approx_people_within_bounds(spark, folder):
    wh = warehouse_for(spark, folder)
    exact = {r.customer_state: r.n for r in wh.rdl("orders").select("customer_id").join(
        wh.rdl("customers"), "customer_id").groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("n")).collect()}
    got = {r.customer_state: r.people for r in Q.approx_people_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantile_ranks(spark, folder):
    wh = warehouse_for(spark, folder)
    o = wh.rdl("orders").filter(F.col("order_purchase_timestamp").isNotNull()
                                & F.col("order_delivered_customer_date").isNotNull())
    hours = (o.select(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"),
                      (F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"),
                                        F.col("order_delivered_customer_date")) / 3600.0).alias("h")).toPandas())
    for r in Q.approx_delivery_quantiles(spark, folder).collect():
        vals = sorted(hours[hours.m == r.purchase_month].h)
        assert len(vals) == r.n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.01 * r.n)
            assert ranks and min(abs(k - q * r.n) for k in ranks) <= tol + 1


def test_heavy_sellers(spark, folder):
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    n = lines.count()
    exact = {r.seller_id: r.c for r in lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.seller_id: r.lines for r in Q.approx_top_sellers(spark, folder).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(exact[s] - c) <= 0.001 * n for s, c in got.items())


def test_sentiment_held_out_auc(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = Q.review_sentiment_score(spark, folder)
    reviews = warehouse_for(spark, folder).rdl("reviews")
    held = (scores.join(reviews.select("review_id", "review_score"), "review_id")
            .filter((F.col("review_id").endswith("e") | F.col("review_id").endswith("f"))
                    & (F.col("review_score") != 3)).toPandas())
    pos = held[held.review_score >= 4].sentiment_score.values
    neg = held[held.review_score <= 2].sentiment_score.values
    assert len(pos) and len(neg)
    auc = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.85
    assert scores.filter((F.col("sentiment_score") < 0) | (F.col("sentiment_score") > 1)).count() == 0


def test_reviews_are_filled_where_they_are_read(spark, folder, monkeypatch, capsys):
    """Neither the sentiment nor the topic of a review is looked up by a join."""
    written, write = [], Q.TableStore.write
    monkeypatch.setattr(Q.TableStore, "write", lambda self, name, df, *rest: written.append((name, df)) or write(self, name, df, *rest))
    scores = {r.review_id: r.sentiment_score for r in Q.review_sentiment_score(spark, folder).collect()}
    Q.review_topic_category(spark, folder)
    filled = [df for name, df in written if name == "rdl_reviews"]
    for df in filled[-2:]:
        df.explain()
        plan = capsys.readouterr().out
        assert "Join" not in plan and "Exchange" not in plan
    stored = {r.review_id: r.rdl_sentiment_score for r in filled[-2].collect()}
    assert stored.keys() == {r.review_id for r in warehouse_for(spark, folder).rdl("reviews").collect()}
    assert {i for i, score in stored.items() if score is not None} == scores.keys()
    assert all(abs(float(stored[i]) - score) <= 0.005 + 1e-9 for i, score in scores.items())


def test_constraint_audit_finds_planted_defects(spark):
    from armazem.operators.constraints import constraint_audit
    # Made-up rows: a repeated key, a NULL key, a three-letter state and a dangling geography link.
    customers = spark.createDataFrame(
        [(1, "c1", "x", "SP", "1001", None, None, 1), (2, "c1", "y", "SPX", "1001", None, None, 9),
         (3, None, "z", "RJ", "2002", None, None, None)],
        "customer_key long, customer_id string, customer_city string, customer_state string, "
        "customer_zip_code_prefix string, customer_latitude decimal(10,8), customer_longitude decimal(11,8), "
        "geography_key long")
    geography = spark.createDataFrame([(1, "1001", "x", "SP", None, None, "Sudeste")],
                                      "geography_key long, zip_code_prefix string, city string, state string, "
                                      "latitude decimal(10,8), longitude decimal(11,8), region string")
    got = {(r.table_name, r.constraint_type, r.constraint_name): r.violations
           for r in constraint_audit({"dim_customer": customers, "dim_geography": geography}).collect()}
    assert got[("dim_customer", "unique", "customer_id")] == 1
    assert got[("dim_customer", "not_null", "customer_id")] == 1
    assert got[("dim_customer", "primary_key", "customer_key")] == 0
    assert got[("dim_customer", "length", "customer_state<=2")] == 1
    assert got[("dim_customer", "foreign_key", "geography_key->dim_geography.geography_key")] == 1


def test_dangling_keys_are_found_in_one_scan(spark):
    from armazem.operators.constraints import dangling_keys

    def keys(column, *values):
        return spark.createDataFrame([(v,) for v in values], f"{column} long")

    names = ["customer_key", "product_key", "time_key", "seller_key", "payment_key"]
    fact = spark.createDataFrame([(1, 1, 1, 1, 1), (2, 1, 1, 1, None), (40000, 7, 1, 1, 1)], ", ".join(f"{n} long" for n in names))
    tables = {"fact_sales": fact, "dim_customer": keys("customer_key", 1, 2, 40000), "dim_product": keys("product_key", 1),
              "dim_time": keys("time_key", 1), "dim_seller": keys("seller_key", 2, 3, -1), "dim_payment": keys("payment_key", 1, 2)}
    assert {k[1] for k in dangling_keys(tables)} == {"product_key", "seller_key"}
    assert dangling_keys({"dim_time": tables["dim_time"]}) == []
