"""Edge cases of the reconcile, star and OLAP rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from armazem.functions import expressions as X
from armazem.operators import reconcile as R, star
from armazem.operators.dedup import keep_first, profile_duplicates
from armazem.sources import schemas
from armazem.sources.ingest import SOURCE_ORDER

LOAD = dt.datetime(2020, 1, 1)


def _ordered(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn(SOURCE_ORDER, F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"),
                                                F.monotonically_increasing_id().alias("row")))


def test_time_text_parsing(spark):
    rows = [("2017-01-02 03:04:05",), ("2017-01-02T03:04:05",), ("2017-13-45 10:00:00",), ("",),
            ("not available",), (None,), ("2017-02-29 00:00:00",), ("02/01/2017 03:04:05",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(X.parse_time_text("s")).collect()]
    assert got[:2] == [dt.datetime(2017, 1, 2, 3, 4, 5)] * 2
    assert got[2:] == [None] * 6


def test_order_rules_and_delays(spark):
    # Made-up orders with deliberately broken fields.
    rows = [
        # No customer, approved before purchase.
        ("o1", None, "delivered", "2017-05-01 10:00:00", "2017-05-01 08:00:00", None,
         "2017-05-09 18:00:00", "2017-05-10 00:00:00"),
        # Junk purchase time: NULL, yet valid.
        ("o2", "c2", "shipped", "junk", "2017-05-01 08:00:00", None, None, "2017-05-10 00:00:00"),
        # Delivered 12 h late; approval 1 h 30 min after purchase rounds to 2.
        ("o3", "c3", "delivered", "2017-05-01 10:00:00", "2017-05-01 11:30:00", None,
         "2017-05-10 12:00:00", "2017-05-10 00:00:00"),
        ("o3", "c3", "delivered", "2017-05-01 10:00:00", "2017-05-01 11:30:00", None,
         "2017-05-10 12:00:00", "2017-05-10 00:00:00"),
        # Blank purchase text.
        ("o4", "c4", "created", "  ", None, None, None, "2017-05-10 00:00:00"),
    ]
    out = {r.order_id: r for r in R.reconcile_orders(spark.createDataFrame(rows, schemas.ORDERS), LOAD).collect()}
    assert len(out) == 4
    assert out["o1"].rdl_validation_errors == "Missing customer_id; Invalid date sequence; "
    assert out["o1"].rdl_delivery_delay_days == -1          # 6 h early
    assert out["o2"].order_purchase_timestamp is None and out["o2"].rdl_is_valid
    assert out["o3"].rdl_delivery_delay_days == 0 and out["o3"].rdl_approval_delay_hours == 2
    assert out["o4"].rdl_validation_errors == "Missing order_purchase_timestamp; "
    assert {r.rdl_processing_status for r in out.values()} == {"new"}


def test_customer_scores_and_geocoding(spark):
    points = spark.createDataFrame([(1001, Decimal("-23.50000000"), Decimal("-46.60000000"), "x", "SP", "Sudeste")],
                                   "geolocation_zip_code_prefix int, geolocation_lat decimal(10,8), "
                                   "geolocation_lng decimal(11,8), geolocation_city string, "
                                   "geolocation_state string, rdl_region string")
    rows = [("c1", "u1", 9999, None, "SP"), ("c2", "u2", 1001, "sao paulo", "XX"), ("c3", "u3", 1001, "a", "sp")]
    out = {r.customer_id: r for r in
           R.reconcile_customers(spark.createDataFrame(rows, schemas.CUSTOMERS), points, LOAD).collect()}
    assert out["c1"].rdl_geocoding_status == "not_found" and out["c1"].rdl_latitude is None
    assert out["c1"].rdl_address_completeness_score == Decimal("0.67")
    assert out["c1"].rdl_data_quality_score == Decimal("0.60")
    assert not out["c2"].rdl_is_valid and out["c2"].rdl_geocoding_status == "matched"
    assert out["c2"].rdl_data_quality_score == Decimal("0.60")
    assert out["c3"].rdl_validation_errors == "Invalid state code; "      # case matters


def test_product_classes_and_limits(spark):
    names = spark.createDataFrame([("cat_a", "a_en"), ("cat_a", "a_en")], schemas.TRANSLATION)
    weights = [None, 0, 500, 501, 10000, 10001]
    rows = [(f"p{i}", "cat_a" if i else "Cat_A", 10, 50, 1, w, 10, 10, 10) for i, w in enumerate(weights)]
    rows.append(("p9", None, None, None, None, 100, -1, 5, 5))
    out = {r.product_id: r for r in
           R.reconcile_products(spark.createDataFrame(rows, schemas.PRODUCTS), names, LOAD).collect()}
    assert [out[f"p{i}"].rdl_weight_category for i in range(6)] == [None, None, "Light", "Medium", "Very Heavy",
                                                                    "Very Heavy"]
    assert [out[f"p{i}"].rdl_is_valid for i in range(6)] == [True] * 5 + [False]
    assert out["p0"].rdl_category_english == "Cat_A" and out["p1"].rdl_category_english == "a_en"
    assert out["p9"].rdl_category_english is None
    assert out["p9"].rdl_validation_errors == "Invalid product_length_cm; "
    assert out["p0"].rdl_has_complete_dimensions is False and out["p1"].rdl_volume_cm3 == 1000
    assert out["p1"].rdl_size_category == "Small" and out["p9"].rdl_has_photos is False


def test_item_freight_share_and_fact_cap(spark):
    rows = [("o1", 1, "p", "s", dt.datetime(2017, 1, 1), Decimal("0.00"), Decimal("5.00")),
            ("o1", 2, "p", "s", dt.datetime(2017, 1, 1), Decimal("8.00"), Decimal("1.00")),
            ("o1", 3, "p", "s", dt.datetime(2017, 1, 1), Decimal("0.00"), Decimal("100000.00")),
            ("o1", 4, "p", "s", dt.datetime(2017, 1, 1), Decimal("10.00"), None)]
    out = {r.order_item_id: r for r in
           R.reconcile_order_items(spark.createDataFrame(rows, schemas.ORDER_ITEMS), LOAD).collect()}
    assert out[1].rdl_freight_percentage == Decimal("50000.00")
    assert out[2].rdl_freight_percentage == Decimal("12.50")
    assert out[3].rdl_freight_percentage is None                     # does not fit decimal(8,2)
    assert out[4].rdl_freight_percentage is None and out[4].rdl_total_item_value is None


def test_reviews_keep_first_in_file_order(spark):
    # Made-up reviews; the second message is deliberately padded, upper-cased and holds a line break and emoji.
    rows = [("r1", "o1", 5, None, None, dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 1, 1, 30)),
            ("r1", "o2", 5, None, None, dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 1, 1, 30)),
            ("r2", "o3", 1, None, "  RUIM \r\n😡", dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 1, 23, 0))]
    out = {r.review_id: r for r in R.reconcile_reviews(_ordered(spark, rows, schemas.REVIEWS), LOAD).collect()}
    assert out["r1"].order_id == "o1" and out["r1"].rdl_has_comment is False and out["r1"].rdl_comment_length == 0
    assert out["r1"].rdl_response_time_hours == 2
    assert out["r2"].rdl_comment_length == 10 and out["r2"].rdl_response_time_hours == -1


def test_geolocation_dedup_profile_and_regions(spark):
    rows = [(1, -23.1, -46.1, "a", "SP"), (1, -23.1, -46.1, "b", "SP"), (1, -23.1000000001, -46.1, "c", "SP"),
            (2, -10.0, -50.0, "d", "ZZ"), (3, -10.0, -50.0, "e", None)]
    geo = _ordered(spark, rows, schemas.GEOLOCATION)
    dups = profile_duplicates(geo.drop(SOURCE_ORDER), {"_z": F.col("geolocation_zip_code_prefix"),
                                                       "_a": R.round8(F.col("geolocation_lat"), 10),
                                                       "_b": R.round8(F.col("geolocation_lng"), 11)}).collect()
    assert sorted(r.geolocation_city for r in dups) == ["a", "b", "c"] and {r.dup_count for r in dups} == {3}
    rdl = {r.geolocation_zip_code_prefix: r for r in R.reconcile_geolocation(geo, LOAD).collect()}
    assert rdl[1].geolocation_city == "a" and len(rdl) == 3
    assert rdl[2].rdl_region == "Unknown" and rdl[3].rdl_region == "Unknown"


def test_keep_first_is_partition_independent(spark):
    rows = [(i % 7, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v int").withColumn(SOURCE_ORDER, F.col("v").cast("long"))
    a = {r.k: r.v for r in keep_first(df.repartition(13), ["k"]).collect()}
    assert a == {k: k for k in range(7)}


def test_title_case_and_calendar(spark):
    df = spark.createDataFrame([("santa barbara d'oeste",), ("mogi-guacu",), ("SÃO PAULO",), (None,)], "c string")
    got = [r[0] for r in df.select(X.title_words(F.col("c"))).collect()]
    assert got == ["Santa Barbara D'Oeste", "Mogi-Guacu", "São Paulo", None]
    orders = spark.createDataFrame([("2017-01-01 10:00:00",), (None,)], "order_purchase_timestamp string").select(
        X.parse_time_text("order_purchase_timestamp").alias("order_purchase_timestamp"))
    t = star.time_rows(orders).collect()
    assert len(t) == 1
    assert (t[0].day_of_week, t[0].day_name, t[0].is_weekend, t[0].season_brazil) == (6, "Sunday", True, "Verão")


def test_installment_classes(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (7,), (13,), (None,)], "n int")
    got = [r[0] for r in df.select(X.installment_class(F.col("n"))).collect()]
    assert got == ["Short Term", "Cash/Single Payment", "Short Term", "Medium Term", "Long Term", "Long Term"]


def test_payments_are_shuffled_once(spark, capsys):
    # Made-up payments; the first comes twice.
    rows = [("o1", 1, "voucher", 1, Decimal("5.00"))] * 2 + [("o1", 2, None, 1, Decimal("7.00")), ("o2", 1, "boleto", 1, Decimal("1.00"))]
    out = R.reconcile_payments(spark.createDataFrame(rows, schemas.PAYMENTS), LOAD)
    out.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    got = {(r.order_id, r.payment_sequential): (r.rdl_total_order_value, r.rdl_payment_method_count, r.rdl_is_multi_payment) for r in out.collect()}
    assert got == {("o1", 1): (Decimal("12.00"), 1, True), ("o1", 2): (Decimal("12.00"), 1, True), ("o2", 1): (Decimal("1.00"), 1, False)}
