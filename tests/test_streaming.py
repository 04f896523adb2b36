"""Order streams: exactly-once results across micro-batches and a restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from armazem.operators.reconcile import reconcile_orders
from armazem.sources import schemas
from armazem.sources.storage import scratch_root
from armazem.streaming import orders as S


def _rows():
    """Made-up raw orders, some with a missing customer, early approval or junk time."""
    base = "2017-05-01 {h:02d}:{m:02d}:00"
    rows = []
    for i in range(30):
        rows.append((f"o{i}", None if i % 11 == 0 else f"c{i}", "delivered", base.format(h=i % 5, m=i),
                     base.format(h=(i % 5) - 1 if i % 7 == 0 and i % 5 else i % 5, m=i), None, None,
                     "2017-05-10 00:00:00"))
    rows.append(("o3", "c3", "delivered", base.format(h=3, m=3), base.format(h=3, m=3), None, None,
                 "2017-05-10 00:00:00"))                      # a repeat arriving in a later file
    rows.append(("late", "c9", "delivered", "2017-04-30 23:10:00", None, None, None, "2017-05-10 00:00:00"))
    rows.append(("nots", "c9", "created", "not available", None, None, None, "2017-05-10 00:00:00"))
    return rows


def test_reconcile_and_counters_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch_root(spark).removeprefix("file:"))
    rows = _rows()
    chunks = [rows[:12], rows[12:24], rows[24:]]
    landing = f"{root}/landing"
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, schemas.ORDERS).coalesce(1).write.parquet(f"{landing}/part{i}")
    files = f"{landing}/part*/*.parquet"

    # The table already holds two orders from a batch load.
    loaded = reconcile_orders(spark.createDataFrame(rows[1:3], schemas.ORDERS), dt.datetime(2019, 1, 1))
    loaded.write.parquet(f"{root}/table")

    def run():
        S.start_reconcile(S.order_stream(spark, files, 1), f"{root}/table", f"{root}/ck1")
        S.start_snapshot(S.hourly_counts(S.order_stream(spark, files, 1)), f"{root}/hourly", f"{root}/ck2")
        S.start_snapshot(S.rule_counts(S.order_stream(spark, files, 1)), f"{root}/rules", f"{root}/ck3")

    run()
    spark.createDataFrame(chunks[2], schemas.ORDERS).coalesce(1).write.parquet(f"{landing}/part2")
    run()     # restart on the same checkpoints: only the new file is read
    run()     # nothing new: nothing changes

    want = reconcile_orders(spark.createDataFrame(rows, schemas.ORDERS), dt.datetime(2020, 1, 1))
    cols = ["order_id", "rdl_validation_errors", "rdl_is_valid", "rdl_delivery_delay_days",
            "rdl_approval_delay_hours"]
    got = S.read_reconciled(spark, f"{root}/table")
    assert got.count() == want.count() == 32
    assert got.filter("rdl_load_timestamp < timestamp_ntz'2020-01-01'").count() == 2
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())

    hourly = {r.window_start: (r.orders, r.valid_orders) for r in spark.read.parquet(f"{root}/hourly").collect()}
    exp = (want.filter(F.col("order_purchase_timestamp").isNotNull())
           .groupBy(F.date_trunc("hour", "order_purchase_timestamp").cast("timestamp_ntz").alias("h"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_if("rdl_is_valid").alias("v")).collect())
    assert hourly == {r.h: (r.n, r.v) for r in exp}

    rules = {r.rule: (r.failures, r.checked) for r in spark.read.parquet(f"{root}/rules").collect()}
    invalid = want.filter(~F.col("rdl_is_valid")).count()
    assert rules["all"] == (invalid, 32)
    assert rules["Missing customer_id; "] == (want.filter(F.col("customer_id").isNull()).count(), 32)
