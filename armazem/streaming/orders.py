"""Order stream: exactly-once reconciliation and running counters.

Raw order files are read as they arrive (`readStream` with the declared
schema). Progress lives in the checkpoint location, so a restart after a stop
resumes from the last committed micro-batch.

Each micro-batch is merged into the reconciled orders on `order_id`: orders
that the table holds, from a batch load or an earlier micro-batch, are not
added again, so a repeated order or a replayed micro-batch changes nothing.

The counters deduplicate on `order_id` with Spark's state store instead. There
is no watermark, because no row may be dropped for lateness; for large streams
configure the RocksDB state store provider
(`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from armazem.functions import constants as C
from armazem.operators.incremental import new_rows
from armazem.operators.reconcile import ORDER_COLUMNS, reconcile_orders, stamp, validate_orders
from armazem.sources import schemas

DEFAULT_LOAD_TS = dt.datetime(2020, 1, 1)
RULES = [C.MSG_MISSING.format(field="customer_id"), C.MSG_MISSING.format(field="order_purchase_timestamp"),
         C.MSG_DATE_SEQUENCE]


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw orders read as a stream of files; `path` is a folder or a glob of files."""
    reader = spark.readStream.schema(schemas.ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def reconciled_stream(raw: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Validated orders, one per order_id across the whole stream."""
    stamped = stamp(validate_orders(raw.dropDuplicates(["order_id"])),
                    load_ts, C.DEFAULT_SOURCE_SYSTEM)
    return stamped.select(*ORDER_COLUMNS)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_reconcile(raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                    wait: bool = True, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> StreamingQuery:
    """Merge the stream's orders into the reconciled orders table at `table_path`, which may hold orders already."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = reconcile_orders(batch, load_ts)
        try:
            known = batch.sparkSession.read.schema(rows.schema).parquet(table_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            known = None
        new_rows(rows, known, ["order_id"]).write.mode("append").parquet(table_path)

    w = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return _run(w.start(), wait)


def read_reconciled(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)


def hourly_counts(raw: DataFrame) -> DataFrame:
    """Distinct orders per purchase hour, with how many of them are valid."""
    orders = reconciled_stream(raw).filter(F.col("order_purchase_timestamp").isNotNull())
    return (orders.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("rdl_is_valid")).alias("valid_orders"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "orders", "valid_orders"))


def rule_counts(raw: DataFrame) -> DataFrame:
    """Running failures per validation rule, plus 'all' (invalid orders); checked = orders seen."""
    orders = reconciled_stream(raw)
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"),
                                  F.col("rdl_validation_errors").contains(r).alias("failed")) for r in RULES],
                       F.struct(F.lit("all").alias("rule"), (~F.col("rdl_is_valid")).alias("failed")))
    return (orders.select(F.inline(per_rule))
            .groupBy("rule").agg(F.count_if(F.col("failed")).alias("failures"),
                                 F.count(F.lit(1)).alias("checked")))


def start_snapshot(counts: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                   wait: bool = True) -> StreamingQuery:
    """Maintain a complete-mode aggregate, writing the full result after each micro-batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return _run(w.start(), wait)
