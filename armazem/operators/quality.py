"""Data-quality checks, reconciliation reports and the process-log listing.

Each check over one table is a single aggregate, so one scan yields every
figure of that table; rows of several checks are unpivoted from that one
aggregate with `inline`, never recomputed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions import expressions as X
from armazem.sources.schemas import SOURCES

LOG_COLUMNS = ["table_name", "check_type", "total_records", "valid_records", "invalid_records", "quality_score",
               "error_details", "check_timestamp"]
VALIDITY_TABLES = ["orders", "customers", "products", "order_items", "payments", "reviews", "sellers"]


def _check(table: str, kind: str, total: Column, valid: Column, invalid: Column, details: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("check_type"),
                    total.cast("long").alias("total_records"), valid.cast("long").alias("valid_records"),
                    invalid.cast("long").alias("invalid_records"), details.alias("error_details"))


def _log_rows(df: DataFrame, checks: list[Column], check_ts: dt.datetime) -> DataFrame:
    return (df.agg(F.array(*checks).alias("_checks")).select(F.inline("_checks"))
            .filter(F.col("total_records") > 0)
            .withColumn("quality_score", X.ratio_pct(F.col("valid_records"), F.col("total_records")))
            .withColumn("check_timestamp", X.ntz(check_ts))
            .select(*LOG_COLUMNS))


def quality_metrics_log(rdl: dict[str, DataFrame], check_ts: dt.datetime) -> DataFrame:
    """The eleven log rows of one load (tables without rows log nothing)."""
    parts = []
    n = F.count(F.lit(1))
    for t in VALIDITY_TABLES:
        if t not in rdl:
            continue
        df = rdl[t]
        valid, invalid = F.count_if(F.col("rdl_is_valid")), F.count_if(~F.col("rdl_is_valid"))
        details = F.to_json(F.struct(invalid.alias("invalid_records")))
        checks = [_check(t, "validation", n, valid, invalid, details)]
        if t == "customers":
            full = F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull() \
                & F.col("customer_zip_code_prefix").isNotNull()
            checks.append(_check(t, "completeness", n, F.count_if(full), F.count_if(~full),
                                 F.to_json(F.struct(F.count_if(~full).alias("incomplete_addresses")))))
        if t == "orders":
            delivered, purchase = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
            ok = delivered.isNull() | (delivered >= purchase)
            bad = delivered < purchase
            checks.append(_check(t, "accuracy", n, F.count_if(ok), F.count_if(bad),
                                 F.to_json(F.struct(F.count_if(bad).alias("delivered_before_purchase")))))
        if t == "order_items" and "orders" in rdl:
            known = rdl["orders"].select("order_id", F.lit(True).alias("_known"))
            df = df.join(known, "order_id", "left")
            found = F.coalesce(F.col("_known"), F.lit(False))
            checks.append(_check(t, "consistency", n, F.count_if(found), F.count_if(~found),
                                 F.to_json(F.struct(F.count_if(~found).alias("lines_without_order")))))
        parts.append(_log_rows(df, checks, check_ts))
    if "geolocation" in rdl:
        g = rdl["geolocation"]
        zips = F.count_distinct("geolocation_zip_code_prefix")
        parts.append(_log_rows(g, [_check("geolocation", "validation", n, n, F.lit(0),
                                          F.to_json(F.struct(zips.alias("distinct_zip_codes"))))], check_ts))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(rdl: dict[str, DataFrame], report_ts: dt.datetime) -> DataFrame:
    """Column completeness, orphan counts and business-rule violations under one timestamp."""
    rows = []
    for table, cols in C.COMPLETENESS_COLUMNS.items():
        df = rdl[table]
        total = F.count(F.lit(1))
        rows.append(df.agg(F.array(*[
            F.struct(F.lit("completeness").alias("check_type"), F.lit(table).alias("table_name"),
                     F.lit(c).alias("metric"),
                     X.to_decimal(F.try_divide(F.count(c).cast("decimal(20,0)") * 100, total), 20, 2).alias("value"))
            for c in cols]).alias("_m")).select(F.inline("_m")))
    orders, items = rdl["orders"], rdl["order_items"]
    orphan_orders = orders.join(rdl["customers"].select("customer_id"), "customer_id", "left_anti")
    orphan_items = items.join(rdl["products"].select("product_id"), "product_id", "left_anti")

    def count_row(df, kind, table, metric):
        return df.agg(F.lit(kind).alias("check_type"), F.lit(table).alias("table_name"), F.lit(metric).alias("metric"),
                      F.count(F.lit(1)).cast("decimal(20,2)").alias("value"))

    rows.append(count_row(orphan_orders, "consistency", "orders", C.ORPHAN_ORDERS))
    rows.append(count_row(orphan_items, "consistency", "order_items", C.ORPHAN_ITEMS))
    rows.append(items.agg(F.lit("accuracy").alias("check_type"), F.lit("order_items").alias("table_name"),
                          F.lit(C.NEGATIVE_MONEY).alias("metric"),
                          F.count_if((F.col("price") < 0) | (F.col("freight_value") < 0)).cast("decimal(20,2)")
                          .alias("value")))
    p = F.col("order_purchase_timestamp")
    rows.append(orders.agg(F.lit("accuracy").alias("check_type"), F.lit("orders").alias("table_name"),
                           F.lit(C.INVALID_SEQUENCES).alias("metric"),
                           F.count_if((F.col("order_delivered_customer_date") < p) | (F.col("order_approved_at") < p))
                           .cast("decimal(20,2)").alias("value")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("report_time", X.ntz(report_ts))


def dq_summary(rdl: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in ["orders", "customers", "products"]:
        parts.append(rdl[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("total_records"),
                                F.count_if(F.col("rdl_is_valid")).alias("valid_records")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("valid_percentage", X.ratio_pct(F.col("valid_records"), F.col("total_records")))


def geocoding_status(rdl_customers: DataFrame, rdl_sellers: DataFrame) -> DataFrame:
    both = (rdl_customers.select(F.lit("customers").alias("entity"), "rdl_geocoding_status")
            .unionByName(rdl_sellers.select(F.lit("sellers").alias("entity"), "rdl_geocoding_status")))
    return (both.filter(F.col("rdl_geocoding_status").isNotNull())
            .groupBy("entity", F.col("rdl_geocoding_status").alias("geocoding_status"))
            .agg(F.count(F.lit(1)).alias("record_count")))


def _since_yesterday(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    start = F.date_sub(F.to_date(X.ntz(as_of)), 1).cast("timestamp_ntz")
    return log.filter(F.col("check_timestamp") >= start)


def dq_log_stats(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    return _since_yesterday(log, as_of).agg(
        X.mean_of(F.col("quality_score")).alias("avg_quality"),
        F.min("quality_score").alias("min_quality"), F.max("quality_score").alias("max_quality"),
        F.count_distinct("table_name").alias("tables_checked"))


def dq_log_by_check(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (_since_yesterday(log, as_of).groupBy("check_type")
            .agg(F.count(F.lit(1)).alias("checks"), X.mean_of(F.col("quality_score")).alias("avg_score"))
            .orderBy(F.col("avg_score").desc(), F.col("check_type").asc()))


def dq_top_tables(log: DataFrame, k: int = 3) -> DataFrame:
    return (log.groupBy("table_name").agg(X.mean_of(F.col("quality_score")).alias("avg_score"))
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("table_name").asc()).limit(k))


def layer_funnel(raw_orders: DataFrame, raw_customers: DataFrame, rdl: dict[str, DataFrame],
                 fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    def one(entity, src, valid, dw):
        return (src.agg(F.count(F.lit(1)).alias("source_count"))
                .crossJoin(valid.agg(F.count_if(F.col("rdl_is_valid")).alias("rdl_valid_count")))
                .crossJoin(dw.alias("dw_count"))
                .select(F.lit(entity).alias("entity"), "source_count", "rdl_valid_count", "dw_count"))
    o = one("orders", raw_orders, rdl["orders"], fact.agg(F.count_distinct("order_id").alias("dw_count")))
    c = one("customers", raw_customers, rdl["customers"], dim_customer.agg(F.count(F.lit(1)).alias("dw_count")))
    return o.unionByName(c)


def table_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows per table plus a per-layer total (table_name NULL), via ROLLUP."""
    parts = [df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("record_count")) for layer, name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.rollup("layer", "table_name").agg(F.sum("record_count").cast("long").alias("record_count"))
            .filter(F.col("layer").isNotNull()))


def geography_reconciliation(rdl_geolocation: DataFrame, dim_geography: DataFrame) -> DataFrame:
    r = rdl_geolocation.agg(F.lit("rdl").alias("layer"), F.count(F.lit(1)).alias("total_rows"),
                            F.count_distinct("geolocation_zip_code_prefix").alias("distinct_zips"))
    d = dim_geography.agg(F.lit("dw").alias("layer"), F.count(F.lit(1)).alias("total_rows"),
                          F.count_distinct("zip_code_prefix").alias("distinct_zips"))
    return r.unionByName(d)


def geography_coverage(dim_customer: DataFrame, dim_seller: DataFrame) -> DataFrame:
    def one(entity, df):
        return df.agg(F.lit(entity).alias("entity"), F.count("geography_key").alias("linked"),
                      F.count(F.lit(1)).alias("_n")).withColumn(
            "percentage", X.ratio_pct(F.col("linked"), F.col("_n"))).drop("_n")
    return one("customers", dim_customer).unionByName(one("sellers", dim_seller))


def etl_audit(process_log: DataFrame) -> DataFrame:
    """Process records newest first, with their duration in seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.col("start_timestamp"), F.col("end_timestamp"))
    return (process_log.select("process_name", "process_type", "status", "records_processed", "records_rejected",
                               "error_message", "start_timestamp", "end_timestamp",
                               (micros / F.lit(1e6)).alias("duration_seconds"))
            .orderBy(F.col("start_timestamp").desc()))


def column_completeness(tables: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    """How many rows of reconciled tables have a value (blank text counts) in the named columns, in percent.

    By default all tables are checked, each in every column of its source. One aggregate for each table.
    """
    parts = []
    for table, names in (columns or {t: SOURCES[t][1].names for t in tables}).items():
        if table not in tables:
            raise ValueError(f"there is no reconciled table {table!r}")
        if absent := [c for c in names if c not in tables[table].columns]:
            raise ValueError(f"{table} has no column {', '.join(map(repr, absent))}")
        counts = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.count("*").alias("total_records"),
                           F.count(F.col(c)).alias("complete_records")) for c in dict.fromkeys(names)]
        if counts:
            parts.append(tables[table].agg(F.array(*counts).alias("_c")).select(F.inline("_c")))
    if not parts:
        raise ValueError("no column is named")
    return reduce(DataFrame.unionByName, parts).withColumn(
        "completeness", F.try_divide(F.col("complete_records").cast("double"), F.col("total_records")) * 100)
