"""Audit of the constraints declared for the reconciled and star tables.

Parquet enforces no keys, so violations are counted after the fact:
duplicated keys (rows beyond the first per key), NULL key parts, dangling
foreign keys and text longer than its declared width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary or unique keys per table (rdl_ tables, then the star).
UNIQUE_KEYS = {
    "rdl_orders": [["order_id"]], "rdl_customers": [["customer_id"]], "rdl_products": [["product_id"]],
    "rdl_order_items": [["order_id", "order_item_id"]], "rdl_payments": [["order_id", "payment_sequential"]],
    "rdl_reviews": [["review_id"]], "rdl_sellers": [["seller_id"]],
    "rdl_geolocation": [["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]],
    "dim_geography": [["geography_key"], ["zip_code_prefix"]],
    "dim_customer": [["customer_key"], ["customer_id"]], "dim_product": [["product_key"], ["product_id"]],
    "dim_seller": [["seller_key"], ["seller_id"]], "dim_time": [["time_key"], ["full_date"]],
    "dim_payment": [["payment_key"]], "fact_sales": [["sales_key"]],
}
# Declared NOT NULL columns beyond the keys.
NOT_NULL = {"fact_sales": ["order_id", "order_item_id"]}
# Foreign keys: (table, column) -> (referenced table, column).
FOREIGN_KEYS = [
    ("dim_customer", "geography_key", "dim_geography", "geography_key"),
    ("dim_seller", "geography_key", "dim_geography", "geography_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_sales", "time_key", "dim_time", "time_key"),
    ("fact_sales", "seller_key", "dim_seller", "seller_key"),
    ("fact_sales", "payment_key", "dim_payment", "payment_key"),
]
# Declared text widths.
LENGTHS = {
    "rdl_orders": {"order_id": 50, "customer_id": 50, "order_status": 50, "rdl_source_system": 50,
                   "rdl_processing_status": 20},
    "rdl_customers": {"customer_id": 50, "customer_unique_id": 50, "customer_city": 100, "customer_state": 2,
                      "rdl_geocoding_status": 20,
                    "rdl_source_system": 50},
    "rdl_products": {"product_id": 50, "product_category_name": 100, "rdl_category_english": 100,
                     "rdl_weight_category": 20, "rdl_size_category": 20, "rdl_description_quality": 20,
                    "rdl_source_system": 50},
    "rdl_order_items": {"order_id": 50, "product_id": 50, "seller_id": 50,
                    "rdl_source_system": 50},
    "rdl_payments": {"order_id": 50, "payment_type": 50,
                    "rdl_source_system": 50},
    "rdl_reviews": {"review_id": 50, "order_id": 50, "review_comment_title": 100, "rdl_review_category": 50,
                    "rdl_source_system": 50},
    "rdl_sellers": {"seller_id": 50, "seller_city": 100, "seller_state": 2, "rdl_geocoding_status": 20,
                    "rdl_active_status": 20,
                    "rdl_source_system": 50},
    "rdl_geolocation": {"geolocation_city": 100, "geolocation_state": 2, "rdl_region": 50},
    "dim_geography": {"zip_code_prefix": 10, "city": 100, "state": 2, "region": 50},
    "dim_customer": {"customer_id": 50, "customer_city": 100, "customer_state": 2, "customer_zip_code_prefix": 10},
    "dim_product": {"product_id": 50, "product_category_name": 100, "product_category_name_english": 100,
                    "weight_category": 50, "size_category": 50},
    "dim_seller": {"seller_id": 50, "seller_city": 100, "seller_state": 2, "seller_zip_code_prefix": 10},
    "dim_time": {"day_name": 10, "month_name": 15, "season_brazil": 20},
    "dim_payment": {"payment_type": 50, "installment_category": 50},
    "fact_sales": {"order_id": 50, "shipping_type": 20},
}

AUDIT_SCHEMA = "table_name string, constraint_type string, constraint_name string, violations bigint"


def _row(table: str, kind: str, name: str, value) -> list:
    return [F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
            F.lit(name).alias("constraint_name"), value.cast("long").alias("violations")]


def dangling_keys(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """The foreign keys that have a value without a row in the table they refer to.

    Surrogate keys are dense, so the values of every key fit into bitmaps of 32,768 each. One scan of a table fills those
    of all its keys, and only bitmaps are shuffled. A key dangles if the referenced table's bitmaps lack a bit.
    """
    present = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]
    if not present:
        return []

    def bits(df: DataFrame, known: bool) -> DataFrame:
        return (df.where("key is not null").groupBy("fk", F.bitmap_bucket_number("key").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("bits")).withColumn("known", F.lit(known)))

    maps = [bits(tables[ref].select(F.lit(i).alias("fk"), F.col(column).alias("key")), True) for i, (_, _, ref, column) in enumerate(present)]
    for table in dict.fromkeys(k[0] for k in present):
        keys = [F.struct(F.lit(i).alias("fk"), F.col(k[1]).cast("long").alias("key")) for i, k in enumerate(present) if k[0] == table]
        maps.append(bits(tables[table].select(F.inline(F.array(*keys))), False))
    both = reduce(DataFrame.unionByName, maps).groupBy("fk", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("all"), F.sum(F.when(F.col("known"), F.bitmap_count("bits")).otherwise(0)).alias("known"))
    return [present[r.fk] for r in both.where(F.col("all") > F.col("known")).select("fk").distinct().collect()]


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared constraint: one aggregate per table, and an anti-join for each foreign key that dangles.

    Duplicated keys are counted as rows beyond the first per key value among
    rows whose key parts are all present: count of such rows minus the
    distinct key count, both in the table's single aggregate.
    """
    parts: list[DataFrame] = []
    for table, df in tables.items():
        checks = []
        for i, key in enumerate(UNIQUE_KEYS.get(table, [])):
            name = ",".join(key)
            complete = F.lit(True)
            for k in key:
                complete = complete & F.col(k).isNotNull()
            dups = F.count_if(complete) - F.count_distinct(*[F.col(k) for k in key])
            checks.append(F.struct(*_row(table, "primary_key" if i == 0 else "unique", name, dups)))
            checks.append(F.struct(*_row(table, "not_null", name, F.count_if(~complete))))
        for c in NOT_NULL.get(table, []):
            checks.append(F.struct(*_row(table, "not_null", c, F.count_if(F.col(c).isNull()))))
        for c, width in LENGTHS.get(table, {}).items():
            checks.append(F.struct(*_row(table, "length", f"{c}<={width}", F.count_if(F.char_length(c) > width))))
        if checks:
            parts.append(df.agg(F.array(*checks).alias("_c")).select(F.inline("_c")))
    broken = dangling_keys(tables)
    for table, col, ref, ref_col in FOREIGN_KEYS:
        if table in tables and ref in tables:
            name = f"{col}->{ref}.{ref_col}"
            if (table, col, ref, ref_col) not in broken:
                parts.append(tables[table].sparkSession.range(1).select(*_row(table, "foreign_key", name, F.lit(0))))
                continue
            src, dst = tables[table], tables[ref].select(F.col(ref_col).alias(col))
            dangling = src.filter(F.col(col).isNotNull()).join(dst, col, "left_anti")
            parts.append(dangling.agg(*_row(table, "foreign_key", name, F.count(F.lit(1)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
