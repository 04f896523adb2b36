"""Surrogate keys.

Dimension keys are dense integers numbered in natural-key order within hash
buckets: rows are spread over `buckets` by a hash of the natural key, numbered
with `row_number` inside each bucket (a partitioned window, never a single
partition), and offset by the running size of the earlier buckets plus the
current maximum key, so appends continue the numbering. The bucket sizes are
one small aggregate (one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_surrogate_key(df: DataFrame, key_name: str, natural_key: list[str], start_after: int = 0,
                      buckets: int | None = None) -> DataFrame:
    """Prepend `key_name`: unique integers above `start_after`, dense per call."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    b = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(n)).cast("int")
    bucketed = df.withColumn("_bucket", b)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    # `offsets` has one row per bucket, so broadcasting it is bounded by the bucket count.
    out = numbered.join(F.broadcast(offsets), "_bucket", "inner").withColumn(
        key_name, (F.lit(start_after) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("long"))
    return out.select(key_name, *df.columns)


def add_row_key(df: DataFrame, key_name: str, start_after: int = 0) -> DataFrame:
    """Unique (not dense) keys without a shuffle, for fact rows that no table joins on.

    To be called after the last shuffle before the write, so that a task that runs
    again renumbers only the rows that it writes itself.
    """
    return df.select((F.lit(start_after) + 1 + F.monotonically_increasing_id()).alias(key_name), *df.columns)


def max_key(df: DataFrame | None, key_name: str) -> int:
    if df is None:
        return 0
    v = df.agg(F.max(key_name)).first()[0]
    return int(v or 0)
