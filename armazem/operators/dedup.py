"""Deduplication and duplicate profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.sources.ingest import SOURCE_ORDER


def keep_first(df: DataFrame, keys: list[str], order_col: str = SOURCE_ORDER) -> DataFrame:
    """One row per key: the row with the smallest `order_col` (file order).

    `min_by` is a declarative aggregate with a partial (map-side) phase, so a
    key holding a large share of the rows is reduced before the shuffle.
    `dropDuplicates` would not promise which row survives.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others if c != order_col])
    # The place is no part of the packed row, so that it is moved once only where the caller drops it.
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.col(order_col)).alias("_first"), F.min(order_col).alias(order_col))
            .select(*keys, *[order_col if c == order_col else F.col(f"_first.{c}").alias(c) for c in others]))


def profile_duplicates(df: DataFrame, key_exprs: dict[str, "F.Column"], count_name: str = "dup_count") -> DataFrame:
    """Every row whose derived key repeats, with the size of its group.

    Group sizes are aggregated first (partial aggregation absorbs hot keys),
    only groups above one are kept, and rows are matched back to them; AQE's
    skew-join handling splits a hot group on the row side.
    """
    keyed = df.withColumns(key_exprs)
    names = list(key_exprs)
    groups = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)
    return keyed.join(groups, names, "inner").drop(*names)
