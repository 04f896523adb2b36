"""Read raw sources by logical name with declared schemas.

Parquet and headed CSV are supported. Sources whose rules keep "the first row
in file order" get a `_source_order` struct captured at the scan, before any
shuffle: (file path, block start, row position). For Parquet the row position
is the reader's row index; for CSV it is a monotonically increasing id, which
grows within a split, and block start orders the splits of one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from armazem.functions.expressions import is_bad_time_text
from armazem.sources import schemas

SOURCE_ORDER = "_source_order"


def source_path(folder: str, name: str, fmt: str = "parquet") -> str:
    table, _ = (schemas.SOURCES | schemas.FURTHER_SOURCES)[name]
    return f"{folder.rstrip('/')}/{table}.{'parquet' if fmt == 'parquet' else 'csv'}"


def _order_column(fmt: str) -> Column:
    if fmt == "parquet":
        return F.struct(F.col("_metadata.file_path").alias("file"),
                        F.lit(0).cast("long").alias("block"),
                        F.col("_metadata.row_index").alias("row"))
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
                with_order: bool | None = None) -> DataFrame:
    """Read one logical source with its declared schema."""
    _, schema = (schemas.SOURCES | schemas.FURTHER_SOURCES)[name]
    path = source_path(folder, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        reader = (spark.read.schema(schema).option("header", True).option("escape", '"')
                  .option("mode", "PERMISSIVE"))
        if name == "reviews":
            # Review messages may hold quoted line breaks; only this source needs multiLine.
            reader = reader.option("multiLine", True)
        df = reader.csv(path)
    else:
        raise ValueError(f"unsupported source format {fmt!r}")
    if with_order if with_order is not None else name in schemas.ORDERED_SOURCES:
        df = df.withColumn(SOURCE_ORDER, _order_column(fmt))
    return df


def read_as_found(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet source with the columns and types that its files have, whatever is declared."""
    df = spark.read.parquet(source_path(folder, name))
    return df.withColumn(SOURCE_ORDER, _order_column("parquet")) if name in schemas.ORDERED_SOURCES else df


def read_sources(spark: SparkSession, folder: str, fmt: str = "parquet",
                 names: list[str] | None = None, skip_missing: bool = True) -> dict[str, DataFrame]:
    """Read every logical source under `folder`.

    Those whose path Spark does not find are skipped, whatever file system it is on; any other error is raised.
    """
    out: dict[str, DataFrame] = {}
    for name in names or schemas.SOURCE_NAMES:
        try:
            out[name] = read_source(spark, folder, name, fmt)
        except AnalysisException as exc:
            if not skip_missing or exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return out


def ingest_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw row count, declared column count and unparseable time texts per source.

    One aggregate per source, unioned, so the scans run as a single job.
    """
    parts = []
    for name, df in sources.items():
        _, schema = schemas.SOURCES[name]
        if name == "orders":
            bad = sum((F.count_if(is_bad_time_text(c)) for c in schemas.ORDER_TIME_COLUMNS), F.lit(0))
        else:
            bad = F.lit(0)
        parts.append(df.agg(F.lit(name).alias("source"),
                            F.count(F.lit(1)).alias("raw_rows"),
                            F.lit(len(schema.fields)).cast("int").alias("columns_read"),
                            bad.cast("long").alias("bad_time_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
