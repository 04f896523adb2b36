"""Layer tables stored as Parquet under one root folder.

Every full write goes to a fresh directory and then becomes the table's
current version, so a plan that reads a table never overwrites the path it
reads, and a rerun replaces a table instead of appending to it. `commit`
records the current versions in a small manifest so another process can open
the same store.
"""

from __future__ import annotations

import json
import tempfile
import time
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Ids of hexadecimal digits, most of what the tables hold, take half the room that they take with Spark's default.
CODEC = "zstd"

_seq = count()


def _token() -> str:
    return f"v{time.time_ns():020d}{next(_seq):06d}"


def scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors share.

    A local session without that setting uses one temporary folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return _local_scratch()


@cache
def _local_scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def conform_to_schema(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Project `df` onto a target schema: drop columns the target lacks, cast the
    ones it has, and fill missing ones with their default (NULL if none)."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class TableStore:
    """Named Parquet tables with versioned full writes and appends."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths: dict[str, str] = {}
        # A partitioned table without rows has no file that tells its columns.
        self.schemas: dict[str, StructType] = {}

    # -- writes ---------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write `df` as a new version of `name` and make it current."""
        path = f"{self.root}/{name}/{_token()}"
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.paths[name], self.schemas[name] = path, df.schema
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Append rows to the current version of `name` (creating it if absent)."""
        if name not in self.paths:
            return self.write(name, df, partition_by)
        writer = df.write.mode("append").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.paths[name])
        return self.paths[name]

    def replace_partitions(self, name: str, rows: DataFrame, column: str, values: list) -> None:
        """Put `rows` in place of the partitions of `name` in which `column` has one of the values.

        The rows are stored first, as no plan may read what it overwrites, and named in the manifest. A process that
        stops in the middle therefore leaves nothing undone: `finish_replacing` does it again.
        """
        self.write(f"{name}_replacing", rows, [column])
        self.write(f"{name}_replaced", self.spark.createDataFrame([(v,) for v in values], self.read(name).select(column).schema).coalesce(1))
        self.commit()
        self.finish_replacing(name)

    def finish_replacing(self, name: str) -> None:
        """Carry out a stored replacement of partitions, if there is one. Partitions without rows are emptied."""
        if f"{name}_replacing" not in self.paths:
            return
        rows, (column,) = self.read(f"{name}_replacing"), (values := self.read(f"{name}_replaced")).columns
        rows.write.mode("overwrite").option("compression", CODEC).option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(self.paths[name])
        for row in values.subtract(rows.select(column)).collect():
            rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{self.paths[name]}/{column}={row[0]}")
        self.forget(f"{name}_replacing")

    # -- reads ----------------------------------------------------------
    def has(self, name: str) -> bool:
        return name in self.paths

    def read(self, name: str) -> DataFrame:
        if name not in self.paths:
            raise KeyError(f"table {name!r} is not in the store at {self.root}")
        reader = self.spark.read
        return (reader.schema(self.schemas[name]) if name in self.schemas else reader).parquet(self.paths[name])

    def forget(self, name: str) -> None:
        """Leave a table out of the store; its files stay."""
        self.paths.pop(name, None)
        self.schemas.pop(name, None)

    def names(self) -> list[str]:
        return list(self.paths)

    # -- manifest -------------------------------------------------------
    def commit(self) -> None:
        rows = [(n, p, self.read(n).schema.json()) for n, p in sorted(self.paths.items())]
        df = self.spark.createDataFrame(rows, "table_name string, path string, columns string").withColumn("token", F.lit(_token()))
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "TableStore | None":
        """Open a committed store, or None when nothing was committed under `root`."""
        store = cls(spark, root)
        try:
            m = spark.read.parquet(f"{store.root}/_manifest")
        except AnalysisException:
            return None
        latest = m.agg(F.max("token")).first()[0]
        if latest is None:
            return None
        for r in m.filter(F.col("token") == latest).collect():
            store.paths[r.table_name], store.schemas[r.table_name] = r.path, StructType.fromJson(json.loads(r.columns))
        return store
