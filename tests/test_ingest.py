"""Sources read by logical name: Parquet and headed CSV give the same rows."""

import tempfile

from armazem.sources import ingest, schemas
from armazem.sources.storage import scratch_root
from tests.minisources import mini_sources


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch_root(spark).removeprefix("file:"))
    src = mini_sources(spark)
    for name, df in src.items():
        table, _ = schemas.SOURCES[name]
        # Spark writes a folder per table; the reader takes it under the table's file name.
        df.drop(ingest.SOURCE_ORDER).coalesce(1).write.option("header", True).option("escape", '"').csv(
            f"{folder}/{table}.csv")
    back = ingest.read_sources(spark, folder, fmt="csv")
    assert set(back) == set(src)
    for name, df in src.items():
        a = sorted(df.drop(ingest.SOURCE_ORDER).collect())
        b = sorted(back[name].drop(ingest.SOURCE_ORDER).collect())
        assert a == b, name
    assert ingest.SOURCE_ORDER in back["reviews"].columns


def test_ingest_report_counts_bad_times(spark, data_root):
    rows = {r.source: r for r in ingest.ingest_report(ingest.read_sources(spark, f"{data_root}/odd")).collect()}
    assert len(rows) == 9 and rows["orders"].columns_read == 8 and rows["orders"].bad_time_values > 0
    assert rows["geolocation"].bad_time_values == 0


def test_conform_to_schema(spark):
    from pyspark.sql import types as T

    from armazem.sources.storage import conform_to_schema
    df = spark.createDataFrame([("a", "7", "x")], "id string, n string, extra string")
    target = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("status", T.StringType())])
    out = conform_to_schema(df, target, {"status": "new"})
    assert out.columns == ["id", "n", "status"] and out.collect()[0] == ("a", 7, "new")
