"""Command line: run a full load, an incremental batch, or a named query.

    python -m armazem load   --sources /data/raw --warehouse /data/wh [--format csv]
    python -m armazem append --sources /data/raw_batch --warehouse /data/wh
    python -m armazem query  rollup_month --sources /data/raw [--output /data/out/rollup_month]

Spark settings come from spark-submit or the environment; named queries keep
their stored layers under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from armazem.plans import queries as Q
from armazem.plans.incremental import incremental_load
from armazem.plans.warehouse import TableStore, full_load
from armazem.sources.ingest import read_sources


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="armazem")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "append"):
        p = sub.add_parser(name, help=f"{name} raw sources into a warehouse folder")
        p.add_argument("--sources", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    q = sub.add_parser("query", help="run a named query over a folder of raw sources")
    q.add_argument("name")
    q.add_argument("--sources", required=True)
    q.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"armazem-{args.command}").getOrCreate()
    now = dt.datetime.now().replace(microsecond=0)
    if args.command == "load":
        store = TableStore(spark, args.warehouse)
        full_load(spark, read_sources(spark, args.sources, args.format), store, now).show(truncate=False)
    elif args.command == "append":
        store = TableStore.open(spark, args.warehouse) or TableStore(spark, args.warehouse)
        incremental_load(spark, [(read_sources(spark, args.sources, args.format), now)], store).show()
    else:
        fn = getattr(Q, args.name, None)
        if fn is None or not callable(fn) or args.name.startswith("_"):
            parser.error(f"unknown query {args.name!r}")
        df = fn(spark, args.sources)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
