"""Warehouse loads: source -> reconciled layer -> star, with quality log and views.

`full_load` writes every table once, in dependency order, replacing earlier
versions, and records a process-log entry per step with real start and end
times. Row counts come from `Observation` metrics collected during the write
itself, so no table is scanned twice for its count.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.operators import incremental, quality, reconcile as R, star
from armazem.sources import ingest
from armazem.sources.ingest import SOURCE_ORDER
from armazem.sources.storage import TableStore, scratch_root

DEFAULT_LOAD_TS = dt.datetime(2020, 1, 1, 0, 0, 0)
# Check time stamped on the quality log of a shared load.
DEFAULT_CHECK_TS = dt.datetime(2020, 1, 1, 12, 0, 0)

RDL_TABLES = ["orders", "customers", "products", "order_items", "payments", "reviews", "sellers", "geolocation"]
DW_TABLES = ["dim_geography", "dim_customer", "dim_product", "dim_seller", "dim_time", "dim_payment", "fact_sales"]
# Internal table: each zip's reference point, shared by geocoding and the geography dimension.
POINTS = "geolocation_points"

# Internal table: what both sales facts are made of, kept until they are written.
SOLD_LINES = "sold_lines"

# The last table that a whole load writes.
AUDIT_VIEW = "mv_etl_audit"

# Tables that batch loads keep for the next one. A full load makes them void.
# Each seller's sums over the lines and reviews of the loads that the ledger names for this table.
SELLER_SUMS = "seller_sums"
# Months that orders have left since the last load of the star.
MONTHS_LEFT = "months_left"
# The greatest key that the sales of each fact may have.
KEYS_GIVEN = "sales_keys_given"

# Reconciled payments lie in a directory for each load, so that a later payment of an order changes those of few loads.
LOAD_PARTITION = "loaded"
PARTITIONS = {"rdl_payments": [LOAD_PARTITION]}


def placed(name: str, df: DataFrame) -> DataFrame:
    """A reconciled table with the columns of its directories."""
    if name not in PARTITIONS:
        return df
    return df.withColumn(LOAD_PARTITION, F.date_format("rdl_load_timestamp", "yyyyMMddHHmmss").cast("long"))

PROCESS_LOG_SCHEMA = ("process_name string, process_type string, start_timestamp timestamp_ntz, "
                      "end_timestamp timestamp_ntz, status string, records_processed bigint, "
                      "records_rejected bigint, error_message string, process_metadata string")


def rdl_name(table: str) -> str:
    return f"rdl_{table}"


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


@dataclass
class Warehouse:
    """Read access to a stored warehouse."""

    store: TableStore
    load_ts: dt.datetime = DEFAULT_LOAD_TS
    process_log: list[tuple] = field(default_factory=list)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def has(self, name: str) -> bool:
        return self.store.has(name)

    def rdl(self, table: str) -> DataFrame:
        return incremental.reconciled(self.store, rdl_name(table))

    def rdl_tables(self) -> dict[str, DataFrame]:
        return {t: self.rdl(t) for t in RDL_TABLES if self.has(rdl_name(t))}

    def dw(self, table: str) -> DataFrame:
        return self.store.read(table)

    def dims(self) -> dict[str, DataFrame]:
        return {t: self.dw(t) for t in DW_TABLES if t != "fact_sales" and self.has(t)}


def run_parallel(tasks: dict[str, "callable"], workers: int = 8) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure after all end.

    Small tables leave most cores idle within one job; submitting independent
    writes together keeps the cluster busy. Each step writes its own table.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    results, errors = {}, []
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {pool.submit(fn): name for name, fn in tasks.items()}
        for fut in as_completed(futures):
            try:
                results[futures[fut]] = fut.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results


class StepLog:
    """Collects one process-log record per step; a failed step is recorded, then raised."""

    def __init__(self):
        self.records: list[tuple] = []
        self._lock = threading.Lock()

    def _add(self, record: tuple) -> None:
        with self._lock:
            self.records.append(record)

    def run(self, name: str, kind: str, fn):
        start = _now()
        try:
            processed, rejected = fn()
        except Exception as exc:
            self._add((name, kind, start, _now(), "failed", 0, 0, str(exc), None))
            raise
        self._add((name, kind, start, _now(), "success", int(processed), int(rejected), None, None))
        return processed, rejected


def write_counted(store: TableStore, name: str, df: DataFrame, validity: str | None = "rdl_is_valid",
                  partition_by: list[str] | None = None):
    """Write a table and return (rows written, invalid rows), measured during the write."""
    obs = Observation(f"count_{name}_{id(df)}")
    invalid = F.count_if(~F.col(validity)) if validity else F.lit(0).cast("long")
    store.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows"), invalid.alias("invalid")), partition_by)
    m = obs.get
    return int(m.get("rows", 0)), int(m.get("invalid", 0) or 0)


def _empty_like(spark: SparkSession, name: str) -> DataFrame:
    _, schema = ingest.schemas.SOURCES[name]
    df = spark.createDataFrame([], schema)
    if name in ingest.schemas.ORDERED_SOURCES:
        df = df.withColumn(SOURCE_ORDER, F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("block"),
                                                  F.lit(0).cast("long").alias("row")))
    return df


def load_reconciled(store: TableStore, sources: dict[str, DataFrame], load_ts: dt.datetime,
                    source_system: str = C.DEFAULT_SOURCE_SYSTEM, log: StepLog | None = None,
                    write=None) -> dict[str, tuple[int, int]]:
    """Reconcile every present source and write the eight reconciled tables.

    `write(name, df, validity)` defaults to a full replacing write;
    incremental loads pass an insert-if-absent writer instead, and add up the sellers' totals themselves. A source that
    is absent is skipped with the tables that need it: customers need
    geolocation, products need category names.
    """
    spark = store.spark
    log = log or StepLog()
    whole = write is None
    write = write or (lambda name, df, validity: write_counted(store, name, placed(name, df), validity, PARTITIONS.get(name)))
    counts: dict[str, tuple[int, int]] = {}
    # Before any row is written, so that rows of a load that stops are not taken for processed ones.
    incremental.note_loads(store, {(rdl_name(t), load_ts): False for t in sources if t in RDL_TABLES})

    def step(table, build, validity="rdl_is_valid"):
        def fn():
            counts[table] = log.run(table, "rdl_load", lambda: write(rdl_name(table), build(), validity))
            if table == "geolocation":
                store.write(POINTS, R.reference_points(store.read(rdl_name("geolocation"))))
        return fn

    def stored_or_empty(table, empty):
        return store.read(rdl_name(table)) if whole and store.has(rdl_name(table)) else empty()

    # Wave 1: tables that need no other reconciled table.
    first = {}
    if "geolocation" in sources:
        first["geolocation"] = step("geolocation", lambda: R.reconcile_geolocation(sources["geolocation"], load_ts),
                                    validity=None)
    if "products" in sources and "translation" in sources:
        first["products"] = step("products", lambda: R.reconcile_products(
            sources["products"], sources["translation"], load_ts, source_system))
    if "orders" in sources:
        first["orders"] = step("orders", lambda: R.reconcile_orders(sources["orders"], load_ts, source_system))
    if "order_items" in sources:
        first["order_items"] = step("order_items", lambda: R.reconcile_order_items(
            sources["order_items"], load_ts, source_system))
    if "payments" in sources:
        first["payments"] = step("payments", lambda: R.reconcile_payments(sources["payments"], load_ts,
                                                                          source_system))
    if "reviews" in sources:
        first["reviews"] = step("reviews", lambda: R.reconcile_reviews(sources["reviews"], load_ts, source_system))
    run_parallel(first)

    # Wave 2: geocoded tables, and sellers' metrics over the stored lines and reviews.
    points = store.read(POINTS) if store.has(POINTS) else None
    second = {}
    if "customers" in sources and points is not None:
        second["customers"] = step("customers", lambda: R.reconcile_customers(
            sources["customers"], points, load_ts, source_system))
    if "sellers" in sources:
        pts = points if points is not None else R.reference_points(
            R.reconcile_geolocation(_empty_like(spark, "geolocation"), load_ts))
        items = stored_or_empty("order_items",
                                lambda: R.reconcile_order_items(_empty_like(spark, "order_items"), load_ts))
        revs = stored_or_empty("reviews", lambda: R.reconcile_reviews(_empty_like(spark, "reviews"), load_ts))
        second["sellers"] = step("sellers", lambda: R.reconcile_sellers(sources["sellers"], pts, items, revs,
                                                                        load_ts, source_system))
    run_parallel(second)
    return counts


def load_star(store: TableStore, log: StepLog | None = None, extra: dict | None = None) -> dict[str, tuple[int, int]]:
    """Build the six dimensions and the fact from the stored reconciled layer (full replace).

    `extra` steps (such as the quality log) run alongside the first wave.
    """
    log = log or StepLog()
    wh = Warehouse(store)
    rdl = wh.rdl_tables()
    counts: dict[str, tuple[int, int]] = {}

    def put(name, build, partition_by=None):
        def fn():
            counts[name] = log.run(name, "dw_load", lambda: write_counted(store, name, build(), validity=None,
                                                                          partition_by=partition_by))
        return fn

    first = {}
    if store.has(POINTS):
        first["dim_geography"] = put("dim_geography", lambda: star.with_key(
            star.geography_rows(store.read(POINTS)), "dim_geography"))
    if "products" in rdl:
        first["dim_product"] = put("dim_product", lambda: star.with_key(star.product_rows(rdl["products"]),
                                                                        "dim_product"))
    if "orders" in rdl:
        first["dim_time"] = put("dim_time", lambda: star.with_key(star.time_rows(rdl["orders"]), "dim_time"))
    if "payments" in rdl:
        first["dim_payment"] = put("dim_payment", lambda: star.with_key(star.payment_rows(rdl["payments"]),
                                                                        "dim_payment"))
    first.update(extra or {})
    run_parallel(first)

    geo = store.read("dim_geography") if store.has("dim_geography") else None
    second = {}
    if "customers" in rdl and geo is not None:
        second["dim_customer"] = put("dim_customer", lambda: star.with_key(
            star.customer_rows(rdl["customers"], geo), "dim_customer"))
    if "sellers" in rdl:
        second["dim_seller"] = put("dim_seller", lambda: star.with_key(star.seller_rows(rdl["sellers"], geo),
                                                                       "dim_seller"))
    run_parallel(second)

    dims = wh.dims()
    needed = {"orders", "order_items", "payments", "reviews"}
    if needed <= set(rdl) and len(dims) == 6:
        def lines():
            store.write(SOLD_LINES, star.by_date(star.sold_lines(rdl, dims)))
            return store.read(SOLD_LINES)

        put("fact_sales", lambda: star.fact_layout(star.sales_rows(lines(), dims), placed=True), [star.FACT_PARTITION])()
        put("fact_sales_items", lambda: star.fact_layout(star.item_rows(store.read(SOLD_LINES), dims), placed=True),
            [star.FACT_PARTITION])()
        store.forget(SOLD_LINES)
    return counts


def refresh_views(store: TableStore) -> None:
    """Recompute the stored summary views in full, then the view of the process log with these steps in it."""
    wh, log = Warehouse(store), StepLog()
    try:
        if store.has("fact_sales"):
            fact = wh.dw("fact_sales")
            views = {"mv_geographic_sales": star.mv_geographic_sales, "mv_category_performance": star.mv_category_performance}
            run_parallel({name: (lambda name=name, view=view: log.run(
                name, "view_refresh", lambda: write_counted(store, name, view(fact), validity=None))) for name, view in views.items()})
    finally:
        append_process_log(store, log)
    if store.has("etl_process_log"):
        store.write(AUDIT_VIEW, quality.etl_audit(store.read("etl_process_log")))


def append_process_log(store: TableStore, log: StepLog) -> None:
    if log.records:
        store.append("etl_process_log", store.spark.createDataFrame(log.records, PROCESS_LOG_SCHEMA))


def full_load(spark: SparkSession, sources: dict[str, DataFrame], store: TableStore,
              load_ts: dt.datetime = DEFAULT_LOAD_TS, source_system: str = C.DEFAULT_SOURCE_SYSTEM,
              check_ts: dt.datetime | None = None) -> DataFrame:
    """Run the whole load and return rows written and invalid per table."""
    log = StepLog()
    for kept in (SELLER_SUMS, MONTHS_LEFT, KEYS_GIVEN):
        store.forget(kept)
    try:
        rdl_counts = load_reconciled(store, sources, load_ts, source_system, log)

        dw_counts = load_star(store, log, extra={"quality": lambda: log_quality(store, log, check_ts or load_ts)})
        # These rows are in the star; their status says so from the next batch on.
        incremental.note_loads(store, dict.fromkeys(incremental.ledger(store)))
    finally:
        append_process_log(store, log)
        store.commit()  # a failed load leaves its records, too
    refresh_views(store)
    store.commit()
    rows = [("rdl", t, *rdl_counts[t]) for t in RDL_TABLES if t in rdl_counts]
    rows += [("dw", t, dw_counts[t][0], 0) for t in DW_TABLES if t in dw_counts]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint, rows_invalid bigint")


def log_quality(store: TableStore, log: StepLog, check_ts: dt.datetime) -> None:
    """Add the checks of the reconciled tables as they are now to the quality log; earlier rows stay."""
    log.run("data_quality_log", "quality", lambda: (write_counted_append(
        store, "data_quality_log", quality.quality_metrics_log(Warehouse(store).rdl_tables(), check_ts)), 0))


def write_counted_append(store: TableStore, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
    obs = Observation(f"append_{name}_{id(df)}")
    store.append(name, df.observe(obs, F.count(F.lit(1)).alias("rows")), partition_by)
    return int(obs.get.get("rows", 0))


# ------------------------------------------------------------ shared builds
_BUILT: dict[str, Warehouse] = {}


def warehouse_root(spark: SparkSession, source_dir: str, tag: str = "full") -> str:
    src = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(f"{src}|{tag}".encode()).hexdigest()[:16]
    return f"{scratch_root(spark)}/armazem/{spark.sparkContext.applicationId}/{tag}-{digest}"


def warehouse_for(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                  load_ts: dt.datetime = DEFAULT_LOAD_TS) -> Warehouse:
    """The warehouse fully loaded from `source_dir`, built once per application.

    It lives under `spark.checkpoint.dir`, so every query of one application
    reads the same stored star instead of re-deriving it.
    """
    root = warehouse_root(spark, source_dir, f"full-{fmt}-{load_ts:%Y%m%d%H%M%S}")
    wh = _BUILT.get(root)
    if wh is not None:
        return wh
    store = TableStore.open(spark, root)
    if store is None or not store.has(AUDIT_VIEW):
        store = store or TableStore(spark, root)
        full_load(spark, ingest.read_sources(spark, source_dir, fmt), store, load_ts, check_ts=DEFAULT_CHECK_TS)
    wh = Warehouse(store, load_ts)
    _BUILT[root] = wh
    return wh
