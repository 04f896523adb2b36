"""Incremental warehouse loads.

Each batch of raw sources is reconciled and inserted into the reconciled
layer (only keys not yet present), then its pending rows go to the star:
dimension rows only for natural keys not yet present, numbered after the current
maximum key, and the sales of every order that the pending rows touch, be it by a
line, a payment or a review that came late, by a customer, product or seller that
was missing, or by a change of the order itself. Both sales facts are compared with
what these orders should have: new sales are appended, and only the months that hold
a sale that no longer holds are written anew. Finally a ledger notes that the load
has reached the star.

A restart after a stop at any point, or a batch run twice, adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions import expressions as X
from armazem.operators import incremental as I, reconcile as R, star
from armazem.operators.keys import max_key
from armazem.plans.warehouse import (KEYS_GIVEN, MONTHS_LEFT, PARTITIONS, POINTS, RDL_TABLES, SELLER_SUMS, SOLD_LINES, StepLog, TableStore,
                                     Warehouse, append_process_log, load_reconciled, log_quality, placed, rdl_name, refresh_views,
                                     run_parallel, write_counted, write_counted_append)
from armazem.sources.schemas import SOURCES

# Natural keys of the reconciled tables.
RDL_KEYS = {
    "orders": ["order_id"], "customers": ["customer_id"], "products": ["product_id"],
    "order_items": ["order_id", "order_item_id"], "payments": ["order_id", "payment_sequential"],
    "reviews": ["review_id"], "sellers": ["seller_id"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
}
STATUS_TABLES = [t for t in RDL_TABLES if t != "geolocation"]
CATEGORY_NAMES = "category_names"
STAR_TABLES = ["dim_geography", "dim_customer", "dim_product", "dim_seller", "dim_time", "dim_payment",
               "fact_sales"]
# How the rows of each sales fact follow from the sold lines and the dimensions.
SALES: dict[str, Callable[[DataFrame, dict[str, DataFrame]], DataFrame]] = {
    "fact_sales": star.sales_rows,
    "fact_sales_items": star.item_rows,
}


def replace_changed(store: TableStore, table: str, rows: DataFrame) -> tuple[int, int]:
    """Put the new and changed rows of a reconciled table in place of those with their keys, as pending.

    A row has changed if any column of its source has. Returns how many there are, and how many are invalid.
    """
    name, keys, given = rdl_name(table), RDL_KEYS[table], F.struct(*SOURCES[table][1].names)
    known = store.read(name)
    ids = X.id_columns(known)
    was = X.with_packed_ids(known, ids).select(*keys, given.alias("_was"))
    changed = X.with_packed_ids(placed(name, rows), ids).join(was, keys, "left").where(~given.eqNullSafe(F.col("_was")))
    counts = write_counted(store, f"{name}_changed", X.with_unpacked_ids(changed.select(*known.columns), ids))
    if counts[0]:
        changed = store.read(f"{name}_changed")
        if table == "orders":
            day = F.to_date("order_purchase_timestamp")
            store.append(MONTHS_LEFT, known.join(changed.select(*keys), keys, "left_semi").select(star.month_of(day).alias("month")).distinct())
        store.write(name, X.join_by_id(known, changed.select(*keys), keys, "left_anti").select(*known.columns).unionByName(changed), PARTITIONS.get(name))
    return counts


def _insert_writer(store: TableStore, update: tuple[str, ...] = ()):
    def write(name: str, df: DataFrame, validity: str | None):
        table = name.removeprefix("rdl_")
        if table in update and store.has(name):
            return replace_changed(store, table, df)
        existing = store.read(name) if store.has(name) else None
        fresh = I.new_rows(placed(name, df), existing, RDL_KEYS[table])
        obs = Observation(f"insert_{name}_{id(fresh)}")
        invalid = F.count_if(~F.col(validity)) if validity else F.lit(0).cast("long")
        store.append(name, fresh.observe(obs, F.count(F.lit(1)).alias("rows"), invalid.alias("invalid")), PARTITIONS.get(name))
        m = obs.get
        return int(m.get("rows", 0)), int(m.get("invalid", 0) or 0)
    return write


def refresh_order_totals(store: TableStore, load_ts: dt.datetime) -> None:
    """Bring the totals on all payments of this load's orders up to date; only loads that hold an outdated one are rewritten."""
    payments, column = store.read("rdl_payments"), PARTITIONS["rdl_payments"][0]
    own = X.with_packed_ids(payments, ["order_id"])
    own = own.join(own.filter(F.col(column) == int(f"{load_ts:%Y%m%d%H%M%S}")).select("order_id").distinct(), "order_id", "left_semi")
    totals = R.order_totals(own)
    names = totals.columns[1:]
    right = totals.select("order_id", F.struct(*names).alias("_totals"))
    outdated = own.join(right, "order_id").where(F.struct(*names) != F.col("_totals")).select("order_id", column, "_totals").distinct()
    store.write("payments_outdated", X.with_unpacked_ids(outdated, ["order_id"]))
    outdated = store.read("payments_outdated")
    loads = [r[0] for r in outdated.select(column).distinct().collect()]
    if loads:
        new = {c: F.when(F.col("_totals").isNotNull(), F.col("_totals")[c]).otherwise(F.col(c)) for c in names}
        rows = X.join_by_id(payments.filter(F.col(column).isin(loads)), outdated, ["order_id", column], "left").withColumns(new)
        store.replace_partitions("rdl_payments", rows.select(*payments.columns), column, loads)


def refresh_seller_totals(store: TableStore, whole: bool) -> None:
    """Add the lines and reviews of new loads to the sellers' sums, and write their totals into the reconciled sellers.

    Of earlier loads, only the lines and reviews of orders that have new ones are added up again. With `whole`, or if a
    load time comes a second time, the sums are made anew from all rows.
    """
    tables = {t: store.read(rdl_name(t)) for t in ("order_items", "reviews") if store.has(rdl_name(t))}
    if "reviews" not in tables:
        tables["reviews"] = store.spark.createDataFrame([], "order_id string, review_score int, rdl_load_timestamp timestamp_ntz")
    loads = {ts for (name, ts), done in I.ledger(store).items() if name in map(rdl_name, tables)}
    added = {ts for (name, ts), done in I.ledger(store).items() if name == SELLER_SUMS and done}
    if whole or not store.has(SELLER_SUMS):
        sums = R.seller_sums(tables["order_items"], tables["reviews"])
    else:
        new = I.loaded_at(loads - added)
        orders = tables["order_items"].filter(new).select("order_id").unionByName(tables["reviews"].filter(new).select("order_id"))
        own = [X.join_by_id(df, orders, ["order_id"], "left_semi") for df in (tables["order_items"], tables["reviews"])]
        before = R.seller_sums(*[df.filter(~new) for df in own])
        figures = before.columns[1:]
        sums = (store.read(SELLER_SUMS).unionByName(R.seller_sums(*own)).unionByName(before.select("seller_id", *[(-F.col(c)).alias(c) for c in figures]))
                .groupBy("seller_id").agg(*[F.sum(c).cast(before.schema[c].dataType).alias(c) for c in figures]))
    store.write(SELLER_SUMS, sums)
    I.note_loads(store, {(SELLER_SUMS, ts): True for ts in loads})
    store.write("rdl_sellers", R.with_seller_totals(store.read("rdl_sellers"), store.read(SELLER_SUMS)).select(*R.SELLER_COLUMNS))


def reconcile_batch(store: TableStore, sources: dict[str, DataFrame], load_ts: dt.datetime,
                    source_system: str = C.DEFAULT_SOURCE_SYSTEM, log: StepLog | None = None, update: tuple[str, ...] = ()):
    """Insert a batch's reconciled rows whose keys are new; existing rows keep their status.

    In the tables named by `update`, rows that have changed replace the existing ones. Totals of orders and sellers
    then cover the rows of all batches, and category names of earlier batches hold for later products.
    """
    if "translation" in sources:
        known = store.read(CATEGORY_NAMES) if store.has(CATEGORY_NAMES) else None
        key = ["product_category_name"]
        store.append(CATEGORY_NAMES, I.new_rows(sources["translation"].dropDuplicates(key), known, key))
    if store.has(CATEGORY_NAMES):
        sources = sources | {"translation": store.read(CATEGORY_NAMES)}
    store.finish_replacing("rdl_payments")
    seen = any(ts == load_ts for name, ts in I.ledger(store) if name in ("rdl_order_items", "rdl_reviews"))
    more_payments = store.has("rdl_payments")
    counts = load_reconciled(store, sources, load_ts, source_system, log, write=_insert_writer(store, update))
    if "payments" in counts and more_payments:  # the first ones have the totals of all that there are
        refresh_order_totals(store, load_ts)
    if store.has("rdl_sellers") and store.has("rdl_order_items"):
        refresh_seller_totals(store, seen or bool({"order_items", "reviews"} & set(update)))
    return counts


def touched_orders(rdl: dict[str, DataFrame], pending: dict[str, DataFrame]) -> DataFrame:
    """Ids of the orders whose sales may change with the pending rows of any table."""
    rdl, pending = ({t: star.packed(df) for t, df in tables.items()} for tables in (rdl, pending))
    found = [pending[t].select("order_id") for t in ("orders", "order_items", "payments", "reviews")]
    found.append(rdl["orders"].join(pending["customers"].select("customer_id"), "customer_id", "left_semi").select("order_id"))
    for table, key in (("products", "product_id"), ("sellers", "seller_id")):
        found.append(rdl["order_items"].join(pending[table].select(key), key, "left_semi").select("order_id"))
    return star.unpacked(reduce(DataFrame.unionByName, found).distinct())


def reserve_keys(store: TableStore, fact: str, tasks: int = 0) -> int:
    """The key after which new sales are numbered.

    The keys that one write can give are set aside before it begins, so that neither the fact is read for its greatest
    key nor a write that stops leaves keys to be given twice. `tasks` is how many the write has, if more than a shuffle gives.
    """
    given = {r.table_name: r.last_key for r in store.read(KEYS_GIVEN).collect()} if store.has(KEYS_GIVEN) else {}
    last = given[fact] if fact in given else max_key(store.read(fact), "sales_key")
    tasks = max(tasks, int(store.spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    store.write(KEYS_GIVEN, store.spark.createDataFrame(list((given | {fact: last + (tasks << 33)}).items()), "table_name string, last_key long").coalesce(1))
    store.commit()
    return last


def update_sales(store: TableStore, fact: str, lines: DataFrame, dims: dict[str, DataFrame], touched: DataFrame | None, months: list[int]) -> int:
    """Make the sales of these lines those of the touched orders, which have stored ones in these months only; returns how many are new or changed.

    Lines are stored by date. Those of orders without stored sales (`_sold` is NULL) are appended as they are, the others
    compared with what is stored. Sales that stay keep their keys, changed ones too.
    """
    place = star.FACT_PARTITION
    if not store.has(fact):
        return write_counted(store, fact, star.fact_layout(SALES[fact](lines, dims), placed=True), None, [place])[0]
    count = replace_sales(store, fact, SALES[fact](lines.where("_sold"), dims), touched, months)
    # Only now, so that the comparison doesn't take them for sales that no longer hold.
    first = SALES[fact](lines.where("_sold is null"), dims)
    keys = reserve_keys(store, fact, lines.rdd.getNumPartitions())
    return count + write_counted_append(store, fact, star.fact_layout(first, keys, placed=True), [place])


def replace_sales(store: TableStore, fact: str, rows: DataFrame, touched: DataFrame, months: list[int]) -> int:
    """Put `rows` in place of the stored sales of the touched orders; returns how many are new or changed."""
    place = star.FACT_PARTITION
    new = F.struct(*rows.columns, place)
    new = star.packed(rows).withColumn(place, star.month_of("purchase_date")).select(new.alias("_new"))
    sales = store.read(fact)
    old = (star.packed(sales.filter(F.col(place).isin(months))).join(star.packed(touched), "order_id", "left_semi")
           .select("sales_key", F.struct(*rows.columns, place).alias("_old")))
    same = reduce(lambda a, b: a & b, [F.col("_new")[k].eqNullSafe(F.col("_old")[k]) for k in star.NATURAL_KEYS[fact]])
    store.write(f"{fact}_changes", new.join(old, same, "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old"))))
    changes = store.read(f"{fact}_changes")
    fresh = star.fact_layout(changes.where("_new is not null").select(F.col("sales_key").alias("_kept"), "_new.*"), reserve_keys(store, fact))
    fresh = star.unpacked(fresh.withColumn("sales_key", F.coalesce("_kept", "sales_key")))
    count = write_counted(store, f"{fact}_fresh", fresh.select(*sales.columns), None)[0]
    fresh, stale = store.read(f"{fact}_fresh"), changes.where("sales_key is not null")
    stale_months = [r[0] for r in stale.select(F.col("_old")[place]).distinct().collect()]
    in_stale = F.col(place).isin(stale_months)
    if stale_months:
        kept = sales.filter(in_stale).join(stale.select("sales_key"), "sales_key", "left_anti").select(*sales.columns)
        store.replace_partitions(fact, kept.unionByName(fresh.filter(in_stale)).repartitionByRange("purchase_date", "order_id")
                                 .sortWithinPartitions("purchase_date"), place, stale_months)
    if count:
        store.append(fact, fresh.filter(~in_stale), [place])
    return count


def load_touched_sales(store: TableStore, rdl: dict[str, DataFrame], dims: dict[str, DataFrame], pending: dict[str, DataFrame],
                       log: StepLog) -> None:
    """Bring the sales of touched orders up to date in both facts. Without any stored sales, all orders are touched."""
    facts = [store.read(fact) for fact in SALES if store.has(fact)]
    own, touched, months = rdl, None, []
    if facts:
        store.write("touched_orders", touched_orders(rdl, pending))
        touched = store.read("touched_orders")
        own = {t: star.packed(rdl[t]).join(star.packed(touched), "order_id", "left_semi") for t in ("orders", "order_items", "payments", "reviews")}
        day = F.to_date("order_purchase_timestamp")
        found = own["orders"].select(star.month_of(day).alias("month"))
        if store.has(MONTHS_LEFT):
            found = found.unionByName(store.read(MONTHS_LEFT))
        months = [r[0] for r in found.distinct().collect() if r[0]]

    def lines() -> DataFrame:
        if not store.has(SOLD_LINES):
            sold = star.sold_lines(own, dims, by_order=bool(facts))
            if facts:
                stored = [star.packed(f.filter(F.col(star.FACT_PARTITION).isin(months)).select("order_id")) for f in facts]
                sold = sold.join(reduce(DataFrame.unionByName, stored).distinct().withColumn("_sold", F.lit(True)), "order_id", "left")
            store.write(SOLD_LINES, star.by_date(sold))
        return store.read(SOLD_LINES)

    store.forget(SOLD_LINES)  # of a load that stopped
    for fact in SALES:
        log.run(fact, "dw_append", lambda fact=fact: (update_sales(store, fact, lines(), dims, touched, months), 0))
    store.forget(SOLD_LINES)
    store.forget(MONTHS_LEFT)


def _append_dim(store: TableStore, table: str, rows: DataFrame) -> int:
    existing = store.read(table) if store.has(table) else None
    fresh = I.new_rows(rows, existing, star.NATURAL_KEYS[table])
    keyed = star.with_key(fresh, table, start_after=max_key(existing, star.SURROGATE_KEYS[table]))
    obs = Observation(f"dim_{table}_{id(keyed)}")
    store.append(table, keyed.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


def load_pending_to_star(store: TableStore, log: StepLog | None = None) -> dict[str, int]:
    """Append pending reconciled rows to the star and note them as processed; returns the size of each star table."""
    log = log or StepLog()
    wh = Warehouse(store)
    rdl = wh.rdl_tables()
    pending = {t: I.pending_rows(store, rdl_name(t)) for t in rdl if t in STATUS_TABLES}
    for fact in SALES:
        store.finish_replacing(fact)

    def put(table, rows):
        def fn():
            log.run(table, "dw_append", lambda: (_append_dim(store, table, rows()), 0))
        return fn

    if store.has(POINTS):
        put("dim_geography", lambda: star.geography_rows(store.read(POINTS)))()
    geo = store.read("dim_geography") if store.has("dim_geography") else None
    wave = {}
    if "customers" in pending and geo is not None:
        wave["dim_customer"] = put("dim_customer", lambda: star.customer_rows(pending["customers"], geo))
    if "products" in pending:
        wave["dim_product"] = put("dim_product", lambda: star.product_rows(pending["products"]))
    if "sellers" in pending:
        wave["dim_seller"] = put("dim_seller", lambda: star.seller_rows(pending["sellers"], geo))
    if "orders" in pending:
        wave["dim_time"] = put("dim_time", lambda: star.time_rows(pending["orders"]))
    if "payments" in pending:
        wave["dim_payment"] = put("dim_payment", lambda: star.payment_rows(pending["payments"]))
    run_parallel(wave)

    dims = wh.dims()
    if set(STATUS_TABLES) <= set(rdl) and len(dims) == 6:
        load_touched_sales(store, rdl, dims, pending, log)

    run_parallel({t: (lambda t=t: log.run(t, "mark_processed", lambda: (pending[t].count(), 0))) for t in pending})
    I.note_loads(store, dict.fromkeys(I.ledger(store), True))
    return {t: store.read(t).count() for t in STAR_TABLES if store.has(t)}


def load_batch(store: TableStore, sources: dict[str, DataFrame], load_ts: dt.datetime,
               source_system: str = C.DEFAULT_SOURCE_SYSTEM, update: tuple[str, ...] = ()) -> dict[str, int]:
    """Bring one batch into the reconciled layer and the star, and log the quality of the tables as they are then.

    Returns the size of each star table. A load that fails leaves its records in the process log, too.
    """
    log = StepLog()
    # What a full load brought to the star need not be compared again.
    I.note_loads(store, {load: True for load, done in I.ledger(store).items() if done is None})
    try:
        reconcile_batch(store, sources, load_ts, source_system, log, update)
        sizes = load_pending_to_star(store, log)
        log_quality(store, log, load_ts)
    finally:
        append_process_log(store, log)
        store.commit()
    return sizes


def incremental_load(spark: SparkSession, batches: list[tuple[dict[str, DataFrame], dt.datetime]],
                     store: TableStore, source_system: str = C.DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Load batches in order; report star row counts after each batch."""
    after = [load_batch(store, sources, load_ts, source_system) for sources, load_ts in batches]
    refresh_views(store)
    store.commit()
    rows = [(t, *[a.get(t, 0) for a in after]) for t in STAR_TABLES]
    cols = ", ".join(f"rows_after_batch_{i + 1} bigint" for i in range(len(after)))
    return spark.createDataFrame(rows, f"table_name string, {cols}")
