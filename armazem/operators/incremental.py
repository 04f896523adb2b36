"""Incremental-load primitives: load marks, filters, status marking, insert-if-absent.

Which rows have reached the star is told by a small ledger with one line for each
load of a reconciled table. Loading a batch adds to the ledger and writes no row of
an earlier load; `reconciled` reads a table with the status that follows from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from armazem.functions import constants as C
from armazem.functions.expressions import id_columns, ntz, with_packed_ids, with_unpacked_ids


def last_load_timestamp(df: DataFrame) -> DataFrame:
    """One row: the latest `rdl_load_timestamp`, NULL for an empty table."""
    return df.agg(F.max("rdl_load_timestamp").cast("timestamp_ntz").alias("last_load_timestamp"))


def load_mark(df: DataFrame | None) -> dt.datetime | None:
    """The latest load stamp of a target table as a value (None when empty or absent)."""
    if df is None:
        return None
    return last_load_timestamp(df).first()[0]


def incremental_filter(incoming: DataFrame, time_col: Column, mark: dt.datetime | None) -> DataFrame:
    """Rows whose chosen time is strictly later than the mark; every row on a first load."""
    if mark is None:
        return incoming
    return incoming.filter(time_col > ntz(mark))


# One row for each reconciled table and load time: are the rows processed? NULL after a full load, whose rows are in the
# star but keep the status 'new' until the next batch.
LEDGER = "reconciled_loads"
_ledgers: dict[str, dict[tuple[str, dt.datetime], bool | None]] = {}  # by path; a written version never changes


def ledger(store) -> dict[tuple[str, dt.datetime], bool | None]:
    """For each (reconciled table, load time), whether its rows are processed."""
    if not store.has(LEDGER):
        return {}
    path = store.paths[LEDGER]
    if path not in _ledgers:
        _ledgers[path] = {(r.table_name, r.rdl_load_timestamp): r.processed for r in store.read(LEDGER).collect()}
    return _ledgers[path]


def note_loads(store, loads: dict[tuple[str, dt.datetime], bool | None]) -> None:
    """Add loads to the ledger or change their state. Rows of one load time count as one load."""
    if not loads:
        return
    rows = [(name, ts, done) for (name, ts), done in (ledger(store) | loads).items()]
    store.write(LEDGER, store.spark.createDataFrame(rows, "table_name string, rdl_load_timestamp timestamp_ntz, processed boolean").coalesce(1))


def loaded_at(times: Iterable[dt.datetime]) -> Column:
    """Whether a row came with one of these loads; a filter that skips the files of all others."""
    times = [ntz(ts) for ts in times]
    return F.col("rdl_load_timestamp").isin(times) if times else F.lit(False)


def _open_loads(store, name: str) -> Column:
    """Whether a row belongs to a load that has not reached the star."""
    return loaded_at(ts for (table, ts), done in ledger(store).items() if table == name and not done)


def reconciled(store, name: str) -> DataFrame:
    """A stored reconciled table; rows of loads that have reached the star have the status 'processed'."""
    df = store.read(name)
    if "rdl_processing_status" not in df.columns or not any(done for (table, _), done in ledger(store).items() if table == name):
        return df
    status = F.when(_open_loads(store, name), F.col("rdl_processing_status")).otherwise(C.STATUS_PROCESSED)
    return df.withColumn("rdl_processing_status", status)


def pending_rows(store, name: str) -> DataFrame:
    """The rows of a reconciled table that have not reached the star."""
    rows = store.read(name).filter(mark_condition_default())
    return rows.filter(_open_loads(store, name)) if any(table == name for table, _ in ledger(store)) else rows


def mark_condition_default() -> Column:
    return F.col("rdl_processing_status") == C.STATUS_NEW


def mark_processed(df: DataFrame, condition: Column | None = None) -> tuple[DataFrame, Column]:
    """Rows meeting `condition` get status 'processed'; returns the new table and a changed-row flag."""
    cond = F.coalesce(condition if condition is not None else mark_condition_default(), F.lit(False))
    changed = cond & (F.col("rdl_processing_status") != C.STATUS_PROCESSED)
    out = df.withColumn("rdl_processing_status",
                        F.when(cond, F.lit(C.STATUS_PROCESSED)).otherwise(F.col("rdl_processing_status")))
    return out, changed


def mark_table(store, name: str, condition: Column | None = None) -> int:
    """Write the table with the marked rows as a new version (never over the path it reads); return rows changed.

    For any condition; a whole load is marked by the ledger.
    """
    current = reconciled(store, name)
    cond = F.coalesce(condition if condition is not None else mark_condition_default(), F.lit(False))
    changed = F.count_if(cond & (F.col("rdl_processing_status") != C.STATUS_PROCESSED))
    obs = Observation(f"mark_{name}_{id(current)}")
    observed = current.observe(obs, changed.alias("changed"))
    marked, _ = mark_processed(observed, condition)
    store.write(name, marked)
    return int(obs.get.get("changed", 0) or 0)


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_rows(df: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of `df` whose natural key (NULLs matching) is not yet in `existing`."""
    if existing is None:
        return df
    ids = id_columns(df)
    rows, ex = with_packed_ids(df, ids), existing.select(*keys)
    ex = with_packed_ids(ex, id_columns(ex))
    return with_unpacked_ids(rows.join(ex, null_safe_match(rows, ex, keys), "left_anti"), ids)
