"""Shared steps of the operators: stored intermediate tables, keyed groups in Arrow, components of a graph."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.sources.storage import scratch_root


def scratch(spark: SparkSession, name: str) -> str:
    """A path not used before in the folder that all executors share (spark.checkpoint.dir)."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once and read back, so that a lost executor costs no earlier step again."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns, strict=True)}


def groups(batches: Iterator[pa.RecordBatch], keys: list[str], whole: bool = False) -> Iterator[dict[str, np.ndarray]]:
    """Groups of rows equal in the keys, from rows sorted by them. With `whole`, many complete groups at once."""
    rest: list[dict[str, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = columns(batch)
        change = np.zeros(batch.num_rows, bool)
        for k in keys:
            before = rest[-1][k][-1] if rest else part[k][0]
            change |= part[k] != np.r_[before, part[k][:-1]]
        cuts = np.flatnonzero(change)
        if len(cuts):
            rest.append({n: c[: cuts[0]] for n, c in part.items()})
            yield {n: np.concatenate([x[n] for x in rest]) for n in part}
            inner = cuts if not whole else cuts[[0, -1]]
            for a, b in zip(inner[:-1], inner[1:], strict=True):
                if a < b:
                    yield {n: c[a:b] for n, c in part.items()}
            rest = [{n: c[cuts[-1] :] for n, c in part.items()}]
        else:
            rest.append(part)
    if rest:
        yield {n: np.concatenate([x[n] for x in rest]) for n in rest[0]}


def by_key(df: DataFrame, keys: list[str], fn: Callable[[dict[str, np.ndarray]], pa.RecordBatch | None], schema: str,
           whole: bool = False) -> DataFrame:
    """fn applied to each group of rows equal in the keys (integers, never null); groups must be bounded."""

    def run(batches):
        for group in groups(batches, keys, whole):
            if (out := fn(group)) is not None and out.num_rows:
                yield out

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 joined by edges (a, b), the smallest node that each is connected to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); component is the smallest node connected to it.

    Alternates linking each node's larger neighbours and its smaller ones to the smallest of them, until all edges
    are stars. Each step is aggregated before it is joined, so a node with many edges is no burden for one task.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = stored(pairs, "edges"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = pairs.agg(F.count("*"), state).first()
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = large.distinct()
        least = small.groupBy("a").agg(F.min("b").alias("low"))
        joined = small.join(least, "a")
        pairs = stored(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = pairs.agg(F.count("*"), state).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
