"""Exact top-k search by inner product over blocks of documents.

Vectors of small integers are laid out in ranges of similar documents. For each
query the ranges are ordered by an upper bound, the sum over the dimensions of
the query's component times the range's extreme, and scored one after another
until no bound reaches the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.llm.frames import by_key, stored

#: Documents of one block, and documents and queries that one task handles at a time.
BLOCK, PART, CHUNK = 128, 1 << 15, 1 << 11
#: Documents that the layout and the first thresholds are drawn from.
PIVOTS = 1024


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x) for each component x; rows with a null or non-finite component are left out."""
    x = F.col(vector_column)
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & x.isNotNull()).where(whole & (F.size(x) > 0))
            .select(F.col(id_column).cast("long").alias("vec_id"),
                    F.transform(x, lambda c: F.floor(F.lit(scale) * c.cast("double"))).alias("v"))
            .dropDuplicates(["vec_id"]))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, by falling score and rising id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


_NONE = -(1 << 62)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, docs: np.ndarray, doc_ids: np.ndarray,
                  k: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, int]:
    """Scores and ids of the k best documents of each query that reach its floor, and the number of blocks scored.

    docs are in the order of the layout. Unfilled places have the lowest integer as score.
    """
    starts = np.arange(0, len(docs), block)
    high, low = np.maximum.reduceat(docs, starts), np.minimum.reduceat(docs, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), _NONE, np.int64)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
    active, scored = np.arange(len(queries)), 0
    for turn in range(len(starts)):
        at = order[active, turn]
        # An equal score can still win by its smaller id.
        open_ = bounds[active, at] >= np.maximum(scores[active, -1], floor[active])
        active, at = active[open_], at[open_]
        if not len(active):
            break
        by_block = np.argsort(at, kind="stable")
        for rows in np.split(by_block, np.flatnonzero(np.diff(at[by_block])) + 1):
            q, first = active[rows], starts[at[rows[0]]]
            found = (queries[q] @ docs[first : first + block].T).astype(np.int64)
            other = np.broadcast_to(doc_ids[first : first + block], found.shape)
            found = np.where(other == query_ids[q][:, None], _NONE, found)
            scores[q], ids[q] = _best(np.c_[scores[q], found], np.c_[ids[q], other], k)
            scored += len(rows)
    return scores, ids, scored


def _matrix(vectors: np.ndarray) -> np.ndarray:
    """Rows as float64, in which sums of products of these integers are exact up to 2**53."""
    return np.stack(vectors).astype(np.float64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with the vectors of other ids.

    Both frames hold (vec_id long, v array of long), as `quantised` returns them, all of one length. Returns query_id,
    rank from 1, vec_id, score; ties go to the smaller vec_id. Fewer vectors give fewer rows, none give none.

    Vectors are laid out by the nearest of up to PIVOTS of them (those with the smallest hashes of their ids). The
    k-th best score among the pivots bounds each query's k-th best score from below, so that parts of the table that
    cannot reach it are skipped. Every part of at most about PART vectors meets every chunk of about CHUNK queries in
    a task of its own.
    """
    schema = "query_id long, vec_id long, score long"
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not drawn:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots, pivot_ids = _matrix([r.v for r in drawn]), np.array([r.vec_id for r in drawn])
    norms = np.maximum(np.linalg.norm(pivots, axis=1), 1)

    def near(batches):
        for batch in batches:
            if batch.num_rows:
                v = np.stack(batch["v"].to_numpy(zero_copy_only=False)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array((v @ (pivots / norms[:, None]).T).argmax(1))],
                                                 ["vec_id", "v", "pivot"])

    placed = stored(vectors.mapInArrow(near, "vec_id long, v array<long>, pivot long"), "vectors")
    # A pivot's vectors lie in parts of their own; small pivots share a part, large ones are split.
    sizes = placed.groupBy("pivot").count().orderBy("pivot").collect()
    first, split, part, room = {}, {}, 0, PART
    for row in sizes:  # at most PIVOTS rows
        if row["count"] > room:
            part, room = part + 1, PART
        first[row.pivot], split[row.pivot] = part, -(-row["count"] // PART)
        part, room = part + split[row.pivot] - 1, room - row["count"] if split[row.pivot] == 1 else 0
    plan = vectors.sparkSession.createDataFrame([(p, first[p], split[p]) for p in first], "pivot long, first long, split long")
    parts, chunks = part + 1, max(1, -(-queries.count() // CHUNK))
    documents = (placed.join(F.broadcast(plan), "pivot")
                 .select((F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("split"))).alias("part"),
                         F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(0).alias("asks"), "pivot", "vec_id", "v"))
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(1).alias("asks"),
                           F.lit(0).cast("long").alias("pivot"), "vec_id", "v")

    def search(g: dict[str, np.ndarray]) -> pa.RecordBatch | None:
        is_query = g["asks"] == 1
        if is_query.all() or not is_query.any():
            return None
        asks, ask_ids = _matrix(g["v"][is_query]), g["vec_id"][is_query]
        docs, order = _matrix(g["v"][~is_query]), np.lexsort((g["vec_id"][~is_query], g["pivot"][~is_query]))
        known = np.where(pivot_ids == ask_ids[:, None], _NONE, (asks @ pivots.T).astype(np.int64))
        floor = np.sort(known, axis=1)[:, -k] if len(pivots) > k else np.full(len(asks), _NONE)
        scores, ids, _ = search_blocks(asks, ask_ids, floor, docs[order], g["vec_id"][~is_query][order], k)
        row, column = np.nonzero(scores != _NONE)
        return pa.RecordBatch.from_arrays([pa.array(ask_ids[row]), pa.array(ids[row, column]), pa.array(scores[row, column])],
                                          ["query_id", "vec_id", "score"])

    found = by_key(documents.unionByName(asked), ["part", "chunk"], search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
