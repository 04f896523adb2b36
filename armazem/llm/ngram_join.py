"""Similarity self-join of documents on the Jaccard similarity of their word 5-grams.

Candidates come from banded MinHash signatures. A candidate pair is then compared
a few MinHash values at a time and dropped as soon as the posterior probability
that its similarity reaches the threshold falls below a tolerance; what is left
is verified on the whole sets of 5-grams.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from armazem.llm.frames import by_key, components, smallest_linked, stored
from armazem.llm.hashing import constants, hash_words, mix, shingles, words

HASHES, ROWS, STEP = 128, 4, 16
#: Largest number of documents of a bucket, and of 5-grams of a group, that one block holds.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 20
#: Places that ids are dealt to, to tell which texts are needed before any is moved.
PLACES = 1 << 25
_PAIRS, _SHARE = 1 << 18, 1 << 17
_FACTORS = (constants(HASHES, 1) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (constants(HASHES, 2) >> np.uint64(32)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of each non-empty set, one row for each set."""
    out = np.empty((len(sets), HASHES), np.uint32)
    start = 0
    while start < len(sets):  # slices of about a million values keep the work in bounds
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= 1 << 18):
            total += len(sets[end])
            end += 1
        values = (np.concatenate(sets[start:end]) >> np.uint64(32)).astype(np.uint32)
        cuts = np.r_[0, np.cumsum([len(x) for x in sets[start : end - 1]], dtype=np.int64)].astype(np.int64)
        for k in range(HASHES):
            out[start:end, k] = np.minimum.reduceat((values ^ _OFFSETS[k]) * _FACTORS[k], cuts)
        start = end
    return out


@cache
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For STEP, 2 * STEP, ... compared values: the fewest matches that keep a pair.

    With a uniform prior, the similarity after m matches of n is Beta(m + 1, n - m + 1) distributed.
    """

    def reaches(m: int, n: int) -> float:
        return sum(math.comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1))

    return tuple(next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP))


def plausible(sig: np.ndarray, a: np.ndarray, b: np.ndarray, fewest: tuple[int, ...]) -> np.ndarray:
    """Indices of the pairs (a, b) of rows of sig that survive the incremental comparison."""
    left, same = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, need in enumerate(fewest):
        part = slice(k * STEP, (k + 1) * STEP)
        same = same + (sig[a[left], part] == sig[b[left], part]).sum(1)
        keep = same >= need
        left, same = left[keep], same[keep]
        if not len(left):
            break
    return left


def pairs_within(ends: np.ndarray):
    """All pairs (i, j), i < j < ends[i], in slices of bounded size."""
    counts = ends - np.arange(len(ends)) - 1
    total = np.r_[0, np.cumsum(counts)]
    start = 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(total, total[start] + _PAIRS, "right")) - 1)
        a = np.repeat(np.arange(start, end), counts[start:end])
        if len(a):
            yield a, a + 1 + np.arange(len(a)) - np.repeat(total[start:end] - total[start], counts[start:end])
        start = end


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = sig.astype(np.uint64).reshape(len(sig), HASHES // ROWS, ROWS)
    key = np.broadcast_to(np.arange(1, HASHES // ROWS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        key = mix(key + parts[:, :, k])
    return key.view(np.int64)


def _features(batches):
    """Digest and size of each text's 5-grams, the band keys of its signature, and the last byte of each MinHash value.

    Different values share that byte once in 256 times, so a comparison of the bytes keeps every pair that one of the
    whole values keeps, and few more.
    """
    for batch in batches:
        sets = [np.unique(shingles(hash_words(words(t)))) for t in batch["text"].to_pylist()]
        full = [k for k, s in enumerate(sets) if len(s)]
        found = signatures([sets[k] for k in full])
        sig: list[bytes | None] = [None] * len(sets)
        for k, row in zip(full, found.astype(np.uint8), strict=True):
            sig[k] = row.tobytes()
        ends = np.cumsum([0, *(HASHES // ROWS if len(s) else 0 for s in sets)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
             pa.array([len(s) for s in sets], pa.int64()), pa.array(sig, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(band_keys(found).ravel()))], ["doc_id", "digest", "size", "sig", "bands"])


def _buckets(texts: DataFrame) -> DataFrame:
    """(band, node, n) of the texts that share a band key with others; n is how many do.

    Near copies share most of their bands. Of the buckets with the same members, one is enough to compare them.
    """
    bands = texts.select("node", F.explode("bands").alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(full, "band").select("band", "node", "n"), "buckets")
    same = [F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"),
            F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")]
    chosen = members.groupBy("band").agg(*same).groupBy("n", "low", "high", "x", "y").agg(F.min("band").alias("band"))
    return members.join(chosen.select("band"), "band", "left_semi")


def _blocked(df: DataFrame, key: str, blocks: str) -> DataFrame:
    """Each row once for every pair (i, j) of blocks of its group that holds its own block."""
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    return (df.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("other", blocks).withColumnRenamed(key, "group"))


def _candidates(fewest: tuple[int, ...]):
    """Links between the members of buckets that survive the comparison, as stars."""

    def run(g: dict[str, np.ndarray]) -> pa.RecordBatch:
        change = np.flatnonzero((np.diff(g["group"]) != 0) | (np.diff(g["i"]) != 0) | (np.diff(g["j"]) != 0)) + 1
        cuts = np.r_[0, change, len(g["group"])]
        ends = np.repeat(cuts[1:], np.diff(cuts))
        sig = np.frombuffer(b"".join(g["sig"]), np.uint8).reshape(-1, HASHES)
        label = np.arange(len(sig))
        for a, b in pairs_within(ends):
            left = plausible(sig, a, b, fewest)
            label = label[smallest_linked(np.r_[a[left], label], np.r_[b[left], np.arange(len(label))], len(label))]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(g["node"][linked]), pa.array(g["node"][label[linked]])], ["a", "b"])

    return run


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(PLACES))


def _places(ids: DataFrame, column: str) -> DataFrame:
    """A bit for each place, set if one of the ids falls there, in buckets; at most PLACES / 8 bytes whatever the number of ids."""
    place = _place(column) + 1
    return (ids.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))


def _place_bits(places: DataFrame) -> np.ndarray:
    out = np.zeros((PLACES >> 15, 4096), np.uint8)
    for r in places.collect():
        out[r.bucket - 1] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs whose doc_id is not among the ids.

    A join by doc_id would shuffle every text. Only rows at a place where one of the ids falls are joined; the others stay where they are.
    """
    place = _place("doc_id") + 1
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = (F.bitmap_bucket_number(place) == F.col("_bucket")) & (F.getbit(byte, (position % 8).cast("int")) == 1)
    places = F.broadcast(stored(_places(ids, "doc_id"), "places").toDF("_bucket", "_bits"))
    return docs.join(places, held, "left_anti").unionByName(docs.join(places, held, "left_semi").join(ids, "doc_id", "left_anti").select(docs.columns))


def _sets(wanted: np.ndarray):
    """The 5-grams of the texts whose place is wanted, which are few more than those whose id is."""

    def run(batches):
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch.filter(pa.array((wanted[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            sets = [np.unique(shingles(hash_words(words(t)))).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                                              pa.array(sets, pa.binary())], ["digest", "shingles"])

    return run


def shared(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of common members of each pair (a, b) of sorted sets, counted in ranges of values that hold about _SHARE members."""
    rows, at = np.unique(np.r_[a, b], return_inverse=True)
    if len(rows) <= 3:
        return np.array([len(np.intersect1d(sets[x], sets[y], True)) for x, y in zip(a, b, strict=True)], np.int64)
    parts = sum(len(sets[r]) for r in rows) // _SHARE + 1
    bounds = np.array([k * 2**64 // parts for k in range(1, parts)], np.uint64)
    cuts = np.array([np.r_[0, np.searchsorted(sets[r], bounds), len(sets[r])] for r in rows])
    common = np.zeros((len(rows), len(rows)), np.float32)
    for low, high in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        member = np.repeat(np.arange(len(rows)), high - low)
        distinct, column = np.unique(np.concatenate([sets[r][x:y] for r, x, y in zip(rows, low, high, strict=True)]), return_inverse=True)
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        for start in range(0, len(distinct), 1024):
            x, y = np.searchsorted(column, [start, start + 1024])
            held = np.zeros((len(rows), min(1024, len(distinct) - start)), np.float32)
            held[member[x:y], column[x:y] - start] = 1
            common += held @ held.T
    return common[at[: len(a)], at[len(a) :]].astype(np.int64)


def _verified(threshold: float, fewest: tuple[int, ...]):
    """For each member of a block pair: its smallest linked member, and how many documents it is linked to."""

    def run(g: dict[str, np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(g["node"], kind="stable")
        node, own, copies = (g[c][order] for c in ("node", "own", "copies"))
        sets = [np.frombuffer(g["shingles"][k], np.uint64) for k in order]
        size, sig = np.array([len(s) for s in sets]), signatures(sets).astype(np.uint8)
        links, label = np.zeros(len(node), np.int64), np.arange(len(node))
        for a, b in pairs_within(np.full(len(node), len(node))):
            if g["i"][0] != g["j"][0]:  # pairs within one block belong to that block's own group
                cross = own[a] != own[b]
                a, b = a[cross], b[cross]
            left = plausible(sig, a, b, fewest)
            a, b = a[left], b[left]
            if not len(a):
                continue
            common = shared(sets, a, b)
            true = common >= threshold * (size[a] + size[b] - common) - 1e-9
            a, b = a[true], b[true]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            label = label[smallest_linked(np.r_[a, label], np.r_[b, np.arange(len(label))], len(label))]
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[label]), pa.array(links)], ["a", "b", "links"])

    return run


def ngram_jaccard_join(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """The group of near duplicates of every document.

    Returns one row for each row of docs (doc_id, text; other columns are ignored): doc_id; class_id, the smallest
    doc_id among the documents that it is linked to directly or through others, itself included; copy_of, the
    smallest doc_id with the same set of 5-grams; n_links, the number of other documents whose similarity is at
    least the threshold, copies included.

    Words are runs without ASCII white space, A-Z in lower case. A text of one to four words is one shingle. Null,
    empty and blank texts are linked to nothing: class_id and copy_of are their own doc_id. Repeated rows are copies
    of each other. A null doc_id is passed through; it names a class only if all its members have none.

    A pair at the threshold escapes all bands with a probability of about 5e-8, and the comparison with about the
    tolerance. Buckets and groups of any size are compared in full, in pairs of bounded blocks.
    """
    return _grouped(docs, threshold, tolerance).select("doc_id", "class_id", "copy_of", "n_links")


def _grouped(docs: DataFrame, threshold: float, tolerance: float = 1e-6) -> DataFrame:
    """`ngram_jaccard_join` with the digest of each text's 5-grams and a number of its group; both are null without words."""
    fewest = fewest_matches(threshold, tolerance)
    features = stored(docs.select("doc_id", "text").mapInArrow(
        _features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, size long, sig binary, bands array<long>"), "features")
    texts = stored(features.where("size > 0").groupBy("digest")
                   .agg(F.min("doc_id").alias("lead"), F.count("*").alias("copies"), F.first("size").alias("size"),
                        F.first("sig").alias("sig"), F.first("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")

    members = _buckets(texts).withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCS)).drop("n").join(texts.select("node", "sig"), "node")
    edges = by_key(_blocked(members, "band", "blocks"), ["group", "i", "j"], _candidates(fewest), "a long, b long", whole=True)
    candidates = stored(components(edges), "candidates")

    chosen = texts.drop("sig", "bands").join(candidates, "node")
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum(F.col("size") + 1024) / BLOCK_SHINGLES).alias("blocks"))
    # A join by doc_id would shuffle every text. The join by digest leaves out what was not chosen.
    sets = (docs.select("text", _place("doc_id").alias("place")).mapInArrow(_sets(_place_bits(_places(chosen, "lead"))), "digest binary, shingles binary")
            .join(chosen.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]))
    grouped = chosen.join(blocks, "component").join(sets, "digest").select("component", "blocks", "node", "copies", "shingles")
    checked = stored(by_key(_blocked(grouped, "component", "blocks"), ["group", "i", "j"], _verified(threshold, fewest),
                            "a long, b long, links long"), "checked")
    classes = components(checked.select("a", "b"))
    links = checked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))

    named = (texts.select("node", "digest", "lead", "copies").join(classes, "node", "left").join(links, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    leads = named.groupBy("component").agg(F.min("lead").alias("class_id"))
    named = named.join(leads, "component").select(
        "digest", "component", "class_id", F.col("lead").alias("copy_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return features.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("copy_of")).alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "digest", "component")


def _digests(texts: pd.Series) -> pd.Series:
    """The digests that `_features` gives; null for texts without words."""
    sets = [np.unique(shingles(hash_words(words(t)))) for t in texts]
    return pd.Series([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], dtype=object)


def one_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """docs without near duplicates: of each group the document with the smallest doc_id stays.

    Documents without words all stay, as do rows without a doc_id. Of rows that share a doc_id and a text, one stays; rows
    that share a doc_id but not the text are judged each by its own group.
    """
    found = stored(_grouped(docs, threshold).select("doc_id", "class_id", "digest", "component"), "classes")
    kept = without_ids(docs, found.where("class_id != doc_id").select("doc_id").distinct())
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    chosen = (found.where("doc_id = class_id and digest is not null").groupBy("component")
              .agg(F.min("doc_id").alias("doc_id"), F.min("digest").alias("_digest")).select("doc_id", "_digest"))
    rows = (docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
            .withColumn("_digest", F.pandas_udf(_digests, "binary")("text")))
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(rows.where("_digest is null").select(docs.columns))
            .unionByName(rows.join(chosen, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)))
