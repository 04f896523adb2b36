"""Search for passages of benchmark items in documents.

Windows as long as an item get two SimHashes of their word 5-grams: with weights,
by which 5-grams that many items share count less, and with all of them alike. An
index of blocks of the items' fingerprints finds every item within a Hamming
radius, and the exact similarity of the 5-grams decides, weighted or not.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.frames import stored
from armazem.llm.hashing import SHINGLE, constants, hash_words, mix, shingles

#: Bits of a fingerprint, bits of a block of it, and flipped bits of a block that are looked up.
BITS, BLOCK_BITS, FLIPS = 128, 16, 3
#: Any fingerprint within this distance agrees with the item in one block but for FLIPS bits.
RADIUS = (FLIPS + 1) * (BITS // BLOCK_BITS) - 1
#: Items whose index one pass over the documents holds in memory (about 40 KB each).
ITEMS_AT_ONCE = 2048
_WORD = re.compile(r"\w+")


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters, digits and underscores of a text in lower case."""
    return hash_words(_WORD.findall(text.lower())) if text else np.zeros(0, np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """BITS pseudo-random signs (-1 or 1) for each hash."""
    wide = np.stack([mix(hashes + c) for c in constants(BITS // 64, 5)], axis=1)
    return np.unpackbits(wide.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


class ItemIndex:
    """Benchmark items by their 5-grams and by the blocks of their fingerprints.

    `shared` tells how many items hold a 5-gram, for those that more than one holds; by default these items are counted.
    """

    def __init__(self, ids: list, texts: list[str | None], shared: dict[int, int] | None = None):
        found = [(i, w) for i, w in ((i, plain_words(t)) for i, t in zip(ids, texts, strict=True)) if len(w)]
        self.ids, self.lengths = [i for i, _ in found], np.array([len(w) for _, w in found], np.int64)
        grams = [shingles(w) for _, w in found]
        self.counts = [Counter(g.tolist()) for g in grams]
        held = Counter(h for c in self.counts for h in c)
        # 5-grams that many items share say less about each of them.
        self.weights = {h: 1 / (n if shared is None else shared.get(h, 1)) for h, n in held.items()}
        self.sizes_of = defaultdict(set)
        for c, g, n in zip(self.counts, grams, self.lengths, strict=True):
            for h in c:
                self.sizes_of[h].add((int(n), min(SHINGLE, int(n))))
        self.grams = {k: np.array(sorted({h for c, n in zip(self.counts, self.lengths, strict=True) if min(SHINGLE, n) == k for h in c}), np.uint64)
                      for k in sorted({min(SHINGLE, int(n)) for n in self.lengths})}
        pairs = [self.fingerprints(g, np.array([0]), len(g)) for g in grams]
        self.prints = np.concatenate([p[k] for k in (0, 1) for p in pairs]) if pairs else np.zeros((0, BITS // 8), np.uint8)
        flips = np.array([sum(1 << b for b in c) for n in range(FLIPS + 1) for c in combinations(range(BLOCK_BITS), n)], np.uint16)
        blocks = self.prints.view(np.uint16)
        self.tables = []
        for b in range(blocks.shape[1] if len(blocks) else 0):
            near = (blocks[:, b, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            self.tables.append((np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1)), (order // len(flips)).astype(np.int32)))

    def fingerprints(self, grams: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """SimHashes, as bytes, of the runs of `size` 5-grams that begin at the given places: weighted, and all alike.

        5-grams that no item holds weigh as much as the run's others do on average.
        """
        def runs(values: np.ndarray) -> np.ndarray:
            total = np.vstack([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
            return total[starts + size] - total[starts]

        bits, weight = _bits(grams), np.array([self.weights.get(h, 0.0) for h in grams.tolist()])[:, None]
        alike = runs(bits)
        if np.isin(weight, (0, 1)).all():
            weighted = alike
        else:
            held = weight > 0
            weighted = runs(bits * weight) + runs(bits * ~held) * runs(weight) / np.maximum(runs(held), 1)
        # Sums of fractions that cancel out are 0 but for rounding.
        return np.packbits(weighted > 1e-9, axis=1), np.packbits(alike > 0, axis=1)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (row of prints, item) of which a fingerprint of the item differs in at most RADIUS bits."""
        pairs = []
        for (cuts, items), block in zip(self.tables, prints.view(np.uint16).T, strict=True):
            value = block.astype(np.int64)
            n = cuts[value + 1] - cuts[value]
            row = np.repeat(np.arange(len(prints)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(cuts[value], n)
            pairs.append(row * len(self.prints) + items[place])
        row, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        near = np.bitwise_count(prints[row] ^ self.prints[item]).sum(1) <= RADIUS
        return np.divmod(np.unique(row[near] * len(self.ids) + item[near] % len(self.ids)), len(self.ids))

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Jaccard similarity of two multisets of 5-grams, weighted or not, whichever is higher.

        5-grams that the item does not hold weigh as much as its own do on average.
        """
        a, b = Counter(window.tolist()), self.counts[item]
        both = {h: min(n, b[h]) for h, n in a.items() if h in b}
        common, size = sum(both.values()), sum(b.values())
        own = sum(n * self.weights[h] for h, n in b.items())
        shared = sum(n * self.weights[h] for h, n in both.items())
        more = sum(n * self.weights[h] if h in b else n * own / size for h, n in a.items()) - shared
        return max(common / (len(window) + size - common), shared / (own + more))

    def find(self, text: str | None, threshold: float) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window of each item that reaches the threshold.

        Only windows that share a 5-gram with an item of their length can have a similarity above 0; the others get no
        fingerprint.
        """
        w = plain_words(text)
        best: dict[int, tuple[float, int]] = {}
        for k, known in self.grams.items():
            if len(w) < k or len(w) > k < SHINGLE:
                continue
            grams = shingles(w, k)
            live = np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)
            starts = defaultdict(set)
            for p in live.tolist():
                for n, own in self.sizes_of[int(grams[p])]:
                    if own == k:
                        # A text shorter than the item, or cut at its end, still gets a window.
                        starts[n].update(range(max(0, p - (n - k)), min(p, max(0, len(w) - n)) + 1))
            for n, places in starts.items():
                at = np.array(sorted(places))
                size = min(n, len(w)) - k + 1
                low, high = at[0], at[-1] + size
                weighted, alike = self.fingerprints(grams[low:high], at - low, size)
                row, item = self.within_radius(alike if np.array_equal(weighted, alike) else np.concatenate([weighted, alike]))
                for r, i in sorted(set(zip((row % len(at)).tolist(), item.tolist(), strict=True))):
                    if self.lengths[i] == n:
                        s = self.similarity(grams[at[r] : at[r] + size], i)
                        if s >= threshold and (i not in best or s > best[i][0]):
                            best[i] = (s, int(at[r]))
        return [(i, start, s) for i, (s, start) in sorted(best.items())]


def _shared_grams(items: DataFrame) -> DataFrame:
    """(part, gram, n) for the 5-grams that n > 1 rows of items (part, text) hold, in each part that has them."""

    def split(batches):
        for batch in batches:
            for part, text in zip(batch["part"].to_pylist(), batch["text"].to_pylist(), strict=True):
                grams = np.unique(shingles(plain_words(text))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(grams), pa.int64()), pa.array(grams)], ["part", "gram"])

    held = items.select("part", "text").mapInArrow(split, "part long, gram long").groupBy("part", "gram").count()
    total = held.groupBy("gram").agg(F.sum("count").alias("n")).where("n > 1")
    return held.select("part", "gram").join(total, "gram")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The passages of docs (doc_id, text) that repeat an item of the benchmark (item_id, text).

    Returns doc_id, item_id, first_word (place of the best window among the document's words, from 0), n_words of the
    item and similarity, one row for each document row and item found. Null and empty texts on either side match
    nothing; repeated rows are each reported; items with equal texts are all reported. An item of fewer than five words is
    found only in documents that hold just these words, as it occurs by chance in others.

    The benchmark may have any size: each pass over the documents holds ITEMS_AT_ONCE items. 5-grams are weighted by how
    many items of the whole benchmark hold them.
    """
    doc_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    items = benchmark.select("item_id", "text").where("text is not null")
    slices = -(-items.count() // ITEMS_AT_ONCE) or 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)).cast("long"))
    grams = stored(_shared_grams(items), "shared-grams") if slices > 1 else None
    found = None
    for number in range(slices):
        rows = items.where(F.col("part") == number).collect()
        ids, texts = [r.item_id for r in rows], [r.text for r in rows]
        shared = None if grams is None else {r.gram % (1 << 64): r.n for r in grams.where(F.col("part") == number).collect()}

        def search(batches, ids=ids, texts=texts, shared=shared):
            index = ItemIndex(ids, texts, shared)
            for batch in batches:
                hits = [(d, index.ids[i], start, int(index.lengths[i]), s)
                        for d, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                        for i, start, s in index.find(t, threshold)]
                if hits:
                    yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "item_id", "first_word", "n_words", "similarity"),
                                                              map(list, zip(*hits, strict=True)), strict=True)))

        part = docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {doc_type}, item_id {item_type}, first_word long, n_words long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """docs without the documents that repeat a benchmark item; rows without a doc_id stay."""
    leaks = benchmark_passages(docs, benchmark, threshold).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
