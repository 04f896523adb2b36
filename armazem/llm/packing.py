"""Packing of tokenised documents into sequences of a fixed number of tokens.

The packing problem is solved on the number of pieces of each length. Small sets
of pieces that provably dominate every other way to fill a sequence are fixed
first (the reduction of Martello and Toth); best fit by falling length packs the
rest. Pieces then take the places planned for their length.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.llm.frames import stored

#: Distinct words whose token ids a worker remembers before it starts afresh.
WORDS_KEPT = 800_000
_END = b" "  # no word holds white space
_BORDER = "\n"  # nor a line break


class WordTokenizer:
    """Token ids of whole texts, each followed by one end id.

    For tokenizers that drop white space: each distinct word is encoded once, many at a time with a special token as the
    border between them, and texts are put together from the ids of their words.
    """

    def __init__(self, path: str, end_id: int = 0):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.add_special_tokens([AddedToken(_BORDER, normalized=False, special=True)])
        self.border = self.tokenizer.token_to_id(_BORDER)
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.number = {_END: 0}
        self.ids, self.starts, self.sizes = [np.array([self.end_id], np.uint32)], [np.zeros(1, np.int64)], [np.ones(1, np.int64)]
        self.held = 1

    def _learn(self, new: list[bytes]) -> None:
        for first in range(0, len(new), 1 << 16):
            part = new[first : first + (1 << 16)]
            lines = [_BORDER.join([*(w.decode() for w in part[k : k + 256]), ""]) for k in range(0, len(part), 256)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            ends = np.flatnonzero(ids == self.border)
            starts = np.r_[0, ends[:-1] + 1]
            self.number.update(zip(part, range(len(self.number), len(self.number) + len(part)), strict=True))
            self.starts.append(self.held + starts)
            self.sizes.append(ends - starts)
            self.ids.append(ids)
            self.held += len(ids)
        self.ids, self.starts, self.sizes = ([np.concatenate(x)] for x in (self.ids, self.starts, self.sizes))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, ends = self.encode_together(texts)
        return np.split(ids, ends[:-1])

    def encode_together(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text ends in it; there must be a text."""
        words: list[bytes] = []
        cuts = []
        for t in texts:
            if t:
                words += t.encode("utf-8", "replace").split()
            words.append(_END)
            cuts.append(len(words))
        if len(self.number) > WORDS_KEPT:
            self._forget()
        if new := list(set(words).difference(self.number)):
            self._learn(new)
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[0][at]
        ends = np.cumsum(sizes)
        ids = self.ids[0][np.repeat(self.starts[0][at] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, ends[np.array(cuts, np.int64) - 1]


@lru_cache(maxsize=1)
def worker_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer for the life of a Python worker, so that its tasks learn each word once."""
    return WordTokenizer(path, end_id)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The documents' token ids, each document's closed by end_id, in pieces of at most `capacity` ids.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as little-endian unsigned 32-bit integers), and the
    ids themselves with keep_ids. Only longer documents are cut; null and empty texts are one piece with the end id.
    """

    def cut(batches):
        tokenizer = worker_tokenizer(tokenizer_path, end_id)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                rows = [(k, n, s, ids[s : s + capacity]) for k, ids in enumerate(tokenizer.encode(part["text"].to_pylist()))
                        for n, s in enumerate(range(0, len(ids), capacity))]
                arrays = [part["doc_id"].take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows], pa.int32()),
                          pa.array([r[2] for r in rows], pa.int64()), pa.array([len(r[3]) for r in rows], pa.int64()),
                          pa.array([zlib.crc32(r[3].astype("<u4").tobytes()) for r in rows], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    arrays, names = [*arrays, pa.array([r[3] for r in rows], pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
             + ", ids array<long>" * keep_ids)


def _largest(left: np.ndarray, limit: int) -> int:
    """The largest length up to limit of which there are pieces; 0 if there is none."""
    found = np.flatnonzero(left[1 : max(limit, 0) + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _smallest(left: np.ndarray, n: int) -> int | float:
    """Summed length of the n smallest pieces; infinite if there are fewer."""
    total = 0
    for size in np.flatnonzero(left):
        take = min(n, int(left[size]))
        total, n = total + take * int(size), n - take
        if not n:
            return total
    return float("inf")


def dominating_set(left: np.ndarray, size: int, capacity: int) -> list[int] | None:
    """Pieces that some best packing puts into one sequence with a piece of the given length; None if none is proven.

    A set dominates another if the other's pieces can each be given, alone or together, the room of one of its own.
    """
    left, room = left.copy(), capacity - size
    left[size] -= 1
    one = _largest(left, room)
    if not one:
        return []
    if one == room or _smallest(left, 2) > room:
        return [one]
    if _smallest(left, 3) <= room:
        return None
    # At most two more pieces fit.
    left[one] -= 1
    two = _largest(left, room - one)
    left[one] += 1
    pair = max((int(a) + _largest(left - (np.arange(len(left)) == a), room - int(a)) for a in np.flatnonzero(left[: room + 1])
                if _largest(left - (np.arange(len(left)) == a), room - int(a))), default=0)
    if one >= pair:
        return [one]
    # Of another pair, the larger piece fits into the room of `one`, and the smaller has at most half of the room.
    return [one, two] if two and not left[two + 1 : room // 2 + 1].any() else None


def plan(counts: np.ndarray, capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns [(length, pieces of it), ...] and how many sequences follow each; together they use up counts.

    counts[n] is the number of pieces of length n, for n up to the capacity. The work depends on the number of distinct
    lengths, not on that of the pieces.
    """
    left, patterns = counts.astype(np.int64).copy(), []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size] and (others := dominating_set(left, size, capacity)) is not None:
                lengths, used = np.unique([size, *others], return_counts=True)
                times = int((left[lengths] // used).min())
                left[lengths] -= times * used
                patterns.append(([(int(a), int(b)) for a, b in zip(lengths, used, strict=True)], times))
                changed = True
    free: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    for size in np.flatnonzero(left)[::-1].tolist():
        items = int(left[size])
        while items:
            room = min((r for r in free if r >= size), default=capacity)
            pattern, times = free[room].pop() if free.get(room) else ([], items)
            if not free.get(room, True):
                del free[room]
            # The fullest sequence that has room takes pieces until it has none.
            each = min(room // size, items)
            filled = min(times, items // each)
            items -= filled * each
            free.setdefault(room - each * size, []).append(([*pattern, (size, each)], filled))
            if pattern and times > filled:
                free.setdefault(room, []).append((pattern, times - filled))
    return patterns + [p for group in free.values() for p in group]


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """pieces with the columns sequence_id and offset: where each lies among as few sequences as the method finds.

    pieces has a column length (1 to capacity); rows equal in length take their places in an order that depends only on
    the `order` columns. An empty table stays empty. The driver sees only one count for each length.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in plan(counts, capacity):
        offset = 0
        for length, each in pattern:
            slots.append((length, int(used[length]), each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)

    # A length may belong to most pieces: they are numbered within buckets, and buckets by their counts.
    buckets = max(1, int(counts.sum()) // 50_000)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "_bucket").count()
               .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_bucket").orderBy(*order)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).select(*pieces.columns, "_rank"))

    def place(batches):
        # No length has as many pieces as the factor.
        key = table[:, 0] * (1 << 50) + table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            slot = table[np.searchsorted(key, length * (1 << 50) + rank, "right") - 1]
            turn = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 3] + turn // slot[:, 2]), pa.array(slot[:, 4] + turn % slot[:, 2] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The pieces of all docs (doc_id, text) with their places in sequences of at most `capacity` tokens."""
    pieces = stored(token_pieces(docs, tokenizer_path, capacity), "pieces")
    return pack(pieces, capacity, ("doc_id", "piece", "length", "ids_crc32")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
