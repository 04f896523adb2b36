"""Token ids in binary files of directly addressable codes.

An id is split into bytes. The lowest bytes of all ids form the first level, the
next bytes of those ids that have one form the second, and so on. One bit for each
id of a level tells whether the id continues in the next one, and a directory of
the bits set before every block gives its place there. Any id is read with a few
look-ups, without decoding its neighbours.

A file holds the ids of consecutive documents. Its folders are named for its place
and its number of ids, so that the listing alone tells which file holds which token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.llm.packing import worker_tokenizer

#: Ids after which a file is closed. Documents are never divided, so a file may hold one document more.
FILE_IDS = 1 << 22
#: Continuation bits that share one entry of the rank directory, in words of 64.
RANK_WORDS = 8
_BLOCK = 64 * RANK_WORDS
_MAGIC = int.from_bytes(b"tokdac1\n", "little")


def encode_ids(ids: np.ndarray) -> bytes:
    """The levels of non-negative ids: for each its number of ids, their bytes, continuation bits and rank directory."""
    ids, out = np.asarray(ids, np.uint64), []
    while True:
        more = ids > 255
        bits = np.packbits(np.pad(more, (0, -len(more) % _BLOCK)), bitorder="little").view("<u8")
        ranks = np.cumsum(np.bitwise_count(bits).reshape(-1, RANK_WORDS).sum(1, dtype=np.int64))
        out += [np.int64(len(ids)).tobytes(), (ids & np.uint64(255)).astype(np.uint8).tobytes(), bits.tobytes(),
                np.r_[0, ranks].astype("<u4").tobytes()]
        ids = ids[more] >> np.uint64(8)
        if not len(ids):
            return b"".join(out)


class TokenCodes:
    """Encoded ids, read by position or by range."""

    def __init__(self, data: bytes | memoryview):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at, size = 0, -1
        while size:
            n = int(np.frombuffer(data, "<i8", 1, at)[0])
            blocks = -(-n // _BLOCK)
            low = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, "<u8", blocks * RANK_WORDS, at + 8 + n)
            ranks = np.frombuffer(data, "<u4", blocks + 1, at + 8 + n + bits.nbytes)
            self.levels.append((low, bits, ranks))
            at, size = at + 8 + n + bits.nbytes + ranks.nbytes, int(ranks[-1])

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Continuation bits set before each position: those before its block, in whole words, and in its own word."""
        _, bits, ranks = self.levels[level]
        word = at // 64
        block = word[:, None] // RANK_WORDS * RANK_WORDS + np.arange(RANK_WORDS)
        whole = np.where(block < word[:, None], np.bitwise_count(bits[block]), 0).sum(1, dtype=np.int64)
        own = bits[word] & ((np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1))
        return ranks[at // _BLOCK] + whole + np.bitwise_count(own)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions."""
        at = np.asarray(positions, np.int64)
        if len(at) and not (0 <= at.min() and at.max() < len(self)):
            raise IndexError("there is no token at one of the positions")
        ids, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
        for level, (low, bits, _) in enumerate(self.levels):
            ids[open_] |= low[at].astype(np.int64) << 8 * level
            more = (bits[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
            open_, at = open_[more], at[more]
            if not len(at):
                break
            at = self._rank(level, at)
        return ids

    def between(self, start: int, stop: int) -> np.ndarray:
        """The ids from start up to stop; one rank for each level finds where the range continues."""
        ids = self.levels[0][0][start:stop].astype(np.int64)
        open_ = None
        for level, (_, bits, _) in enumerate(self.levels[:-1]):
            if start >= stop:
                break
            first = start // 8
            part = bits.view(np.uint8)[first : -(-stop // 8)]
            more = np.unpackbits(part, bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)
            start = int(self._rank(level, np.array([start]))[0])
            stop = start + int(more.sum())
            open_ = np.flatnonzero(more) if open_ is None else open_[more]
            ids[open_] |= self.levels[level + 1][0][start:stop].astype(np.int64) << 8 * (level + 1)
        return ids


def encode_file(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """One file: the documents' ids, which may be null, where each one ends, and the codes of all tokens."""
    known = np.array([d is not None for d in doc_ids], bool)
    head = np.array([_MAGIC, len(texts)], "<i8")
    names = np.array([0 if d is None else d for d in doc_ids], "<i8")
    ends = np.cumsum([len(t) for t in texts]).astype("<i8")
    return b"".join([head.tobytes(), names.tobytes(), known.tobytes(), ends.tobytes(), encode_ids(np.concatenate(texts))])


def decode_file(data: bytes) -> tuple[list[int | None], np.ndarray, TokenCodes]:
    """The documents' ids, where each document ends, and the codes."""
    magic, n = np.frombuffer(data, "<i8", 2).tolist()
    if magic != _MAGIC:
        raise ValueError("this is not a file of token ids")
    names, known = np.frombuffer(data, "<i8", n, 16).tolist(), np.frombuffer(data, bool, n, 16 + 8 * n)
    ends = np.frombuffer(data, "<i8", n, 16 + 9 * n)
    return [d if k else None for d, k in zip(names, known, strict=True)], ends, TokenCodes(memoryview(data)[16 + 17 * n :])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, file_ids: int = FILE_IDS) -> None:
    """Write the token ids of docs (doc_id, text), each document's followed by end_id, to a new folder.

    Documents lie in ascending order of doc_id, null ids first, rows equal in it by a hash of their text; repeated rows
    are kept. A null or empty text has the end id alone. Without documents, the folder holds no file of ids.

    Ranges of doc_id with about as many rows each are written side by side. An id that fills several ranges is spread
    over them by the hash.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("tie"), "text")
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    cuts = np.array(cuts or [], np.int64)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path, end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                key, tie = rows["key"].to_numpy(), rows["tie"].to_numpy()
                first, last = np.searchsorted(cuts, key, "left"), np.searchsorted(cuts, key, "right")
                part = first + ((tie / 2.0**64 + 0.5) * (last - first + 1)).astype(np.int64).clip(0, last - first)
                ids, ends = tokenizer.encode_together(rows["text"].to_pylist())
                ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
                packed = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends] * ids.itemsize), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(part), rows["key"], rows["doc_id"], rows["tie"],
                                                  pa.array(np.full(len(ends), ids.itemsize, np.int32)), packed.cast(pa.binary())],
                                                 ["part", "key", "doc_id", "tie", "width", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, turn, held, names, texts = -1, 0, 0, [], []

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([turn], pa.int32()), pa.array([held], pa.int64()),
                                               pa.array([encode_file(names, texts)], pa.binary())], ["part", "turn", "ids", "file"])

        for batch in batches:
            for own, name, width, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "width", "ids")), strict=True):
                if names and (own != part or held >= file_ids):
                    yield close()
                    turn, held, names, texts = turn + 1, 0, [], []
                part, turn = own, turn if own == part else 0
                names.append(name)
                texts.append(np.frombuffer(ids, f"<u{width}"))
                held += len(texts[-1])
        if names:
            yield close()

    (keyed.mapInArrow(tokenize, "part long, key long, doc_id long, tie long, width int, ids binary")
     .repartition("part").sortWithinPartitions("part", "key", "tie")
     .mapInArrow(encode, "part long, turn int, ids long, file binary")
     .select(F.col("file").cast("string").alias("value"), "part", "turn", "ids").write.partitionBy("part", "turn", "ids").text(path))


def _files(spark: SparkSession, path: str) -> DataFrame:
    """(part, turn, ids, content) of every file."""
    found = spark.read.format("binaryFile").load(path)
    if "part" not in found.columns:  # no documents were written
        found = found.where(F.lit(False)).withColumns(dict.fromkeys(("part", "turn", "ids"), F.lit(0)))
    return found.select(*(F.col(c).cast("long").alias(c) for c in ("part", "turn", "ids")), "content")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, turn, start): the number of ids in all files before each one; reads no file."""
    files = _files(spark, path).select("part", "turn", "ids").distinct()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range of documents
    before = files.groupBy("part").agg(F.sum("ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("within", F.coalesce(within, F.lit(0))).join(before, "part").select(
        "part", "turn", (F.col("before") + F.col("within")).alias("start"))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Every document of a folder: doc_id, start, n_tokens, ids_crc32, and its ids with keep_ids.

    start is the number of ids of all documents before it; ids_crc32 is of the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                names, ends, codes = decode_file(batch["content"][k].as_buffer())
                begins = np.r_[0, ends[:-1]]
                for low in range(0, len(names), 1 << 12):
                    part = slice(low, low + (1 << 12))
                    ids = np.split(codes.between(int(begins[part][0]), int(ends[part][-1])), ends[part][:-1] - begins[part][0])
                    place = [pa.array(np.full(len(ids), batch[c][k].as_py())) for c in ("part", "turn")]
                    arrays = [*place, pa.array(names[part], pa.int64()), pa.array(begins[part]), pa.array(ends[part] - begins[part]),
                              pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64())]
                    columns = ["part", "turn", "doc_id", "within", "n_tokens", "ids_crc32"]
                    if keep_ids:
                        arrays, columns = [*arrays, pa.array(ids, pa.list_(pa.int64()))], [*columns, "ids"]
                    yield pa.RecordBatch.from_arrays(arrays, columns)

    found = _files(spark, path).select("part", "turn", "content").mapInArrow(
        decode, "part long, turn long, doc_id long, within long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids)
    return found.join(file_starts(spark, path), ["part", "turn"]).select(
        "doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * keep_ids)


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """(position, id) of tokens by their place among all ids of a folder; only files that hold one are read.

    Positions beyond the last token have no row, repeated ones have one.
    """
    wanted = np.unique(np.array(positions, np.int64))
    files = sorted((r.start, r.part, r.turn) for r in file_starts(spark, path).collect())  # a row for each file
    holder = np.searchsorted([f[0] for f in files], wanted, "right") - 1
    held = {files[k][1:]: (files[k][0], wanted[holder == k]) for k in np.unique(holder[holder >= 0]).tolist()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, turn, content in zip(*(batch[c] for c in ("part", "turn", "content")), strict=True):
                if own := held.get((part.as_py(), turn.as_py())):
                    codes = decode_file(content.as_buffer())[2]
                    at = own[1][own[1] - own[0] < len(codes)]
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(codes.at(at - own[0]))], ["position", "id"])

    return (_files(spark, path).where(F.col("part").isin([p for p, _ in held])).select("part", "turn", "content")
            .mapInArrow(look_up, "position long, id long"))
