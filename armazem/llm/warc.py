"""Web archives (WARC 1.1) written and read by Spark.

Long records are written in segments and every page body in chunked transfer
framing. Reading groups the continuation records by the record that they began
with, orders them by segment number, verifies the total length and decodes the
framing.

Archives are gzip files written and read by Spark's text source, whose line
separator is the empty line that ends a record. A gzip file is never split, so
that one task sees all its bytes in order.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EOL, _GAP = b"\r\n", b"\r\n\r\n"
_RECORD = "record_id string, type string, url string, refers_to string, digest string, origin string, segment int, total long, block binary"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(body: bytes, size: int) -> bytes:
    """The body in chunked transfer framing."""
    return b"".join(b"%x\r\n%s\r\n" % (len(c := body[k : k + size]), c) for k in range(0, len(body), size)) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = framed.index(_EOL, at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if framed[end + 2 + size : end + 4 + size] != _EOL:
            raise ValueError("a chunk does not end where its size says")
        out.append(framed[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s" % (head.encode(), len(block), block)


def page_records(page_id: int | None, url: str | None, payload: bytes, key: str, response_of: int | None, date: str,
                 segment: int, chunk: int) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit without a body."""
    name = "<urn:page:{}:{}>".format
    uri = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = {"WARC-Type": "response", "WARC-Record-ID": name("" if page_id is None else page_id, key), "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{key}", "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if response_of is not None and response_of != page_id:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": name(response_of, key),
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)
        return
    block = http + chunked(payload, chunk)
    if len(block) <= segment:
        yield _record(fields, block)
        return
    last = -(-len(block) // segment)
    for n in range(1, last + 1):
        own = fields if n == 1 else {"WARC-Type": "continuation", "WARC-Record-ID": name("" if page_id is None else page_id, f"{key}:{n}"),
                                     "WARC-Date": date, "WARC-Segment-Origin-ID": fields["WARC-Record-ID"]}
        own = own | {"WARC-Segment-Number": n, "WARC-Segment-Total-Length": len(block) if n == last else None}
        yield _record(own, block[(n - 1) * segment : n * segment])


def write_archives(pages: DataFrame, path: str, segment: int = 1 << 15, chunk: int = 1 << 13) -> None:
    """Archives of pages (page_id, url, html) in a new folder.

    Of pages with equal html, the one with the smallest page_id is a response and the others are revisits of it; null
    html is empty. Blocks longer than `segment` bytes continue in further records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("key", F.sha1("html"))
    repeated = (own.groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def write(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                records = [r for row in batch.slice(at, 256).to_pylist()
                           for r in page_records(row["page_id"], row["url"], row["html"], b32encode(bytes.fromhex(row["key"])).decode(),
                                                 row["first"], date, segment, chunk)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (own.join(repeated, "key", "left").select("page_id", "url", F.col("html").cast("binary").alias("html"), "key", "first")
     .mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", _GAP.decode()).option("compression", "gzip").text(path))


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a stream that was cut at empty lines."""
    held = bytearray()
    fields: dict[str, str] | None = None
    need = 0
    for piece in pieces:
        held += piece
        held += _GAP
        while True:
            if fields is None:
                start = len(held) - len(held.lstrip(_EOL))
                end = held.find(_GAP, start)
                if end < 0:
                    break
                lines = bytes(held[start:end]).decode("utf-8", "replace").split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"not the beginning of a record: {lines[0][:80]!r}")
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                need = int(fields["content-length"])
                del held[: end + 4]
            if len(held) < need:
                break
            yield fields, bytes(held[:need])
            del held[:need]
            fields = None
    if fields is not None:
        raise ValueError("an archive ends within a record")


def _payload(block: bytes, key: str | None) -> bytes:
    head, _, body = block.partition(_GAP)
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        body = unchunked(body)
    if key and key.startswith("sha1:") and key[5:] != digest(body):
        raise ValueError(f"a payload does not have its digest {key}")
    return body


_PAYLOAD = "record_id string, type string, url string, refers_to string, digest string, payload binary"


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"segment": pa.int32(), "total": pa.int64(), "block": pa.binary(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all archives (*.gz) in a folder, put together from their segments.

    Returns record_id, type, url, refers_to (a record_id, for revisits), digest (as the record states it) and payload
    (null for revisits). A record whose segments are incomplete or whose payload differs from its digest fails the read.
    Equal records count once.
    """
    pieces = (spark.read.option("lineSep", _GAP.decode()).option("pathGlobFilter", "*.gz").text(path)
              .select(F.col("value").cast("binary").alias("value")))

    def records(segmented: bool):
        def run(batches):
            names, rows, size = [x.split()[0] for x in (_RECORD if segmented else _PAYLOAD).split(", ")], [], 0
            for f, block in parse_records(v.as_py() for b in batches for v in b["value"]):
                if f["warc-type"] not in ("response", "revisit", "continuation") or segmented != ("warc-segment-number" in f):
                    continue
                row = {"record_id": f["warc-record-id"], "type": f["warc-type"], "url": f.get("warc-target-uri"),
                       "refers_to": f.get("warc-refers-to"), "digest": f.get("warc-payload-digest")}
                if segmented:
                    row |= {"origin": f.get("warc-segment-origin-id", row["record_id"]), "segment": int(f["warc-segment-number"]),
                            "total": int(n) if (n := f.get("warc-segment-total-length")) else None, "block": block}
                elif row["type"] == "response":
                    row["payload"] = _payload(block, row["digest"])
                rows.append(row)
                size += len(block)
                if size > 1 << 24 or len(rows) >= 4096:
                    yield _batch(rows, names)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, names)

        return run

    def assemble(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                parts = {p["segment"]: p for p in batch["parts"][k].as_py()}
                parts = [parts[n] for n in sorted(parts)]
                block = b"".join(p["block"] for p in parts)
                if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
                    raise ValueError(f"the segments of {parts[0]['record_id']} are incomplete")
                yield _batch([parts[0] | {"payload": _payload(block, parts[0]["digest"])}], [x.split()[0] for x in _PAYLOAD.split(", ")])

    whole = pieces.mapInArrow(records(False), _PAYLOAD)
    # A group is one page.
    segments = pieces.mapInArrow(records(True), _RECORD)
    joined = (segments.groupBy("origin").agg(F.collect_list(F.struct(*[c for c in segments.columns if c != "origin"])).alias("parts"))
              .select("parts").mapInArrow(assemble, _PAYLOAD))
    return whole.unionByName(joined)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row for each distinct page of archives that write_archives made: page_id, size and digest of its payload, and its kind.

    refers_to is the page_id of the response that a revisit repeats.
    """
    records = (read_archives(spark, path)
               .select("record_id", "type", "refers_to", F.substring_index("digest", ":", -1).alias("payload_digest"),
                       F.octet_length("payload").cast("long").alias("payload_bytes")).dropDuplicates(["record_id"]))
    def page(c: str):
        return F.nullif(F.element_at(F.split(c, ":"), 3), F.lit("")).cast("long")

    sizes = records.where("type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    return (records.join(sizes, "payload_digest", "left")
            .select(page("record_id").alias("page_id"), F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest",
                    F.col("type").alias("record_type"), page("refers_to").alias("refers_to")))
