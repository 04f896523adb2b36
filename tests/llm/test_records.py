import random

import numpy as np
import pytest

from armazem.llm import warc
from armazem.llm.frames import components, scratch
from armazem.llm.topk_search import exact_top_k, quantised, search_blocks


def test_archives_come_back_whole(spark):
    gap = "\r\n\r\n"
    rows = [(1, "http://a.example/ x\r\ny", "<p>é</p>" * 9000), (2, None, None), (3, "u", ""), (4, "u", f"WARC/1.1{gap}{gap}"),
            (5, "u", "\r\n" * 30001), (6, "u", "\r\n" * 30001), (7, "u", "\r\r\n\r\n\r" * 7000), (8, "u", f"0{gap}"), (8, "u", f"0{gap}")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, key string")
    path = scratch(spark, "archives")
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.archived_pages(spark, path).collect()}
    assert set(got) == set(range(1, 9))
    for i, _, html in rows:
        payload = (html or "").encode()
        first = min(j for j, _, h in rows if (h or "") == (html or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    payloads = {r.payload.decode() for r in warc.read_archives(spark, path).where("type = 'response'").collect()}
    assert payloads == {h or "" for _, _, h in rows}


def test_damaged_archives_fail():
    record = next(warc.page_records(1, "u", b"abc", warc.digest(b"abc"), None, "2020-01-01T00:00:00Z", 1 << 15, 2))
    (fields, block), = warc.parse_records(iter([record]))
    assert warc._payload(block, fields["warc-payload-digest"]) == b"abc"
    with pytest.raises(ValueError):
        warc._payload(block.replace(b"ab", b"xx"), fields["warc-payload-digest"])
    with pytest.raises(ValueError):
        list(warc.parse_records(iter([record[:-20]])))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(0, 0.2, (400, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8),
                                                            (None, [0.1] * 8), (3, data[3].tolist())]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    whole = np.floor(256 * data).astype(int)
    got = [tuple(r) for r in exact_top_k(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert got == expected
    assert exact_top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
    assert exact_top_k(vectors.limit(0), vectors).count() == 0


def test_blocks_are_skipped():
    rng = np.random.default_rng(2)
    docs = np.repeat(rng.integers(-99, 99, (20, 16)), 64, axis=0).astype(float) + rng.integers(-2, 3, (1280, 16))
    _, _, scored = search_blocks(docs[::64], np.arange(0, 1280, 64), np.full(20, -(1 << 62)), docs, np.arange(1280), 5, 64)
    assert scored < 100  # of 400


def test_components(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    rng.shuffle(edges)
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).distinct().collect())
    assert got == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 160)}
