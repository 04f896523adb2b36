import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from armazem.llm import token_files
from armazem.llm.frames import scratch


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("largest", [200, 49408, 1 << 40])
def test_codes_give_any_id(n, largest):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, largest, n)
    codes = token_files.TokenCodes(token_files.encode_ids(ids))
    assert len(codes) == n and (codes.between(0, n) == ids).all()
    for a, b in np.sort(rng.integers(0, n + 1, (30, 2))).tolist():
        assert (codes.between(a, b) == ids[a:b]).all()
    at = rng.integers(0, max(n, 1), 100 if n else 0)
    assert (codes.at(at) == ids[at]).all()
    with pytest.raises(IndexError):
        codes.at(np.array([n]))


def test_token_files_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {5: "A bird sings.", 3: None, 9: "", 1: "the end " * 900, 7: "A bird sings.", -2: "Crème brûlée 42", None: "nameless"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(7, "A bird sings.", "x"), (7, "another", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = scratch(spark, "tokens")
    token_files.write_token_files(docs.repartition(3), folder, path, file_ids=100)
    got = token_files.read_token_files(spark, folder, keep_ids=True).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    assert [r.doc_id for r in got] == [None, -2, 1, 3, 5, 7, 7, 7, 9]
    every = []
    for r in got:
        assert r.start == len(every) and r.n_tokens == len(r.ids) and r.ids[-1] == 2
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.doc_id != 7:
            assert r.ids[:-1] == tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        every += r.ids
    found = {r.position: r.id for r in token_files.tokens_at(spark, folder, [0, 3, 3, 1500, len(every) - 1, len(every), -1]).collect()}
    assert found == {p: every[p] for p in (0, 3, 1500, len(every) - 1)}


def test_no_documents(spark):
    folder = scratch(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0
    assert token_files.tokens_at(spark, folder, [0]).count() == 0
