import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from armazem.llm import ngram_join
from armazem.llm.decontaminate import RADIUS, ItemIndex, benchmark_passages, without_leaks
from armazem.llm.hashing import hash_words, shingles, words
from armazem.llm.ngram_join import _buckets, fewest_matches, ngram_jaccard_join, one_of_each_group, without_ids


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def edited(text: list[str], seed: int, edits: int) -> list[str]:
    rng, out = random.Random(seed), list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**6)}"
    return out


def test_join_equals_brute_force(spark):
    rows = []
    for group in range(12):
        base = prose(group, 150)
        rows += [" ".join(edited(base, 100 * group + k, k % 6)) for k in range(10)]
    rows += [rows[0], rows[0], rows[30], "two words", "Two WORDS", "", "  \n", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, class_id string")
    got = {r.doc_id: r for r in ngram_jaccard_join(docs).collect()}

    sets = [set(shingles(hash_words(words(t))).tolist()) for t in rows]
    links = {i: set() for i in range(len(rows))}
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (got[i].class_id, got[i].n_links) == (min(reached), len(links[i]))
        assert got[i].copy_of == min(j for j in range(len(rows)) if j == i or sets[i] and sets[j] == sets[i])

    kept = {r.doc_id for r in one_of_each_group(docs).collect()}
    assert kept == {i for i in links if got[i].class_id == i}


def test_join_of_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_jaccard_join(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, None)], schema)
    got = sorted(((r.doc_id or 0, r.class_id or 0, r.n_links) for r in ngram_jaccard_join(docs).collect()))
    assert got == [(0, 0, 0), (0, 3, 1), (3, 3, 1)]


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, "z"), (3, None, "z"), (None, "a b c d e f", "x")]
    got = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, count string"))
    assert got.columns == ["doc_id", "text", "count"]
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 1, 3]


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    one, two, three = (" ".join(prose(k, 30)) for k in (1, 2, 3))
    rows = [(1, one), (5, one), (5, two), (7, two), (5, three), (5, three.upper()), (8, ""), (8, None)]
    got = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "").lower()) for r in got) == Counter([(1, one), (5, two), (5, three), (8, ""), (8, "")])


def test_texts_that_stay_are_not_moved(spark):
    rows = [(i, " ".join(prose(min(i, 190), 20))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.spark_partition_id())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = one_of_each_group(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.doc_id for r in got) == list(range(191))
    assert all(r.part == r.now for r in got)


def test_ids_are_left_out_wherever_they_fall(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PLACES", 1 << 15)
    docs = spark.range(60_000).selectExpr("nullif(id, 7) as doc_id", "id as n")
    left = without_ids(docs, spark.range(0, 60_000, 3).selectExpr("id as doc_id"))
    assert sorted(r.n for r in left.collect()) == [n for n in range(60_000) if n % 3]


def test_buckets_with_the_same_members_are_compared_once(spark):
    texts = spark.createDataFrame([(1, [10, 20, 30]), (2, [10, 20, 31]), (3, [11, 21, 30]), (4, [12, 22, 32])], "node long, bands array<long>")
    assert sorted((r.band, r.node) for r in _buckets(texts).collect()) == [(10, 1), (10, 2), (30, 1), (30, 3)]


def test_pruning_keeps_pairs_at_the_threshold():
    fewest = fewest_matches(0.8, 1e-6)
    assert all(n <= 0.8 * 16 * (k + 1) for k, n in enumerate(fewest))
    assert fewest[-1] > 0.5 * 128


def test_index_finds_all_prints_within_the_radius():
    items = [" ".join(prose(k, 20)) for k in range(40)]
    index = ItemIndex(list(range(40)), items)
    rng = random.Random(5)
    for distance in (0, 7, RADIUS, RADIUS + 1):
        changed = index.prints.copy()
        for row in changed:
            for bit in rng.sample(range(128), distance):
                row[bit // 8] ^= 1 << (bit % 8)
        row, item = index.within_radius(changed)
        assert {(k, k) for k in range(40)} <= set(zip(row.tolist(), item.tolist(), strict=True)) or distance > RADIUS


def test_passages_are_found_and_clean_documents_stay(spark):
    item = prose(1, 40)
    near = [*item[:20], "changed", *item[21:]]  # 31 of 41 distinct 5-grams in common
    half = item[:20]
    around = [prose(9, 60), prose(10, 60)]
    texts = {1: [*around[0], *item, *around[1]], 2: [w.upper() + "!!" for w in item], 3: around[0] + near, 4: around[0] + half,
             5: around[1], 6: []}
    docs = spark.createDataFrame([*((i, " ".join(t), 0) for i, t in texts.items()), (7, None, 0), (1, " ".join(texts[1]), 0)],
                                 "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(11, " ".join(item)), (12, None), (13, ""), (14, "one two three")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word) for r in benchmark_passages(docs, items, 0.75).collect())
    assert got == [(1, 11, 60), (1, 11, 60), (2, 11, 0), (3, 11, 60)]
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5, 6, 7]
    assert benchmark_passages(docs.limit(0), items).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == docs.count()


def test_short_items_are_found_only_as_whole_documents(spark):
    docs = spark.createDataFrame([(1, "Yes, it is true"), (2, "Yes!"), (3, "not at all or"), (4, "so not at all")], "doc_id long, text string")
    items = spark.createDataFrame([(11, "yes"), (12, "True"), (13, "Not at all, or")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_passages(docs, items).collect()) == [(2, 11), (3, 13)]


def test_near_copies_of_repeated_items_are_found_in_any_number_of_passes(spark, monkeypatch):
    item, template = prose(1, 54), prose(2, 20)
    near = [*item[:27], "changed", *item[28:]]  # 45 of 55 distinct 5-grams in common
    docs = spark.createDataFrame([(1, " ".join([*prose(3, 30), *near, *prose(4, 30)])), (2, " ".join(prose(5, 90)))], "doc_id long, text string")
    rows = [(k, " ".join(item)) for k in range(10)] + [(20 + k, " ".join([*template, *prose(30 + k, 10)])) for k in range(5)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    whole = sorted(benchmark_passages(docs, items).collect())
    assert [(r.doc_id, r.item_id, r.first_word) for r in whole] == [(1, k, 30) for k in range(10)]
    monkeypatch.setattr("armazem.llm.decontaminate.ITEMS_AT_ONCE", 4)
    assert sorted(benchmark_passages(docs, items).collect()) == whole


@pytest.mark.parametrize("text,n", [(None, 0), ("", 0), ("a b", 1), ("a b c d e f", 2)])
def test_shingles(text, n):
    assert len(shingles(hash_words(words(text)))) == n
