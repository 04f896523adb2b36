"""All personal data, keys and pages in these tests are made up."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from armazem.llm import crf_quality, lang_mixture, log_bilinear, packing, style_tree
from armazem.llm import surrogates as S

SCHEMA = "doc_id long, text string"


def test_surrogates_keep_kind_form_and_identity(spark):
    card = next(f"400000000000000{d}" for d in range(10) if S.passes_check_digit(f"400000000000000{d}"))
    wrong = card[:-1] + str((int(card[-1]) + 1) % 10)
    text = (f"Mr. John Smith wrote from J.Smith@mail.example.com or +1 (499) 555-0103, Frau MÜLLER from 10.1.2.3. Card {card}, order {wrong}, "
            'token = "abcdef0123456789abcdef0123456789", version 3.4.5.')
    again = "Mr. Smith again: j.smith@mail.example.com, (499) 555-0103"
    docs = spark.createDataFrame([(1, text, 7), (2, again, 7), (3, None, 7), (4, "", 7), (5, "nothing here", 7)],
                                 f"{SCHEMA}, n_replaced int")
    out = {r.doc_id: r for r in S.with_surrogates(docs, "secret").collect()}
    new = out[1].text
    for old in ("John", "Smith", "J.Smith", "555-0103", "MÜLLER", "10.1.2.3", card, "abcdef0123456789"):
        assert old not in new
    assert wrong in new and "version 3.4.5" in new and "Mr. " in new and "+1 (" in new
    kinds = [e[2] for e in S.entities(text)]
    assert [e[2] for e in S.entities(new)] == kinds and out[1].n_replaced == len(kinds) == 8
    first, second = S.entities(new), S.entities(out[2].text)
    assert {e[3] for e in second} <= {e[3] for e in first}
    assert [out[k].text for k in (3, 4, 5)] == [None, "", "nothing here"] and out[5].n_replaced == 0
    assert S.with_surrogates(docs.limit(0), "secret").count() == 0


def test_every_mention_and_all_secrets_and_numbers_are_replaced():
    text = ("Smith's friend Mr. John Smith called. Smith said JOHN's smith and Mr. Smith's dog, Smith-like, Smithson. "
            "GITHUB_TOKEN=abcd0123456789abcdef client_secret=bbcd0123456789abcdef db_password: 'cbcd0123456789abcdef' "
            "AWS_SECRET_ACCESS_KEY=dbcd0123456789abcdef clientKey=ebcd0123456789abcdef, monkey = fbcd0123456789abcdef; "
            "123-45-6789 or 212 555 0123.")
    new, n = S.replaced(text, S.Surrogates("k"))
    name = new.split("'s")[0]
    assert new.startswith(f"{name}'s friend Mr. ") and f". {name} said " in new and f"Mr. {name}'s dog, {name}-like, Smithson." in new
    assert "'s smith and" in new and "John" not in new and "JOHN" not in new and "Smith " not in new
    assert not any(f"{c}bcd0123456789abcdef" in new for c in "bcde") and "abcd0123456789abcdef" not in new
    assert "monkey = fbcd0123456789abcdef" in new
    assert "123-45-6789" not in new and "212 555 0123" not in new and n == 14
    assert [e[2] for e in S.entities(new)] == [e[2] for e in S.entities(text)]


def test_one_person_has_one_surrogate():
    s = S.Surrogates("k")

    def new(text):
        return S.replaced(text, s)[0]

    one, two = new("Dr. Anna Smith and Mrs. Anna Smith").split(" and ")
    assert one.split(" ")[1:] == two.split(" ")[1:]
    full, short = new("Mr. John Smith met Mr. John").split(" met ")
    assert full.split(" ")[1] == short.split(" ")[1]
    compact, spaced = new("+14995550103 or +1 499 555 0103").split(" or ")
    assert compact == spaced.replace(" ", "") != "+14995550103"
    assert s.of("surname-m", "smith")[:6] == s.of("given-f", "smith")[:6] and s.stem("smith") != s.stem("smyth")


def test_people_without_a_title_accounts_and_addresses():
    text = "My name is Jane Miller. Jane's account is DE89 3704 0044 0532 0130 00, host 2001:db8::17, phone 030 12345678.\nRegards,\nJane Miller"
    new, n = S.replaced(text, S.Surrogates("k"))
    assert [e[2] for e in S.entities(new)] == [e[2] for e in S.entities(text)] and n == 8
    assert not any(old in new for old in ("Jane", "Miller", "3704 0044", "2001:db8::17", "12345678"))
    assert new.count(new.split(" ")[3]) == 3  # the given name
    for clean in ("Dear Hiring Manager, at 12:30:45 use std::vector, DE89 3704 0044 0532 0130 01.", "Dear Sir Or Madam", "1/2 0:1 a::b"):
        assert S.replaced(clean, S.Surrogates("k")) == (clean, 0)


def test_cipher_is_one_to_one():
    s = S.Surrogates("k")
    assert len({tuple(s.permuted([a, b, c], [10, 26, 3], "x")) for a in range(10) for b in range(26) for c in range(3)}) == 780


PAGE = """<html><head><title>no</title><style>no</style></head><body class="with-sidebar"><header>no</header><nav>no</nav>
<div class="%s">Always the same words</div><main><article><h1>Head &amp; line</h1><p>One<br>two <b>bo</b>ld<p>%s&eacute;
<div class="comments">no</div></article></main><form>no</form><div id="cookie-notice">no</div><footer>no</footer></body></html>"""


def test_main_text_drops_branches_that_never_vary(spark):
    rows = [(k, f"http://a.example.com/{k}", PAGE % ("x9", f"text{k} ")) for k in range(12)]
    rows += [(20, "http://b.example.com/", PAGE % ("x9", "alone ")), (21, None, None), (22, "", ""), (23, "x", "<p>open <div>a</p>b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in style_tree.extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[k].text == f"Head & line One two bold text{k} é" for k in range(12))
    assert got[20].text == "Always the same words Head & line One two bold alone é"  # one page tells nothing about its host
    assert [got[k].text for k in (21, 22, 23)] == ["", "", "open a b"] and got[3].n_chars == len(got[3].text)


def test_copies_of_a_page_do_not_make_its_text_unimportant(spark):
    page = "<div class='intro'>Same on all pages</div><div class='story'><p>%s</p></div>"
    rows = [(k, "http://a.example.com/", page % "copied story") for k in range(12)]
    rows += [(100 + k, "http://b.example.com/", page % "copied story") for k in range(300)]
    rows += [(500 + k, "http://b.example.com/", page % f"story {k}") for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    got = {r.page_id: r.text for r in style_tree.extract_main_text(pages).collect()}
    assert {got[k] for k in range(12)} == {"Same on all pages copied story"}
    assert {got[100 + k] for k in range(300)} == {"copied story"} and all(got[500 + k] == f"story {k}" for k in range(9))
    assert style_tree.style_tree(pages).where("host = 'b.example.com' and pages != 10").isEmpty()


def test_names_of_elements_are_evidence_only():
    def text(html):
        return style_tree.main_text(style_tree.parse(html), set())

    for name in ("layout with-sidebar", "no-sidebar", "sidebar page"):
        assert text(f"<div class='{name}'><p>The whole story of it</p><div class='sidebar'>no</div></div>") == "The whole story of it"
    assert text("<article><p>a</p><section id='related-work'>b</section><div class='related-posts'>no</div></article>") == "a b"
    assert text("<p>Short</p><div class='comments'><p>no, much longer than all of the rest, as comments often are</p></div>") == "Short"
    assert text("<p>Hi<img src=x>, you<script>no</script>! <math><mi>x</mi><mo>=</mo><mn>2</mn></math><br>end</p>") == "Hi, you! x=2 end"


def test_importance_of_nodes_equals_a_count_by_hand(spark):
    # Made-up pages: a notice that differs by a number only, and stories of which two are the same.
    stories = [f"story of {w}" for w in "ants bees cats dogs eels foxes goats hens ibises".split()] + ["story of ants"]
    pages = [f"<div class='end'>All rights reserved by this site and its many owners, visit {k}</div><div class='story'>{t}</div>"
             for k, t in enumerate(stories)]
    docs = spark.createDataFrame([(k, f"http://a.example.com/{k}", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.label: r for r in style_tree.style_tree(docs).collect()}
    assert {r.pages for r in got.values()} == {10} and {r.presentation for r in got.values()} == {0.0} and got["body"].content is None
    assert got["div.end"].content == pytest.approx(1 / 12)  # 11 words are on all pages, one number is on a page of its own
    assert got["div.story"].content == pytest.approx(1 - 2 * math.log(2) / (10 * math.log(10)))
    assert {r.page_id: r.text for r in style_tree.extract_main_text(docs).collect()} == dict(enumerate(stories))


def spoken(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n))


def test_languages_and_their_mixtures(spark):
    rng, kinds = random.Random(1), {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "lei"]}
    known = [(i, spoken(rng, kinds[k], 60), k) for i in range(40) for k in kinds]
    counts = lang_mixture.profiles(spark.createDataFrame([*known, (99, None, "aa"), (98, "x", None)], f"{SCHEMA}, lang string"))
    mixed = spoken(rng, kinds["aa"], 120) + " " + spoken(rng, kinds["bb"], 30)
    docs = spark.createDataFrame([(1, spoken(rng, kinds["aa"], 50)), (2, spoken(rng, kinds["bb"], 50)), (3, mixed), (4, None), (5, "12 !"),
                                  (6, "")], SCHEMA)
    got = {r.doc_id: r for r in lang_mixture.identify(docs, counts).collect()}
    assert [got[k].lang_pred for k in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert set(got[1].languages) == {"aa"} and set(got[3].languages) == {"aa", "bb"}
    assert 0.55 < got[3].languages["aa"] < 0.95 and all(0 <= r.score <= 1 for r in got.values())
    assert lang_mixture.identify(docs, {}).where("lang_pred = 'und'").count() == 6


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)

    def text(good: bool) -> str:
        lines = [spoken(rng, ["ka", "to", "mi", "re"], rng.randint(3, 15)) for _ in range(rng.randint(2, 9))]
        return "\n".join(line if good or rng.random() < 0.2 else line.upper().replace(" ", "!!! ") for line in lines)

    rows = [(i, text(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1000, None), (5, 7)], "doc_id long, quality int")
    model = crf_quality.fit_quality(docs, labels)
    more = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n ")], SCHEMA))
    got = {r.doc_id: r.score for r in crf_quality.score_quality(more, model).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.97
    assert got[-1] == got[-2] == got[-3] and 0 <= got[-1] <= 1
    alone = crf_quality.fit_quality(docs, labels.limit(0))
    assert set(alone.score(["a b", None])) == {0.5}


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    lines, change = np.array([3, 0, 1, 4]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=8)
    got, _ = crf_quality.marginals(evidence, change, lines)
    start = 0
    for n in lines:
        total, good = 0.0, np.zeros(n)
        for code in range(2**n if n else 0):
            y = [(code >> k) & 1 for k in range(n)]
            p = math.exp(sum(evidence[start + k] for k in range(n) if y[k]) + sum(change[a, b] for a, b in zip(y, y[1:])))
            total, good = total + p, good + p * np.array(y)
        assert not n or np.allclose(got[start : start + n], good / total)
        start += n


def test_scores_of_texts(spark):
    rng = random.Random(3)
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "grass"), ("old", "house")]
    rows = [(i, " ".join(w for _ in range(20) for w in rng.choice(pairs)) + f" rare{i}", i % 5 != 0) for i in range(300)]
    rows += [(1000, None, False), (1001, "", False), (1002, "Red APPLE\x0bnew", None)]
    got = {r.doc_id: r for r in log_bilinear.score_texts(spark.createDataFrame(rows, f"{SCHEMA}, training boolean")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    count = Counter(w for i, _, training in rows if training for w in tokens[i])
    total, distinct = sum(count.values()), len(count)
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in count for w in t), total)
        assert got[i].base_score == pytest.approx(base)
    held = [got[i] for i, _, training in rows[:300] if not training]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)  # pairs of words are learnt
    none = log_bilinear.score_texts(spark.createDataFrame([(1, "a b", False)], f"{SCHEMA}, training boolean")).first()
    assert none.base_score == pytest.approx(0.0)


def test_probabilities_of_all_words_sum_to_one_after_any_context():
    # More words than are predicted one by one, so that many are told by their class.
    found = [f"w{k}{end}".encode() for k in range(1500) for end in ("ing", "ed", "s")]
    known = np.sort(log_bilinear.word_ids(found))
    n = np.random.default_rng(4).integers(1, 90, len(known))
    group = (known & np.uint64(0xFF)).astype(int)
    totals = np.bincount(group, n, log_bilinear.CLASSES), np.bincount(group, minlength=log_bilinear.CLASSES)
    counts = log_bilinear.Counts(known, n, *totals)
    model = log_bilinear.LogBilinear.new(counts.share)
    model.target[:] = np.random.default_rng(5).normal(size=model.target.shape)
    # All known words, and one unknown word of each class.
    place = np.r_[counts.place, log_bilinear.VOCABULARY + np.arange(log_bilinear.CLASSES)]
    within = np.where(place < log_bilinear.VOCABULARY, 0, np.r_[counts.log_counts, np.full(log_bilinear.CLASSES, np.log10(0.5))]
                      - counts.log_class[np.maximum(place - log_bilinear.VOCABULARY, 0)])
    after = []
    for one, two in ((5, 9), (2100, 7)):
        p = np.exp(model.log_probabilities(np.full(len(place), one), np.full(len(place), two), place).astype(float)) * 10**within
        assert p.sum() == pytest.approx(1, abs=1e-3)
        after.append(p)
    assert (np.abs(after[0] / after[1] - 1) > 1e-4).mean() > 0.99  # every word's probability depends on its context


def test_scores_do_not_depend_on_how_rows_are_stored(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["red apple", "blue sky", "old house"]) for _ in range(9)), i % 5 != 0) for i in range(120)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, training boolean")
    one, many = ({r.doc_id: r.score for r in log_bilinear.score_texts(docs.repartition(n)).collect()} for n in (1, 6))
    assert one == pytest.approx(many, rel=1e-5)


def test_lines_that_differ_late_in_a_word_are_not_repeated():
    def repeated(text):
        return crf_quality.line_features([text])[0][:, crf_quality.OWN].tolist()

    assert repeated("международный союз\nмеждународная связ") == [0, 0]
    assert repeated("red apple\napple red") == [0, 0] and repeated("red apple\n red  apple") == [1, 1]


def test_packing_is_whole_and_tight(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Thing's", "über,", "don't!!", "a1b2", "señor", "x"]) for _ in range(rng.randint(0, 120))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (5, texts[5])], SCHEMA)
    got = packing.packed_sequences(docs, path, 128).collect()
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for i, t in [*enumerate(texts), (900, ""), (901, ""), (5, texts[5])]:
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4")
        for k, s in enumerate(range(0, len(ids), 128)):
            expected[i, k, s, len(ids[s : s + 128]), zlib.crc32(ids[s : s + 128].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    filled: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128 and len(filled) <= 1.03 * sum(r.length for r in got) / 128 + 1
    assert packing.packed_sequences(docs.limit(0), path).count() == 0


def test_words_get_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    # Made up: accents as characters of their own, letters that grow in lower case or fall apart, and special tokens.
    odd = ["cafe\u0301", "H\u0331a", "\u0130stanbul", "\u095c", "<|endoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|>", "x\u00a0y", "\u0301"]
    texts = [f"{w} green river {w}s, don't\nGREEN\x1f {k}" for k, w in enumerate(odd)] + [" ".join(odd)]
    expected = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert [ids.tolist() for ids in packing.WordTokenizer(path).encode(texts)] == expected


def fewest(items: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences by trying all places of each piece."""
    best = len(items)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for r in {*rooms}:
            if r >= items[k]:
                at = rooms.index(r)
                place(k + 1, [*rooms[:at], r - items[k], *rooms[at + 1 :]])
        place(k + 1, [*rooms, capacity - items[k]])

    place(0, [])
    return best


def test_dominating_sets_cost_no_sequence():
    rng = random.Random(6)
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(2, 8))), reverse=True)
        size, counts = items[0], np.bincount(items, minlength=21)
        others = packing.dominating_set(counts, size, 20)
        if others is not None:
            left = Counter(items) - Counter([size, *others])
            assert 1 + fewest(tuple(sorted(left.elements(), reverse=True)), 20) == fewest(tuple(items), 20), (items, others)


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["½", "² Ⅷ ①", "42 _", "½ a"])], "doc_id long, text string")
    counts = lang_mixture.profiles(spark.createDataFrame([("a bird sings", "en")], "text string, lang string"))
    assert [r.lang_pred for r in lang_mixture.identify(docs, counts).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
