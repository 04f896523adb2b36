"""Main text of web pages by site style trees.

The element trees of all pages of a host are merged: elements with the same
chain of tags and classes are one node. A node is important if its presentation
or its content varies between pages, as measured by entropy. Content is measured by
the phrases and numbers of a node, so that a notice with another date on each page
still counts as one that always reads the same. Low-importance nodes are removed
from each page, and so is what its markup declares to be no part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from armazem.llm.frames import stored

#: Elements whose content is never text of the page.
_SILENT = "annotation-xml|annotation|script|style|noscript|template|iframe|svg|canvas|object|select|textarea|title|audio|video"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_SILENT})\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements that run within a line of text. All others begin a block and are nodes of the tree.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q ruby rt s samp "
                    "small span strike strong sub sup time tt u var wbr "
                    # Formulas.
                    "math semantics menclose mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub "
                    "msubsup msup mtable mtd mtext mtr munder munderover".split())
_EMPTY = frozenset("area base col embed img input link meta param source track".split())
_BOILERPLATE = frozenset("nav footer aside form menu button dialog head fieldset".split())
_MAIN = frozenset(["article", "main"])
#: Words in class, id or role that declare something else than the article.
_DECLARED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu submenu "
    "breadcrumb breadcrumbs footer sidebar aside complementary contentinfo cookie cookies consent gdpr notice notices alert popup "
    "modal overlay newsletter subscribe subscription signup login search share sharing social related recommended recommendations "
    "comment comments commentlist disqus replies respond widget widgets pagination pager toolbar copyright disclaimer skip".split())
_HEADERS = frozenset("header masthead topbar".split())
_COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
#: Names such as with-sidebar and no-footer tell what is around or missing, not what an element is.
_LAYOUT = re.compile(r"(?<![\w-])(?:with|without|has|no)[-_][\w-]+")
#: Related work is part of an article; related links are not.
_TOPIC = re.compile(r"\b(?:related|recommended)[-_](?=(?:work|research|studies|literature|methods?|concepts?|dos(?:es?|age))\b)")
_PHRASE = re.compile(r"[^\W\d_]+(?:['’ -]+[^\W\d_]+)*|\d+")
#: Elements that end when another of their kind begins, and where the search for the open one stops.
_SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
             "option": ("select",)}
_MASK = (1 << 64) - 1


@dataclass
class Page:
    """Elements of a page in the order in which they begin, and its pieces of text with the element that holds each."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["body"])
    node: list[int] = field(default_factory=lambda: [1])
    label: list[str] = field(default_factory=lambda: ["body"])
    #: False: declared to be no part of the article; True: declared to be the article, or plain markup within it;
    #: "holds": around the article.
    declared: list[bool | str | None] = field(default_factory=lambda: [None])
    text: list[tuple[int, str, bool]] = field(default_factory=list)
    #: Elements that only their class, id or role declares to be no part of the article, comments apart.
    named: list[int] = field(default_factory=list)


def parse(html: str | None) -> Page:
    """The elements and texts of a page.

    Names are evidence only: on a page without article or main element, one that declares nine tenths of the text to be no
    part of the article is passed over.
    """
    wrappers: set[int] = set()
    while True:
        page = _parse(html, wrappers)
        if not page.named or True in page.declared:
            return page
        size = [0] * len(page.tag)
        for at, piece, _ in page.text:
            size[at] += len(piece.strip())
        for k in range(len(page.tag) - 1, 0, -1):
            size[page.parent[k]] += size[k]
        around = {k for k in page.named if size[k] and size[k] >= 0.9 * size[0]}
        if not around:
            return page
        wrappers |= around


def _parse(html: str | None, wrappers: set[int]) -> Page:
    """`wrappers` are places of elements whose names say nothing."""
    page = Page()
    if not html:
        return page
    stack, links, at = [0], 0, 0

    def say(piece: str) -> None:
        if piece:
            page.text.append((stack[-1], unescape(piece) if "&" in piece else piece, links > 0))

    for m in _TOKEN.finditer(html):
        say(html[at : m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag or tag in _EMPTY:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            continue
        say(" ")
        if tag in ("br", "hr", "html", "body"):
            continue
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if page.tag[stack[k]] == tag:
                    del stack[k:]
                    break
            continue
        if page.tag[stack[-1]] == "p":
            stack.pop()
        if tag in _SIBLINGS:
            for k in range(len(stack) - 1, 0, -1):
                if page.tag[stack[k]] in _SIBLINGS[tag]:
                    break
                if page.tag[stack[k]] == tag or {tag, page.tag[stack[k]]} == {"dt", "dd"}:
                    del stack[k:]
                    break
        attributes = {a[0].lower(): a[1] or a[2] or a[3] for a in _ATTRIBUTE.findall(m[4])} if m[4].strip("/ \n") else {}
        names = re.findall(r"[a-z]+", " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower())
        above = page.declared[stack[-1]]
        told = _declaring(attributes) if names and len(page.tag) not in wrappers else frozenset()
        if tag in _MAIN and "comment" not in names and "comments" not in names:
            declared = above is not False or None
        elif (tag in _BOILERPLATE or attributes.get("aria-hidden") == "true" or "hidden" in attributes
              or above is not True and tag == "header"):
            declared = False
        elif not _DECLARED.isdisjoint(told) or above is not True and not _HEADERS.isdisjoint(told):
            declared = False
            if above is not False and _COMMENTS.isdisjoint(told):
                page.named.append(len(page.tag))
        else:
            declared = above if above is False or not names else None
        label = f"{tag}.{'.'.join(names)}" if names else tag
        page.parent.append(stack[-1])
        page.tag.append(tag)
        page.node.append(xxh3_64_intdigest(label, page.node[stack[-1]]))
        page.label.append(label)
        page.declared.append(declared)
        stack.append(len(page.tag) - 1)
    say(html[at:])
    # What holds the article is no boilerplate, whatever its name.
    for k in range(len(page.tag) - 1, 0, -1):
        if page.tag[k] in _MAIN and page.declared[k] is not False or page.declared[k] == "holds":
            up = page.parent[k]
            if up and page.tag[up] not in _BOILERPLATE and page.declared[up] is not True:
                page.declared[up] = "holds"
    return page


def _declaring(attributes: dict[str, str]) -> frozenset[str]:
    """The words of an element's names that may tell what it is."""
    names = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower()
    return frozenset(re.findall(r"[a-z]+", _TOPIC.sub("", _LAYOUT.sub("", names))))


def features(page: Page) -> dict[int, tuple[str, int, dict[int, int]]]:
    """For every node on a page: its label, a hash of the tags below it, and its own phrases (hashes) with their words.

    A number counts as one word. The article's own elements always stay, so their phrases are left out.
    """
    style, found = [0] * len(page.tag), {}
    for k in range(len(page.tag) - 1, -1, -1):
        if k:
            style[page.parent[k]] = (style[page.parent[k]] * 1000003 + page.node[k]) & _MASK
        label, look, phrases = found.get(page.node[k], (page.label[k], 0, {}))
        found[page.node[k]] = label, (look * 31 + style[k]) & _MASK, phrases
    for at, piece, _ in page.text:
        if page.declared[at] is not True and not piece.isspace():
            phrases = found[page.node[at]][2]
            for phrase in _PHRASE.findall(piece):
                phrases[xxh3_64_intdigest(phrase)] = phrase.count(" ") + 1
    return found


def main_text(page: Page, unimportant: set[int]) -> str:
    """The page's text without the unimportant nodes, and without lists of links outside the article."""
    length, linked, links = [0] * len(page.tag), [0] * len(page.tag), [0] * len(page.tag)
    for at, piece, link in page.text:
        n = len(piece.strip())
        length[at] += n
        linked[at] += n * link
        links[at] += link and n > 0
    for k in range(len(page.tag) - 1, 0, -1):
        for total in (length, linked, links):
            total[page.parent[k]] += total[k]
    kept = [True] * len(page.tag)
    for k in range(1, len(page.tag)):
        declared = page.declared[k]
        kept[k] = kept[page.parent[k]] and (declared is True or declared == "holds" or declared is None and page.node[k] not in unimportant
                                            and not (links[k] >= 3 and linked[k] > 0.8 * length[k]))
    return " ".join("".join(piece for at, piece, _ in page.text if kept[at]).split())


def _signed(values) -> pa.Array:
    return pa.array([v - (1 << 64) if v >> 63 else v for v in values], pa.int64())


def host(url: str | Column) -> Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged trees of all hosts of pages (url, html).

    Copies of a page on a host count as one page. Returns host, node (a hash of the chain of tags and classes), label (its
    last link), pages (that have the node), presentation and content: how much they vary, from 0 (the same on all pages) to
    1 (never the same). Presentation is the entropy of the tags below the node. Content is the mean over the node's own words
    of 1 - log(pages with the word's phrase) / log(pages), null if the node has no text of its own.
    Tasks add up equal features before they are shuffled; no host's pages come together anywhere.
    """

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for h, html, copies in zip(*(batch[c].to_pylist() for c in ("host", "html", "copies")), strict=True):
                for node, (label, style, phrases) in features(parse(html)).items():
                    found[h, node, label, 0, style] += 1 / copies
                    for phrase, size in phrases.items():
                        found[h, node, None, size, phrase] += 1 / copies
            if found:
                h, node, label, size, value = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(h), _signed(node), pa.array(label, pa.string()), pa.array(size, pa.int32()), _signed(value),
                                                  pa.array(found.values(), pa.float64())], ["host", "node", "label", "words", "value", "n"])

    hosted = pages.select(host("url").alias("host"), "html", F.md5("html").alias("digest"))
    # Stored, so that its size is known: if it is small, the pages are not shuffled. Each copy counts as its share of a page.
    copied = stored(hosted.where("digest is not null").groupBy("host", "digest").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    rows = (hosted.join(copied, ["host", "digest"], "left").select("host", "html", F.coalesce("copies", F.lit(1)).alias("copies"))
            .mapInArrow(count, "host string, node long, label string, words int, value long, n double"))
    sums = (rows.groupBy("host", "node", "words", "value").agg(F.max("label").alias("label"), F.round(F.sum("n")).cast("long").alias("n"))
            .withColumn("same", F.col("n") * F.log("n")))
    look = F.col("words") == 0  # rows of presentation; all others are phrases
    nodes = sums.groupBy("host", "node").agg(
        F.max("label").alias("label"), F.sum(F.when(look, F.col("n"))).alias("pages"), F.sum(F.when(look, F.col("same"))).alias("looks_same"),
        F.sum(F.when(~look, F.col("words") * F.col("same"))).alias("reads_same"), F.sum(F.when(~look, F.col("words") * F.col("n"))).alias("said"))

    def varies(same: str, total: str) -> Column:
        part = F.greatest(1 - F.col(same) / (F.col(total) * F.log("pages")), F.lit(0.0))
        return F.when(F.col(total).isNotNull(), F.when(F.col("pages") > 1, part).otherwise(1.0))

    return nodes.select("host", "node", "label", "pages", varies("looks_same", "pages").alias("presentation"),
                        varies("reads_same", "said").alias("content"))


def extract_main_text(pages: DataFrame, importance: float = 0.2, least_pages: int = 8) -> DataFrame:
    """The main text of every row of pages (page_id, url, html; other columns are ignored).

    Returns page_id, url, text and n_chars. A node is removed if its content and presentation are less important than
    `importance` on a host where at least `least_pages` pages have it, copies of a page counted once. `article` and `main` elements and their plain
    markup always stay; menus, headers, footers, forms, adverts, notices and comments that say so in their tag, class, id
    or role always go. Null html gives an empty text; pages without a host are judged together.
    """
    # Stored, so that its size is known: if it is small, the pages are not shuffled to their hosts.
    low = stored(style_tree(pages).where((F.col("pages") >= least_pages) & (F.col("presentation") < importance) & (F.col("content") < importance))
                 .groupBy("host").agg(F.collect_set("node").alias("low")), "unimportant")

    def extract(batches):
        for batch in batches:
            texts = [main_text(parse(html), {n & _MASK for n in low or ()})
                     for html, low in zip(batch["html"].to_pylist(), batch["low"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html", host("url").alias("host")).join(low, "host", "left")
            .select("page_id", "url", "html", "low").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long"))
