"""Main text of web pages by site style trees.

The pages of one host are merged into a tree of presentation nodes: a node is
known by the tags and classes on the way to it. Its importance is the entropy of
all it holds on a page over the site's pages, from 0 (the same everywhere, as in
menus, however many texts they have) to 1 (different on each page). Nodes of low
importance are removed from every page of the host, inside its article too.
Copies of a page count once. Branches whose tag, role or class says that they
are menus, adverts, comments or the like go on any host. A class or id can mislead: where such
branches, or a form around the page, would leave no paragraph, the one that holds the article stays.

The tree is never gathered whole: Spark counts the contents of each host and node,
and pages get back the nodes of their own host that are to go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import raw_texts, stored

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5  # on fewer pages a node says nothing about the site
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template iframe object svg head title select textarea button form nav header footer aside menu dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img "
                   "math mi mn mo mrow ms mspace mtext msup msub msubsup mfrac msqrt mroot mstyle semantics".split())
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|side-?bar|widget\w*|related|share|social|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|reply|pagination|pager|tags|skip|login|search)(?:$|[\s_-])",
    re.I,
)
STATED = re.compile(r"(?:^|(?<=\s))(?:has|no|non|with|without)-\S+", re.I)  # classes that say what a page has around its text
COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)", re.I)
PARAGRAPHS = 3  # without an article or heading, a branch needs so many to be the main text
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


class Blocks(HTMLParser):
    """Texts of a page's blocks in page order, each with its presentation node.

    ``found`` has ``(node, text)``; hidden branches are left out. White
    space inside a block is one blank. Unclosed elements end where HTML says.

    Some branches are hidden for sure, by their tag. Those ``doubted``, by a name or as a form, are
    numbered, and each block knows the ones around it until the whole page is read.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool, tuple[int, ...]]] = []  # tag, node, hidden, in an article, doubted branches
        self.blocks: list[tuple[str, str, str, tuple[int, ...]]] = []  # tag, node, text, doubted branches
        self.articles: set[int] = set()  # doubted branches with an article or main heading, if they aren't comments
        self.comments: set[int] = set()
        self.doubted = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.flush()
        self.found = [(node, text) for _, node, text, around in self.shown() if not around]

    def shown(self) -> list[tuple[str, str, str, tuple[int, ...]]]:
        """The blocks, with the doubted branch that holds the main text no longer around them where no paragraph is left otherwise."""
        blocks = self.blocks
        while not any(tag == "p" and not around for tag, _, _, around in blocks):
            held: dict[int, list[int]] = {}
            for tag, _, text, around in blocks:
                if around and tag == "p":
                    held.setdefault(around[0], []).append(len(text))
            held = {k: n for k, n in held.items() if k not in self.comments and (k in self.articles or len(n) >= PARAGRAPHS)}
            if not held:
                break
            main = max(held, key=lambda k: sum(held[k]))
            blocks = [(tag, node, text, around[1:] if around[:1] == (main,) else around) for tag, node, text, around in blocks]
        return blocks

    @property
    def top(self) -> tuple[str, str, bool, bool, tuple[int, ...]]:
        return self.open[-1] if self.open else ("", "", False, False, ())

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            block = next((o for o in reversed(self.open) if o[0] not in INLINE), ("", "", False, False, self.top[4]))
            self.blocks.append((block[0], block[1], text, block[4]))

    def pop_to(self, at: int) -> None:
        if any(o[0] not in INLINE for o in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            closed = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}.get(tag, ())
            if tag in CLOSES_P:
                closed = ("p",)
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in closed:
                    self.pop_to(at)
                    break
                if self.open[at][0] not in INLINE:
                    break
            self.flush()
        if tag in VOID:
            return
        known = dict(attrs)
        label = STATED.sub("", " ".join(filter(None, (known.get("class"), known.get("id")))))
        _, node, hidden, article, around = self.top
        # an article's own header holds its title
        hidden = hidden or (tag in HIDDEN and tag != "form" and not (article and tag == "header")) or "hidden" in known or known.get("role") in ROLES
        named = tag not in ("html", "body", "article", "main") and bool(label) and bool(BOILERPLATE.search(label)) and not (article and tag == "header")
        if not hidden and (named or tag == "form"):
            self.doubted += 1
            around = (*around, self.doubted)
            if COMMENTS.search(label):
                self.comments.add(self.doubted)
        if tag in ("article", "main", "h1") and not hidden:
            self.articles.update(around)
        style = tag if not known.get("class") else f"{tag}.{'.'.join(sorted(known['class'].split()))}"
        self.open.append((tag, node if tag in INLINE else f"{node}/{style}", hidden, article or tag in ("article", "main"), around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.pop_to(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.top[2]:
            self.text.append(data)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; null and odd ones give an empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def with_contents(found: list[tuple[str, str]]) -> list[dict]:
    """The blocks of a page, each with a hash of all texts that its node has there."""
    held: dict[str, xxhash.xxh64] = {}
    for node, text in found:
        held.setdefault(node, xxhash.xxh64()).update(text.encode("utf-8", "replace") + b"\n")
    contents = {node: h.intdigest() - (1 << 63) for node, h in held.items()}
    return [{"node": n, "text": t, "content": contents[n]} for n, t in found]


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``blocks`` (node, text, content) of each page, after what its own marks hide."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("node", pa.string()), ("text", pa.string()), ("content", pa.int64())]))
        for b in batches:
            found = [with_contents(Blocks(x.decode("utf-8", "replace")).found) for x in raw_texts(b.column(2))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, kind)], ["page_id", "url", "blocks"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        parsed, "page_id long, url string, blocks array<struct<node string, text string, content long>>"
    )


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``host`` and ``nodes``, its presentation nodes whose contents have too little entropy over its distinct pages.

    A node counts if it is on ``LEAST_PAGES`` pages, so an array is as long as
    the site's templates have nodes, however many pages it has.
    """
    blocks = pages.select("host", F.xxhash64("blocks").alias("page"), F.explode("blocks").alias("b"))
    once = blocks.select("host", "page", "b.node", "b.content").distinct()
    counts = once.groupBy("host", "node", "content").agg(F.count(F.lit(1)).alias("c"))
    nodes = counts.groupBy("host", "node").agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.ln("c")).alias("s"))
    importance = (F.ln("n") - F.col("s") / F.col("n")) / F.ln("n")
    return nodes.where(F.col("n") >= LEAST_PAGES).where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    Blocks are joined by an empty line; character references are decoded. Null
    and empty pages, and pages of nothing but boilerplate, have an empty text.
    Pages without a host are taken as one site. Repeated rows stay repeated.
    """
    parsed = stored(page_blocks(pages)).withColumn("host", host_of(F.col("url")))
    marked = parsed.join(stored(unimportant_nodes(parsed)), "host", "left")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("nodes", b["node"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    return marked.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
