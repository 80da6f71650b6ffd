"""The main text of web pages, without what the pages of a site share.

Every page is parsed once into blocks of text and the elements around them. Each element's
subtree is hashed, Spark counts on how many pages of a host each hash occurs, and subtrees
that recur on many of them are the site's template and are deleted. What a page says about
itself settles the rest: elements marked as menus, forms, adverts, comments and so on go, and
of a page that marks its article only the article stays. Text inside a marked article is
never taken for template, because quotes and copied articles recur as well.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.url_lists import url_host
from sheaf.llm.words import utf8
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

# A subtree is template if it is on this many pages of its host and on this share of them.
FEWEST_PAGES = 3
LEAST_SHARE = 0.1
SALTS = 32  # template rows are repeated this often, so that a large host's pages spread over tasks

# Elements that never hold a page's own text, and elements without content.
UNSEEN = set("title script style template noscript iframe object svg canvas audio video button select textarea".split())
NOISE = set("nav aside footer header form menu dialog".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow within a line; all others start and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter "
    "output q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
# What an opening tag closes first if it is open: a paragraph, or the item before.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th"), "tfoot": ("tbody", "tr", "td", "th"),
}
SCOPES = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
    "tbody": ("table",), "tfoot": ("table",), "option": ("select",),
}
# Words at the start or end of a class or id that mark an element as not being the article.
NOISE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar widget related recommended share sharing social cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription comment comments reply replies disqus respond footer header "
    "masthead login signup search pagination pager skip toolbar copyright disclaimer".split()
)
JOINING = {"with", "has", "no", "without"}  # ``with-sidebar`` is a layout, not a sidebar
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "form", "menu"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@lru_cache(maxsize=1 << 16)
def marked_as_noise(tag: str, names: str, role: str, in_article: bool) -> bool:
    """Whether an element's tag, class, id or role says that it isn't part of the article.

    An article's own header holds its headline and stays.
    """
    allowed = {"header"} if in_article else set()
    if tag in NOISE - allowed or role in NOISE_ROLES:
        return True
    for name in names.split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if parts and not JOINING & set(parts) and {parts[0], parts[-1]} & (NOISE_NAMES - allowed):
            return True
    return False


class Element:
    """A block element: the range of the page's blocks that it holds, and what is known about it."""

    __slots__ = ("tag", "noise", "article", "within", "holds", "first", "stop", "digest", "links", "linked", "size")

    def __init__(self, tag: str, noise: bool, article: int, within: tuple[bool, bool], first: int):
        self.tag, self.noise, self.article, self.first = tag, noise, article, first
        self.within = within  # inside noise, inside an article
        self.holds = self.article
        self.stop = self.links = self.linked = self.size = 0
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)


class Page(HTMLParser):
    """Blocks of text of one page, and the elements that hold them in the order in which they close."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title: list[str] = []
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self.root = Element("", False, 0, (False, False), 0)
        self.open = [self.root]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.around: Counter[str] = Counter()  # open noise and article elements
        self.unseen: list[str] = []  # open elements whose text isn't part of any block
        self.inside_unseen = 0
        self.in_link = False
        self.feed(html)
        self.close()
        while self.open:
            self.end_element()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            self.blocks.append(text)
            self.open[-1].digest.update(b"\0" + utf8(text))

    def end_element(self) -> None:
        self.end_block()
        element = self.open.pop()
        element.stop = len(self.blocks)
        self.count[element.tag] -= 1
        self.around["noise"] -= element.noise
        self.around["article"] -= element.article > 0
        if self.open:
            outer = self.open[-1]
            outer.digest.update(element.digest.digest())
            outer.holds = max(outer.holds, element.holds)
            outer.links += element.links
            outer.linked += element.linked
            outer.size += element.size
            if element.stop > element.first:
                self.elements.append(element)

    def close_until(self, tags: tuple[str, ...], scope: tuple[str, ...]) -> None:
        """Close the outermost open element with one of ``tags`` that lies within ``scope``."""
        if not any(self.count[tag] for tag in tags):
            return
        last = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                last = at
            elif self.open[at].tag in scope:
                break
        while last is not None and len(self.open) > last:
            self.end_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
            elif tag not in INLINE and tag not in EMPTY:
                self.inside_unseen += 1
            return
        known = dict(attrs)
        role = (known.get("role") or "").lower()
        names = f"{known.get('class') or ''} {known.get('id') or ''}"
        noise = tag not in ("html", "body") and marked_as_noise(tag, names, role, self.around["article"] > 0)
        if tag in UNSEEN or (noise and tag in INLINE and tag not in EMPTY):
            self.unseen.append(tag)
        elif tag == "a":
            self.in_link = True
            self.open[-1].links += 1
        elif tag not in INLINE:
            self.end_block()
            if tag not in EMPTY:
                self.start_element(tag, noise, role, known.get("itemprop"))

    def start_element(self, tag: str, noise: bool, role: str, item: str | None) -> None:
        self.close_until(("p",), ("table", "td", "th"))
        if tag in CLOSES:
            self.close_until(CLOSES[tag], SCOPES[tag])
        article = 2 if tag == "article" or role == "article" or item == "articleBody" else int(tag == "main" or role == "main")
        within = self.around["noise"] > 0, self.around["article"] > 0
        self.open.append(Element(tag, noise, 0 if noise else article, within, len(self.blocks)))
        self.count[tag] += 1
        self.around["noise"] += noise
        self.around["article"] += self.open[-1].article > 0

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
                self.inside_unseen *= bool(self.unseen)
                return
            if tag in INLINE or self.inside_unseen:
                self.inside_unseen -= tag not in INLINE
                return
            self.unseen.clear()  # left open; it ends with the element around it
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end_block()
            self.close_last(tag)

    def close_last(self, tag: str) -> None:
        """Close the innermost open element with this tag, and all in it."""
        if self.count[tag]:
            while self.open[-1].tag != tag:
                self.end_element()
            self.end_element()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            size = sum(map(len, data.split()))
            self.open[-1].size += size
            self.open[-1].linked += size * self.in_link
        elif self.unseen == ["title"]:
            self.title.append(data)

    def own(self) -> list[bool]:
        """For each block, whether the page's marks leave it as part of the article."""
        articles = [e for e in self.elements if e.article]
        noise = [e for e in self.elements if e.noise]
        free = [e for e in articles if not e.within[0]]
        if articles and not free:  # all lie in elements named like noise, so these names mean layouts
            noise = [e for e in noise if not e.holds]
        best = max((e.article for e in free or articles), default=0)
        kept = [e for e in free or articles if e.article == best]
        if not articles:
            kept = [self.root]
            whole = 0.9 * self.root.size
            noise = [e for e in noise if e.tag != "form" or e.size < whole]  # some sites put a form around the page
            noise += [e for e in self.elements if e.links > 1 and e.linked == e.size]
        return [a and not b for a, b in zip(self.covered(kept), self.covered(noise))]

    def covered(self, elements: list[Element]) -> list[bool]:
        edges = [0] * (len(self.blocks) + 1)
        for e in elements:
            edges[e.first] += 1
            edges[e.stop] -= 1
        return [depth > 0 for depth in accumulate(edges[:-1])]

    def key(self) -> int:
        """The same for copies of a page: from its title and its longest block."""
        longest = max(self.blocks, key=len, default="")
        return as_long(hashlib.blake2b(utf8("".join(self.title)) + b"\0" + utf8(longest), digest_size=8))

    def subtrees(self) -> list[Element]:
        """Elements that could be template: all but articles, what is in them and what they are in."""
        return [e for e in self.elements if not e.within[1] and not e.holds and e.tag not in ("html", "body")]


def as_long(digest) -> int:
    return int.from_bytes(digest.digest(), "little", signed=True)


PARSED = "page_id long, url string, page long, blocks array<string>, own array<boolean>, digest array<long>, first array<int>, stop array<int>"


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
            page = Page(html or "")
            own, subtrees = page.own(), page.subtrees()
            texts = [text if keep else "" for text, keep in zip(page.blocks, own)]
            places = [as_long(e.digest) for e in subtrees], [e.first for e in subtrees], [e.stop for e in subtrees]
            rows.append((page_id, url, page.key(), texts, own, *places))
        names = [part.split()[0] for part in PARSED.split(", ")]
        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})


def site_templates(subtrees: DataFrame) -> DataFrame:
    """``host, digest`` of the subtrees on many pages of a host, from ``host, page, digest``.

    Copies of a page count as one page.
    """
    on_pages = subtrees.select("host", "digest", "page").distinct().groupBy("host", "digest").agg(F.count("*").alias("n"))
    pages = subtrees.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    return (
        on_pages.filter(F.col("n") >= FEWEST_PAGES).join(pages, "host").filter(F.col("n") >= LEAST_SHARE * F.col("pages"))
    ).select("host", "digest")


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages`` (``page_id, url, html``).

    Returns ``page_id, url, text, n_chars``: the blocks of the article in page order, joined by
    one space. White space of any kind inside a block is one space, character references are
    decoded. Missing and empty pages have an empty text. Pages without a host have no template.
    Repeated rows count as one page and are all returned; other columns are ignored.
    """
    parsed = pages.select("page_id", "url", "html").mapInPandas(_parse, PARSED)
    parsed = cut_lineage(
        parsed.withColumn("row", F.monotonically_increasing_id()).withColumn("host", url_host(F.col("url"))), "pages"
    )
    places = parsed.filter("host is not null").select(
        "row", "host", "page", F.inline(F.arrays_zip("digest", "first", "stop")), "own"
    )
    salt = F.pmod("row", F.lit(SALTS))
    templates = cut_lineage(site_templates(places), "templates").select(
        "host", "digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    # Only what the marks left can still be deleted; usually that is little, and no text is shuffled.
    still_there = F.exists(F.slice("own", F.col("first") + 1, F.col("stop") - F.col("first")), lambda own: own)
    deleted = cut_lineage(
        places.filter(still_there)
        .withColumn("salt", salt)
        .join(templates, ["host", "digest", "salt"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "stop")).alias("deleted")),
        "deleted",
    )
    left = F.filter(
        "blocks",
        lambda block, at: (block != "")
        & ~F.coalesce(F.exists("deleted", lambda d: (at >= d["first"]) & (at < d["stop"])), F.lit(False)),
    )
    texts = parsed.join(deleted, "row", "left").select("page_id", "url", F.array_join(left, " ").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page; see :func:`main_texts`."""
    return main_texts(read_table(spark, tables_dir, "pages"))
