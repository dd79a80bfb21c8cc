"""Main text of web pages, by removal of site templates.

Menus, notices and other furniture repeat from page to page of a site while
articles do not.  Each page is parsed once; every element subtree that could be
furniture gets a hash of its tags, class names and text.  Spark counts the hashes
per host, and subtrees that recur on many pages of their host are deleted.

Elements whose tag, class, id or role says that they are no article (``nav``,
``footer``, ``class="ad"``) need no second page as evidence: they are cut at once.
Prose of a marked article (``article`` or ``main``) is never taken for furniture,
as articles may quote the same passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.storage import stored

#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text; all others run on within a line.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot
    th thead tr ul""".split())
#: Blocks of running text.
PROSE = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: A start tag of the key ends an open element of the value, up to the nearest of ``SCOPES``.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
               "option": ("option",)}
SCOPES = frozenset("ul ol menu dl table select".split())
#: Elements that hold no article text by their tag.
FURNITURE = frozenset("""aside audio button canvas dialog footer form head header iframe menu nav noscript object script
    select style svg template textarea title video""".split())
#: Words of class names, ids and roles that say the same.
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices
    popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    """An element with a hash of its subtree, which grows as its content is read."""

    __slots__ = ("tag", "parent", "digest", "chars", "cut", "article", "inside", "nodes")

    def __init__(self, tag: str, parent: _Element | None, names: str):
        words = {w.lower() for w in NAME_WORD.findall(names)}
        self.tag, self.parent, self.chars, self.inside = tag, parent, 0, False
        self.digest = xxhash.xxh3_64(f"{tag} {names}\0".encode("utf-8", "replace"))
        self.cut = tag in FURNITURE or not words.isdisjoint(FURNITURE_WORDS)
        self.article = tag == "main" or "role:main" in names or tag == "article" and not self.cut
        self.nodes: list[int] = []


class _PageParser(HTMLParser):
    """Reads a page into its elements, in page order, and its blocks: lists of (element, piece of text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.at = _Element("html", None, "")
        self.elements, self.blocks, self.in_block = [self.top], [], False
        self.open: Counter[str] = Counter()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.in_block = False
            self._end_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            names = " ".join(f"role:{v}" if k == "role" else v for k, v in attrs if v and k in ("class", "id", "role"))
            self.at = _Element(tag, self.at, names)
            self.elements.append(self.at)
            self.open[tag] += 1

    def _end_implied(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item or table cell the one before it."""
        ends, at = IMPLIED_END.get(tag, ()), self.at
        while at is not self.top and at.tag not in SCOPES:
            if at.tag == "p" or at.tag in ends:
                self._close(at)
                if not ends:
                    return
                at = self.at
            elif at.tag in BLOCKS and not ends:
                return
            else:
                at = at.parent

    def _close(self, element: _Element) -> None:
        while True:
            done, self.at = self.at, self.at.parent
            self.open[done.tag] -= 1
            self.at.digest.update(done.digest.digest())
            self.at.chars += done.chars
            if done is element:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.in_block = False
        if self.open[tag]:
            at = self.at
            while at.tag != tag:
                at = at.parent
            self._close(at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_data(self, data: str) -> None:
        if not self.in_block:
            self.blocks.append([])
            self.in_block = True
        self.blocks[-1].append((self.at, data))
        self.at.digest.update(data.encode("utf-8", "replace"))
        self.at.chars += len(data)


def page_blocks(html: str | None) -> list[tuple[str, list[int]]]:
    """Text blocks that may be article, each with the hashes of the subtrees around it that may be furniture."""
    page = _PageParser()
    page.feed(html or "")
    page.close()
    if page.at is not page.top:
        page._close(page.elements[1])
    marked = [e for e in page.elements if e.article and e.tag == "article"] or [e for e in page.elements if e.article]
    around = set()
    for element in marked:
        while element is not None and element not in around:
            around.add(element)
            element = element.parent
    page.top.inside = not marked
    for e in page.elements[1:]:  # parents come first
        e.cut = e.parent.cut or (e.cut and e not in around and e.tag != "body")
        e.inside = e.parent.inside or e.article and e in around
    whole = sum(len(data) for block in page.blocks for e, data in block if e.inside and not e.cut)
    for e in page.elements[1:]:
        e.nodes = e.parent.nodes
        may_recur = e.tag in BLOCKS and not (marked and e.tag in PROSE)
        if e.inside and not e.cut and may_recur and e not in around and 2 * e.chars <= whole:
            e.nodes = [*e.nodes, e.digest.intdigest() - (1 << 63)]
    found = []
    for block in page.blocks:
        text = " ".join("".join(data for e, data in block if e.inside and not e.cut).split())
        if text:
            found.append((text, block[0][0].nodes))
    return found


def parse_pages(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Adds to each page its ``host``, its ``blocks`` and its ``variant``, a hash of the longest one, in place of the HTML."""
    kept = [c for c in pages.columns if c != html_col]
    kind = pa.list_(pa.struct([("text", pa.string()), ("nodes", pa.list_(pa.int64()))]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [page_blocks(h) for h in batch[html_col].to_pylist()]
            longest = [max((t for t, _ in p), key=len, default="") for p in pages]
            variants = pa.array([xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in longest], pa.int64())
            blocks = pa.array([[{"text": t, "nodes": n} for t, n in p] for p in pages], kind)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), variants, blocks], names=[*kept, "variant", "blocks"])

    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    found = StructType.fromDDL("variant long, blocks array<struct<text:string,nodes:array<long>>>")
    schema = StructType([*(pages.schema[c] for c in kept), *found])
    return pages.mapInArrow(parse, schema).withColumn("host", F.coalesce(host, F.lit("")))


def main_text(pages: DataFrame, least_pages: int = 5, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its blocks, one a line, without site furniture.

    A subtree goes if it recurs on ``least_pages`` pages of its host.  Pages with the
    same longest block are copies of one article and count once, so an article
    published many times is no furniture.  White space within a block becomes one
    space; character references are decoded.  Pages without text, with null or empty
    HTML, give an empty text; pages without a host share the empty host; repeated
    rows and null ids stay as they are.
    """
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    parsed = stored(parse_pages(named, "url", "html").withColumn("row", F.monotonically_increasing_id()), "parsed-pages")
    open_case = F.exists("blocks", lambda b: F.size(b.nodes) > 0)
    around = F.array_distinct(F.flatten(F.transform("blocks", lambda b: b.nodes)))
    nodes = parsed.filter(open_case).select("row", "host", "variant", F.explode(around).alias("node"))
    recurring = (nodes.select("host", "node", "variant").distinct().groupBy("host", "node").count()
                 .filter(F.col("count") >= least_pages))
    deleted = nodes.join(recurring, ["host", "node"], "left_semi").groupBy("row").agg(F.collect_set("node").alias("deleted"))
    left = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b.nodes, "deleted"), F.lit(False)))
    judged = parsed.filter(open_case).join(deleted, "row", "left").withColumn("blocks", left)

    def joined(rows: DataFrame) -> DataFrame:
        return rows.select("page_id", "url", F.array_join(F.transform("blocks", lambda b: b.text), "\n").alias("text"))

    return joined(judged).unionByName(joined(parsed.filter(~open_case)))
