"""The main text of web pages, found by agreement among the pages of a host.

Each page is searched for the container that holds most of its text. Pages of a host
mostly share a layout, so their containers vote: a container is named by its path of tags
and classes, with digits generalised, and votes are summed per host. Then every page is read again and
its text taken from the container with the most votes, so a page with a short article
and a long list of comments still gives its article. Pages without a winning container keep their own choice.

Menus, headers, footers, forms, adverts and the like are recognised by their tag, their
class or id, or, for menus, by being made of links. They count neither when containers are scored nor as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.arrowtext import text_slices
from docketflow.session import fresh_dir
from docketflow.sources.tables import table_path

MAIN_SHARE = 0.6  # of a page's text that its container holds
WIN_SHARE = 0.1  # of a host's votes that a path needs, so that a host has at most ten winning paths
ARTICLE_WEIGHT = 3
MENU_LINKS = 4

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|(?!["'])))*+"""
_MARKUP = re.compile(
    r"<!--(?:.*?--!?>|.*)"
    rf"|<(script|style|title|textarea|iframe|xmp|noembed|noframes)\b(?:{_ATTRIBUTES}|[^>]*+)>.*?(?:</\1\b[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*+)>"
    r"|<[!?/][^>]*>|<[a-z!?/][^>]*\Z",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold parts of a text but are never its container.
PARTS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address summary table caption thead tbody tr th".split())
# Elements that are never part of a text, and those that are only if they hold the page's heading or main part.
DROPPED = set("head nav footer aside noscript template svg math object button select dialog canvas audio video menu".split())
DOUBTFUL = {"header", "form"}
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts adsense advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside widget widgets cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended recommendations comment comments commentlist disqus discussion respond "
    "replies reply pagination pager toolbar skip contentinfo complementary".split()
)


class Page:
    """The elements of a page and its text, as pieces in page order; an element covers a run of pieces."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.linked: list[bool] = []
        self.tags, self.keys, self.labels, self.parents = ["#page"], [0], [""], [-1]
        self.first, self.last, self.doubt = [0], [0], [0]
        self._open, self._count, self._in_link, self._links = [0], {}, False, []
        at = 0
        for found in _MARKUP.finditer(html):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            if found[3]:
                name = found[3].lower()
                if found[2]:
                    self._end(name)
                else:
                    self._start(name, found[4])
        if at < len(html):
            self._text(html[at:])
        self._close(0)
        self._judge()

    def _text(self, text: str) -> None:
        self.pieces.append(unescape(text) if "&" in text else text)
        self.linked.append(self._in_link)

    def _break(self) -> None:
        self.pieces.append(" ")
        self.linked.append(False)

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for node in self._open[depth:]:
            self.last[node] = len(self.pieces)
            self._count[self.tags[node]] = self._count.get(self.tags[node], 0) - 1
        del self._open[depth:]

    def _nearest(self, names: set[str], within: set[str]) -> int | None:
        """The depth of the innermost open element of ``names``, unless one of ``within`` comes first."""
        if not any(self._count.get(name) for name in names):
            return None
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in names:
                return depth
            if tag in within:
                return None
        return None

    def _start(self, name: str, attributes: str) -> None:
        if name == "a":
            self._in_link = True
            self._links.append(len(self.pieces))
        inline = name in INLINE or "-" in name
        if name in VOID:
            if name in ("br", "hr"):
                self._break()
            return
        if inline and not attributes:
            return
        if not inline:
            for closed, within in _CLOSES.get(name, _CLOSES["p"]):
                depth = self._nearest(closed, within)
                if depth is not None:
                    self._close(depth)
            self._break()
        names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)} if attributes else {}
        classes = sorted({re.sub(r"\d+", "0", c.lower()) for c in names.get("class", "").split()}) if name not in ("html", "body") else []
        label, parent, node = ".".join([name, *classes]), self._open[-1], len(self.tags)
        self.tags.append(name)
        self.labels.append(label)
        self.parents.append(parent)
        # Inline elements don't count in a path, as pages use them freely.
        self.keys.append(self.keys[parent] if inline else xxhash.xxh3_64_intdigest(label, self.keys[parent]) >> 1)
        self.first.append(len(self.pieces))
        self.last.append(len(self.pieces))
        self.doubt.append(self._doubt(name, names, attributes))
        self._open.append(node)
        self._count[name] = self._count.get(name, 0) + 1

    def _doubt(self, name: str, names: dict[str, str], attributes: str) -> int:
        """2 if the element is no part of the text, 1 if it is only with a heading or main part inside, else 0."""
        if name in DROPPED or (attributes and _HIDDEN.search(attributes)):
            return 2
        if name == "header" and self._count.get("article"):
            return 0
        if name in DOUBTFUL:
            return 1
        if name in ("html", "body", "main") or not names:
            return 0
        return int(any(w.lower() in BOILERPLATE_WORDS for value in names.values() for w in _WORD.findall(value)))

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        inline = name in INLINE or "-" in name
        depth = self._nearest({name}, _BLOCKS if inline else set())
        if depth is not None:
            self._close(depth)
        if not inline:
            self._in_link = False
            self._break()

    def _judge(self) -> None:
        """Mark the pieces that are not text of the page."""
        count = lambda marks: [0, *accumulate(marks)]
        total = count(len(p.strip()) for p in self.pieces)
        links = count(len(p.strip()) if a else 0 for p, a in zip(self.pieces, self.linked))
        anchors, headings = [0] * len(self.pieces), [0] * (len(self.pieces) + 1)
        for piece in self._links:
            if piece < len(anchors):
                anchors[piece] += 1
        anchors = count(anchors)
        for tag, first in zip(self.tags, self.first):
            if tag in ("h1", "main"):
                headings[first] += 1
        self.headings = count(headings)
        change, inside = [0] * (len(self.pieces) + 1), [0] * (len(self.pieces) + 1)
        for node, (tag, first, last, doubt) in enumerate(zip(self.tags, self.first, self.last, self.doubt)):
            size = total[last] - total[first]
            menu = tag in ("ul", "ol", "div", "table", "section") and anchors[last] - anchors[first] >= MENU_LINKS and links[last] - links[first] > 0.8 * size
            if doubt == 2 or (doubt == 1 and self.headings[last] == self.headings[first]):
                change[first] += 1
                change[last] -= 1
            elif tag == "article":
                inside[first] += 1
                inside[last] -= 1
            elif menu and not self._in_article(node):
                change[first] += 1
                change[last] -= 1
        self.kept = [not x for x in accumulate(change[:-1])]
        weights = [1 + (ARTICLE_WEIGHT - 1) * (x > 0) for x in accumulate(inside[:-1])]
        self.text = count(len(p.strip()) * w if k and not a else 0 for p, k, w, a in zip(self.pieces, self.kept, weights, self.linked))

    def _in_article(self, node: int) -> bool:
        while node > 0:
            node = self.parents[node]
            if self.tags[node] == "article":
                return True
        return False

    def container(self) -> int:
        """The innermost element with most of the page's text that leaves no main heading outside."""
        chosen, whole = 0, self.text[-1]
        for node in range(1, len(self.tags)):
            first, last = self.first[node], self.last[node]
            if whole and self.tags[node] not in PARTS | INLINE and self.text[last] - self.text[first] > MAIN_SHARE * whole:
                if self.headings[last] - self.headings[first] < self.headings[self.last[chosen]] - self.headings[self.first[chosen]] and self.tags[node] not in ("main", "article"):
                    break
                chosen = node
                if self.tags[node] == "article":
                    break
        return chosen

    def path(self, node: int) -> str:
        """The tags and classes from the page's root to an element."""
        labels = []
        while node > 0:
            labels.append(self.labels[node])
            node = self.parents[node]
        return "/".join(reversed(labels))

    def matching(self, key: int) -> list[int]:
        """The outermost elements with a path's key that hold text, in page order."""
        found, end = [], -1
        for node, k in enumerate(self.keys):
            if k == key and self.first[node] >= end and self.tags[node] not in INLINE and self.text[self.last[node]] > self.text[self.first[node]]:
                found.append(node)
                end = self.last[node]
        return found

    def words(self, nodes: list[int]) -> str:
        """The text of some elements; white space of any length is one space."""
        return " ".join("".join(p if k else " " for n in nodes for p, k in zip(self.pieces[self.first[n] : self.last[n]], self.kept[self.first[n] : self.last[n]])).split())


_BLOCKS = {"article", "section", "div", "main", "body", "table", "td", "th", "ul", "ol", "dl", "blockquote", "p", "li"}
# Elements that a start tag closes where their end tag was left out, and those that they cannot be closed across.
_CLOSES = {
    "p": [({"p"}, {"div", "article", "section", "td", "th", "li", "blockquote", "body"})],
    "li": [({"li"}, {"ul", "ol", "menu"})],
    "dt": [({"dt", "dd"}, {"dl"})],
    "dd": [({"dt", "dd"}, {"dl"})],
    "tr": [({"tr"}, {"table"})],
    "td": [({"td", "th"}, {"tr", "table"})],
    "th": [({"td", "th"}, {"tr", "table"})],
    "body": [({"head"}, set())],
}


def _host(url: str) -> Column:
    """The host of an address in lower case, empty where it has none."""
    return F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))


def winning_paths(pages: DataFrame) -> DataFrame:
    """Per host, the paths that at least a tenth of its pages vote for: ``host`` and ``paths`` (``key``, ``path``, ``votes``).

    A page whose text has no container of its own, only the page as a whole, does not vote.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                page = Page(html or "")
                node = page.container()
                if node and page.tags[node] not in ("html", "body"):
                    rows.append({"host": host, "key": page.keys[node], "path": page.path(node)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("key", pa.int64()), ("path", pa.string())]))

    votes = pages.select(_host("url").alias("host"), "html").mapInArrow(vote, "host string, key long, path string")
    votes = votes.groupBy("host", "key").agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("votes"))
    table = fresh_dir(pages.sparkSession, "container-votes")
    votes.write.parquet(table)
    votes = pages.sparkSession.read.parquet(table)
    cast = votes.groupBy("host").agg(F.sum("votes").alias("cast"))
    winners = votes.join(cast, "host").where(F.col("votes") >= WIN_SHARE * F.col("cast"))
    return winners.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("votes", "key", "path")), asc=False).alias("paths"))


def extract(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``paths`` are the hosts' winning paths, from ``winning_paths`` of these pages unless given.
    Returns ``page_id``, ``url``, ``text`` and ``path``, where the text was found. Blocks are joined by one
    space. Null and empty pages, and those without text, give an empty text. Pages without a host share one
    vote. Repeated rows are extracted, and vote, each.
    """
    if paths is None:
        table = fresh_dir(pages.sparkSession, "winning-paths")
        winning_paths(pages).write.parquet(table)
        paths = pages.sparkSession.read.parquet(table)
    key = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts, found = [], []
            for html, keys in zip(batch["html"].to_pylist(), batch["keys"].to_pylist()):
                page = Page(html or "")
                own = page.container()
                nodes = next(filter(None, map(page.matching, [*(keys or []), page.keys[own]])), [own])
                texts.append(page.words(nodes))
                found.append(page.path(nodes[0]))
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "path": pa.array(found, pa.string())})

    known = pages.select("page_id", "url", "html", _host("url").alias("host")).join(paths.select("host", F.col("paths.key").alias("keys")), "host", "left")
    return known.select("page_id", "url", "html", "keys").mapInArrow(read, f"page_id {key}, url string, text string, path string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    found = extract(spark.read.parquet(table_path(folder, "pages")))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path")
