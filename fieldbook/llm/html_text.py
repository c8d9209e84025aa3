"""Main text of web pages, by the container paths that the pages of a host agree on.

A site writes its articles into one kind of container. Each page's containers are scored by the running text they
hold, the best one votes with its path of tags and classes (numbers generalised), and the votes are counted for
each host. Every page is then read again at its host's winning path, which also finds articles that are shorter
than what surrounds them. A page that has none of the winning paths is read at its own best container.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.common import join_groups
from fieldbook.sources.tables import read_table

# Elements without text of their own, and elements whose text is not part of what a page says.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "iframe", "object", "menu"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var"}
# Words in classes and ids of what surrounds an article.
SURROUNDINGS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Whole names of what holds readers' comments.
READER_COMMENTS = re.compile(r"(?:[a-z]+[-_])?comments?(?:[-_]?(?:\d+|area|body|content|form|item|list|section|thread|wrap|wrapper))?")
# Elements that are text themselves: their ids are often made from that text.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# A quote opens a value only after an equals sign; without its end it is an ordinary character. An unclosed last tag runs to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WINNERS = 3
# The best container is the innermost one with this share of a page's running text.
MOST = 0.7
# Text in an element that is named like surroundings counts this much less than text outside it.
DOUBT = 4


class Page:
    """The containers of a page and its blocks of text in page order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.paths = ["body"], [-1], ["body"]
        self.blocks: list[tuple[int, str, int]] = []
        self.text, self.linked, self.in_link = [], 0, False
        self.doubtful: set[int] = set()
        self.doubtful_if_linked: set[int] = set()
        stack, left_out, done = [0], 0, 0
        for token in TOKEN.finditer(html):
            self._add(html[done:token.start()], left_out)
            done, tag = token.end(), (token[3] or "").lower()
            if tag == "a":
                self.in_link = not token[2]
            if not tag or tag in INLINE or tag in VOID:
                if tag in ("br", "td", "th"):
                    self.text.append(" ")
                continue
            self._end_block(stack[-1])
            if token[2]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), 0)
                if at:
                    del stack[at:]
                    left_out = 0 if left_out >= at else left_out
                continue
            if tag in ("html", "body"):
                continue
            if len(stack) > 1 and (self.tags[stack[-1]] == "p" or self.tags[stack[-1]] == tag == "li"):
                if left_out == len(stack) - 1:
                    left_out = 0
                stack.pop()
            self._open(tag, token[4], stack)
            if not left_out and self._is_left_out(tag, stack):
                left_out = len(stack) - 1
            elif token[4]:
                self._doubt_by_name(tag, token[4], stack)
        self._add(html[done:], left_out)
        self._end_block(stack[-1])
        self._drop_surroundings()

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        classes = CLASS.search(attributes) if attributes else None
        names = sorted({re.sub(r"\d+", "0", c) for c in "".join(filter(None, classes.groups())).split()}) if classes else []
        self.tags.append(tag)
        self.parents.append(stack[-1])
        self.paths.append("/".join([self.paths[stack[-1]], ".".join([tag, *names])]))
        stack.append(len(self.tags) - 1)

    def _in_article(self, stack: list[int]) -> bool:
        return any(self.tags[i] in ("article", "main") for i in stack[:-1])

    def _is_left_out(self, tag: str, stack: list[int]) -> bool:
        return tag in LEFT_OUT or tag == "header" and not self._in_article(stack)

    def _doubt_by_name(self, tag: str, attributes: str, stack: list[int]) -> None:
        """Note an element that is named like surroundings.

        In an article, a name that only holds such a word ("market-share") counts if the element is mostly links.
        """
        if tag == "header":
            return
        in_article = self._in_article(stack)
        for attribute in NAMES.finditer(attributes):
            is_id = attribute[0][:2].lower() == "id"
            if is_id and tag in TEXT_TAGS:
                continue
            for name in "".join(filter(None, attribute.groups())).split():
                words = {w.lower() for w in WORD.findall(name)}
                if name.lower() in SURROUNDINGS or READER_COMMENTS.fullmatch(name.lower()):
                    self.doubtful.add(stack[-1])
                elif tag in TEXT_TAGS or is_id and tag == "section":
                    continue
                elif words & SURROUNDINGS:
                    (self.doubtful_if_linked if in_article else self.doubtful).add(stack[-1])
                elif "header" in words and not in_article:
                    self.doubtful.add(stack[-1])

    def _drop_surroundings(self) -> None:
        """Drop blocks in elements named like surroundings, unless these hold the page's article or nearly all its text."""
        if not self.doubtful and not self.doubtful_if_linked:
            return
        scores, lengths = self.scores(), self._sums([(e, len(text)) for e, text, _ in self.blocks])
        self.doubtful |= {e for e in self.doubtful_if_linked if 4 * scores[e] < lengths[e]}
        articles = [e for e, tag in enumerate(self.tags) if tag in ("article", "main") and scores[e]]
        plain = [e for e in articles if e not in self.doubtful] or articles
        holders, element = set(), max(plain, key=scores.__getitem__, default=0)
        while element > 0:
            holders.add(element)
            element = self.parents[element]
        dropped = [False] * len(self.tags)
        for e in range(1, len(self.tags)):
            around = e in self.doubtful and e not in holders and scores[e] <= DOUBT * (scores[0] - scores[e])
            dropped[e] = around or dropped[self.parents[e]]
        self.blocks = [block for block in self.blocks if not dropped[block[0]]]

    def _add(self, text: str, left_out: int) -> None:
        if text and not left_out:
            self.text.append(text)
            self.linked += len(text) if self.in_link else 0

    def _end_block(self, element: int) -> None:
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            if text:
                self.blocks.append((element, text, max(0, len(text) - 2 * self.linked)))
        self.text, self.linked, self.in_link = [], 0, False

    def scores(self) -> list[int]:
        """The running text in each container: characters, less those in links."""
        return self._sums([(element, score) for element, _, score in self.blocks])

    def _sums(self, values: list[tuple[int, int]]) -> list[int]:
        """What the values of blocks add up to in each element with all it holds."""
        sums = [0] * len(self.tags)
        for element, value in values:
            sums[element] += value
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def best(self) -> int:
        """The article, or the container with most of the text and with the headings and text beside it."""
        scores = self.scores()
        holders = {self.parents[e] if self.tags[e] in ("p", "li") or re.fullmatch("h[1-6]", self.tags[e]) else e for e, _, _ in self.blocks}
        inner = {0}
        for element in holders:
            while element > 0:
                inner.add(element)
                element = self.parents[element]
        best = max((e for e in inner if scores[e] >= MOST * scores[0]), default=0)
        around = best
        while around > 0:
            if self.tags[around] in ("article", "main"):
                return around
            around = self.parents[around]
        beside = {self.parents[e] if self.tags[e] == "p" or re.fullmatch("h[1-6]", self.tags[e]) else e for e, _, score in self.blocks if score}
        around = best
        while around > 0:
            around = self.parents[around]
            best = around if around in beside else best
        return best

    def text_in(self, containers: list[int]) -> str:
        inside = [False] * len(self.tags)
        for element in containers:
            inside[element] = True
        for element in range(1, len(self.tags)):
            inside[element] |= inside[self.parents[element]]
        return "\n\n".join(text for element, text, _ in self.blocks if inside[element])


def best_path(html: str) -> str:
    page = Page(html)
    return page.paths[page.best()]


def main_text(html: str, paths: list[str]) -> str:
    """The text at the first of the paths that holds any in this page, in all its containers."""
    page = Page(html)
    scores = page.scores()
    for path in paths:
        found = [e for e, p in enumerate(page.paths) if p == path and scores[e]]
        if found:
            return page.text_in(found)
    return page.text_in([page.best()])


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text: its blocks in page order, joined by an empty line.

    White space in a block becomes one space, and character references are decoded. A null page has an empty text;
    pages without a host vote together. Repeated pages are kept, and extra columns pass through.
    """

    @F.arrow_udf("string")
    def path_of(htmls: pa.Array) -> pa.Array:
        return pa.array([best_path(h.as_py() or "") for h in htmls], pa.string())

    @F.arrow_udf("string")
    def text_of(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", p.as_py() or []) for h, p in zip(htmls, paths)], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    votes = pages.select(host.alias("_host"), path_of(html).alias("path")).groupBy("_host", "path").count()
    order = Window.partitionBy("_host").orderBy(F.desc("count"), "path")
    won = votes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= WINNERS)
    won = won.groupBy("_host").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "path"))), lambda x: x["path"]).alias("_paths"))
    return join_groups(pages.withColumn("_host", host), won, "_host").withColumn(into, text_of(html, "_paths")).drop("_host", "_paths")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
