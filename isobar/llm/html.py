"""Main text of web pages, by the paths that a host's pages agree on.

A single page can mislead: a long notice may outweigh a short article.  The
pages of one host share a template, though.  Each page scores its containers and
votes for the one that holds its text, named by the tags and classes on the way
to it with their numbers left out.  The path with the most votes on a host then
tells where the text is on all its pages; a page that lacks it uses its own vote.

The body of an article can have a container of its own beside its title and lead.
So the text comes from the outermost container around the voted one that is an
article or lies apart from the site's navigation.

Menus, notices and the like are told by their tags and names.  A layout can use the
same names, as in ``container right-sidebar``, or put the whole page into a form; an
element that holds the article or most of the page's text is no furniture.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import read_table, stored

MIN_SHARE = 0.7

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+>|[^>]*>)", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style title textarea noscript template iframe svg math head object".split())
#: Elements that may also stand around a whole page.
WRAPPERS = {"form", "header", "div", "section", "span", "table", "td", "tr", "ul", "li", "center", "font"}
FURNITURE = set("nav footer aside form button select menu dialog".split()) | UNSEEN
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Elements that end an open one of the same group before they begin.
GROUPS = {name: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for name in group}
SAFE = {"html", "body", "main", "article"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td"}
#: Words in class, id or role names that mark what is not part of an article.
_FURNITURE = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|notification|alert|sidebar|menu|nav\w*|breadcrumbs?"
    r"|header|masthead|footer|comments?|disqus|repl(?:y|ies)|respond|related|recommend\w*|shar(?:e|ing)|social|newsletter|subscri\w*|signup"
    r"|login|popup|modal|overlay|pagination|pager|toolbar|contentinfo|complementary)(?:$|[-_])",
    re.IGNORECASE,
)

#: Names of a site's navigation, which stands around articles; share bars, ads and forms also stand inside them.
_NAVIGATION = re.compile(r"(?:^|[-_])(?:sidebar|menu|nav\w*|masthead)(?:$|[-_])", re.IGNORECASE)
#: Names of parts that can hold more text than the article, and articles of their own, but never the page's.
_ASIDE = re.compile(r"(?:^|[-_])(?:comments?|disqus|repl(?:y|ies)|respond|related|recommend\w*|footer|cookies?|consent|gdpr)(?:$|[-_])", re.IGNORECASE)
#: The head of an article itself.
_HEADING = re.compile(r"(?:^|[-_])(?:article|post|entry|story|news|blog|content)[-_]+header$", re.IGNORECASE)


def names_of(attributes: str) -> list[str]:
    """The words of an element's class, id and role."""
    return " ".join("".join(found) for found in _NAMES.findall(attributes)).split()


def is_furniture(name: str, attributes: str, inside_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not inside_article:
        return True
    if name in SAFE or name in INLINE or name == "header" or "=" not in attributes:
        return False
    return any(_FURNITURE.search(word) and not re.match(r"(?:has|with|no)-", word) and not _HEADING.search(word) for word in names_of(attributes))


def step(name: str, attributes: str) -> str:
    """An element's part of a path: its tag and classes, with # for numbers."""
    found = _CLASS.search(attributes)
    classes = sorted(re.sub(r"\d+", "#", "".join(filter(None, found.groups()))).split()) if found else []
    return ".".join([name, *classes]).replace(">", "")


@dataclass
class Element:
    """An open element: its tag, its path, that of the innermost container, and the furniture that it lies in."""

    name: str
    path: int
    container: int
    furniture: int
    unseen: bool


class Page:
    """The text blocks of a page, each with the innermost container around it.

    Paths are numbered as they are met, so a path's number is larger than that of the path it
    continues.  Nothing here takes time for each pair of an element and one around it,
    so broken pages with thousands of unclosed elements are read as fast as others.
    """

    def __init__(self, html: str):
        self.outer, self.steps, self.depth = [-1], [""], [0]
        self.known: dict[tuple[int, str], int] = {}
        # container, furniture around it and text of each block
        self.blocks: list[tuple[int, int, str]] = []
        self.text: list[str] = []
        # paths of the containers around the site's navigation
        self.layout: set[int] = set()
        # elements that look like furniture: what they lie in, and whether they could be a layout instead
        self.around, self.could_wrap, self.holds_article = [-1], [True], [False]
        self.stack = [Element("", 0, 0, 0, False)]
        self.places: dict[str, list[int]] = {}
        at = 0
        while found := _TAG.search(html, at):
            self._add(html[at : found.start()])
            at = found.end()
            name = (found["name"] or "").lower()
            if not name:
                continue
            if found["end"]:
                self._close(name)
            else:
                self._open(name, found["rest"])
                if name in ("script", "style", "textarea", "title"):
                    end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                    at = end.start() if end else len(html)
        self._add(html[at:])
        self._break()
        self._leave_furniture_out()

    def _add(self, text: str) -> None:
        if text and not self.stack[-1].unseen:
            self.text.append(text)

    def _break(self) -> None:
        """End the current block."""
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            if text:
                self.blocks.append((self.stack[-1].container, self.stack[-1].furniture, text))
            self.text = []

    def _open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._add(" ")
        if name not in INLINE:
            self._break()
            self._pop({"p"}, {"table", "button"})
            if name in GROUPS:
                self._pop(set(GROUPS[name]), {"ul", "ol", "dl", "table", "select"})
        if name in VOID:
            return
        top = self.stack[-1]
        key = (top.path, step(name, attributes))
        path = self.known.get(key)
        if path is None:
            path = self.known[key] = len(self.outer)
            self.outer.append(top.path)
            self.steps.append(key[1])
            self.depth.append(self.depth[top.path] + 1)
        furniture, names = top.furniture, names_of(attributes) if "=" in attributes else []
        aside = any(_ASIDE.search(word) for word in names)
        if is_furniture(name, attributes, bool(self.places.get("article") or self.places.get("main"))):
            if not furniture and (name in ("nav", "menu") or any(_NAVIGATION.search(word) for word in names)):
                self._mark_layout(top.path)
            if name not in INLINE:
                self._break()
            furniture = len(self.around)
            self.around.append(top.furniture)
            self.could_wrap.append(name in WRAPPERS and not aside)
            self.holds_article.append(False)
        elif name in ("article", "main") and not aside:
            self.holds_article[furniture] = True
        self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append(Element(name, path, path if name in CONTAINERS else top.container, furniture, top.unseen or name in UNSEEN))

    def _mark_layout(self, path: int) -> None:
        while path >= 0 and path not in self.layout:
            self.layout.add(path)
            path = self.outer[path]

    def _close(self, name: str) -> None:
        if name not in INLINE:
            self._break()
        self._pop({name}, set())

    def _pop(self, names: set[str], barriers: set[str]) -> None:
        """Close the innermost open element with one of ``names``, and what is open in it, unless a barrier lies in it."""
        found, barrier = (max((self.places[n][-1] for n in group if self.places.get(n)), default=0) for group in (names, barriers))
        if found > barrier:
            for element in self.stack[found:]:
                self.places[element.name].pop()
            del self.stack[found:]

    def _leave_furniture_out(self) -> None:
        """Keep the blocks outside furniture, and those in layouts that only look like it."""
        within = [0] * len(self.around)
        for _, furniture, text in self.blocks:
            within[furniture] += len(text)
        for i in range(len(self.around) - 1, 0, -1):
            # what never wraps a page is not weighed either
            if self.could_wrap[i]:
                within[self.around[i]] += within[i]
                self.holds_article[self.around[i]] |= self.holds_article[i]
        counts = [True] * len(self.around)
        for i in range(1, len(counts)):
            article = self.holds_article[i] or not self.holds_article[0] and within[i] >= MIN_SHARE * within[0]
            counts[i] = counts[self.around[i]] and self.could_wrap[i] and article
        self.blocks = [(container, furniture, text) for container, furniture, text in self.blocks if counts[furniture]]

    def path(self, node: int) -> str:
        """A path as text: the tags and classes from the page's top."""
        steps = []
        while node >= 0:
            steps.append(self.steps[node])
            node = self.outer[node]
        return ">".join(reversed(steps))

    def find(self, path: str | None) -> int | None:
        """The number of a path given as text, if the page has it."""
        node = 0 if path is not None else None
        for part in (path or "").split(">")[1:]:
            node = self.known.get((node, part))
        return node

    def inside(self, node: int | None) -> list[bool]:
        """For each path whether it is ``node`` or continues it."""
        found = [False] * len(self.outer)
        for i in range(len(found)):
            found[i] = i == node or i > 0 and found[self.outer[i]]
        return found

    def best(self) -> int | None:
        """The deepest container with at least ``MIN_SHARE`` of the page's text."""
        sizes = [0] * len(self.outer)
        for container, _, text in self.blocks:
            sizes[container] += len(text)
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.outer[i]] += sizes[i]
        enough = [i for i, size in enumerate(sizes) if i and size and size >= MIN_SHARE * sizes[0] and self.tag(i) in CONTAINERS]
        return max(enough, key=lambda i: (self.depth[i], sizes[i]), default=None)

    def tag(self, node: int) -> str:
        return self.steps[node].split(".")[0]

    def vote(self) -> str | None:
        """The path of the page's own best container."""
        best = self.best()
        return None if best is None else self.path(best)

    def whole_article(self, node: int | None) -> int | None:
        """The outermost container around ``node`` that is an article or main element or has no navigation in it."""
        whole, at = node, node
        while at is not None and at > 0:
            if self.tag(at) in CONTAINERS and (at not in self.layout or self.tag(at) in ("article", "main")):
                whole = at
            at = self.outer[at]
        return whole

    def main_text(self, path: str | None) -> str:
        """The blocks of the article around ``path``, or around the page's own vote if it has none there."""
        node = self.find(path)
        inside = self.inside(node)
        if not any(inside[container] for container, _, _ in self.blocks):
            node = self.best()
        inside = self.inside(self.whole_article(node))
        return "\n".join(text for container, _, text in self.blocks if node is None or inside[container])


def vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [Page(html or "").vote() for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(votes, pa.string())], ["host", "path"])


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
        texts = [Page(html or "").main_text(path) for html, path in pages]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line end in page order.  Null or empty html
    gives an empty text.  Pages without a host in their url share one vote.
    Equal votes go to the path that comes first in the alphabet.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(vote_batches, "host string, path string").dropna()
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    winners = votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path"))
    # Spark knows the size of a written table, so it sends a small one to the pages and not all pages to their hosts
    return pages.join(stored(winners, "host-paths"), "host", "left").select("page_id", "url", "html", "path").mapInArrow(text_batches, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page and its number of characters."""
    found = main_texts(read_table(spark, sf_dir, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
