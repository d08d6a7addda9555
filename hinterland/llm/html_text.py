"""The main text of web pages, from the container that pages of a host agree on.

Each page is parsed into containers. The container with the most prose gets
the page's vote for its path of tags and classes, with digits generalised.
Spark counts the votes per host. Every page is then extracted again from the
host's winning paths; a page that has none of them uses its own best
container. A title or an introduction beside the container belongs to the
text as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.session import materialize

#: A path wins if at least one in this many pages of its host votes for it.
PAGES_PER_VOTE = 50
#: Of a longer path, only the inner end counts.
LONGEST_PATH = 1000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noscript|template|svg|math|select|button|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_CLASS = re.compile(r"(?<![\w-])class\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_CONTAINERS = frozenset("html body main article section div td center".split())
_BLOCKS = _CONTAINERS | frozenset(
    "head header footer nav aside form menu dialog fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead"
    " tbody tfoot tr th pre blockquote figure figcaption address details summary hr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LEAVES = _HEADINGS | {"p"}
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Parts of a page that are not its article, by tag and by names in class, id or role.
_ASIDE_TAGS = frozenset("head footer nav aside form menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice alert popup modal overlay newsletter subscribe subscription signup login comment comments respond replies"
    " disqus sidebar related recommended share sharing social breadcrumb breadcrumbs menu nav navbar navigation footer"
    " pagination pager widget toolbar complementary contentinfo search dialog".split()
)
_TOP_WORDS = frozenset("header masthead topbar".split())
# A name of an aside may also say which part of it is meant ("cookie-bar", "related-posts") ...
_PART_WORDS = frozenset(
    "area articles bar block box button buttons card container content entries form group icons info inner item items"
    " law left links list main media module news outer page panel posts primary right row secondary section site slot"
    " stories thread this title top unit wrap wrapper".split()
)
# ... while names that begin with these only say how a page is laid out ("no-sidebar").
_LAYOUT_WORDS = frozenset("no has with without hide is".split())
_ENTRY_WORDS = frozenset("entry post article story".split())
_KEPT = frozenset("html body main article".split())
_PREFERRED = {"article": 1.5, "main": 1.3}
_INHERITED = 0.9


def _names_aside(words: list[str]) -> bool:
    """Whether a class, id or role, given as ``words``, names a part that is not the article."""
    if not words or words[0] in _LAYOUT_WORDS:
        return False
    return words[-1] in _ASIDE_WORDS or not _ASIDE_WORDS.isdisjoint(words) and _ASIDE_WORDS.union(_PART_WORDS).issuperset(words)


class Page:
    """A page's containers and its text blocks in order."""

    def __init__(self, source: str):
        self.parents = [-1]
        self.tags = [""]
        self.paths = [""]
        self.aside = [False]
        self.named_aside = [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._stack = [0]
        self._text: list[str] = []
        self._linked, self._in_link = 0, False
        at = 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self._add(source[at : token.start()])
            at = token.end()
            tag = token[3]
            if tag:
                self._tag(tag.lower(), bool(token[2]), token[4])
        self._add(source[at:])
        self._flush()
        self._leave_out_named_asides()

    def _leave_out_named_asides(self) -> None:
        """Drop the blocks of parts named as asides.

        A part with the title and more prose than lies outside all such parts is a wrapper, and stays.
        """
        if not any(self.named_aside):
            return
        prose = [0] * len(self.tags)
        titled = [tag in ("h1", "main") for tag in self.tags]
        for node, text, linked in self.blocks:
            prose[node] += max(len(text) - linked, 0)
        for node in range(len(prose) - 1, 0, -1):
            prose[self.parents[node]] += prose[node]
            titled[self.parents[node]] |= titled[node] and not self.aside[node]
        named = self.named_aside[:]
        for node in range(1, len(prose)):
            named[node] |= named[self.parents[node]]
        outside = sum(max(len(text) - linked, 0) for node, text, linked in self.blocks if not named[node])
        for node in range(1, len(prose)):
            wrapper = titled[node] and prose[node] > outside
            self.aside[node] |= self.aside[self.parents[node]] or self.named_aside[node] and not wrapper
        self.blocks = [block for block in self.blocks if not self.aside[block[0]]]

    def _add(self, text: str) -> None:
        self._text.append(text)
        if self._in_link:
            self._linked += len(text)

    def _flush(self) -> None:
        if self._text:
            text = "".join(self._text)
            words = " ".join((html.unescape(text) if "&" in text else text).split())
            if words and not self.aside[self._stack[-1]]:
                self.blocks.append((self._stack[-1], words, self._linked))
            self._text, self._linked = [], 0

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag not in _BLOCKS:
            if tag == "br":
                self._text.append(" ")
            elif tag == "a":
                self._in_link = not closing
            return
        self._flush()
        self._in_link = False
        stack, tags = self._stack, self.tags
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
            return
        if tags[stack[-1]] in _LEAVES:
            stack.pop()
        while tags[stack[-1]] in _SIBLINGS.get(tag, ()):
            stack.pop()
        if tag == "body":
            while tags[stack[-1]] == "head":
                stack.pop()
        if tag == "hr" or attributes.endswith("/") and tag not in _CONTAINERS:
            return
        parent = stack[-1]
        self.parents.append(parent)
        tags.append(tag)
        named = self._names(tag, attributes)
        self.aside.append(self.aside[parent] or tag in _ASIDE_TAGS or self._is_top(tag, named))
        self.named_aside.append(any(map(_names_aside, named)))
        self.paths.append(self._path(parent, tag, attributes) if tag in _CONTAINERS else self.paths[parent])
        stack.append(len(tags) - 1)

    def _names(self, tag: str, attributes: str) -> list[list[str]]:
        """The words of each class, id and role."""
        if tag in _KEPT or not attributes:
            return []
        names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split()
        return [[word for word in re.split(r"[^a-z]+", name) if len(word) > 1] for name in names]

    def _is_top(self, tag: str, names: list[list[str]]) -> bool:
        """Whether this is the header of the page; one inside the article holds its title."""
        if tag != "header" and not any(_TOP_WORDS.intersection(words) for words in names):
            return False
        if any(_ENTRY_WORDS.intersection(words) for words in names):
            return False
        return not any(self.tags[i] in ("article", "main") for i in self._stack)

    def _path(self, parent: int, tag: str, attributes: str) -> str:
        found = _CLASS.search(attributes) if attributes else None
        classes = "".join(f".{re.sub('[0-9]+', '0', name)}" for name in "".join(filter(None, found.groups())).split()) if found else ""
        return f"{self.paths[parent]}/{tag}{classes}"[-LONGEST_PATH:]

    def scores(self) -> list[float]:
        """How much prose each container holds; what lies deeper counts a little less."""
        scores = [0.0] * len(self.tags)
        for node, text, linked in self.blocks:
            scores[node] += max(len(text) - 2 * linked, 0)
        for node in range(len(scores) - 1, 0, -1):
            inner = self.tags[node] in _CONTAINERS
            scores[self.parents[node]] += scores[node] * (_INHERITED if inner else 1.0)
            scores[node] = scores[node] * _PREFERRED.get(self.tags[node], 1.0) if inner else 0.0
        return scores

    def best(self, paths: Iterable[str] = ()) -> int:
        """The container with the highest score, among those on one of ``paths`` if the page has any."""
        scores = self.scores()
        known = set(paths)
        nodes = [i for i, path in enumerate(self.paths) if path in known and scores[i] > 0]
        return max(nodes or range(len(scores)), key=scores.__getitem__)

    def text(self, container: int) -> str:
        """The text of the article that ``container`` belongs to.

        Without a title inside it, the article reaches up to the container
        that has one, unless that adds mostly links. Headings and paragraphs
        that stand directly beside the result belong to it too.
        """
        count = len(self.tags)
        length, linked, titles, end = [0] * count, [0] * count, [0] * count, list(range(1, count + 1))
        title = min((self.tags[node] for node, _, _ in self.blocks if self.tags[node] in _HEADINGS), default=None)
        for node, text, links in self.blocks:
            length[node] += len(text)
            linked[node] += links
            titles[node] += self.tags[node] == title
        for node in range(count - 1, 0, -1):
            parent = self.parents[node]
            for sums in (length, linked, titles):
                sums[parent] += sums[node]
            end[parent] = max(end[parent], end[node])
        beside = -1
        while container and self.tags[container] not in _PREFERRED:
            parent = self._container_of(self.parents[container])
            top = self.tags[parent] in ("", "html", "body")
            if top or title is None or titles[container]:
                beside = -1 if top and titles[container] else parent
                break
            if 3 * (linked[parent] - linked[container]) > length[parent] - length[container]:
                break
            container = parent
        return "\n\n".join(
            text
            for node, text, links in self.blocks
            if container <= node < end[container]
            or node > beside >= 0 and 3 * links <= len(text) and self._container_of(node) == beside
            or node == beside and self.tags[node] not in ("", "html", "body")
        )

    def _container_of(self, node: int) -> int:
        while node and self.tags[node] not in _CONTAINERS:
            node = self.parents[node]
        return node


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (Page(source.as_py()) for source in batch.column(1))
        paths = pa.array([page.paths[page.best()] for page in pages], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), paths], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, paths in zip(batch.column("html"), batch.column("paths")):
            page = Page(source.as_py() or "")
            texts.append(page.text(page.best(paths.as_py() or [])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def host_of(url: Column) -> Column:
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def winning_paths(pages: DataFrame) -> DataFrame:
    """Per ``host``, the container ``paths`` that enough of its pages vote for, most votes first."""
    votes = pages.select(host_of(F.col("url")).alias("host"), "html").where("host is not null and html is not null")
    counts = votes.mapInArrow(_vote, "host string, path string").where("path <> ''").groupBy("host", "path").count()
    voters = F.sum("count").over(Window.partitionBy("host"))
    winners = counts.withColumn("voters", voters).where(F.col("count") * PAGES_PER_VOTE >= F.col("voters"))
    paths = F.expr("transform(array_sort(collect_list(struct(-count as votes, path))), x -> x.path)")
    return winners.groupBy("host").agg(paths.alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line; white space inside a block is one
    space. A null page, or one without text, gives an empty text. A page
    without a host in its url is extracted on its own. Repeated rows give
    repeated results. Other columns are ignored.
    """
    winners = materialize(winning_paths(pages), "winning_paths")
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(winners, "host", "left")
    identity = pages.select("page_id", "url").schema
    return rows.select("page_id", "url", "html", "paths").mapInArrow(_extract, identity.add("text", "string"))
